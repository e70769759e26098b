"""The hash tree against plain hashing of whole lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from creditmart.llm import hash_tree


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """The last digest, and for each node the digests beside its ancestors, left and right."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % fanout
            paths[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])))
            place[i] = at // fanout
        nodes = [digest("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_tree_equals_plain_hashing(spark, monkeypatch, fanout):
    monkeypatch.setattr(hash_tree, "DEPTH", 2)  # several rounds of blocks on few rows
    sizes = {None: 1, "a": 2, "b": 29, "é": 5}
    rows = [(i, lang, f"row {lang} {i}") for lang, size in sizes.items() for i in range(size)]
    frame = spark.createDataFrame(rows, "id long, lang string, root string").repartition(5)
    leaves = frame.withColumn("leaf", hash_tree.row_digest(F.col("id"), F.col("lang"), F.col("root")))
    found = {(r.id, r.lang): r for r in hash_tree.hash_tree(leaves, "lang", ["id"], fanout=fanout).collect()}
    plain = lambda *values: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    trees = {lang: climb([plain(*r) for r in rows if r[1] == lang], fanout) for lang in sizes}
    root, upper = climb([trees[lang][0] for lang in sizes], fanout)
    assert len(found) == len(rows)
    for k, lang in enumerate(sizes):
        for i in range(sizes[lang]):
            row = found[i, lang]
            assert (row.subroot, row.root) == (trees[lang][0], root)
            assert [tuple(p) for p in row.path] == trees[lang][1][i] + upper[k]


def test_one_changed_row_does_not_verify(spark):
    frame = spark.createDataFrame([(i, "x", f"text {i}") for i in range(7)], "id long, lang string, text string")
    tree = hash_tree.hash_tree(frame.withColumn("leaf", hash_tree.row_digest(F.col("id"), F.col("text"))), "lang", ["id"])
    seen = F.when(F.col("id") == 3, F.lit("altered")).otherwise(F.col("text"))
    checked = tree.select("id", (hash_tree.fold(hash_tree.row_digest(F.col("id"), seen), F.col("path")) == F.col("root")).alias("same")).collect()
    assert {r.id for r in checked if not r.same} == {3}


def test_repeated_rows_nulls_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, None, None), (1, None, None), (None, None, ""), (2, "x", "")], "id long, lang string, text string")
    leaves = rows.withColumn("leaf", hash_tree.row_digest(F.col("id"), F.col("lang"), F.col("text")))
    tree = hash_tree.hash_tree(leaves, "lang", ["id"])
    assert tree.count() == 4
    assert tree.where(hash_tree.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert hash_tree.hash_tree(leaves.limit(0), "lang", ["id"]).count() == 0
