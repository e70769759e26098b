"""A hash tree over a table: one root vouches for all rows, and each row can be verified on its own.

Rows are leaves, ordered within their group. Each run of a few neighbouring digests is replaced by the
digest of their concatenation until one is left for each group; the groups' own digests go on in the same
way to the root. Aligned blocks of leaves are worked on independently: a block keeps each of its levels as
one string of hexadecimal digests, cuts the runs out of it by position, and hands one digest to the next
round, where blocks of block digests are treated alike. No task ever holds more than a block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmart.llm.columns import let
from creditmart.llm.links import keep

#: Digests that are hashed together, and the rounds of this that a block goes through at once: blocks hold FANOUT ** DEPTH leaves.
FANOUT, DEPTH = 2, 8
#: Characters of a digest.
HEX = 64


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes or of binary data."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of several values; a null counts as "-", any other as its length in bytes, ":" and its text, so no two rows read alike."""
    parts = [value.cast("string") for value in values]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]))


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """rows with their position `at` in the order of their group, from 0, and the group's size `of`.

    Rows are dealt by ranges, so a group of any size is spread over tasks; only counts for each range are added up.
    """
    dealt = keep(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "leaves")
    counts = dealt.groupBy(group, "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("of"))
    number = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return dealt.withColumn("number", number).join(starts, [group, "part"]).withColumn("at", F.col("start") + F.col("number")).drop("part", "start", "number")


def _parents(level: Column, fanout: int) -> Column:
    """The next level of a string of digests: one digest for each run of `fanout`; the last run may be shorter."""
    run = HEX * fanout
    firsts = F.sequence(F.lit(1), F.octet_length(level), F.lit(run))
    return F.array_join(F.transform(firsts, lambda first: F.sha2(F.substring(level, first, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Aligned blocks of nodes (tree, at, of, digest, row) with all their levels, up to the digest that stands for the block."""
    size = fanout**DEPTH
    rounds = reduce(Column.__add__, [(F.col("of") > fanout**k).cast("int") for k in range(DEPTH)])
    members = F.array_sort(F.collect_list(F.struct("at", "digest", "row")))
    blocks = nodes.groupBy("tree", "of", F.floor(F.col("at") / size).alias("block")).agg(members.alias("members"))
    lowest = F.array_join(F.col("members.digest"), "").cast("binary")
    climb = lambda levels, _: F.concat(levels, F.array(let(F.element_at(levels, -1), lambda top: _parents(top, fanout))))
    numbers = F.slice(F.array(*[F.lit(k) for k in range(DEPTH)]), F.lit(1), rounds)
    return blocks.withColumn("levels", F.aggregate(numbers, F.array(lowest), climb)).withColumn("top", F.element_at("levels", -1).cast("string"))


def _siblings(levels: Column, place: Column, fanout: int) -> Column:
    """What stands to the left and to the right of a leaf's ancestor in its run, for each level below the last."""

    def flanks(level: Column, k: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(fanout), k)).cast("int")
        first = node - node % fanout
        cut = lambda start, count: F.substring(level, start * HEX + 1, count * HEX).cast("string")
        return F.struct(cut(first, node - first).alias("left"), cut(node + 1, first + fanout - 1 - node).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round from nodes (tree, at, of, digest, row) up, and the one digest left for each tree (tree, top)."""
    rounds, largest = [], None
    while largest is None or largest > 1:
        rounds.append(keep(_blocks(nodes, fanout), "tree_blocks"))
        size = fanout**DEPTH
        nodes = rounds[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("of") / size).alias("of"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("row"))
        largest = nodes.agg(F.max("of")).first()[0] or 1
    return rounds, nodes.select("tree", F.col("digest").alias("top"))


def _paths(rounds: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(row, digest, path, tops' other columns) of every leaf, with tops (tree, path, ...) giving what lies above each tree."""
    above, carried = tops.withColumn("block", F.lit(0).cast("bigint")), [c for c in tops.columns if c not in ("tree", "path")]
    for blocks in reversed(rounds):
        paths = F.transform("members", lambda m, i: F.struct(m.at.alias("block"), m.digest.alias("digest"), m.row.alias("row"), _siblings(F.col("levels"), i, fanout).alias("near")))
        leaves = blocks.select("tree", "block", paths.alias("leaves")).join(above, ["tree", "block"])
        leaves = leaves.select("tree", "path", *carried, F.inline("leaves"))
        above = leaves.withColumn("path", F.concat("near", "path")).drop("near")
        if blocks is not rounds[0]:
            above = above.drop("row", "digest")
    return above.drop("tree", "block")


def hash_tree(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """leaves with the `subroot` of their group, the `root` of all groups, and the `path` of siblings between leaf and root.

    Leaves of a group stand in the order of the named columns, nulls first, equal ones in the order of their digests.
    Groups are ordered by name, null first, and form the upper part of the tree. path lists, from the leaf up, the
    digests left and right of each ancestor within its run; fold() leads from a leaf along it to the root. The table
    may hold any other columns, of which those with these three names are replaced; an empty table gives an empty result.
    """
    leaves = leaves.drop("subroot", "root", "path")
    null_first = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(null_first.alias("tree"), F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)], F.col(digest).alias("digest"))
    rows = placed(rows, "tree", [*[f"order_{i}" for i in range(len(order))], "digest"])
    rounds, tops = _grow(rows.select("tree", "at", "of", "digest", "row"), fanout)
    groups = placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("top").alias("digest")), "tree", ["row"])
    upper, roots = _grow(groups, fanout)
    start = roots.select("tree", F.col("top").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    subroots = _paths(upper, start, fanout).select(F.col("row").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    return _paths(rounds, subroots, fanout).select("row.*", "subroot", "root", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, digest, lambda below, near: sha256(F.concat(near.left, below, near.right)))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up and from left to right."""
    return sha256(F.array_join(F.transform(path, lambda near: F.concat(near.left, near.right)), ""))


def verified_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Every document's digests in a tree by language, and whether its row as found leads to the root.

    To show that verification notices a change, every seventh document, by a checksum of its id, is verified as if
    its length in characters had been raised by one.
    """
    docs = spark.read.parquet(f"{sources}/documents.parquet")
    length = F.col("n_chars").cast("bigint")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    digest = lambda n: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text"))
    leaves = docs.select("doc_id", "lang", digest(length).alias("leaf"), F.when(altered & length.isNotNull(), digest(length + 1)).alias("found"))
    tree = hash_tree(keep(leaves, "leaves"), "lang", ["doc_id"])
    folded = tree.withColumn("folded_root", fold(F.coalesce("found", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
