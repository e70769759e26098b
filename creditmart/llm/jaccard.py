"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Two sets that are similar enough share an n-gram among the first few of each, under any
order of all n-grams. Several orders are used, all with rare n-grams first and each with
another order among equally frequent ones, and a pair is compared only if it shares a
prefix n-gram under every one. N-grams found once in the corpus are left out of the search.

Equal sets are joined to one representative beforehand. Large groups of similar documents
are resolved by pivots: the members of a group are compared with a few of them, those found
linked need no further comparison with each other, and further pivots are chosen for the
rest until none is left. So groups cost no square of their size, and no link between
components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import keyed, words
from creditmart.llm.links import components, keep

_GRAM_BITS, _SHORT_BITS = np.uint64(48), np.uint64(40)
_SHORT = np.uint64((1 << 40) - 1)
#: shared: n-grams that occur more than once in the corpus; near: how many of `first` lie in the short prefix,
#: which is enough for the smaller set of a pair; bits: parities of how many n-grams fall on each of 512 places,
#: which differ between two sets in at most as many places as the sets differ in n-grams.
SETS = "id long, n long, shared long, near int, bits array<long>, d1 long, d2 long, first array<long>, second array<long>, grams binary"
#: Documents handled at once.
SLICE = 1 << 11
#: Pivots of a group in the first, second and later rounds of comparison.
PIVOTS = (1, 8, 1 << 20)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of percent/100 or more.

    docs: an integer id and a text; other columns are ignored. Words are lower-cased (A-Z)
    and split at ASCII white space; a document's set holds its distinct runs of `size`
    words, or its whole sequence of words if that is shorter.

    Returns one row for each row of docs: id_col, n_shingles (size of the set), and
    component_id, the smallest id reachable by links, the document's own included. Null, empty
    and blank texts have an empty set and are linked with nothing. Rows that repeat an id are
    returned as often and share a component; a null id gives a null component. An empty
    table gives an empty table.
    """
    sets = keep(gram_sets(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), size, percent), "sets")
    with_links = sets.where("size(first) > 0 AND size(second) > 0 AND id IS NOT NULL")
    equal = keep(with_links.groupBy("d1", "d2", "n").agg(F.min("id").alias("twin")), "twins")
    nodes = keep(with_links.join(equal.select(F.col("twin").alias("id")), "id", "left_semi").dropDuplicates(["id"]), "nodes")
    found = resolve(nodes, percent)
    joined = equal.join(found, equal["twin"] == found["node"], "left").select("d1", "d2", "n", F.coalesce("component", "twin").alias("part"))
    narrow = sets.select("id", "n", "d1", "d2", (F.size("first") > 0).alias("linked"))
    out = narrow.where("linked").join(joined, ["d1", "d2", "n"], "left").select("id", "n", F.coalesce("part", "id").alias("part"))
    out = out.union(narrow.where("NOT linked").select("id", "n", "id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.col("part")).alias("component_id"))


def gram_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, digest, prefix n-grams under both orders, and packed set of each document (id, text)."""
    blocks, ranges = keyed.in_blocks(docs, "text")

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, _, offsets = words.word_spans(table["text"], lower=True)
        grams, text = words.shingles(hashes, offsets, size)
        return (grams >> np.uint64(16)) << np.uint64(16), text

    def ask_counts(table: pa.Table) -> pa.Table:
        keys, counts = words.sorted_distinct(read(table)[0])
        return keyed.ask(table["block"][0].as_py(), keys, counts.astype(np.uint32), ranges)

    def rarity(group: np.ndarray, groups: int, counts: np.ndarray, _: np.ndarray) -> np.ndarray:
        """0 for an n-gram that occurs once, then rising with the logarithm of the count."""
        totals = np.bincount(group, counts, groups)
        return np.minimum(8 * np.log2(totals), 255).astype(np.uint8)[group]

    def prefixes(table: pa.Table, counts: pa.Table) -> pa.Table:
        grams, text = read(table)
        keys, _ = words.sorted_distinct(grams)
        common = keyed.answered(counts, np.uint8)
        parts = []
        for at in range(0, max(table.num_rows, 1), SLICE):
            rows = table.slice(at, SLICE)
            a, b = np.searchsorted(text, [at, at + rows.num_rows])
            parts.append(prefix_rows(rows["id"], grams[a:b], text[a:b] - at, keys, common, percent))
        return pa.concat_tables(parts)

    counts = keyed.answer(keyed.by_block(blocks).applyInArrow(ask_counts, keyed.ASKED), np.uint32, rarity)
    return keyed.by_block(blocks).cogroup(keyed.by_block(counts)).applyInArrow(prefixes, SETS)


def prefix_rows(ids: pa.ChunkedArray, grams: np.ndarray, text: np.ndarray, keys: np.ndarray, common: np.ndarray, percent: int) -> pa.Table:
    """Rows of gram_sets for up to SLICE texts. text: each n-gram's text number; common: rarity of each of the sorted keys."""
    packed, _ = words.sorted_distinct((text.astype(np.uint64) << _GRAM_BITS) | (grams >> np.uint64(16)))
    owner, tokens = (packed >> _GRAM_BITS).astype(np.int64), packed & np.uint64((1 << 48) - 1)
    starts = np.searchsorted(owner, np.arange(len(ids) + 1))
    n = np.diff(starts)
    rank = common[np.searchsorted(keys, tokens << np.uint64(16))].astype(np.uint64) if len(keys) else np.empty(0, np.uint64)
    length = n - -(-percent * n // 100) + 1
    short = n - -(-2 * percent * n // (100 + percent)) + 1
    heads, near = [], None
    for order in (tokens, words.mix(tokens)):
        ranked = np.sort((packed >> _GRAM_BITS << _GRAM_BITS) | (rank << _SHORT_BITS) | (order & _SHORT))
        place = np.arange(len(ranked)) - starts[owner]
        taken = (place < length[owner]) & ((ranked >> _SHORT_BITS) & np.uint64(255) > 0)
        cuts = np.concatenate([[0], np.cumsum(np.bincount(owner[taken], minlength=len(ids)))]).astype(np.int32)
        near = np.bincount(owner[taken & (place < short[owner])], minlength=len(ids)) if near is None else near
        heads.append((cuts, (ranked[taken] & _SHORT).astype(np.int64)))
    digest = lambda salt: np.add.reduceat(np.append(words.mix(tokens ^ np.uint64(salt)), np.uint64(0)), starts[:-1]) * (n > 0)
    both = (np.diff(heads[0][0]) > 0) & (np.diff(heads[1][0]) > 0)
    sets = [keyed.pack(tokens[a:b]) if keep_set else None for a, b, keep_set in zip(starts, starts[1:], both)]
    lists = [pa.ListArray.from_arrays(cuts, pa.array(values)) for cuts, values in heads]
    shared = np.bincount(owner[rank > 0], minlength=len(ids))
    odd = np.bincount(owner * 512 + (tokens & np.uint64(511)).astype(np.int64), minlength=512 * len(ids)).astype(np.uint8) & 1
    bits = pa.ListArray.from_arrays(np.arange(0, 8 * len(ids) + 1, 8, np.int32), pa.array(np.packbits(odd).view(np.int64)))
    columns = [ids.combine_chunks(), n, shared, near.astype(np.int32), bits, digest(1).view(np.int64), digest(2).view(np.int64), *lists, pa.array(sets, pa.binary())]
    return pa.table(columns, names=["id", "n", "shared", "near", "bits", "d1", "d2", "first", "second", "grams"])


def resolve(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the documents linked with others, from prefix n-grams and sets of distinct documents."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def one(x: bytes, y: bytes) -> bool:
            x, y = keyed.unpack(x, np.uint64), keyed.unpack(y, np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        return pa.array([one(x, y) for x, y in zip(left.to_pylist(), right.to_pylist())], pa.bool_())

    # Rows made in the session would start a second set of Python workers beside those of the functions here.
    parts = nodes.select(F.col("id").alias("node"), F.col("id").alias("component")).where("false")
    member = nodes.select("id", "n", "shared", "near", "bits", F.posexplode("first").alias("place", "gram"))
    member = member.select("id", "n", "shared", "bits", (F.col("place") < F.col("near")).alias("near"), "gram", F.col("id").alias("part"))
    open_ = keep(unresolved(member, percent), "open")
    differing = " + ".join(f"bit_count(bits[{i}] ^ p.bits[{i}])" for i in range(8))
    rounds = 0
    while not open_.isEmpty():
        pivots_each, rounds = PIVOTS[min(rounds, len(PIVOTS) - 1)], rounds + 1
        pivots = open_.groupBy("gram", F.pmod(F.xxhash64("id"), F.lit(pivots_each)).alias("slot")).agg(F.min(F.struct("id", "n", "shared", "near", "part", "bits")).alias("p"))
        pivots = keep(pivots.select("gram", "p"), "pivots")
        pairs = open_.join(pivots.withColumn("pid", F.col("p.id")), "gram").where(
            f"""part <> p.part AND 100 * least(n, p.n) >= {percent} * greatest(n, p.n)
            AND {100 + percent} * least(shared, p.shared) >= {percent} * (n + p.n) AND (near AND n <= p.n OR p.near AND p.n <= n)
            AND {100 + percent} * ({differing}) <= {100 - percent} * (n + p.n)"""
        )
        pairs = pairs.select(F.greatest("id", "pid").alias("a"), F.least("id", "pid").alias("b")).distinct()
        side = lambda name, also: nodes.select(F.col("id").alias(name), F.col("second").alias(f"{name}_second"), F.col("grams").alias(f"{name}_grams"))
        checked = pairs.join(side("a", True), "a").join(side("b", True), "b").where(F.arrays_overlap("a_second", "b_second"))
        links = keep(checked.where(similar("a_grams", "b_grams")).select("a", "b"), "similar")
        parts = components(links.union(parts.select("node", "component")))
        rest = open_.drop("part").join(pivots.select("gram", "p.id"), ["gram", "id"], "left_anti")
        rest = rest.join(parts, rest["id"] == parts["node"], "left").select("id", "n", "shared", "bits", "near", "gram", F.coalesce("component", "id").alias("part"))
        open_ = keep(unresolved(rest, percent), "open")
    return parts


def unresolved(members: DataFrame, percent: int) -> DataFrame:
    """The members of each n-gram's group that may still link two components.

    A document with many n-grams of its own is similar enough only to smaller ones; it leaves
    a group that has none so small. A group that is all in one component is dropped.
    """
    largest = f"floor({100 + percent} * shared / {percent}) - n"
    least = members.where("near").groupBy("gram").agg(F.min("n").alias("least_n"))
    able = members.join(least, "gram").where(f"{largest} >= least_n").drop("least_n")
    mixed = able.groupBy("gram").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("gram")
    return able.join(mixed, "gram", "left_semi")


def similar_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Groups of documents that share at least 85% of their distinct runs of four words."""
    return near_copies(spark.read.parquet(f"{sources}/documents.parquet"), size=4, percent=85)
