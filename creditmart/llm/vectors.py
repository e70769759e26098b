"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Every vector is projected on many random lines. A query's window on a line is centred on its own place
there. Vectors at a small angle fall into each other's windows on most lines, others on few, so only
pairs that collide on enough lines are compared exactly. The number asked for is derived from the
similarity, so that a given share of the pairs at the very threshold passes, and more of the closer ones.

Vectors are sorted along the first line and cut into blocks of bounded size there; a block meets only
the blocks that its windows on this line reach.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.links import components, keep

#: Lines, half width of a window, steps a unit of length in which places are kept, and vectors in a block.
LINES, WINDOW, STEPS, BLOCK = 48, 0.6, 32, 4096
#: Share of pairs at the threshold that pass the count.
RECALL = 0.97
#: Half width of the windows on the first line, in standard deviations of the distance there.
REACH = 4.0


def needed_collisions(cosine: float, recall: float = RECALL) -> int:
    """The largest count of collisions that a pair with this cosine reaches with the given chance."""
    chance = math.erf(WINDOW / math.sqrt(2 - 2 * cosine) / math.sqrt(2))
    at_least, count = 0.0, LINES
    while count > 0:
        at_least += math.comb(LINES, count) * chance**count * (1 - chance) ** (LINES - count)
        if at_least >= recall:
            break
        count -= 1
    return count


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors of at least this cosine, and the components that they form.

    Returns one row for each row of vectors: id_col, n_links (other rows linked directly), component_id (the
    smallest id reachable by links, itself included) and kept (whether that is the row's own id). Cosines are
    taken in double precision and no pair below the threshold is linked; a few pairs right at it may be missed.
    Vectors that are null, zero, or hold null or non-finite numbers are linked with nothing, and
    so are vectors of different lengths. Equal vectors are compared once. An empty table gives an empty table.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = keep(rows.withColumn("usable", F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))), "vectors")
    usable = rows.where("usable AND id IS NOT NULL")
    classes = usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    blocks, partners = line_blocks(classes, cosine)
    found = keep(blocks.join(partners, "block").groupBy("pair").applyInArrow(lambda t: links_between(t, cosine), "id long, n long, root long"), "found")
    parts = components(found.where("root IS NOT NULL").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    by_vector = keep(classes.join(counts, "id", "left").join(parts, F.col("id") == F.col("node"), "left").select("v", F.coalesce("n", F.lit(0)).alias("others"), "copies", F.coalesce("component", "id").alias("part")), "parts")
    out = rows.join(by_vector, (rows["v"] == by_vector["v"]) & rows["usable"] & rows["id"].isNotNull(), "left")
    out = out.select("id", F.coalesce(F.col("others") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("part", "id").alias("component_id"))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def line_blocks(classes: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Blocks of vectors that lie next to each other on the first line, and which pairs of blocks may hold links of this cosine."""

    @F.arrow_udf("double")
    def place(vectors: pa.Array) -> pa.Array:
        lists = vectors.to_pylist()
        return pa.array([float(np.dot(v, lines(len(v))[0]) / np.linalg.norm(v)) for v in lists], pa.float64())

    count = classes.count()
    spread = classes.withColumn("place", place("v")).repartitionByRange(max(1, -(-count // BLOCK)), "place", "id")
    placed = keep(spread.withColumn("block", F.spark_partition_id()), "placed")
    edges = placed.groupBy("block").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    later = edges.select(F.col("block").alias("other"), F.col("low").alias("begin"))
    reach = REACH * math.sqrt(2 - 2 * cosine)
    pairs = edges.join(later, (F.col("other") >= F.col("block")) & (F.col("begin") <= F.col("high") + reach))
    return placed, pairs.select(F.concat_ws("-", "block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))


def lines(size: int) -> np.ndarray:
    """Random lines, the same for every call."""
    return np.random.default_rng(11).standard_normal((LINES, size))


def links_between(table: pa.Table, cosine: float) -> pa.Table:
    """For one pair of blocks, the number of links of each vector, and a smaller vector that it is connected with.

    Links within a block are found by the pair of the block with itself alone.
    """
    found = [np.empty((0, 3), np.int64)]
    lengths = pc.list_value_length(table["v"]).to_numpy()
    for length in np.unique(lengths):
        part = table.filter(pa.array(lengths == length)).sort_by("id")
        values = np.stack(part["v"].to_numpy())
        unit = values / np.abs(values).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, copies, block = (part[c].to_numpy() for c in ("id", "copies", "block"))
        places = np.clip(np.round(unit @ lines(int(length)).T * STEPS / 1.0) + 128, 0, 255).astype(np.uint8)
        first, second = np.unique(block)[[0, -1]]
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        found.append(count_links(unit, places, ids, copies, left, right, cosine))
    rows = np.concatenate(found)
    return pa.table({"id": rows[:, 0], "n": rows[:, 1], "root": pa.array(rows[:, 2], mask=rows[:, 2] < 0)})


def count_links(unit: np.ndarray, places: np.ndarray, ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Rows (id, links, connected smaller id or -1) of the vectors with links between two sets of positions."""
    needed, width = needed_collisions(cosine), np.uint8(round(WINDOW * STEPS))
    same = len(left) and len(right) and left[0] == right[0]
    others = np.ascontiguousarray(places[right].T)
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, at in enumerate(left):
        begin = i + 1 if same else 0
        inside = others[:, begin:] - (places[at] - width)[:, None] <= 2 * width
        near = right[begin + np.flatnonzero(inside.sum(axis=0, dtype=np.uint8) >= needed)]
        near = near[unit[near] @ unit[at] >= cosine]
        if len(near):
            links[at] += copies[near].sum()
            links[near] += copies[at]
            for other in near[[parent[x] != parent[at] for x in near]]:
                a, b = sorted((root(at), root(other)))
                parent[b] = a
    linked = np.flatnonzero(links)
    roots = np.array([root(x) for x in linked], int)
    return np.stack([ids[linked], links[linked], np.where(roots == linked, -1, ids[roots])], 1) if len(linked) else np.empty((0, 3), np.int64)


def near_embeddings(spark: SparkSession, sources: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{sources}/embeddings.parquet"))
