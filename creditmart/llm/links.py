"""Tables kept between jobs, and connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.sources.paths import new_work_dir


def keep(frame: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the cluster's shared folder and read from there."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (node, component) for each node that has a link.

    component is the smallest node reachable. Links of a node to itself, repeated and
    reversed links are allowed. Every round ties the neighbours of each node to the
    smallest of them, so long chains take a number of rounds that grows with the
    logarithm of their length, and a node with very many links is never gathered in one task.
    """
    pair = lambda a, b: (F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    ties, before = keep(links.select(*pair("a", "b")).where("hi <> lo").distinct(), "links"), None
    while True:
        state = ties.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before:
            break
        before = state
        both = ties.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(ties.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        ties = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = ties.groupBy("hi").agg(F.min("lo").alias("m"))
        ties = ties.join(least, "hi").select(F.explode(F.array(F.struct("hi", "m"), F.struct(F.col("lo").alias("hi"), "m"))).alias("t"))
        ties = keep(ties.select("t.hi", F.col("t.m").alias("lo")).where("hi <> lo").distinct(), "links")
    return ties.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(ties.select("lo", "lo").distinct())


def small_side(frame: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """The rows, to be broadcast in a join only if a count shows that they are few; else joined by a shuffle."""
    return F.broadcast(frame) if frame.limit(most_rows + 1).count() <= most_rows else frame
