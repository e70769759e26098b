"""Distributed building blocks for column statistics.

Wide tables are reshaped to a long (column, value) form with ``unpivot``;
Spark generates the long rows inside the scan's stage and aggregates them
partially before any shuffle, so the reshaping never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.sources.paths import new_work_dir
from creditmart.sources.sinks import materialize


def long_values(df: DataFrame, columns: list[str], ids: list[str] | None = None,
                finite_only: bool = False) -> DataFrame:
    """(ids..., column, value double) for the non-missing values of ``columns``.

    NaN counts as missing; with ``finite_only`` infinities do too.
    """
    ids = ids or []
    wide = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot(ids, columns, "column", "value")
    keep = F.col("value").isNotNull() & ~F.isnan("value")
    if finite_only:
        keep = keep & (F.abs("value") != F.lit(float("inf")))
    return long.where(keep)


def reshape_wide(wide: DataFrame, ids: list[str], columns: list[str], metrics: list[str],
                 column_name: str = "column") -> DataFrame:
    """Turn one row of ``{column}__{metric}`` aggregates per id into one row per column."""
    structs = [
        F.struct(F.lit(c).alias(column_name), *[F.col(f"{c}__{m}").alias(m) for m in metrics])
        for c in columns
    ]
    return wide.select(*ids, F.inline(F.array(*structs)))


def missing_flag(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype in ("float", "double"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def running_counts(counts: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """``counts`` of distinct values (column, value, c, ...) with ``until``: how many values of the column are not above this one.

    Values are range-partitioned, and each range's total per column (one small row per range and column) gives the next ones
    their start, so no column is gathered into one task.
    """
    spark = counts.sparkSession
    parts = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, "column", "value").withColumn("_range", F.spark_partition_id())
    # Written once: the ranges of a shuffle that ran again could be cut elsewhere.
    ranged = materialize(ranged, new_work_dir(spark, "value_ranges"))
    totals = ranged.groupBy("_range", "column").agg(F.sum("c").alias("_t"))
    before = Window.partitionBy("column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    within = Window.partitionBy("_range", "column").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_cum", F.sum("c").over(within))
        .join(F.broadcast(offsets), ["_range", "column"])
        .select(*counts.columns, (F.col("_offset") + F.col("_cum")).alias("until"))
    )


def exact_quantiles(long: DataFrame, counts_per_column: DataFrame, quantiles: dict[str, float],
                    num_ranges: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of every column of a long (column, value) frame.

    Quantile q of n sorted values is v[floor(p)] + (p - floor(p)) *
    (v[ceil(p)] - v[floor(p)]) with p = (n - 1) q, positions from 0.

    No column is ever gathered into one task: distinct values are counted,
    range-partitioned by (column, value), each range's per-column totals
    (one small row per range and column) give every range its starting rank,
    and the values at the wanted ranks are picked with a broadcast lookup of
    the few target positions.  ``counts_per_column`` holds (column, n).
    Returns (column, quantile name, value).
    """
    ranked = running_counts(long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c")), num_ranges).select(
        "column", "value", (F.col("until") - F.col("c")).alias("_start"), F.col("until").alias("_end"))
    q_structs = F.array(*[F.struct(F.lit(k).alias("quantile"), F.lit(float(v)).alias("q"))
                          for k, v in quantiles.items()])
    targets = (
        counts_per_column.where(F.col("n") > 0)
        .select("column", "n", F.inline(q_structs))
        .withColumn("_p", (F.col("n") - 1).cast("double") * F.col("q"))
        .withColumn("_lo", F.floor("_p")).withColumn("_hi", F.ceil("_p"))
        .select("column", "quantile", (F.col("_p") - F.col("_lo")).alias("_frac"),
                F.inline(F.array(F.struct(F.lit("lo").alias("_side"), F.col("_lo").alias("_pos")),
                                 F.struct(F.lit("hi").alias("_side"), F.col("_hi").alias("_pos")))))
    )
    hits = ranked.join(
        F.broadcast(targets),
        (ranked["column"] == targets["column"]) & (targets["_pos"] >= ranked["_start"])
        & (targets["_pos"] < ranked["_end"]),
    ).select(ranked["column"], "quantile", "_frac", "_side", "value")
    picked = hits.groupBy("column", "quantile").agg(
        F.first("_frac").alias("_frac"),
        F.max(F.when(F.col("_side") == "lo", F.col("value"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("value"))).alias("_vhi"),
    )
    return picked.select(
        "column", "quantile",
        F.when(F.col("_frac") == 0, F.col("_vlo"))
        .otherwise(F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
    )
