"""Profiles of the silver feature store kept by month, from which those of any longer time are put together.

A month's profile holds, for each numeric column, moments and a sketch of its distribution. Profiles of several
months merge into that of their rows, so after a month was rebuilt only its rows are read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, LongType, StringType, StructField, StructType

from creditmart.operators.profiling import QUARTILES
from creditmart.operators.statistics import long_values
from creditmart.plans.warehouse import Warehouse
from creditmart.sources import readers, schemas
from creditmart.sources.sinks import write_months

#: Size of a sketch; ranks read from merged sketches are off by about 0.3% of the values.
SKETCH_SIZE = 1024

PROFILE = StructType([
    StructField("column", StringType()), StructField("n", LongType()), StructField("mean", DoubleType()),
    StructField("squares", DoubleType()), StructField("min", DoubleType()), StructField("max", DoubleType()),
    StructField("sketch", BinaryType()), StructField("snapshot_date", DateType()),
])


def monthly_profiles(silver: DataFrame) -> DataFrame:
    """One row per month and numeric column with values: count, mean, squared deviations from it, range and sketch."""
    v = F.col("value")
    return long_values(silver, schemas.SILVER_NUMERIC, ["snapshot_date"]).groupBy("snapshot_date", "column").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch"),
    ).select(*PROFILE.fieldNames())


def _path(wh: Warehouse) -> str:
    return f"{wh.root}/profiles/silver_features"


def renew_profiles(wh: Warehouse, months: list[dt.date]) -> None:
    """Profile these months of the silver feature store anew; other months' rows are not read."""
    write_months(monthly_profiles(wh.read("silver_features", months)), _path(wh), months)


def rolling_profiles(wh: Warehouse, months: list[dt.date], width: int = 12) -> DataFrame:
    """Profile of every numeric column over the ``width`` months up to each of ``months``, from the kept profiles.

    (snapshot_date, column, n, mean, stddev, min, p25, p50, p75, max). Quartiles are values of the column with a rank
    within 1% of the wanted one; the rest is exact up to rounding. Months without a profile add nothing.
    """
    spine = wh.spark.createDataFrame([(m,) for m in months], "until date").withColumn("column", F.explode(F.array(*[F.lit(c) for c in schemas.SILVER_NUMERIC])))
    kept = readers.read_store(wh.spark, _path(wh), PROFILE, months)
    inside = (kept["snapshot_date"] <= spine["until"]) & (kept["snapshot_date"] > F.add_months(spine["until"], -width))
    parts = spine.join(kept, (spine["column"] == kept["column"]) & inside, "left").select(spine["until"], spine["column"], *[kept[c] for c in ("n", "mean", "squares", "min", "max", "sketch")])
    total = parts.groupBy("until", "column").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        F.collect_list(F.struct("n", "mean", "squares")).alias("moments"),  # a row for each month at most
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    squares = F.aggregate("moments", F.lit(0.0), lambda s, m: s + F.coalesce(m.squares + m.n * (m.mean - F.col("mean")) * (m.mean - F.col("mean")), F.lit(0.0)))
    quartiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()]
    return total.select(F.col("until").alias("snapshot_date"), "column", "n", "mean",
                        F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).alias("stddev"), "min", *quartiles, "max")
