"""Snapshot-partitioned sinks.

A store is one folder partitioned by ``snapshot_date``.  Rebuilding a set of
months is one write, whatever the number of months: dynamic partition
overwrite replaces exactly the months that received rows, and a requested
month that produced no rows is then replaced by an empty partition, so a
re-run over a month that is now empty leaves it empty instead of keeping
stale rows.  Spark stages files and moves whole partitions at commit, so a
write that stops part way leaves no partial month visible once the same write
is run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creditmart.sources.months import in_months
from creditmart.sources.paths import list_children


@dataclass
class WriteResult:
    """Rows written, months that received rows, and months emptied by one store write."""
    rows: int
    months_written: list[dt.date]
    months_emptied: list[dt.date]


def _partition_path(path: str, month: dt.date) -> str:
    return f"{path.rstrip('/')}/snapshot_date={month.isoformat()}"


def _empty_months(df: DataFrame, path: str, months: list[dt.date], fmt: str, options: dict) -> None:
    """Replace each listed month that has a partition folder by an empty partition."""
    spark = df.sparkSession
    present = {name.split("=", 1)[1] for name in list_children(spark, path) if name.startswith("snapshot_date=")}
    empty = spark.createDataFrame([], df.drop("snapshot_date").schema)
    for month in months:
        if month.isoformat() not in present:
            continue
        (empty.coalesce(1).write.mode("overwrite").format(fmt).options(**options)
         .save(_partition_path(path, month)))


def write_months(df: DataFrame, path: str, months: list[dt.date], fmt: str = "parquet",
                 options: dict | None = None, rebalance: bool = True) -> WriteResult:
    """Replace ``months`` of the store at ``path`` with the rows of ``df``.

    Rows of other months are not written, so other months of the store are
    always left untouched.
    Row counts and the set of months written are observed during the write
    itself, so no extra pass over the data is needed.
    """
    options = dict(options or {})
    obs = Observation("write_months")
    out = df.where(in_months("snapshot_date", months))
    if rebalance:
        # Hash-cluster rows by month before writing so each task writes few
        # partition folders; AQE splits a large month across several tasks.
        out = out.hint("rebalance", "snapshot_date")
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"),
                      F.collect_set("snapshot_date").alias("months"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").format(fmt).options(**options).save(path))
    metrics = obs.get
    written = sorted(metrics.get("months") or [])
    emptied = sorted(set(months) - set(written))
    if emptied:
        _empty_months(df, path, emptied, fmt, options)
    return WriteResult(int(metrics.get("rows") or 0), written, emptied)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def write_csv_months(df: DataFrame, path: str, months: list[dt.date]) -> WriteResult:
    """Headed CSV store, one folder per month; quotes doubled, spaces kept, NULL unquoted empty."""
    return write_months(df, path, months, fmt="csv", options=CSV_WRITE_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """One headed CSV data set (several part files), replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back.

    Cuts the lineage of an expensive plan that several passes reuse: the
    passes then scan the written table (with column pruning) instead of
    re-running the plan, and a lost executor costs a re-read, not a
    recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
