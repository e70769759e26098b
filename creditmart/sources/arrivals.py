"""Rows that a stream adds to a store which batch jobs rewrite too.

A refresh reads the source as it stands, and the source may be ahead of the stream: the stream then delivers
rows that the store already holds. So the stream keeps a ledger of all rows it has delivered, beside the
store. For a month that does not hold just those rows, each row of a batch is compared with the ledger and the
store, and only copies that the store still lacks are added. Months that no batch job has rewritten need no
comparison. A stream goes on from where the store stands: what the store holds when its first stream begins
counts as delivered.

Each batch is written to a folder of its own, and a marker says when it is complete. Then its files move into
their months. A batch that is delivered again finds the marker and moves only what is left, and so does a job that
is about to rewrite months. A job and a stream must not write the same month at the same moment.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.sources.months import in_months
from creditmart.sources.paths import list_children, move_files, path_exists, touch

KEY = ["row_key", "row_check"]


def _months(spark: SparkSession, path: str) -> list[dt.date]:
    return sorted(dt.date.fromisoformat(name.split("=", 1)[1]) for name in list_children(spark, path) if name.startswith("snapshot_date="))


def _with_key(rows: DataFrame) -> DataFrame:
    """rows with 128 bits of hash over all columns, which tell any two different rows apart."""
    columns = sorted(rows.columns)
    return rows.withColumns({"row_key": F.xxhash64(*columns), "row_check": F.xxhash64(F.lit("check"), *columns)})


def _counted(rows: DataFrame) -> DataFrame:
    """How often each row occurs, by its key."""
    return _with_key(rows).groupBy("snapshot_date", *KEY).agg(F.count("*").alias("n"))


class Arrivals:
    """The batches of one stream on their way into a snapshot-partitioned store.

    ``loaded_col`` names a column that rises with the load order, if there is one; the store is then read only
    around the values of a batch. The rows of the store must have the columns of the batches.
    """

    def __init__(self, store: str, stream: str, loaded_col: str | None = None):
        self.store, self.loaded_col = store.rstrip("/"), loaded_col
        self.staging = f"{self.store}/_arrivals/staged/{hashlib.sha256(stream.encode()).hexdigest()[:16]}"

    def add(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Add the rows of a batch that the store does not hold yet, and return the batch's months; safe to repeat."""
        spark, base = batch.sparkSession, f"{self.staging}/{batch_id}"
        if not _complete(spark, base):
            staged = uuid.uuid4().hex
            batch.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(f"{base}/{staged}/rows")
            months = _months(spark, f"{base}/{staged}/rows")
            if months:
                rows = spark.read.schema(batch.schema).parquet(f"{base}/{staged}/rows")
                if not self._ledgers(spark) and _months(spark, self.store):
                    history = f"{self.store}/_arrivals/history-{staged}"
                    _counted(spark.read.schema(batch.schema).parquet(self.store)).write.parquet(history)
                    touch(spark, f"{history}.valid")
                ahead = self._rewritten(spark, months)
                if ahead:
                    self._lacking(rows, ahead).write.partitionBy("snapshot_date").parquet(f"{base}/{staged}/lacking")
                    for month in ahead:
                        touch(spark, f"{base}/{staged}/compared/{month}")
                _counted(rows).write.parquet(f"{base}/{staged}/ledger")
            touch(spark, f"{base}/complete-{staged}")
        move_batch(spark, self.store, base)
        return _months(spark, f"{base}/{_complete(spark, base)}/rows")

    def _ledgers(self, spark: SparkSession) -> list[str]:
        """Folders that list what has been delivered: by streams, and before the first of them began."""
        names = list_children(spark, f"{self.store}/_arrivals")
        return [f"{self.store}/_arrivals/{n.removesuffix('.valid')}" for n in names if n == "ledger" or n.endswith(".valid")]

    def _delivered(self, spark: SparkSession, months: list[dt.date]) -> DataFrame:
        schema, paths = "snapshot_date date, row_key bigint, row_check bigint, n bigint", self._ledgers(spark)
        rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        return rows.where(in_months("snapshot_date", months))

    def _held(self, spark: SparkSession, months: list[dt.date], schema=None) -> DataFrame:
        rows = spark.read.schema(schema or "snapshot_date date").parquet(self.store)
        return rows.where(in_months("snapshot_date", months))

    def _rewritten(self, spark: SparkSession, months: list[dt.date]) -> list[dt.date]:
        """The months that hold more or fewer rows than this and other streams have delivered: one row for each month at most."""
        known = [m for m in months if path_exists(spark, f"{self.store}/snapshot_date={m}")]
        if not known:
            return []
        held = self._held(spark, known).select("snapshot_date", F.lit(1).alias("n"))
        both = held.unionByName(self._delivered(spark, known).select("snapshot_date", (-F.col("n")).alias("n")))
        return sorted(r[0] for r in both.groupBy("snapshot_date").agg(F.sum("n").alias("n")).where("n <> 0").collect())

    def _lacking(self, rows: DataFrame, months: list[dt.date]) -> DataFrame:
        """As many copies of each row as the store still lacks after counting those delivered before."""
        spark = rows.sparkSession
        rows = rows.where(in_months("snapshot_date", months))
        held = self._held(spark, months, rows.schema)
        if self.loaded_col:
            first, last = rows.agg(F.min(self.loaded_col), F.max(self.loaded_col)).first()
            held = held.where(F.col(self.loaded_col).between(F.lit(first), F.lit(last)) | F.col(self.loaded_col).isNull())
        count = lambda frame, name: frame.groupBy("snapshot_date", *KEY).agg(F.sum("n").alias(name))
        held = count(_with_key(held.select(*rows.columns)).withColumn("n", F.lit(1)), "held")
        delivered = count(self._delivered(spark, months), "delivered")
        found = _with_key(rows).groupBy(*rows.columns, *KEY).agg(F.count("*").alias("n"))
        found = found.join(held, ["snapshot_date", *KEY], "left").join(delivered, ["snapshot_date", *KEY], "left").fillna(0, ["held", "delivered"])
        lacking = F.least(F.col("n"), F.col("delivered") + F.col("n") - F.col("held"))
        return found.where(lacking > 0).select(*rows.columns, F.explode(F.sequence(F.lit(1), lacking)).alias("copy")).drop("copy")


def _complete(spark: SparkSession, base: str) -> str | None:
    done = [name.removeprefix("complete-") for name in list_children(spark, base) if name.startswith("complete-")]
    return done[0] if done else None


def move_batch(spark: SparkSession, store: str, base: str) -> None:
    """Move what is left of a complete batch into the store and its ledger."""
    staged = _complete(spark, base)
    if not staged:
        return
    compared = set(list_children(spark, f"{base}/{staged}/compared"))
    for month in map(str, _months(spark, f"{base}/{staged}/rows")):
        source = f"{base}/{staged}/{'lacking' if month in compared else 'rows'}/snapshot_date={month}"
        if path_exists(spark, source):
            move_files(spark, source, f"{store}/snapshot_date={month}")
    if path_exists(spark, f"{base}/{staged}/ledger"):
        move_files(spark, f"{base}/{staged}/ledger", f"{store}/_arrivals/ledger")


def settle(spark: SparkSession, store: str) -> None:
    """Finish moving the last batch of every stream into the store; call this before months of it are rewritten."""
    staging = f"{store.rstrip('/')}/_arrivals/staged"
    for stream in list_children(spark, staging):
        batches = [int(name) for name in list_children(spark, f"{staging}/{stream}")]
        if batches:
            move_batch(spark, store, f"{staging}/{stream}/{max(batches)}")
