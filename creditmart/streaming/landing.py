"""Continuous landing of raw rows into bronze stores, and label refresh.

Progress lives in a checkpoint folder, so a stopped job restarts where it
left off.  Bronze landing adds each micro-batch to the months of an ordinary
store through :mod:`creditmart.sources.arrivals`, so backfills, refreshes and
streams can share the store, whichever of them is ahead.  The label refresh
rewrites whole months with idempotent partition overwrites keyed by batch id,
so replaying a batch after a failure writes the same files again instead of
adding rows; :mod:`creditmart.streaming.compaction` merges the small partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditmart.operators import loans
from creditmart.plans.warehouse import BRONZE_FEATURE_SOURCES, STORE_BY_NAME, Warehouse
from creditmart.sources import readers, schemas
from creditmart.sources.arrivals import Arrivals
from creditmart.sources.paths import list_children
from creditmart.sources.sinks import write_months
from creditmart.streaming.compaction import mark_landed, read_landed


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, a glob or one file) in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in path for ch in "*?[") and path.endswith(".parquet"):
        # A single table file: stream it through a glob of its folder.
        folder, name = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    if schema == schemas.LOAN_SOURCE and has_files(spark, path):
        schemas.check_loan_columns(spark.read.parquet(path))
    return reader.parquet(path)


def has_files(spark: SparkSession, pattern: str) -> bool:
    """True when something has arrived at a folder or glob."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return bool(found) and (len(found) > 1 or found[0].isFile() or len(list_children(spark, found[0].getPath().toString())) > 0)


def _land(rows: DataFrame, store: str, checkpoint: str, available_now: bool, loaded_col: str | None = None) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(Arrivals(store, checkpoint, loaded_col).add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_bronze_loans(spark: SparkSession, source: str, store: str, checkpoint: str, months: list[dt.date],
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add arriving loan rows dated on one of ``months`` to the bronze loan store."""
    stream = read_stream(spark, source, schemas.LOAN_SOURCE, max_files_per_trigger)
    return _land(readers.loan_rows_in_months(stream, months), store, checkpoint, available_now, "loaded_at")


def land_bronze_clickstream(spark: SparkSession, source: str, store: str, checkpoint: str, months: list[dt.date],
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add arriving clickstream rows to their month of the bronze clickstream store."""
    stream = read_stream(spark, source, schemas.CLICKSTREAM_SOURCE, max_files_per_trigger)
    rows = readers.feature_rows_in_months(stream, months).select(*schemas.BRONZE_CLICKSTREAM.fieldNames())
    return _land(rows, store, checkpoint, available_now)


class LabelRefresher:
    """foreachBatch handler: land the batch, then recompute silver loans and labels of its months."""

    def __init__(self, landed: str, silver: str, gold: str, months: list[dt.date]):
        self.landed, self.silver, self.gold, self.months = landed, silver, gold, months

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = readers.loan_rows_in_months(batch, self.months).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The touched months: at most one row per month of the window.
            touched = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
            if not touched:
                return
            (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("snapshot_date", "batch_id").parquet(self.landed))
        finally:
            rows.unpersist()
        mark_landed(spark, self.landed, batch_id)
        write_months(loans.silver_loans(read_landed(spark, self.landed, touched)), self.silver, touched)
        silver = readers.read_store(spark, self.silver, schemas.SILVER_LOANS, touched)
        write_months(loans.gold_labels(silver), self.gold, touched)


def refresh_labels(spark: SparkSession, source: str, root: str, checkpoint: str, months: list[dt.date],
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep silver loans and gold labels under ``root`` current as loan rows arrive."""
    stream = read_stream(spark, source, schemas.LOAN_SOURCE, max_files_per_trigger)
    handler = LabelRefresher(f"{root}/bronze/loan_daily_landed", f"{root}/silver/loan_daily",
                             f"{root}/gold/label_store", months)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class FeatureRefresher:
    """foreachBatch handler: add rows of any feature source to its bronze store, then rebuild the months that got some.

    A month is always rebuilt from all rows received so far, so rows may come before or long after those that
    they join with, and a batch that is delivered again gives the same stores.
    """

    def __init__(self, wh: Warehouse, checkpoint: str, months: list[dt.date]):
        self.wh, self.months = wh, months
        self.arrivals = {table: Arrivals(wh.path(store), checkpoint) for store, table in BRONZE_FEATURE_SOURCES.items()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched: set[dt.date] = set()
        for store, table in BRONZE_FEATURE_SOURCES.items():
            columns = STORE_BY_NAME[store].schema.fieldNames()
            rows = readers.feature_rows_in_months(batch.where(F.col("_table") == table).select(*columns), self.months)
            touched.update(self.arrivals[table].add(rows.select(*columns), batch_id))
        for store in ("silver_features", "gold_features"):
            if touched:
                self.wh.build(store, sorted(touched))


def refresh_features(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str, months: list[dt.date],
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the silver and gold feature stores under ``root`` current as rows of the three feature sources arrive.

    ``sources`` gives the path of each source table. One query reads all of them, so that no two batches rebuild a
    month at once; its checkpoint holds the progress of each source.
    """
    union = None
    for table in BRONZE_FEATURE_SOURCES.values():
        stream = read_stream(spark, sources[table], readers.SOURCE_SCHEMAS[table], max_files_per_trigger).withColumn("_table", F.lit(table))
        union = stream if union is None else union.unionByName(stream, allowMissingColumns=True)
    writer = union.writeStream.foreachBatch(FeatureRefresher(Warehouse(spark, root, ""), checkpoint, months)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
