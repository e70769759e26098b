"""The eight snapshot-partitioned stores and the jobs that build them.

Every store is built for a whole list of months in one write; each layer
reads the layer below from its store (bronze reads the raw sources), so a
month of a store is always "what its job gives from the layer below as it
stands".
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from creditmart.operators import features as feat
from creditmart.operators import loans
from creditmart.sources import readers, schemas
from creditmart.sources.arrivals import settle
from creditmart.sources.sinks import WriteResult, write_months


@dataclass(frozen=True)
class Store:
    """One snapshot-partitioned store: name, layer, folder under the root, schema."""
    name: str
    layer: str
    folder: str
    schema: StructType


STORES = [
    Store("bronze_loans", "bronze", "bronze/loan_daily", schemas.LOAN_SOURCE),
    Store("bronze_attributes", "bronze", "bronze/attributes", schemas.BRONZE_ATTRIBUTES),
    Store("bronze_financials", "bronze", "bronze/financials", schemas.BRONZE_FINANCIALS),
    Store("bronze_clickstream", "bronze", "bronze/clickstream", schemas.BRONZE_CLICKSTREAM),
    Store("silver_loans", "silver", "silver/loan_daily", schemas.SILVER_LOANS),
    Store("silver_features", "silver", "silver/features", schemas.SILVER_FEATURES),
    Store("gold_labels", "gold", "gold/label_store", schemas.GOLD_LABELS),
    Store("gold_features", "gold", "gold/feature_store", schemas.GOLD_FEATURES),
]
STORE_BY_NAME = {s.name: s for s in STORES}
# Stores whose rows come out of a shuffle that mixes months within a task.
MONTH_MIXING_STORES = {"silver_features"}
LAYERS = ["bronze", "silver", "gold"]

# Bronze feature stores and the raw table each copies.
BRONZE_FEATURE_SOURCES = {
    "bronze_attributes": "customer_attributes",
    "bronze_financials": "customer_financials",
    "bronze_clickstream": "feature_clickstream",
}


AUDIT_SCHEMA = StructType([
    StructField("column", StringType()), StructField("n_cleaned", LongType()),
    StructField("n_null", LongType()), StructField("snapshot_date", DateType()),
])


class Warehouse:
    """Paths of the stores under one root folder."""

    def __init__(self, spark: SparkSession, root: str, sources_dir: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources_dir = sources_dir

    def path(self, store: str) -> str:
        return f"{self.root}/{STORE_BY_NAME[store].folder}"

    def read(self, store: str, months: list[dt.date] | None = None) -> DataFrame:
        s = STORE_BY_NAME[store]
        return readers.read_store(self.spark, self.path(store), s.schema, months)

    # --- store contents for a list of months, from the layer below -------------

    def bronze_rows(self, store: str, months: list[dt.date]) -> DataFrame:
        if store == "bronze_loans":
            src = readers.read_source(self.spark, self.sources_dir, "loan_daily")
            return readers.loan_rows_in_months(src, months)
        src = readers.read_source(self.spark, self.sources_dir, BRONZE_FEATURE_SOURCES[store])
        return readers.feature_rows_in_months(src, months).select(*STORE_BY_NAME[store].schema.fieldNames())

    def silver_loan_rows(self, months: list[dt.date]) -> DataFrame:
        return loans.silver_loans(self.read("bronze_loans", months))

    def feature_join(self, months: list[dt.date], hot_key_rows: int | None = feat.HOT_KEY_ROWS) -> DataFrame:
        return feat.join_feature_sources(
            self.read("bronze_attributes", months),
            self.read("bronze_financials", months),
            self.read("bronze_clickstream", months),
            hot_key_rows,
        )

    def gold_label_rows(self, months: list[dt.date]) -> DataFrame:
        return loans.gold_labels(self.read("silver_loans", months))

    def gold_feature_rows(self, months: list[dt.date]) -> DataFrame:
        return feat.gold_features(self.read("silver_features", months))

    # --- writes ------------------------------------------------------------------

    def write(self, store: str, rows: DataFrame, months: list[dt.date]) -> WriteResult:
        """Replace ``months`` of a store.

        Most stores are narrow transforms of month-partitioned reads (or, for
        bronze, of raw files that arrive roughly in load order), so each task
        touches few months and a shuffle before the write would only add
        I/O.  Silver feature rows come out of a shuffle join keyed by
        customer, which mixes months in every task; they are rebalanced by
        month first so each month gets few, well-sized files.
        """
        rebalance = store in MONTH_MIXING_STORES
        return write_months(rows, self.path(store), months, rebalance=rebalance)

    def build(self, store: str, months: list[dt.date], rebuilt: list[dt.date] | None = None) -> WriteResult:
        """Rebuild ``months`` of one store (rows only for ``rebuilt`` months, if given).

        Months in ``months`` but not in ``rebuilt`` are emptied.
        """
        source_months = months if rebuilt is None else rebuilt
        layer = STORE_BY_NAME[store].layer
        if layer == "bronze":
            settle(self.spark, self.path(store))
            return self.write(store, self.bronze_rows(store, source_months), months)
        if store == "silver_loans":
            return self.write(store, self.silver_loan_rows(source_months), months)
        if store == "silver_features":
            return self.build_silver_features(months, source_months)
        if store == "gold_labels":
            return self.write(store, self.gold_label_rows(source_months), months)
        return self.write(store, self.gold_feature_rows(source_months), months)

    def build_silver_features(self, months: list[dt.date], source_months: list[dt.date] | None = None) -> WriteResult:
        """Silver features, and their cleaning audit from the counts of rows that the join would match."""
        source_months = months if source_months is None else source_months
        result = self.write("silver_features", feat.clean_features(self.feature_join(source_months)), months)
        audit = feat.cleaning_audit(*[self.read(name, source_months) for name in BRONZE_FEATURE_SOURCES])
        write_months(audit, f"{self.root}/silver/features_audit", months, rebalance=False)
        return result

    def read_audit(self, months: list[dt.date] | None = None) -> DataFrame:
        """Cleaning audit written with the silver feature store (snapshot_date, column, n_cleaned, n_null)."""
        return readers.read_store(self.spark, f"{self.root}/silver/features_audit", AUDIT_SCHEMA, months).select(
            "snapshot_date", "column", "n_cleaned", "n_null")

    # --- reports -----------------------------------------------------------------

    def store_counts(self, stores: list[str] | None = None) -> DataFrame:
        """(store, snapshot_date, n_rows) for every month holding rows."""
        parts = []
        for name in stores or [s.name for s in STORES]:
            counts = self.read(name).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"))
            parts.append(counts.select(F.lit(name).alias("store"), "snapshot_date", "n_rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
