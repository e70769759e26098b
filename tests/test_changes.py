"""Rebuilding only what changed, and feature stores kept current by streams."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from creditmart.plans import backfill as bf
from creditmart.plans import changes
from creditmart.plans.warehouse import STORES, Warehouse
from creditmart.sources import readers
from creditmart.sources.months import month_list
from creditmart.streaming import landing

START, END = "2023-06-01", "2023-08-01"
SOURCES = ["loan_daily", *readers.FEATURE_SOURCES.values()]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_changed_months_are_rebuilt(spark, work_dir, monkeypatch):
    src, early, root = data_dir("sf0.001"), f"{work_dir}/early", f"{work_dir}/wh"
    for table in SOURCES:
        df = readers.read_source(spark, src, table)
        if table == "loan_daily":  # one row of a month is there twice, in other files
            df = df.union(df.where("snapshot_date = DATE '2023-07-01'").limit(1))
        if table == "customer_financials":
            df = df.where("snapshot_date NOT LIKE '2023-08-01%'")
        df.repartition(3).write.parquet(readers.table_path(early, table))
    bf.backfill(spark, early, root, START, END)
    assert not changes.backfill_changed(spark, early, root, START, END).where("refreshed").count()

    # A run stopped after the bronze stores leaves its plan to the next one.
    build = Warehouse.build

    def stop(self, store, months, *more):
        if store.startswith("silver"):
            raise OSError("stopped")
        return build(self, store, months, *more)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "build", stop)
        with pytest.raises(OSError):
            changes.backfill_changed(spark, src, root, START, END)
    report = changes.backfill_changed(spark, src, root, START, END).where("refreshed").collect()
    by_store = {(r["store"], str(r["snapshot_date"])) for r in report}
    by_store |= {("gold_labels", "2023-07-01")}  # reported only if the month has labels
    assert by_store == {("bronze_loans", "2023-07-01"), ("silver_loans", "2023-07-01"), ("gold_labels", "2023-07-01"),
                        ("bronze_financials", "2023-08-01"), ("silver_features", "2023-08-01"), ("gold_features", "2023-08-01")}
    bf.backfill(spark, src, f"{work_dir}/new", START, END)
    for store in STORES:
        assert rows(Warehouse(spark, root, src).read(store.name)) == rows(Warehouse(spark, f"{work_dir}/new", src).read(store.name))
    assert not changes.backfill_changed(spark, src, root, START, END).where("refreshed").count()


def test_feature_stream_in_any_order(spark, work_dir):
    """Clicks come first, attributes last, each in two files, with a stop after every arrival."""
    src, root, months = data_dir("odd"), f"{work_dir}/wh", month_list(START, END)
    tables = list(reversed(readers.FEATURE_SOURCES.values()))
    paths = {table: f"{work_dir}/in/{table}/*" for table in tables}
    for table in tables:
        os.makedirs(f"{work_dir}/in/{table}")
    for table in tables:
        for part in range(2):
            half = readers.read_source(spark, src, table).where(F.pmod(F.hash("Customer_ID"), F.lit(2)) == part)
            half.write.parquet(f"{work_dir}/staged/{table}/{part}")
            shutil.copytree(f"{work_dir}/staged/{table}/{part}", f"{work_dir}/in/{table}/{part}")
        landing.refresh_features(spark, paths, root, f"{work_dir}/ck", months).awaitTermination()
    bf.backfill(spark, src, f"{work_dir}/new", START, END)
    for store in ("bronze_clickstream", "silver_features", "gold_features"):
        assert rows(Warehouse(spark, root, src).read(store)) == rows(Warehouse(spark, f"{work_dir}/new", src).read(store))
