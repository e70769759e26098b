"""Streaming landing and label refresh: batch boundaries and restarts do not change the result."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from creditmart.operators import loans
from creditmart.plans.backfill import refresh_snapshot
from creditmart.sources import arrivals as arrivals_module
from creditmart.sources import readers, schemas
from creditmart.sources.months import month_list
from creditmart.streaming import compaction, landing

WINDOW = month_list("2023-01-01", "2024-12-01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def arrivals(spark, df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in arrival order (made-up arrival batches for the test)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/arrival_{i:03d}.parquet"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_bronze_loans_stream_with_restart(spark, work_dir):
    src = readers.read_source(spark, data_dir("sf0.001"), "loan_daily")
    staged = f"{work_dir}/staged"
    arrivals(spark, src, staged, "loaded_at", 6)
    landing_dir = f"{work_dir}/landing"
    os.makedirs(landing_dir)
    files = sorted(os.listdir(staged))
    store, ck = f"{work_dir}/bronze", f"{work_dir}/ck"
    for batch in (files[:2], files[2:]):
        for name in batch:
            shutil.copytree(f"{staged}/{name}", f"{landing_dir}/{name}")
        q = landing.land_bronze_loans(spark, f"{landing_dir}/*", store, ck, WINDOW, max_files_per_trigger=1)
        q.awaitTermination()
    q = landing.land_bronze_loans(spark, f"{landing_dir}/*", store, ck, WINDOW)
    q.awaitTermination()
    got = spark.read.parquet(store).select(*schemas.LOAN_SOURCE.fieldNames())
    want = readers.loan_rows_in_months(src, WINDOW)
    assert rows(got) == rows(want)


def test_label_refresh_stream_with_restart(spark, work_dir):
    src = readers.read_source(spark, data_dir("sf0.001"), "loan_daily")
    staged = f"{work_dir}/staged"
    arrivals(spark, src, staged, "loaded_at", 5)
    landing_dir = f"{work_dir}/landing"
    os.makedirs(landing_dir)
    files = sorted(os.listdir(staged))
    root, ck = f"{work_dir}/wh", f"{work_dir}/ck"
    for batch in (files[:3], files[3:]):
        for name in batch:
            shutil.copytree(f"{staged}/{name}", f"{landing_dir}/{name}")
        landing.refresh_labels(spark, f"{landing_dir}/*", root, ck, WINDOW, max_files_per_trigger=2).awaitTermination()
    got = readers.read_store(spark, f"{root}/gold/label_store", schemas.GOLD_LABELS)
    want = loans.gold_labels(loans.silver_loans(readers.loan_rows_in_months(src, WINDOW)))
    assert rows(got) == rows(want)


def test_clickstream_stream(spark, work_dir):
    src_dir = data_dir("sf0.001")
    q = landing.land_bronze_clickstream(spark, readers.table_path(src_dir, "feature_clickstream"),
                                        f"{work_dir}/clicks", f"{work_dir}/ck", WINDOW)
    q.awaitTermination()
    got = spark.read.parquet(f"{work_dir}/clicks").select(*schemas.BRONZE_CLICKSTREAM.fieldNames())
    want = readers.feature_rows_in_months(readers.read_source(spark, src_dir, "feature_clickstream"), WINDOW)
    assert rows(got) == rows(want.select(*schemas.BRONZE_CLICKSTREAM.fieldNames()))


LOANS = schemas.LOAN_SOURCE.fieldNames()


def loan_store_rows(spark, store):
    return rows(readers.read_store(spark, store, schemas.LOAN_SOURCE).select(*LOANS))


def test_refresh_may_run_ahead_of_the_stream(spark, work_dir):
    """Copies of one row are split between batches, and a refresh sees some of them before the stream does."""
    src = readers.read_source(spark, data_dir("sf0.001"), "loan_daily").where("snapshot_date IN (DATE '2024-05-01', DATE '2024-06-01')")
    first = src.limit(1)
    all_rows = src.union(first).union(first).union(first)
    staged, store, ck = f"{work_dir}/staged", f"{work_dir}/wh/bronze/loan_daily", f"{work_dir}/ck"
    files = arrivals(spark, all_rows, staged, "loaded_at", 5)
    stream = lambda: landing.land_bronze_loans(spark, f"{work_dir}/in/*", store, ck, WINDOW, max_files_per_trigger=1).awaitTermination()
    deliver = lambda path: shutil.copytree(path, f"{work_dir}/in/{os.path.basename(path)}")
    deliver(files[0])
    stream()
    source = f"{work_dir}/source"
    for held in (3, 5):
        seen = spark.read.parquet(*files[:held])
        seen.write.mode("overwrite").parquet(readers.table_path(source, "loan_daily"))
        for _ in range(2):
            refresh_snapshot(spark, source, f"{work_dir}/wh", "2024-06-01")
        june = lambda df: rows(df.where("snapshot_date = DATE '2024-06-01'").select(*LOANS))
        assert june(readers.read_store(spark, store, schemas.LOAN_SOURCE)) == june(seen)
        deliver(files[1 if held == 3 else 2])
        stream()
        assert june(readers.read_store(spark, store, schemas.LOAN_SOURCE)) == june(seen)
    for path in files[3:]:
        deliver(path)
    stream()
    assert loan_store_rows(spark, store) == rows(all_rows.select(*LOANS))


def test_a_batch_stopped_while_moving_is_finished_before_a_refresh(spark, work_dir, monkeypatch):
    rows_in = readers.read_source(spark, data_dir("sf0.001"), "loan_daily").where("snapshot_date IN (DATE '2024-05-01', DATE '2024-06-01')")
    store = f"{work_dir}/wh/bronze/loan_daily"
    handler = arrivals_module.Arrivals(store, "test stream", "loaded_at")

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(arrivals_module, "move_files", stop)
        with pytest.raises(OSError):
            handler.add(rows_in, 0)
    refresh_snapshot(spark, data_dir("sf0.001"), f"{work_dir}/wh", "2024-06-01")
    handler.add(rows_in, 0)
    assert loan_store_rows(spark, store) == rows(rows_in.select(*LOANS))


def test_merging_landed_batches_changes_nothing_for_readers(spark, work_dir, monkeypatch):
    src = readers.read_source(spark, data_dir("sf0.001"), "loan_daily")
    files = arrivals(spark, src, f"{work_dir}/staged", "loaded_at", 6)
    root, landed = f"{work_dir}/wh", f"{work_dir}/wh/bronze/loan_daily_landed"

    def stream(paths):
        for path in paths:
            shutil.copytree(path, f"{work_dir}/in/{os.path.basename(path)}")
        landing.refresh_labels(spark, f"{work_dir}/in/*", root, f"{work_dir}/ck", WINDOW, max_files_per_trigger=1).awaitTermination()
        return rows(readers.loan_rows_in_months(spark.read.schema(schemas.LOAN_SOURCE).parquet(f"{work_dir}/in/*"), WINDOW))

    want = stream(files[:3])
    before = compaction.read_landed(spark, landed)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "touch", stop)
        with pytest.raises(OSError):
            compaction.merge_landed(spark, landed)
    assert rows(compaction.read_landed(spark, landed)) == want
    assert compaction.merge_landed(spark, landed) and compaction.merge_landed(spark, landed) == []
    assert rows(before) == rows(compaction.read_landed(spark, landed)) == want
    want = stream(files[3:])
    assert rows(compaction.read_landed(spark, landed)) == want
    compaction.merge_landed(spark, landed)
    for path in compaction.superseded(spark, landed):
        shutil.rmtree(path)  # the test made these
    merged = compaction.read_landed(spark, landed)
    assert rows(merged) == want
    folders = {os.path.dirname(path) for path in merged.inputFiles()}
    assert len(folders) == merged.select("snapshot_date").distinct().count()
    labels = loans.gold_labels(loans.silver_loans(readers.loan_rows_in_months(src, WINDOW)))
    assert rows(readers.read_store(spark, f"{root}/gold/label_store", schemas.GOLD_LABELS)) == rows(labels)
