"""Partitioned stores: month replacement, emptying, backfill properties, resume and request serving."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from creditmart.plans import backfill as bf
from creditmart.plans.warehouse import LAYERS, STORES, Warehouse
from creditmart.sources import readers, schemas
from creditmart.sources.arrivals import Arrivals
from creditmart.sources.sinks import write_months

M = [dt.date(2023, 6, 1), dt.date(2023, 7, 1), dt.date(2023, 8, 1)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def counts(wh, stores=None):
    return sorted(tuple(r) for r in wh.store_counts(stores).collect())


def test_write_months_replaces_and_empties(spark, work_dir):
    path = f"{work_dir}/store"
    df = spark.createDataFrame([(1, M[0]), (2, M[0]), (3, M[1]), (4, M[2])], "v int, snapshot_date date")
    write_months(df, path, M)
    result = write_months(df.where(F.col("v") == 3), path, [M[0], M[1]])
    assert result.months_written == [M[1]] and result.months_emptied == [M[0]]
    back = spark.read.parquet(path)
    assert rows(back.select("v", "snapshot_date")) == [(3, M[1]), (4, M[2])]


def test_range_backfill_equals_single_months_and_rerun(spark, work_dir):
    src = data_dir("sf0.001")
    bf.backfill(spark, src, f"{work_dir}/range", "2023-06-01", "2023-08-01", resume=False)
    for m in M:
        bf.backfill(spark, src, f"{work_dir}/single", m.isoformat(), m.isoformat(), resume=False)
    whole, single = Warehouse(spark, f"{work_dir}/range", src), Warehouse(spark, f"{work_dir}/single", src)
    assert counts(whole) == counts(single)
    for store in ("silver_loans", "gold_labels", "gold_features"):
        assert rows(whole.read(store)) == rows(single.read(store))
    before = rows(whole.read("gold_features"))
    bf.backfill(spark, src, f"{work_dir}/range", "2023-06-01", "2023-08-01", resume=False)
    assert rows(whole.read("gold_features")) == before


def test_audit_written_with_silver_features(spark, work_dir):
    from creditmart.functions.cleaning import extract_number, number_was_cleaned

    src = data_dir("odd")
    bf.backfill(spark, src, f"{work_dir}/wh", "2023-06-01", "2023-08-01", resume=False,
                stores=["bronze_attributes", "bronze_financials", "bronze_clickstream", "silver_features"])
    wh = Warehouse(spark, f"{work_dir}/wh", src)
    joined, want = wh.feature_join(M), []
    for name in schemas.CLEANED_NUMERIC:
        value = extract_number(name)
        counts_of = joined.groupBy("snapshot_date").agg(F.count_if(number_was_cleaned(name, value)), F.count_if(value.isNull()))
        want += [(r[0], name, r[1], r[2]) for r in counts_of.collect()]
    assert rows(wh.read_audit()) == sorted(want, key=repr)
    assert wh.read_audit().count() == 3 * 16


def test_rebuild_of_emptied_month_and_untouched_others(spark, work_dir):
    src = data_dir("sf0.001")
    root = f"{work_dir}/wh"
    bf.backfill(spark, src, root, "2023-06-01", "2023-08-01", resume=False,
                stores=["bronze_loans", "silver_loans", "gold_labels"])
    wh = Warehouse(spark, root, src)
    others = rows(wh.read("gold_labels", [M[0], M[2]]))
    copy = f"{work_dir}/copy"
    readers.read_source(spark, src, "loan_daily").where(F.col("snapshot_date") != F.lit(M[1])).write.parquet(
        readers.table_path(copy, "loan_daily"))
    rebuilt = Warehouse(spark, root, copy)
    for store in ("bronze_loans", "silver_loans", "gold_labels"):
        rebuilt.build(store, [M[1]])
    assert wh.read("gold_labels", [M[1]]).count() == 0
    assert rows(wh.read("gold_labels", [M[0], M[2]])) == others


def test_refresh_snapshot_replaces_one_month(spark, work_dir):
    src = data_dir("sf0.001")
    root = f"{work_dir}/wh"
    bf.backfill(spark, src, root, "2023-06-01", "2023-08-01", resume=False, stores=["bronze_loans"])
    wh = Warehouse(spark, root, src)
    before = rows(wh.read("bronze_loans", [M[0], M[2]]))
    bf.refresh_snapshot(spark, src, root, "2023-07-01")
    bf.refresh_snapshot(spark, src, root, "2023-07-01")
    want = readers.read_source(spark, src, "loan_daily").where(F.col("snapshot_date") == F.lit(M[1]))
    assert rows(wh.read("bronze_loans", [M[1]])) == rows(want.select(*schemas.LOAN_SOURCE.fieldNames()))
    assert rows(wh.read("bronze_loans", [M[0], M[2]])) == before


def test_resume_after_interrupted_run(spark, work_dir):
    src = data_dir("sf0.001")
    straight, resumed = f"{work_dir}/straight", f"{work_dir}/resumed"
    bf.backfill(spark, src, straight, "2023-06-01", "2023-08-01", resume=False)
    first = bf.backfill(spark, src, resumed, "2023-06-01", "2023-08-01", resume=False,
                        stores=["bronze_loans", "bronze_attributes"])
    wh = Warehouse(spark, resumed, src)
    # A write caught mid-way: staged files of the silver store that were never committed,
    # and one month of it holding only part of its rows.
    partial = wh.silver_loan_rows([M[0]]).limit(3)
    partial.write.parquet(f"{wh.path('silver_loans')}/.spark-staging-stopped/snapshot_date={M[0]}")
    write_months(partial, wh.path("silver_loans"), [M[0]])
    second = bf.backfill(spark, src, resumed, "2023-06-01", "2023-08-01", resume=True)
    assert set(first) == {"bronze_loans", "bronze_attributes"}
    assert second["bronze_loans"] is None and second["silver_loans"] is not None
    third = bf.backfill(spark, src, resumed, "2023-06-01", "2023-08-01", resume=True)
    assert all(r is not None for r in third.values())  # the finished run is not resumed again
    assert counts(Warehouse(spark, straight, src)) == counts(wh)
    assert rows(wh.read("silver_loans")) == rows(Warehouse(spark, straight, src).read("silver_loans"))


# Made-up rebuild requests: id, filed at, start, end, layers.
REQUESTS = [
    (1, dt.datetime(2025, 1, 1, 1), "2023-06-01", "2023-07-01", "silver,gold"),
    (2, dt.datetime(2025, 1, 1, 2), "2023-06-15", "2023-07-01", "bronze"),
    (3, dt.datetime(2025, 1, 1, 3), "2023-07-01", "2023-08-01", "silver"),
    (4, dt.datetime(2025, 1, 1, 3), "2023-08-01", "2023-06-01", "bronze,silver,gold"),
    (5, dt.datetime(2025, 1, 1, 4), "2023-07-01", "2023-07-01", "gold"),
    (6, dt.datetime(2025, 1, 1, 5), "2023-08-01", "2023-08-31", "bronze,gold"),
    (7, dt.datetime(2025, 1, 1, 5), "2023-08-01", "2023-08-31", "bronze,gold"),
    (8, dt.datetime(2025, 1, 1, 0), "not a date", "2023-08-01", "bronze"),
]


def serve_one_by_one(spark, src, root, requests):
    """Brute force: rebuild each request's layers and months, in filing order."""
    wh = Warehouse(spark, root, src)
    for req in sorted(requests, key=lambda r: (r[1], r[0])):
        months = bf._request_months(req[2], req[3])
        layers = bf._layers(req[4])
        for layer in LAYERS:
            if layer in layers and months:
                for store in STORES:
                    if store.layer == layer:
                        wh.build(store.name, months)
    return wh


def test_serving_requests_matches_one_by_one(spark, work_dir):
    src = data_dir("sf0.001")
    table = spark.createDataFrame(REQUESTS, "request_id long, requested_at timestamp, start_date string, "
                                            "end_date string, layers string")
    bf.serve_requests(spark, src, f"{work_dir}/planned", table)
    planned = Warehouse(spark, f"{work_dir}/planned", src)
    brute = serve_one_by_one(spark, src, f"{work_dir}/brute", REQUESTS)
    assert counts(planned) == counts(brute)
    for store in ("silver_features", "gold_labels", "gold_features"):
        assert rows(planned.read(store)) == rows(brute.read(store))
    bf.serve_requests(spark, src, f"{work_dir}/planned", table.where(F.col("request_id") == 7))
    assert counts(planned) == counts(brute)


def test_command_line_backfill_and_refresh(spark, work_dir, capsys):
    from creditmart.__main__ import main

    src = data_dir("sf0.001")
    root = f"{work_dir}/cli"
    assert main(["backfill", "--sources", src, "--root", root, "--start", "2023-06-01", "--end", "2023-07-01",
                 "--stores", "bronze_loans", "silver_loans"], spark) == 0
    assert main(["refresh", "--sources", src, "--root", root, "--snapshot", "2023-07-01"], spark) == 0
    printed = capsys.readouterr().out
    assert "bronze_loans" in printed and "silver_loans" in printed
    wh = Warehouse(spark, root, src)
    assert sorted(r["store"] for r in wh.store_counts(["bronze_loans", "silver_loans"]).collect()) == [
        "bronze_loans", "bronze_loans", "silver_loans", "silver_loans"]


def test_write_months_never_touches_other_months(spark, work_dir):
    path = f"{work_dir}/store"
    df = spark.createDataFrame([(1, M[0]), (2, M[1]), (3, M[2])], "v int, snapshot_date date")
    write_months(df, path, M)
    result = write_months(df.withColumn("v", F.col("v") * 10), path, [M[1]])
    assert result.months_written == [M[1]] and result.rows == 1
    assert rows(spark.read.parquet(path).select("v", "snapshot_date")) == sorted(
        [(1, M[0]), (20, M[1]), (3, M[2])], key=repr)


def test_command_line_requests(spark, work_dir, capsys):
    from creditmart.__main__ import main

    src = data_dir("sf0.001")
    table = f"{work_dir}/requests.parquet"
    # Made-up rebuild requests for the test.
    spark.createDataFrame(REQUESTS[:3], "request_id long, requested_at timestamp, start_date string, "
                                        "end_date string, layers string").write.parquet(table)
    assert main(["requests", "--sources", src, "--root", f"{work_dir}/cli", "--table", table], spark) == 0
    brute = serve_one_by_one(spark, src, f"{work_dir}/brute", REQUESTS[:3])
    assert counts(Warehouse(spark, f"{work_dir}/cli", src)) == counts(brute)
    assert "bronze_loans" in capsys.readouterr().out


def test_repeated_backfill_of_chosen_stores_takes_in_late_rows(spark, work_dir):
    loans_in = spark.read.parquet(f"{data_dir('sf0.001')}/loan_daily.parquet").where("snapshot_date = DATE'2023-06-01'")
    loans_in.limit(3).write.parquet(f"{work_dir}/raw/loan_daily.parquet")
    wh = Warehouse(spark, f"{work_dir}/wh", f"{work_dir}/raw")
    run = lambda: bf.backfill(spark, f"{work_dir}/raw", f"{work_dir}/wh", "2023-06-01", "2023-06-01", stores=["bronze_loans"])
    run()
    loans_in.limit(2).write.mode("append").parquet(f"{work_dir}/raw/loan_daily.parquet")
    run()
    assert wh.read("bronze_loans").count() == 5


def test_requests_on_partly_built_stores_match_one_by_one(spark, work_dir):
    # Made-up requests: gold before bronze and silver, an open end, and silver before bronze.
    requests = [(1, dt.datetime(2025, 1, 1, 1), "2023-06-01", "2023-06-01", "gold"),
                (2, dt.datetime(2025, 1, 1, 2), "2023-06-01", "2023-07-01", "bronze,silver"),
                (3, dt.datetime(2025, 1, 1, 3), "2025-02-01", "9999-12-31", "bronze,silver"),
                (4, dt.datetime(2025, 1, 1, 4), "2023-08-01", "2023-08-01", "silver,gold"),
                (5, dt.datetime(2025, 1, 1, 5), "2023-08-01", "2023-08-01", "bronze")]
    src, small = data_dir("sf0.001"), f"{work_dir}/small"
    readers.read_source(spark, src, "loan_daily").where("hash(loan_id) % 2 = 0").write.parquet(readers.table_path(small, "loan_daily"))
    for root in ("planned", "brute"):
        bf.backfill(spark, small, f"{work_dir}/{root}", "2023-06-01", "2023-08-01", stores=bf.LOAN_STORES)
    table = spark.createDataFrame(requests, "request_id long, requested_at timestamp, start_date string, end_date string, layers string")
    bf.serve_requests(spark, src, f"{work_dir}/planned", table)
    closed = [(*r[:3], "2025-12-31" if r[3] == "9999-12-31" else r[3], r[4]) for r in requests]
    brute = serve_one_by_one(spark, src, f"{work_dir}/brute", closed)
    planned = Warehouse(spark, f"{work_dir}/planned", src)
    assert counts(planned) == counts(brute)
    for store in bf.LOAN_STORES:
        assert rows(planned.read(store)) == rows(brute.read(store))


def test_backfill_stream_and_refresh_share_a_store(spark, work_dir):
    from creditmart.streaming import landing

    src, root = data_dir("sf0.001"), f"{work_dir}/wh"
    whole = readers.read_source(spark, src, "loan_daily").where(F.col("snapshot_date").isin(M))
    half = F.pmod(F.hash("loan_id"), F.lit(2)) == 0
    whole.where(half).write.parquet(readers.table_path(f"{work_dir}/early", "loan_daily"))
    bf.backfill(spark, f"{work_dir}/early", root, "2023-06-01", "2023-08-01", stores=["bronze_loans"])
    whole.where(~half).write.parquet(f"{work_dir}/arrivals/1")
    wh = Warehouse(spark, root, src)
    stream = lambda: landing.land_bronze_loans(spark, f"{work_dir}/arrivals/*", wh.path("bronze_loans"), f"{work_dir}/ck", M).awaitTermination()
    stream()
    assert rows(wh.read("bronze_loans")) == rows(whole)
    bf.refresh_snapshot(spark, src, root, "2023-07-01")
    stream()
    assert rows(wh.read("bronze_loans")) == rows(whole)
    # A batch that is replayed after a stop moves no file twice.
    again = Arrivals(wh.path("bronze_loans"), "another stream", "loaded_at")
    again.add(whole.limit(3), 0)
    again.add(whole.limit(3), 0)
    assert wh.read("bronze_loans").count() == whole.count() + 3


def test_late_loans_are_caught_up_in_their_months_only(spark, work_dir):
    src = data_dir("sf0.001")
    loans_in = readers.read_source(spark, src, "loan_daily").where(F.col("snapshot_date").isin(M))
    late = (F.col("snapshot_date") == F.lit(M[1])) & (F.pmod(F.hash("loan_id"), F.lit(3)) == 0)
    # Made-up load times: a third of one month arrives late.
    stamped = loans_in.withColumn("loaded_at", F.when(late, F.lit("2030-01-02")).otherwise("2029-01-01").cast("timestamp"))
    stamped.write.parquet(readers.table_path(f"{work_dir}/all", "loan_daily"))
    stamped.where(~late).write.parquet(readers.table_path(f"{work_dir}/early", "loan_daily"))
    bf.backfill(spark, f"{work_dir}/early", f"{work_dir}/wh", "2023-06-01", "2023-08-01", stores=bf.LOAN_STORES)
    report = bf.catch_up_loans(spark, f"{work_dir}/all", f"{work_dir}/wh", "2030-01-01T00:00:00+00:00", M).collect()
    assert {r["snapshot_date"] for r in report if r["refreshed"]} == {M[1]}
    assert all(r["n_before"] == r["n_after"] for r in report if not r["refreshed"])
    assert sum(r["n_after"] - r["n_before"] for r in report if r["store"] == "bronze_loans") == loans_in.where(late).count() > 0
