"""Round trips through CSV and dated folders, schema checks, and query plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from creditmart.operators import loans, quality
from creditmart.sources.schemas import MissingColumnsError
from creditmart.plans import jobs
from creditmart.plans.warehouse import Warehouse
from creditmart.sources import readers, schemas, sinks
from creditmart.streaming import landing

D = dt.date(2023, 1, 1)

# Made-up names that stress CSV quoting.
ODD_TEXT = ['He said ""hi""', 'Smith, John', 'Zoë Ångström', ' employed ', '', None, 'line\nbreak', 'x' * 600,
            '"quoted"', 'tab\there', '\\back\\slash']


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_csv_round_trip(spark, work_dir):
    data = [(f"CUS_{i}", t, "30", "000-00-0000", t, D) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(data, schemas.BRONZE_ATTRIBUTES)
    sinks.write_csv_months(df, f"{work_dir}/csv", [D])
    back = readers.read_csv_strings(spark, f"{work_dir}/csv", schemas.BRONZE_ATTRIBUTES)
    assert rows(back.select(*schemas.ATTRIBUTE_COLUMNS)) == rows(df)


def test_feature_export_round_trip(spark, work_dir):
    silver = jobs.window_silver_features(spark, data_dir("odd"))
    jobs.export_features_csv(silver, f"{work_dir}/export")
    assert rows(jobs.read_features_csv(spark, f"{work_dir}/export")) == rows(silver)


def test_feature_export_odd_text(spark, work_dir):
    base = jobs.window_silver_features(spark, data_dir("sf0.001")).limit(1).collect()[0].asDict()
    made = []
    for t in ODD_TEXT:
        r = dict(base, Occupation=t, Type_of_Loan=t, Loan_Types=[t] if t is not None else None)
        made.append(tuple(r[c] for c in schemas.SILVER_FEATURE_COLUMNS))
    df = spark.createDataFrame(made, schemas.SILVER_FEATURES)
    jobs.export_features_csv(df, f"{work_dir}/export")
    assert rows(jobs.read_features_csv(spark, f"{work_dir}/export")) == rows(df)


def test_dated_folders(spark, work_dir):
    silver = jobs.window_silver_features(spark, data_dir("sf0.001"))
    jobs.write_dated_folders(silver, f"{work_dir}/dated", "silver_feature_store")
    back = jobs.read_dated_folders(spark, f"{work_dir}/dated", schemas.SILVER_FEATURES)
    assert rows(back) == rows(silver)


def test_missing_loan_column_stops_loan_jobs(spark):
    df = spark.createDataFrame([("L1", "C1")], "loan_id string, Customer_ID string")
    with pytest.raises(MissingColumnsError):
        loans.silver_loans(df)
    check = quality.source_schema_check(spark, {
        "loan_daily": df, "customer_attributes": df, "customer_financials": df, "feature_clickstream": df})
    got = {(r["source"], r["column"]): (r["present"], r["found_type"]) for r in check.collect()}
    assert got[("loan_daily", "loan_id")] == (True, "string") and got[("loan_daily", "tenure")] == (False, None)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, work_dir):
    src = data_dir("sf0.001")
    for df in (jobs.window_silver_features(spark, src), jobs.gold_labels_job(spark, src),
               jobs.global_log_features_job(spark, src)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    loans_plan = plan_text(jobs.window_loans(spark, src))
    assert "PushedFilters: [In(snapshot_date" in loans_plan or "In(snapshot_date" in loans_plan
    wh_root = f"{work_dir}/wh"
    from creditmart.plans import backfill as bf
    bf.backfill(spark, src, wh_root, "2023-01-01", "2023-03-01", resume=False, stores=["bronze_loans"])
    one = Warehouse(spark, wh_root, src).read("bronze_loans", [dt.date(2023, 2, 1)])
    assert "PartitionFilters: [" in plan_text(one) and "snapshot_date" in plan_text(one).split("PartitionFilters")[1]
    feature_plan = plan_text(jobs.window_feature_source(spark, src, "customer_attributes"))
    assert "GreaterThanOrEqual(snapshot_date,2023-01-01)" in feature_plan


def test_read_csv_with_and_without_inference(spark, work_dir):
    path = f"{work_dir}/plain.csv"
    with open(path, "w") as out:
        out.write('id,amount,name\n1,2.5,"Smith, ""J"""\n2,,x\n')
    inferred = readers.read_csv(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "double", "string"]
    typed = readers.read_csv(spark, path, schemas.StructType([
        schemas.StructField(c, schemas.StringType()) for c in ("id", "amount", "name")]))
    assert sorted(tuple(r) for r in typed.collect()) == [("1", "2.5", 'Smith, "J"'), ("2", None, "x")]


def test_enforce_types(spark, ansi):
    df = spark.createDataFrame([("7", "x", "2023-01-01", "keep")], "a string, b string, d string, other string")
    target = schemas.StructType([schemas.StructField("a", schemas.IntegerType()),
                                 schemas.StructField("b", schemas.IntegerType()),
                                 schemas.StructField("d", schemas.DateType()),
                                 schemas.StructField("absent", schemas.FloatType())])
    out = schemas.enforce_types(df, target, lenient=True)
    assert tuple(out.first()) == (7, None, D, "keep")
    with pytest.raises(ValueError):
        schemas.enforce_types(df, target)


def test_select_by_type(spark):
    from creditmart.operators.profiling import select_by_type

    silver = jobs.window_silver_features(spark, data_dir("sf0.001"))
    assert select_by_type(silver, "numeric") == schemas.SILVER_NUMERIC
    assert select_by_type(silver, "categorical", ("Customer_ID",)) == [
        "Occupation", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
    assert select_by_type(feat_global(silver), "log") == [f"{c}_log" for c in schemas.LOG_FEATURES] + ["Monthly_Balance_log"]


def feat_global(silver):
    from creditmart.operators.features import global_log_features

    return global_log_features(silver)


def test_quarantine_and_bronze_partition_each_source(spark):
    folder = data_dir("odd")
    for table in ("loan_daily", "customer_attributes", "customer_financials", "feature_clickstream"):
        src = readers.read_source(spark, folder, table)
        is_loan = table == "loan_daily"
        quarantined = quality.quarantined_rows(src, jobs.WINDOW, is_loan_source=is_loan)
        kept = (readers.loan_rows_in_months(src, jobs.WINDOW) if is_loan
                else readers.feature_rows_in_months(src, jobs.WINDOW))
        assert quarantined.count() + kept.count() == src.count(), table


def test_loan_jobs_stop_when_the_stored_table_lacks_a_column(spark, work_dir):
    loans_in = spark.read.parquet(f"{data_dir('sf0.001')}/loan_daily.parquet")
    loans_in.drop("due_amt").write.parquet(f"{work_dir}/bad/loan_daily.parquet")
    loans_in.drop("loaded_at").write.parquet(f"{work_dir}/good/loan_daily.parquet")
    with pytest.raises(MissingColumnsError):
        jobs.gold_labels_job(spark, f"{work_dir}/bad")
    with pytest.raises(MissingColumnsError):
        landing.read_stream(spark, f"{work_dir}/bad/*", schemas.LOAN_SOURCE)
    assert readers.read_source(spark, f"{work_dir}/good", "loan_daily").where("loaded_at IS NOT NULL").count() == 0
