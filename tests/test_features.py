"""Feature join, silver cleaning and gold transforms on small inputs built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from creditmart.operators import features as feat
from creditmart.sources import schemas

D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


def attrs(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE_ATTRIBUTES)


def fins(spark, rows):
    full = []
    for key, month, income in rows:
        values = {m: None for m in schemas.FINANCIAL_MEASURES}
        values["Annual_Income"] = income
        full.append((key, *[values[m] for m in schemas.FINANCIAL_MEASURES], month))
    return spark.createDataFrame(full, schemas.BRONZE_FINANCIALS)


def clicks(spark, rows):
    return spark.createDataFrame([(k, m, *([v] * 20)) for k, m, v in rows], schemas.BRONZE_CLICKSTREAM)


def joined_rows(df):
    return sorted(((r["Customer_ID"], r["snapshot_date"], r["Annual_Income"], r["fe_1"]) for r in df.collect()),
                  key=repr)


@pytest.mark.parametrize("hot_key_rows", [None, 2])
def test_join_semantics(spark, hot_key_rows):
    a = attrs(spark, [
        ("CUS_A", "n", "30", "s", "x", D1),          # two financial rows -> two rows
        (" cus_b ", "n", "30", "s", "x", D1),        # no match -> kept with NULLs
        ("CUS_C", "n", "30", "s", "x", D1),          # financial row of another month does not match
        (None, "n", "30", "s", "x", D1),             # NULL key never matches
        ("CUS_H", "n", "30", "s", "x", D1),          # hot clickstream key
    ])
    f = fins(spark, [("cus_a", D1, "1"), ("CUS_A ", D1, "2"), ("CUS_C", D2, "3"), (None, D1, "4"), ("CUS_H", D1, "5")])
    c = clicks(spark, [("CUS_H", D1, i) for i in range(7)] + [("CUS_A", D1, 100), ("CUS_H", D2, 9), (None, D1, 8)])
    got = joined_rows(feat.join_feature_sources(a, f, c, hot_key_rows))
    want = sorted([
        ("cus_a", D1, "1", 100.0), ("cus_a", D1, "2", 100.0), ("cus_b", D1, None, None), ("cus_c", D1, None, None),
        (None, D1, None, None),
    ] + [("cus_h", D1, "5", float(i)) for i in range(7)], key=repr)
    assert got == want


def test_hot_key_split_matches_plain_join(spark):
    # Made-up rows: one placeholder key owns most clickstream rows.
    a = attrs(spark, [(f"CUS_{i}", "n", "30", "s", "x", D1) for i in range(20)] + [("CUS_0xfa1", "n", "30", "s", "x", D1)])
    f = fins(spark, [(f"CUS_{i}", D1, str(i)) for i in range(0, 20, 2)] + [("CUS_0xfa1", D1, "9")])
    c = clicks(spark, [("CUS_0xfa1", D1, i) for i in range(300)] + [(f"CUS_{i}", D1, i) for i in range(0, 20, 3)]
               + [("CUS_0xfa1", D1, 5)] * 3)
    plain = joined_rows(feat.join_feature_sources(a, f, c, None))
    spread = joined_rows(feat.join_feature_sources(a, f, c, 50))
    assert len(plain) == 21 - 1 + 303 and plain == spread


def shape(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def silver_row(**values):
    base = {f.name: None for f in schemas.SILVER_FEATURES.fields}
    base.update(values)
    return tuple(base[f.name] for f in schemas.SILVER_FEATURES.fields)


GOOD = dict(Customer_ID="cus_1", Age=30, Occupation="na", Annual_Income=50000.0, Monthly_Inhand_Salary=4000.0,
            Num_Bank_Accounts=3, Num_Credit_Card=4, Interest_Rate=10, Num_of_Loan=0, Delay_from_due_date=3,
            Num_of_Delayed_Payment=2, Changed_Credit_Limit=1.0, Num_Credit_Inquiries=4, Credit_Mix="na",
            Outstanding_Debt=1000.0, Credit_Utilization_Ratio=30.0, Credit_History_Age=100.0,
            Payment_of_Min_Amount="nm", Total_EMI_per_month=100.0, Amount_invested_monthly=200.0,
            Payment_Behaviour="unknown", Monthly_Balance=-5.0, Loan_Types=None, Num_Loan_Types=0, snapshot_date=D1)


def test_bounds(spark, ansi):
    rows = [GOOD, {**GOOD, "Age": 18}, {**GOOD, "Age": 100}, {**GOOD, "Age": 17}, {**GOOD, "Age": 101},
            {**GOOD, "Age": None}, {**GOOD, "Num_of_Loan": -100}, {**GOOD, "Annual_Income": 1e7}]
    df = spark.createDataFrame([silver_row(**r) for r in rows], schemas.SILVER_FEATURES)
    got = [r[0] for r in df.select(feat.within_bounds()).collect()]
    assert got == [True, True, True, False, False, False, True, False]


def test_gold_features(spark, ansi):
    rows = [GOOD, {**GOOD, "Customer_ID": "cus_2", "Monthly_Balance": 0.0, "Occupation": "employed"},
            {**GOOD, "Customer_ID": "cus_3", "snapshot_date": D2, "Monthly_Balance": 1000.0, "Num_of_Loan": 2}]
    df = spark.createDataFrame([silver_row(**r) for r in rows], schemas.SILVER_FEATURES)
    gold = feat.gold_features(df)
    assert shape(gold.schema) == shape(schemas.GOLD_FEATURES)
    got = {r["Customer_ID"]: r for r in gold.collect()}
    assert math.isclose(got["cus_1"]["Monthly_Balance_log"], math.log(2))
    assert math.isclose(got["cus_2"]["Monthly_Balance_log"], math.log(7))
    assert math.isclose(got["cus_3"]["Monthly_Balance_log"], math.log(2))  # its month's own minimum
    assert got["cus_1"]["Credit_Inquiry_to_Loan_Ratio"] == 0.0 and got["cus_3"]["Credit_Inquiry_to_Loan_Ratio"] == 2.0
    assert got["cus_1"]["Occupation"] == "unknown" and got["cus_1"]["Credit_Mix"] == "unknown"
    assert got["cus_1"]["Payment_of_Min_Amount"] == "unknown" and got["cus_1"]["Loan_Types"] == []
    assert got["cus_2"]["is_employed"] == 1 and got["cus_1"]["is_employed"] == 0
    glob = {r["Customer_ID"]: r for r in feat.global_log_features(df).collect()}
    assert math.isclose(glob["cus_3"]["Monthly_Balance_log"], math.log(1007))  # minimum over all months
    assert len(feat.global_log_features(df).columns) == 53


def test_silver_schema_and_audit(spark, ansi):
    a = attrs(spark, [("CUS_A", "n", "41_", "s", " Media_Manager", D1)])
    f = fins(spark, [("cus_a", D1, "__10000__")])
    c = clicks(spark, [("CUS_A", D1, 3)])
    joined = feat.join_feature_sources(a, f, c, None)
    silver = feat.clean_features(joined)
    assert shape(silver.schema) == shape(schemas.SILVER_FEATURES)
    row = silver.first()
    assert (row["Age"], row["Occupation"], row["Annual_Income"], row["fe_1"]) == (41, "media_manager", 10000.0, 3.0)
    audit = {r["column"]: (r["n_cleaned"], r["n_null"]) for r in feat.cleaning_audit(a, f, c).collect()}
    assert audit["Age"] == (1, 0) and audit["Annual_Income"] == (1, 0) and audit["Monthly_Balance"] == (0, 1)


def test_hot_key_rows_spread_over_tasks(spark):
    # Made-up rows: one placeholder key owns most clickstream rows of a month.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        a = attrs(spark, [("CUS_0xfa1", "n", "30", "s", "x", D1), ("CUS_1", "n", "30", "s", "x", D1)])
        f = fins(spark, [("CUS_0xfa1", D1, "9"), ("CUS_1", D1, "1")])
        different = clicks(spark, [("CUS_0xfa1", D1, i) for i in range(400)] + [("CUS_1", D1, 1)])
        equal = clicks(spark, [("CUS_0xfa1", D1, 7)] * 400 + [("CUS_1", D1, 1)])

        def tasks_holding_hot_key(hot_key_rows, c):
            out = feat.join_feature_sources(a, f, c, hot_key_rows).withColumn("_task", F.spark_partition_id())
            hot = out.where(F.col("Customer_ID") == "cus_0xfa1")
            assert hot.count() == 400
            return hot.select("_task").distinct().count()

        for c in (different, equal):
            assert tasks_holding_hot_key(None, c) == 1
            assert tasks_holding_hot_key(100, c) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
