"""Edge cases of the cleaning, delinquency and transform functions, in both ANSI modes."""

import datetime as dt
import math

from pyspark.sql import functions as F

from creditmart.functions import cleaning as cl
from creditmart.functions import dates
from creditmart.functions import delinquency as dq
from creditmart.functions.math import log1p_or_null, safe_ratio, shifted_log
from creditmart.sources.months import month_list


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_extract_number(spark, ansi):
    got = one_col(spark, ["41_", "__10000__", "-500", "1,234", ".5", "12.5.3", "_", None, "__-3333.5__", " 7 "],
                  cl.extract_number)
    assert got[:6] == [41.0, 10000.0, -500.0, 1.0, 5.0, 12.5]
    assert got[6] is None and got[7] is None
    assert got[8] == -3333.5 and got[9] == 7.0


def test_number_was_cleaned(spark, ansi):
    df = spark.createDataFrame([("41_",), ("41",), (" 41 ",), (None,), ("abc",), ("1,234",)], "v string")
    got = [r[0] for r in df.select(cl.number_was_cleaned("v", cl.extract_number("v"))).collect()]
    assert got == [True, False, False, False, True, True]


def test_truncate_to_int(spark, ansi):
    got = one_col(spark, [41.9, -41.9, 3e10, None], lambda c: cl.truncate_to_int(c), "double")
    assert got == [41, -41, None, None]


def test_clean_categorical(spark, ansi):
    got = one_col(spark, [None, "", "   ", "_______", "日本", " Media_Manager", "Employed", " employed "],
                  cl.clean_categorical)
    assert got == ["na", "na", "na", "na", "na", "media_manager", "employed", "employed"]


def test_payment_behaviour(spark, ansi):
    got = one_col(spark, ["Low_spent_Small_value_payments", "Low_spent_Large_value_payments", None, "!@9#%8",
                          " HIGH_spent_high_value_payments "], cl.whitelist_category)
    assert got == ["low_spent_small_value_payments", "unknown", "unknown", "unknown", "high_spent_high_value_payments"]


def test_credit_history_months(spark, ansi):
    got = one_col(spark, ["10 Years and 9 Months", "0 Years and 11 Months", "5 Years", "1 Year and 2 Months",
                          "NA", None, "99999999999 Years and 1 Months"], cl.credit_history_months)
    assert got == [129, 11, None, None, None, None, None]


def test_loan_types(spark, ansi):
    df = spark.createDataFrame(
        [("Student Loan, Auto Loan, and Student Loan",), ("Not Specified",), (None,),
         ("Auto Loan and Payday Loan",), ("Standard Loan",)], "v string")
    got = df.select(cl.parse_loan_types("v").alias("a")).select("a", cl.count_items("a")).collect()
    assert [tuple(r) for r in got] == [
        (["student loan", "auto loan"], 2), ([], 0), (None, 0), (["auto loan", "payday loan"], 2),
        (["standard loan"], 1)]


def test_snapshot_text(spark, ansi):
    got = one_col(spark, ["2023-01-01", "2023-01-01 00:00:00", "2023-01-15", "01/10/2024", "2023-02-30",
                          " 2023-01-01", None, "2023-1-01"], dates.parse_snapshot_text)
    assert got == [dt.date(2023, 1, 1), dt.date(2023, 1, 1), dt.date(2023, 1, 15), None, None, None, None, None]


def test_month_list():
    assert month_list("2023-11-15", "2024-01-01") == [dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
    assert month_list("2023-07-31", "2023-08-01") == [dt.date(2023, 7, 1), dt.date(2023, 8, 1)]
    assert month_list("2023-03-01", "2023-01-01") == []
    assert month_list("2024-05-14", "2024-05-14") == [dt.date(2024, 5, 1)]


def test_month_starts_column(spark, ansi):
    df = spark.createDataFrame([("2023-11-15", "2024-01-01"), ("2023-03-01", "2023-01-01"), ("bad", "2023-01-01")],
                               "s string, e string")
    got = [r[0] for r in df.select(dates.month_starts(dates.parse_iso_date("s"), dates.parse_iso_date("e"))).collect()]
    assert got == [[dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)], [], []]


# snapshot, due, overdue -> installments_missed, first_missed_date, dpd, label
DELINQUENCY = [
    ("2023-07-01", 0.0, 0.0, 0, None, 0, 0),
    ("2023-07-01", 1000.0, None, 0, None, 0, 0),
    ("2023-07-01", 1000.0, 1000.0, 1, "2023-06-01", 30, 1),
    ("2023-07-01", 1000.0, 1500.0, 2, "2023-05-01", 61, 1),
    ("2023-03-01", 1000.0, 1000.0, 1, "2023-02-01", 28, 0),
    ("2024-03-01", 1000.0, 1000.0, 1, "2024-02-01", 29, 0),
    ("2023-07-01", 0.0, 500.0, 0, None, None, 0),
    ("2023-07-01", 1000.0, -1500.0, -1, None, 0, 0),
]


def test_delinquency_table(spark, ansi):
    from creditmart.operators.loans import gold_labels, silver_loans
    from creditmart.sources.schemas import LOAN_SOURCE

    rows = [("L1", "CUS_1", dt.date(2023, 1, 1), 10, 6, 10000.0, due, 0.0, over, 0.0,
             dt.date.fromisoformat(snap), dt.datetime(2024, 1, 1)) for snap, due, over, *_ in DELINQUENCY]
    silver = silver_loans(spark.createDataFrame(rows, LOAN_SOURCE))
    got = silver.select("installments_missed", "first_missed_date", "dpd").collect()
    labels = [r["label"] for r in gold_labels(silver).collect()]
    for row, want, label in zip(got, DELINQUENCY, labels):
        fmd = dt.date.fromisoformat(want[4]) if want[4] else None
        assert (row[0], row[1], row[2]) == (want[3], fmd, want[5])
        assert label == want[6]


def test_float_rounding_of_arrears(spark, ansi):
    # Amounts are 32-bit floats: 0.3f / 0.1f as doubles is just above 3.
    df = spark.createDataFrame([(0.3, 0.1)], "o double, d double").select(
        F.col("o").cast("float").alias("o"), F.col("d").cast("float").alias("d"))
    assert df.select(dq.installments_missed(F.col("o"), F.col("d"))).first()[0] == 4


def test_logs_and_ratios(spark, ansi):
    df = spark.createDataFrame([(-5.0, 0.0, 10.0, 0.0), (0.0, -100.0, None, 4.0), (-1.0, None, 3.0, 2.0)],
                               "x double, den double, num double, den2 double")
    got = df.select(log1p_or_null(F.col("x")), shifted_log(F.col("x"), F.lit(-5.0)),
                    safe_ratio(F.col("num"), F.col("den")), safe_ratio(F.col("num"), F.col("den2"))).collect()
    assert got[0][0] is None and math.isclose(got[0][1], math.log(2))
    assert got[1][0] == 0.0 and math.isclose(got[1][1], math.log(7))
    assert got[0][2] == 0.0 and got[1][2] == 0.0 and got[1][3] is None
    assert got[2][0] is None and got[2][3] == 1.5
