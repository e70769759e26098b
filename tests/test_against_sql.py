"""Queries compared with their reference SQL run by DuckDB over the same tables at sf0.01."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from conftest import data_dir
from creditmart.operators import features_sql, loans_sql, profiling_sql, quality_sql, risk_sql
from creditmart.plans import jobs, requests_sql
from creditmart.sources import months_sql

TABLES = ["loan_daily", "customer_attributes", "customer_financials", "feature_clickstream", "backfill_requests"]

CASES = [
    (jobs.bronze_loans_job, months_sql.WINDOW_LOAN_ROWS),
    (jobs.month_spine_job, months_sql.REQUESTED_MONTHS),
    (jobs.silver_loans_job, loans_sql.SILVER_LOAN_ROWS),
    (jobs.gold_labels_job, loans_sql.GOLD_LABEL_ROWS),
    (jobs.label_rate_by_month_job, loans_sql.LABEL_RATE_PER_MONTH),
    (jobs.vintage_bad_rate_job, loans_sql.BAD_RATE_PER_COHORT_AND_MOB),
    (jobs.bad_rate_curve_job, loans_sql.BAD_RATE_PER_MOB),
    (jobs.bad_rate_curve_mob10_job, loans_sql.BAD_RATE_PER_MOB_OF_LOANS_AT_TEN),
    (jobs.labels_at_mob_job, loans_sql.LABELS_OF_SIX_DEFINITIONS),
    (jobs.early_default_signal_job, loans_sql.EARLY_AGAINST_FINAL_DEFAULTS),
    (jobs.arrears_roll_rates_job, loans_sql.MOVES_BETWEEN_ARREARS),
    (jobs.default_rate_by_category_job, features_sql.DEFAULTS_PER_CATEGORY),
    (jobs.months_to_refresh_job, loans_sql.MONTHS_WITH_LATE_ROWS),
    (jobs.refresh_snapshot_job, months_sql.ONE_MONTH_LOAN_ROWS),
    (jobs.snapshot_read_job, loans_sql.SILVER_LOAN_ROWS_OF_ONE_MONTH),
    (jobs.numeric_text_cleaning_job, quality_sql.EXTRACTED_NUMBERS),
    (jobs.credit_history_months_job, quality_sql.CREDIT_HISTORY_IN_MONTHS),
    (jobs.category_cleaning_job, quality_sql.CLEANED_CATEGORIES),
    (jobs.bad_snapshot_dates_job, quality_sql.QUARANTINED_SNAPSHOT_DATES),
    (jobs.duplicate_key_report_job, quality_sql.DUPLICATE_KEYS_PER_SOURCE),
    (jobs.distinct_customers_job, profiling_sql.DISTINCT_RAW_KEYS_PER_MONTH),
    (jobs.customer_overlap_job, profiling_sql.COMMON_KEYS_PER_MONTH),
    (jobs.bronze_features_job, profiling_sql.BRONZE_ROWS_PER_SOURCE_AND_MONTH),
    (jobs.labelled_features_job, risk_sql.LABELLED_FEATURE_ROWS),
    (jobs.weight_of_evidence_job, risk_sql.EVIDENCE_PER_BIN),
    (jobs.customer_retention_job, profiling_sql.COMMON_KEYS_OF_ALL_MONTHS),
    (jobs.stream_feature_refresh_job, features_sql.GOLD_FEATURE_ROWS),
    (jobs.join_coverage_by_month_job, profiling_sql.JOIN_COVERAGE_PER_MONTH),
    (jobs.cleaning_audit_job, profiling_sql.CLEANING_AUDIT_PER_MONTH),
    (jobs.window_silver_features, features_sql.SILVER_FEATURE_ROWS),
    (jobs.gold_features_job, features_sql.GOLD_FEATURE_ROWS),
    (jobs.global_log_features_job, features_sql.GLOBAL_LOG_FEATURE_ROWS),
    (jobs.bronze_csv_roundtrip_job, features_sql.BRONZE_ATTRIBUTE_ROWS),
    (jobs.dataset_shape_job, profiling_sql.STAGE_SHAPES),
    (jobs.missing_values_job, profiling_sql.MISSING_PER_COLUMN),
    (jobs.missing_values_by_month_job, profiling_sql.MISSING_PER_MONTH_AND_COLUMN),
    (jobs.outlier_rule_attrition_job, profiling_sql.RULE_FAILURES_PER_MONTH),
    (jobs.categorical_cardinality_job, profiling_sql.DISTINCT_VALUES_PER_TEXT_COLUMN),
    (jobs.top_values_job, profiling_sql.TOP_TEN_VALUES),
    (jobs.describe_numeric_job, profiling_sql.NUMERIC_SUMMARY),
    (jobs.feature_drift_by_month_job, profiling_sql.NUMERIC_SUMMARY_PER_MONTH),
    (jobs.feature_histograms_job, profiling_sql.SILVER_HISTOGRAMS),
    (jobs.transformed_histograms_job, profiling_sql.TRANSFORMED_HISTOGRAMS),
    (jobs.correlation_pairwise_job, profiling_sql.PAIRWISE_CORRELATIONS),
    (jobs.correlation_complete_rows_job, profiling_sql.COMPLETE_ROW_CORRELATIONS),
    (jobs.store_inspection_job, profiling_sql.GOLD_STORE_SIZES),
    (jobs.backfill_job, profiling_sql.STORE_ROWS_PER_MONTH),
    (jobs.loan_type_parsing_job, quality_sql.PARSED_LOAN_TYPES),
    (jobs.source_schema_check_job, quality_sql.EXPECTED_COLUMN_CHECK),
    (jobs.density_curves_job, profiling_sql.DENSITY_CURVES),
    (jobs.run_backfill_requests_job, requests_sql.STORE_ROWS_AFTER_REQUESTS),
]


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def normalized(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = normalized(con.execute(sql).fetchall())
    got = normalized(job(spark, folder).collect())
    assert same_rows(got, want)


def _sort_key(row):
    return (repr(tuple(None if isinstance(x, float) else x for x in row)),
            tuple(x for x in row if isinstance(x, float)))


def same_rows(got, want, rel=1e-9, abs_=1e-12) -> bool:
    """Equal multisets of rows, floats compared within a relative or absolute tolerance."""
    if len(got) != len(want):
        return False
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        if len(g) != len(w):
            return False
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return False
            elif x != y:
                return False
    return True


ANSI_CASES = [
    (jobs.silver_loans_job, loans_sql.SILVER_LOAN_ROWS),
    (jobs.window_silver_features, features_sql.SILVER_FEATURE_ROWS),
    (jobs.gold_features_job, features_sql.GOLD_FEATURE_ROWS),
    (jobs.numeric_text_cleaning_job, quality_sql.EXTRACTED_NUMBERS),
    (jobs.correlation_pairwise_job, profiling_sql.PAIRWISE_CORRELATIONS),
]


@pytest.mark.parametrize("job,sql", ANSI_CASES, ids=[c[0].__name__ for c in ANSI_CASES])
def test_matches_sql_with_ansi_mode(spark, job, sql):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        test_matches_sql(spark, job, sql, "odd")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
