"""Runnable datamart jobs.

Each job takes a SparkSession and the folder holding the raw source tables
(``loan_daily``, ``customer_attributes``, ``customer_financials``,
``feature_clickstream``, ``backfill_requests`` as Parquet) and returns a
DataFrame.  Jobs that build stores write them under a fresh folder in the
cluster's shared working folder (see :mod:`creditmart.sources.paths`) and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import collinearity, loans, profiling, quality, risk
from creditmart.operators import features as feat
from creditmart.plans import backfill as bf
from creditmart.plans.warehouse import Warehouse
from creditmart.sources import readers, schemas, sinks
from creditmart.sources.months import month_list, month_spine
from creditmart.sources.paths import new_work_dir
from creditmart.streaming import landing

# The datamart's snapshot window: first-of-month dates 2023-01-01 .. 2024-12-01.
WINDOW_START = "2023-01-01"
WINDOW_END = "2024-12-01"
WINDOW = month_list(WINDOW_START, WINDOW_END)


def window_months() -> list[dt.date]:
    """The first-of-month dates of the datamart's window."""
    return list(WINDOW)


# --- source rows of the window ------------------------------------------------------


def window_loans(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Raw loan rows dated exactly on a window month."""
    return readers.loan_rows_in_months(readers.read_source(spark, sources_dir, "loan_daily"), WINDOW)


def window_feature_source(spark: SparkSession, sources_dir: str, table: str) -> DataFrame:
    """Rows of one feature source whose parsed snapshot date is a window month."""
    return readers.feature_rows_in_months(readers.read_source(spark, sources_dir, table), WINDOW)


def window_silver_loans(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Silver loan rows of the window, computed from the raw loan rows."""
    return loans.silver_loans(window_loans(spark, sources_dir))


def window_joined_features(spark: SparkSession, sources_dir: str,
                           hot_key_rows: int | None = feat.HOT_KEY_ROWS) -> DataFrame:
    """Attribute rows of the window joined with financial and clickstream rows, before cleaning."""
    return feat.join_feature_sources(
        window_feature_source(spark, sources_dir, "customer_attributes"),
        window_feature_source(spark, sources_dir, "customer_financials"),
        window_feature_source(spark, sources_dir, "feature_clickstream"),
        hot_key_rows,
    )


def window_silver_features(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Silver feature rows of the window, computed from the raw feature sources."""
    return feat.clean_features(window_joined_features(spark, sources_dir))


def stored_silver_features(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Silver feature rows of the window written once to the shared work folder.

    Reports that pass over the rows several times (moments, then
    quantiles; ranges, then bins; ...) read this table instead of joining
    and cleaning the sources again for every pass.
    """
    return sinks.materialize(window_silver_features(spark, sources_dir),
                             new_work_dir(spark, "silver_features_table"))


def stored_global_log_features(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Bounded, log-transformed rows of the written silver table (balance shift over all months)."""
    return feat.global_log_features(stored_silver_features(spark, sources_dir))


# --- store-building jobs ---------------------------------------------------------------


def _built(spark: SparkSession, sources_dir: str, name: str, stores: list[str]) -> Warehouse:
    root = new_work_dir(spark, name)
    bf.backfill(spark, sources_dir, root, WINDOW_START, WINDOW_END, resume=False, stores=stores)
    return Warehouse(spark, root, sources_dir)


def bronze_loans_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Copy the window's raw loan rows into the bronze loan store; return the store."""
    return _built(spark, sources_dir, "bronze_loans", ["bronze_loans"]).read("bronze_loans")


def bronze_features_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Copy the window's feature rows into three bronze stores; rows per source and month."""
    stores = ["bronze_attributes", "bronze_financials", "bronze_clickstream"]
    wh = _built(spark, sources_dir, "bronze_features", stores)
    counts = wh.store_counts(stores)
    return counts.select(
        F.regexp_replace("store", "^bronze_", "").alias("source"), "snapshot_date", "n_rows"
    )


def silver_loans_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Bronze then silver loan stores for the window; return the silver store."""
    wh = _built(spark, sources_dir, "silver_loans", ["bronze_loans", "silver_loans"])
    return wh.read("silver_loans")


def silver_features_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Bronze feature stores, then the silver feature store and its audit; return silver."""
    wh = _built(spark, sources_dir, "silver_features",
                ["bronze_attributes", "bronze_financials", "bronze_clickstream", "silver_features"])
    return wh.read("silver_features")


def gold_labels_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Bronze, silver and gold label stores for the window; return the label store."""
    wh = _built(spark, sources_dir, "gold_labels", ["bronze_loans", "silver_loans", "gold_labels"])
    return wh.read("gold_labels")


def gold_features_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Bronze, silver and gold feature stores for the window; return the gold feature store."""
    wh = _built(spark, sources_dir, "gold_features",
                ["bronze_attributes", "bronze_financials", "bronze_clickstream",
                 "silver_features", "gold_features"])
    return wh.read("gold_features")


def backfill_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Build all eight stores for the window in one run; rows per store and month."""
    root = new_work_dir(spark, "backfill")
    bf.backfill(spark, sources_dir, root, WINDOW_START, WINDOW_END, resume=False)
    return Warehouse(spark, root, sources_dir).store_counts()


def run_backfill_requests_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Serve every filed rebuild request in filing order; rows per store and month after."""
    root = new_work_dir(spark, "requests")
    requests = readers.read_table(spark, sources_dir, "backfill_requests")
    bf.serve_requests(spark, sources_dir, root, requests)
    return Warehouse(spark, root, sources_dir).store_counts()


REFRESH_MONTH = "2024-06-01"


def refresh_snapshot_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Backfill bronze loans, then reload one month; return that month as stored."""
    root = new_work_dir(spark, "refresh")
    bf.backfill(spark, sources_dir, root, WINDOW_START, WINDOW_END, resume=False, stores=["bronze_loans"])
    bf.refresh_snapshot(spark, sources_dir, root, REFRESH_MONTH)
    return Warehouse(spark, root, sources_dir).read("bronze_loans", [dt.date.fromisoformat(REFRESH_MONTH)])


def snapshot_read_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Build the silver loan store, then read one month back through partition pruning."""
    wh = _built(spark, sources_dir, "snapshot_read", ["bronze_loans", "silver_loans"])
    return readers.snapshot_scan(spark, wh.path("silver_loans"), schemas.SILVER_LOANS, REFRESH_MONTH)


def month_spine_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """First-of-month dates covered by each filed rebuild request."""
    return month_spine(readers.read_table(spark, sources_dir, "backfill_requests"))


# --- loan reports ----------------------------------------------------------------------------


def bad_rate_curve_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Share of loan snapshots 30+ days past due per month on book, loans booked before 2024."""
    return loans.bad_rate_curve(window_silver_loans(spark, sources_dir))


def vintage_bad_rate_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Share of loan snapshots 30+ days past due per booking-month cohort and month on book."""
    return loans.vintage_bad_rate(window_silver_loans(spark, sources_dir))


def label_rate_by_month_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Labelled loans, defaults and default share per snapshot month."""
    return loans.label_rate_by_month(loans.gold_labels(window_silver_loans(spark, sources_dir)))


LAST_BACKFILL_AT = "2025-01-01T00:00:00+00:00"


def months_to_refresh_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Window months with loan rows loaded after the last full backfill (2025-01-01 UTC)."""
    loans_df = readers.read_source(spark, sources_dir, "loan_daily")
    return loans.months_to_refresh(loans_df, LAST_BACKFILL_AT, WINDOW)


LABEL_DEFINITIONS = [(dpd, mob) for dpd in (30, 60, 90) for mob in (6, 10)]


def labels_at_mob_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Labels under six default definitions, written to a store of their own beside the label store."""
    wh = _built(spark, sources_dir, "label_definitions", ["bronze_loans", "silver_loans"])
    path = f"{wh.root}/gold/label_definitions"
    sinks.write_months(loans.labels_by_definition(wh.read("silver_loans", WINDOW), LABEL_DEFINITIONS), path, WINDOW,
                       rebalance=False)
    return readers.read_store(spark, path, schemas.GOLD_LABELS)


def bad_rate_curve_mob10_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The bad-rate curve over only the loans that were seen at installment 10."""
    return loans.bad_rate_curve(loans.seen_at_installment(window_silver_loans(spark, sources_dir), 10))


def early_default_signal_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """How well arrears at months on book 0 to 9 foretell those at month 10."""
    return loans.early_default_signal(window_silver_loans(spark, sources_dir))


def arrears_roll_rates_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Monthly moves of loans between numbers of missed installments."""
    return loans.arrears_roll_rates(window_silver_loans(spark, sources_dir))


def default_rate_by_category_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Build the label and feature stores, then the share of defaults per customer category."""
    wh = _built(spark, sources_dir, "risk_report", None)
    return loans.default_rate_by_category(wh.read("gold_labels"), wh.read("gold_features"),
                                          ["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"])


def refresh_feature_snapshot_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Backfill the bronze feature stores, reload one month of each; return that month of all three."""
    wh = _built(spark, sources_dir, "refresh_features", bf.BRONZE_FEATURE_STORES)
    bf.refresh_feature_snapshot(spark, sources_dir, wh.root, REFRESH_MONTH)
    month = [dt.date.fromisoformat(REFRESH_MONTH)]
    parts = [wh.read(store, month).withColumn("source", F.lit(store.removeprefix("bronze_")))
             for store in bf.BRONZE_FEATURE_STORES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    values = [c for c in out.columns if c not in ("source", "Customer_ID", "snapshot_date")]
    return out.select("source", "Customer_ID", *values, "snapshot_date")


# --- feature-store analysis ---------------------------------------------------------------------

def global_log_features_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Bounds and log features over all months, balance shifted by the all-month minimum."""
    return feat.global_log_features(stored_silver_features(spark, sources_dir))


def dataset_shape_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows and columns of the silver rows, the bounded rows and the transformed rows."""
    return profiling.dataset_shape(window_silver_features(spark, sources_dir),
                                   len(schemas.GLOBAL_LOG_FEATURES.fields))


def top_values_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten most frequent values of each categorical feature and of the loan-product items."""
    cols = ["Occupation", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]
    return profiling.top_values(window_silver_features(spark, sources_dir), cols, ["Loan_Types"])


def missing_values_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """NULL (or NaN) count of every silver feature column, most missing first."""
    return profiling.missing_values(window_silver_features(spark, sources_dir))


def missing_values_by_month_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """NULL (or NaN) count of every silver feature column per month."""
    return profiling.missing_values_by_month(window_silver_features(spark, sources_dir))


def describe_numeric_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """n, mean, sample stddev, min, exact quartiles and max of every numeric silver column."""
    return profiling.describe_numeric(stored_silver_features(spark, sources_dir), schemas.SILVER_NUMERIC)


def describe_numeric_approx_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The same summary with approximate quartiles, for very large stores."""
    return profiling.describe_numeric(stored_silver_features(spark, sources_dir), schemas.SILVER_NUMERIC,
                                      approximate=True)


def feature_drift_by_month_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per-month n, mean, stddev, min and max of every numeric silver column."""
    return profiling.feature_drift_by_month(stored_silver_features(spark, sources_dir), schemas.SILVER_NUMERIC)


CATEGORICAL_PROFILE = ["Customer_ID", "Occupation", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount",
                       "Payment_Behaviour", "snapshot_date"]


def categorical_cardinality_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct non-NULL values of each text column of the silver rows."""
    return profiling.categorical_cardinality(window_silver_features(spark, sources_dir), CATEGORICAL_PROFILE)


def feature_histograms_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Thirty equal-width bins of every numeric silver column."""
    return profiling.histograms(stored_silver_features(spark, sources_dir), schemas.SILVER_NUMERIC)


def transformed_histograms_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Thirty equal-width bins of every numeric column after bounds and log transforms."""
    return profiling.histograms(stored_global_log_features(spark, sources_dir), schemas.TRANSFORMED_NUMERIC,
                                finite_only=True)


def density_curves_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Exact Gaussian kernel densities of the transformed numeric columns on a 200-point grid."""
    return profiling.density_curves(stored_global_log_features(spark, sources_dir), schemas.TRANSFORMED_NUMERIC)


def density_curves_binned_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The same densities from pre-binned values, for very large stores."""
    return profiling.density_curves_binned(stored_global_log_features(spark, sources_dir),
                                           schemas.TRANSFORMED_NUMERIC)


def correlation_pairwise_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Pearson correlation of every pair of transformed numeric columns, pairwise-complete rows."""
    return collinearity.correlation_matrix(stored_global_log_features(spark, sources_dir),
                                           schemas.TRANSFORMED_NUMERIC)


def correlation_complete_rows_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Pearson correlation matrix of the collinearity features on complete rows."""
    return collinearity.correlation_matrix(stored_global_log_features(spark, sources_dir),
                                           schemas.COLLINEARITY_FEATURES, complete_rows=True)


def vif_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Variance inflation factor of each collinearity feature, plus the intercept row."""
    return collinearity.vif(stored_global_log_features(spark, sources_dir), schemas.COLLINEARITY_FEATURES)


def outlier_rule_attrition_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows failing each plausibility bound, and all of them, per month."""
    return profiling.outlier_rule_attrition(window_silver_features(spark, sources_dir))


def cleaning_audit_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Values changed by number extraction, and NULLs after it, per month and column."""
    return feat.cleaning_audit(*[window_feature_source(spark, sources_dir, table) for table in readers.FEATURE_SOURCES.values()])


def join_coverage_by_month_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Attribute rows per month with financial / clickstream matches, and the joined row count."""
    return profiling.join_coverage_by_month(
        window_feature_source(spark, sources_dir, "customer_attributes"),
        window_feature_source(spark, sources_dir, "customer_financials"),
        window_feature_source(spark, sources_dir, "feature_clickstream"),
    )


# --- sources: keys, dates, cleaning maps ---------------------------------------------------------


def _window_sources(spark: SparkSession, sources_dir: str) -> dict[str, DataFrame]:
    return {short: window_feature_source(spark, sources_dir, table)
            for short, table in readers.FEATURE_SOURCES.items()}


def distinct_customers_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct raw customer keys per feature source and month."""
    return profiling.distinct_keys_by_month(_window_sources(spark, sources_dir))


def distinct_customers_approx_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Approximate distinct customer keys per feature source and month (exact when small)."""
    return profiling.distinct_keys_by_month(_window_sources(spark, sources_dir), approximate=True)


def customer_overlap_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Normalised customer keys per month in clickstream, in attributes, and in both."""
    return profiling.customer_overlap(
        window_feature_source(spark, sources_dir, "feature_clickstream"),
        window_feature_source(spark, sources_dir, "customer_attributes"),
        WINDOW,
    )


def customer_retention_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Customers of each feature source and month that any other source or month holds too."""
    return profiling.customer_retention({name: window_feature_source(spark, sources_dir, table)
                                         for name, table in readers.FEATURE_SOURCES.items()})


def bad_snapshot_dates_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Source rows whose snapshot date no monthly job picks up, by source, text and reason.

    The rows themselves are kept apart in a quarantine store per source
    (all their columns, the snapshot text and the reason), and the report is
    counted from what was written there.
    """
    root = new_work_dir(spark, "quarantine")
    written = {}
    for table in ("loan_daily", *readers.FEATURE_SOURCES.values()):
        rows = quality.quarantined_rows(readers.read_source(spark, sources_dir, table), WINDOW,
                                        is_loan_source=table == "loan_daily")
        written[table] = sinks.materialize(rows, f"{root}/quarantine/{table}")
    return quality.quarantine_report(written)


def duplicate_key_report_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Repeated and conflicting natural keys in each raw source."""
    loans_df = readers.read_source(spark, sources_dir, "loan_daily")
    out = quality.duplicate_key_report("loan_daily", loans_df, [F.col("loan_id"), F.col("snapshot_date")])
    for table in readers.FEATURE_SOURCES.values():
        df = readers.read_source(spark, sources_dir, table)
        out = out.unionByName(quality.duplicate_key_report(table, df, quality.feature_key(df)))
    return out


def source_schema_check_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Presence and stored type of every column each loading job expects."""
    stored = {t: readers.read_table(spark, sources_dir, t) for t in quality.EXPECTED_COLUMNS}
    return quality.source_schema_check(spark, stored)


def category_cleaning_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Cleaned category and row count of every distinct raw categorical value."""
    return quality.category_cleaning(readers.read_source(spark, sources_dir, "customer_attributes"),
                                     readers.read_source(spark, sources_dir, "customer_financials"))


def loan_type_parsing_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Parsed product list and its length for every distinct loan-product text."""
    return quality.loan_type_parsing(readers.read_source(spark, sources_dir, "customer_financials"))


def numeric_text_cleaning_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Financial rows with the numeric measures extracted from their text as floats."""
    return quality.numeric_text_cleaning(readers.read_source(spark, sources_dir, "customer_financials"))


def credit_history_months_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Financial rows with the credit history text and its length in months."""
    return quality.credit_history_months(readers.read_source(spark, sources_dir, "customer_financials"))


# --- risk studies ---------------------------------------------------------------------------------


def labelled_features_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Write every label with the features known when its loan was booked to a store by month; return the store."""
    wh = _built(spark, sources_dir, "labelled", None)
    rows = risk.labelled_features(wh.read("gold_labels"), wh.read("gold_features"))
    path = f"{wh.root}/gold/labelled_features"
    sinks.write_months(rows, path, WINDOW)
    return readers.read_store(spark, path, rows.schema)


def weight_of_evidence_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """How strongly each customer feature separates defaulted from sound loans."""
    return risk.weight_of_evidence(labelled_features_job(spark, sources_dir))


# --- exports and layouts ------------------------------------------------------------------------------

def bronze_csv_roundtrip_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Write the bronze attribute rows as headed CSV per month, read them back with a declared schema."""
    root = new_work_dir(spark, "bronze_csv")
    wh = Warehouse(spark, root, sources_dir)
    rows = wh.bronze_rows("bronze_attributes", WINDOW)
    path = f"{root}/bronze/attributes_csv"
    sinks.write_csv_months(rows, path, WINDOW)
    return readers.read_csv_strings(spark, path, schemas.BRONZE_ATTRIBUTES).select(*schemas.ATTRIBUTE_COLUMNS)


def export_features_csv(silver: DataFrame, path: str) -> None:
    """One headed CSV data set of silver rows; list columns as JSON arrays."""
    sinks.write_csv(silver.withColumn("Loan_Types", F.to_json("Loan_Types")), path)


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export of :func:`export_features_csv` back with the silver types."""
    fields = [schemas.StructField("Loan_Types", schemas.StringType()) if f.name == "Loan_Types" else f
              for f in schemas.SILVER_FEATURES.fields]
    raw = readers.read_csv_strings(spark, path, schemas.StructType(fields))
    return raw.withColumn("Loan_Types", F.from_json("Loan_Types", "array<string>"))


def feature_store_csv_export_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Export all silver feature rows as one CSV data set and read the export back."""
    root = new_work_dir(spark, "feature_export")
    export_features_csv(window_silver_features(spark, sources_dir), f"{root}/silver_features_csv")
    return read_features_csv(spark, f"{root}/silver_features_csv")


def write_dated_folders(df: DataFrame, root: str, prefix: str) -> None:
    """Write rows as one folder per month named ``{prefix}_YYYY_MM_DD``, without the date column.

    A single write: the folder name is a partition value, so months are
    written in parallel, after rows are brought together by month.
    """
    named = df.withColumn("_folder", F.concat(F.lit(prefix + "_"), F.date_format("snapshot_date", "yyyy_MM_dd")))
    named.drop("snapshot_date").hint("rebalance", "_folder").write.mode("overwrite").partitionBy("_folder").parquet(root)


def read_dated_folders(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read every file under ``root`` and recover snapshot_date from its path."""
    no_date = schemas.StructType([f for f in schema.fields if f.name != "snapshot_date"])
    raw = spark.read.schema(no_date).option("recursiveFileLookup", True).parquet(root)
    return readers.snapshot_from_path(raw).select(*schema.fieldNames())


def snapshot_from_path_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Silver rows written as dated folders without a date column, read back with the date recovered from the path."""
    root = new_work_dir(spark, "dated_folders")
    write_dated_folders(window_silver_features(spark, sources_dir), root, "silver_feature_store")
    return read_dated_folders(spark, root, schemas.SILVER_FEATURES)


def store_inspection_job(spark: SparkSession, sources_dir: str, show: bool = True) -> DataFrame:
    """Size of the gold label and feature stores, after showing a stable preview of each."""
    wh = _built(spark, sources_dir, "store_inspection", None)
    rows = []
    for name in ("gold_labels", "gold_features"):
        df = wh.read(name)
        if show:
            profiling.preview(df, 20).show(truncate=False)
        size = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("snapshot_date").alias("n_months"))
        rows.append(size.select(F.lit(name).alias("store"), "n_rows", "n_months",
                                F.lit(len(df.columns)).alias("n_columns")))
    return rows[0].unionByName(rows[1])


def feature_eda_report_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Whole exploratory profile of the silver feature store in one long table.

    (section, column, metric, value, label): shape, types, missing values,
    numeric summaries, cardinalities, top categories, 30-bin histograms,
    pairwise correlations of the transformed features, and VIF.
    """
    silver = stored_silver_features(spark, sources_dir)
    transformed = feat.global_log_features(silver)
    parts = []

    def add(df, section, column, metric, value, label=None):
        """Append rows as (section, column, metric, value, label); ``metric`` may be a Column."""
        metric_col = metric if not isinstance(metric, str) else F.lit(metric)
        parts.append(df.select(
            F.lit(section).alias("section"), F.col(column).cast("string").alias("column"),
            metric_col.cast("string").alias("metric"), F.col(value).cast("double").alias("value"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        ))

    add(profiling.dataset_shape(silver, len(transformed.columns)), "shape", "stage", "n_rows", "n_rows")
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in silver.schema.fields],
                                  "name string, type string").withColumn("v", F.lit(None).cast("double"))
    add(types, "types", "name", "type", "v", "type")
    add(profiling.missing_values(silver), "missing", "column", "n_missing", "n_missing")
    desc = profiling.describe_numeric(silver, schemas.SILVER_NUMERIC)
    long_desc = desc.unpivot(["column"], ["n", "mean", "stddev", "min", "p25", "p50", "p75", "max"], "metric", "value")
    add(long_desc, "describe", "column", F.col("metric"), "value")
    add(profiling.categorical_cardinality(silver, CATEGORICAL_PROFILE), "cardinality", "column", "n_unique", "n_unique")
    tops = profiling.top_values(silver, ["Occupation", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount",
                                         "Payment_Behaviour"], ["Loan_Types"])
    add(tops, "top_values", "column", F.concat(F.lit("rank_"), F.col("rank").cast("string")), "n", "value")
    hist = profiling.histograms(silver, schemas.SILVER_NUMERIC)
    add(hist.withColumn("range", F.format_string("[%s, %s)", "lo", "hi")), "histogram", "column",
        F.concat(F.lit("bin_"), F.col("bin").cast("string")), "n", "range")
    corr = collinearity.correlation_matrix(transformed, schemas.TRANSFORMED_NUMERIC)
    add(corr, "correlation", "a", F.col("b"), "r")
    add(collinearity.vif(transformed, schemas.COLLINEARITY_FEATURES), "vif", "feature", "vif", "vif")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- streaming ------------------------------------------------------------------------------------


def stream_bronze_loans_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Land loan_daily as a stream into a bronze loan store; return the store once caught up."""
    root = new_work_dir(spark, "stream_loans")
    q = landing.land_bronze_loans(spark, readers.table_path(sources_dir, "loan_daily"),
                                  f"{root}/bronze/loan_daily", f"{root}/_checkpoints/bronze_loans", WINDOW)
    q.awaitTermination()
    return readers.read_store(spark, f"{root}/bronze/loan_daily", schemas.LOAN_SOURCE)


def stream_clickstream_bronze_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Land feature_clickstream as a stream into a bronze clickstream store."""
    root = new_work_dir(spark, "stream_clicks")
    q = landing.land_bronze_clickstream(spark, readers.table_path(sources_dir, "feature_clickstream"),
                                        f"{root}/bronze/clickstream", f"{root}/_checkpoints/bronze_clickstream",
                                        WINDOW)
    q.awaitTermination()
    return readers.read_store(spark, f"{root}/bronze/clickstream", schemas.BRONZE_CLICKSTREAM)


def stream_label_refresh_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Refresh silver loans and gold labels from streamed loan rows; return the label store."""
    root = new_work_dir(spark, "stream_labels")
    q = landing.refresh_labels(spark, readers.table_path(sources_dir, "loan_daily"), root,
                               f"{root}/_checkpoints/labels", WINDOW)
    q.awaitTermination()
    return readers.read_store(spark, f"{root}/gold/label_store", schemas.GOLD_LABELS)


def stream_feature_refresh_job(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Keep the silver and gold feature stores current from streams of the three feature sources; return the gold store."""
    root = new_work_dir(spark, "stream_features")
    paths = {table: readers.table_path(sources_dir, table) for table in readers.FEATURE_SOURCES.values()}
    landing.refresh_features(spark, paths, root, f"{root}/_checkpoints/features", WINDOW).awaitTermination()
    return Warehouse(spark, root, sources_dir).read("gold_features")
