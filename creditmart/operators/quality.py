"""Data-quality reports on the raw sources: schema checks, quarantined dates,
duplicate keys, and the value maps of the silver cleaning rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.functions import cleaning as cl
from creditmart.functions.dates import parse_snapshot_text
from creditmart.sources import schemas

# Columns each loading job expects per raw source.
EXPECTED_COLUMNS = {
    "loan_daily": schemas.LOAN_REQUIRED,
    "customer_attributes": schemas.ATTRIBUTE_COLUMNS,
    "customer_financials": schemas.FINANCIAL_COLUMNS,
    "feature_clickstream": schemas.CLICKSTREAM_COLUMNS,
}


def source_schema_check(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    """(source, column, present, found_type) for every expected column of every source.

    Reads only the stored schemas (file footers), never the rows.
    """
    rows = []
    for source, expected in EXPECTED_COLUMNS.items():
        fields = {f.name: f.dataType.simpleString() for f in stored[source].schema.fields}
        for column in expected:
            rows.append((source, column, column in fields, fields.get(column)))
    return spark.createDataFrame(rows, "source string, column string, present boolean, found_type string")


def quarantine_reason(date_col, months: list[dt.date]):
    """'unreadable', 'mid_month' or 'out_of_range' for a snapshot date; NULL when a job picks it up."""
    lo, hi = min(months), max(months)
    return (
        F.when(date_col.isNull(), F.lit("unreadable"))
        .when(F.dayofmonth(date_col) != 1, F.lit("mid_month"))
        .when((date_col < F.lit(lo)) | (date_col > F.lit(hi)), F.lit("out_of_range"))
    )


def quarantined_rows(df: DataFrame, months: list[dt.date], is_loan_source: bool = False) -> DataFrame:
    """Source rows no monthly job picks up, with their snapshot text and the reason.

    Loan dates are dates (written as 'YYYY-MM-DD'); feature dates are text
    read as the loading jobs read them.
    """
    if is_loan_source:
        text = F.date_format("snapshot_date", "yyyy-MM-dd")
        reason = quarantine_reason(F.col("snapshot_date"), months)
    else:
        text = F.col("snapshot_date")
        reason = quarantine_reason(parse_snapshot_text("snapshot_date"), months)
    return df.withColumns({"snapshot_text": text, "reason": reason}).where(F.col("reason").isNotNull())


def quarantine_report(quarantined: dict[str, DataFrame]) -> DataFrame:
    """(source, snapshot_text, reason, n_rows) from the quarantined rows of each source."""
    parts = [df.groupBy(F.lit(source).alias("source"), "snapshot_text", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")) for source, df in quarantined.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_snapshot_dates(loans: DataFrame, features: dict[str, DataFrame], months: list[dt.date]) -> DataFrame:
    """(source, snapshot_text, reason, n_rows) for rows no monthly job will pick up."""
    quarantined = {"loan_daily": quarantined_rows(loans, months, is_loan_source=True)}
    for source, df in features.items():
        quarantined[source] = quarantined_rows(df, months)
    return quarantine_report(quarantined)


def duplicate_key_report(source: str, df: DataFrame, key: list) -> DataFrame:
    """(source, n_rows, n_keys, n_repeated_keys, n_conflicting_keys, n_extra_rows).

    Two aggregations: identical rows first collapse to one row with a count
    (grouped by every column, so a hot key's distinct rows spread over many
    tasks), then rows per key are summed with map-side partial aggregation.
    """
    key_cols = [k.alias(f"_k{i}") for i, k in enumerate(key)]
    names = [f"_k{i}" for i in range(len(key))]
    stored = df.select(*key_cols, *df.columns)
    distinct_rows = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct_rows.groupBy(*names).agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("_rows") > 1).alias("n_repeated_keys"),
        F.count_if(F.col("_variants") > 1).alias("n_conflicting_keys"),
    ).select(F.lit(source).alias("source"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
             "n_keys", "n_repeated_keys", "n_conflicting_keys",
             (F.coalesce("n_rows", F.lit(0)) - F.col("n_keys")).cast("long").alias("n_extra_rows"))


def feature_key(df: DataFrame) -> list:
    """Natural key of a feature source: normalised customer key and parsed snapshot date."""
    return [cl.normalize_key("Customer_ID"), parse_snapshot_text("snapshot_date")]


def category_cleaning(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """(column, raw_value, cleaned, n_rows) for every distinct raw categorical value."""
    sources = [("Occupation", attributes), ("Credit_Mix", financials),
               ("Payment_of_Min_Amount", financials), ("Payment_Behaviour", financials)]
    parts = []
    for column, df in sources:
        counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        rule = cl.whitelist_category if column == "Payment_Behaviour" else cl.clean_categorical
        parts.append(counts.select(F.lit(column).alias("column"), "raw_value",
                                   rule(F.col("raw_value")).alias("cleaned"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_type_parsing(financials: DataFrame) -> DataFrame:
    """(Type_of_Loan, Loan_Types, Num_Loan_Types, n_rows) per distinct raw list text."""
    counts = financials.groupBy("Type_of_Loan").agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = counts.withColumn("Loan_Types", cl.parse_loan_types("Type_of_Loan"))
    return parsed.select("Type_of_Loan", "Loan_Types", cl.count_items("Loan_Types").alias("Num_Loan_Types"), "n_rows")


def numeric_text_cleaning(financials: DataFrame) -> DataFrame:
    """Financial rows with the 15 numeric measures extracted as floats (no truncation)."""
    return financials.select("Customer_ID", "snapshot_date",
                             *[cl.extract_number(c).alias(c) for c in schemas.NUMERIC_MEASURES])


def credit_history_months(financials: DataFrame) -> DataFrame:
    """Financial rows with the raw credit history text and its length in months."""
    return financials.select("Customer_ID", "snapshot_date", "Credit_History_Age",
                             cl.credit_history_months("Credit_History_Age").alias("months"))
