"""Readers for the raw sources and the partitioned stores.

Raw sources are read with declared schemas.  Feature sources carry their
snapshot date as text; :func:`feature_rows_in_months` parses it and keeps the
rows of the requested months, with a coarse text-range predicate that Parquet
can use to skip row groups before the exact parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmart.functions.dates import parse_snapshot_text
from creditmart.sources import schemas
from creditmart.sources.months import in_months
from creditmart.sources.paths import path_exists

SOURCE_SCHEMAS = {
    "loan_daily": schemas.LOAN_SOURCE,
    "customer_attributes": schemas.ATTRIBUTE_SOURCE,
    "customer_financials": schemas.FINANCIAL_SOURCE,
    "feature_clickstream": schemas.CLICKSTREAM_SOURCE,
}

FEATURE_SOURCES = {
    "attributes": "customer_attributes",
    "financials": "customer_financials",
    "clickstream": "feature_clickstream",
}


def table_path(sources_dir: str, table: str) -> str:
    """Path of a source table's Parquet file in the sources folder."""
    return f"{sources_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, sources_dir: str, table: str) -> DataFrame:
    """One raw source table with its declared schema (no inference).

    A declared schema fills columns that the files lack with NULL, so the loan
    table's own columns are checked first; MissingColumnsError if one is absent.
    """
    if table == "loan_daily":
        schemas.check_loan_columns(read_table(spark, sources_dir, table))
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(table_path(sources_dir, table))


def read_table(spark: SparkSession, sources_dir: str, table: str) -> DataFrame:
    """Any table of the sources folder with the schema stored in its files."""
    return spark.read.parquet(table_path(sources_dir, table))


def loan_rows_in_months(loans: DataFrame, months: list[dt.date]) -> DataFrame:
    """Loan rows dated exactly on one of the months (mid-month rows are left out)."""
    return loans.where(in_months("snapshot_date", months))


def with_feature_date(df: DataFrame) -> DataFrame:
    """Replace the text snapshot_date by its parsed date (NULL when unreadable)."""
    return df.withColumn("snapshot_date", parse_snapshot_text("snapshot_date"))


def feature_rows_in_months(df: DataFrame, months: list[dt.date]) -> DataFrame:
    """Rows of a feature source whose parsed snapshot date is one of the months."""
    if not months:
        return with_feature_date(df).where(F.lit(False))
    lo, hi = min(months), max(months) + dt.timedelta(days=1)
    # Text dates that parse into [lo, hi) sort between these two strings.
    coarse = (F.col("snapshot_date") >= lo.isoformat()) & (F.col("snapshot_date") < hi.isoformat())
    return with_feature_date(df.where(coarse)).where(in_months("snapshot_date", months))


def read_store(spark: SparkSession, path: str, schema: StructType,
               months: list[dt.date] | None = None) -> DataFrame:
    """A snapshot-partitioned Parquet store; empty with ``schema`` if never written.

    With ``months`` only those partitions are listed and read.
    """
    if not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if months is not None:
        df = df.where(in_months("snapshot_date", months))
    return df


def snapshot_scan(spark: SparkSession, path: str, schema: StructType, snapshot: dt.date | str) -> DataFrame:
    """One month of a store, read through partition pruning."""
    if isinstance(snapshot, str):
        snapshot = dt.date.fromisoformat(snapshot)
    return read_store(spark, path, schema, [snapshot])


def read_csv_strings(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV written by :func:`creditmart.sources.sinks.write_csv_months`.

    Unquoted empty fields read as NULL and quoted empty fields as empty text,
    so NULL and '' stay apart; spaces are kept; fields may span lines.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headed CSV with doubled-quote escaping; types inferred only when no schema is given.

    Inference costs an extra pass over the files, and a column's inferred
    type can change from one file to the next, so jobs pass a schema.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def snapshot_from_path(df: DataFrame) -> DataFrame:
    """Add snapshot_date from the last YYYY_MM_DD in each row's file path."""
    path = F.col("_metadata.file_path")
    found = F.regexp_extract(path, r".*([0-9]{4}_[0-9]{2}_[0-9]{2})", 1)
    return df.withColumn(
        "snapshot_date", F.when(found != "", F.try_to_date(found, "yyyy_MM_dd"))
    )
