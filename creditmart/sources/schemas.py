"""Declared schemas and column lists of every source and store.

Dirty sources are read with declared schemas (never inferred), so a column's
type never depends on the month being loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw loan servicing extract, one row per loan and monthly snapshot.
LOAN_SOURCE = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("Customer_ID", StringType()),
        StructField("loan_start_date", DateType()),
        StructField("tenure", IntegerType()),
        StructField("installment_num", IntegerType()),
        StructField("loan_amt", DoubleType()),
        StructField("due_amt", DoubleType()),
        StructField("paid_amt", DoubleType()),
        StructField("overdue_amt", DoubleType()),
        StructField("balance", DoubleType()),
        StructField("snapshot_date", DateType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# The loan columns every loan job requires; loaded_at is optional.
LOAN_REQUIRED = [f.name for f in LOAN_SOURCE.fields if f.name != "loaded_at"]
LOAN_AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

ATTRIBUTE_COLUMNS = ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date"]

# The twenty financial measures, in source order.
FINANCIAL_MEASURES = [
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Type_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Credit_Mix",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Credit_History_Age",
    "Payment_of_Min_Amount",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Payment_Behaviour",
    "Monthly_Balance",
]
FINANCIAL_COLUMNS = ["Customer_ID", *FINANCIAL_MEASURES, "snapshot_date"]

CLICK_FEATURES = [f"fe_{i}" for i in range(1, 21)]
CLICKSTREAM_COLUMNS = ["Customer_ID", "snapshot_date", *CLICK_FEATURES]

ATTRIBUTE_SOURCE = StructType([StructField(c, StringType()) for c in ATTRIBUTE_COLUMNS])
FINANCIAL_SOURCE = StructType([StructField(c, StringType()) for c in FINANCIAL_COLUMNS])
CLICKSTREAM_SOURCE = StructType(
    [StructField("Customer_ID", StringType()), StructField("snapshot_date", StringType())]
    + [StructField(c, IntegerType()) for c in CLICK_FEATURES]
)

# Financial measures that are numbers written as dirty text.
NUMERIC_MEASURES = [
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Monthly_Balance",
]
# Columns cleaned by number extraction in the silver layer (Age plus the measures).
CLEANED_NUMERIC = ["Age", *NUMERIC_MEASURES]

# Cleaned numbers stored as integers (truncated toward zero); the rest are float.
INTEGER_FEATURES = [
    "Age",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Num_Credit_Inquiries",
]

CATEGORICAL_FEATURES = ["Occupation", "Credit_Mix", "Payment_of_Min_Amount"]


def _silver_feature_fields() -> list[StructField]:
    fields = [
        StructField("Customer_ID", StringType()),
        StructField("Age", IntegerType()),
        StructField("Occupation", StringType()),
    ]
    for name in FINANCIAL_MEASURES:
        if name in INTEGER_FEATURES:
            fields.append(StructField(name, IntegerType()))
        elif name in ("Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"):
            fields.append(StructField(name, StringType()))
        else:
            fields.append(StructField(name, FloatType()))
    fields += [StructField(c, FloatType()) for c in CLICK_FEATURES]
    fields += [
        StructField("Loan_Types", ArrayType(StringType())),
        StructField("Num_Loan_Types", IntegerType()),
        StructField("snapshot_date", DateType()),
    ]
    return fields


SILVER_FEATURES = StructType(_silver_feature_fields())
SILVER_FEATURE_COLUMNS = SILVER_FEATURES.fieldNames()
SILVER_NUMERIC = [
    f.name for f in SILVER_FEATURES.fields if isinstance(f.dataType, (IntegerType, FloatType))
]

SILVER_LOANS = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("Customer_ID", StringType()),
        StructField("loan_start_date", DateType()),
        StructField("tenure", IntegerType()),
        StructField("installment_num", IntegerType()),
    ]
    + [StructField(c, FloatType()) for c in LOAN_AMOUNTS]
    + [
        StructField("snapshot_date", DateType()),
        StructField("loaded_at", TimestampType()),
        StructField("mob", IntegerType()),
        StructField("installments_missed", IntegerType()),
        StructField("first_missed_date", DateType()),
        StructField("dpd", IntegerType()),
    ]
)

GOLD_LABELS = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("Customer_ID", StringType()),
        StructField("label", IntegerType()),
        StructField("label_def", StringType()),
        StructField("snapshot_date", DateType()),
    ]
)

# Measures turned into ln(1 + x) features.
LOG_FEATURES = [
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Outstanding_Debt",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Num_Credit_Inquiries",
]

# Raw money columns and one log column dropped from gold as collinear.
COLLINEAR_DROP = [
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Monthly_Balance",
    "Amount_invested_monthly",
    "Outstanding_Debt",
    "Total_EMI_per_month",
    "Monthly_Inhand_Salary_log",
]

# Ratio features: name, numerator, denominator.
FINANCIAL_RATIOS = [
    ("Debt_to_Income_Ratio", "Outstanding_Debt", "Annual_Income"),
    ("EMI_to_Income_Ratio", "Total_EMI_per_month", "Monthly_Inhand_Salary"),
    ("Invest_to_Income_Ratio", "Amount_invested_monthly", "Monthly_Inhand_Salary"),
    ("Credit_Inquiry_to_Loan_Ratio", "Num_Credit_Inquiries", "Num_of_Loan"),
]

TRANSFORMED_NUMERIC = SILVER_NUMERIC + [f"{c}_log" for c in LOG_FEATURES] + ["Monthly_Balance_log"]
COLLINEARITY_FEATURES = [c for c in TRANSFORMED_NUMERIC if c not in COLLINEAR_DROP]


def enforce_types(df, schema: StructType, lenient: bool = False):
    """Cast the columns named in ``schema`` to their types with ``try_cast``.

    Strict mode (``lenient=False``) requires every column and raises on a
    missing one; lenient mode skips absent columns.  Columns not in the
    schema pass through unchanged.  Unreadable values become NULL whatever
    the session's ANSI setting.
    """
    from pyspark.sql import functions as F

    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing and not lenient:
        raise ValueError(f"missing columns: {missing}")
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields if f.name in df.columns}
    return df.withColumns(casts)


def simple_type(data_type) -> str:
    """Spark's short type name: string, int, double, date, timestamp, ..."""
    return data_type.simpleString()


def _dated(source: StructType) -> StructType:
    """A feature source schema with snapshot_date parsed to a date."""
    return StructType(
        [StructField(f.name, DateType()) if f.name == "snapshot_date" else f for f in source.fields]
    )


BRONZE_ATTRIBUTES = _dated(ATTRIBUTE_SOURCE)
BRONZE_FINANCIALS = _dated(FINANCIAL_SOURCE)
BRONZE_CLICKSTREAM = _dated(CLICKSTREAM_SOURCE)

GOLD_FEATURES = StructType(
    [f for f in SILVER_FEATURES.fields if f.name not in COLLINEAR_DROP]
    + [StructField(f"{n}_log", DoubleType()) for n in LOG_FEATURES if f"{n}_log" not in COLLINEAR_DROP]
    + [StructField("Monthly_Balance_log", DoubleType())]
    + [StructField(name, DoubleType()) for name, _, _ in FINANCIAL_RATIOS]
    + [StructField("is_employed", IntegerType())]
)
GLOBAL_LOG_FEATURES = StructType(
    SILVER_FEATURES.fields
    + [StructField(f"{n}_log", DoubleType()) for n in LOG_FEATURES]
    + [StructField("Monthly_Balance_log", DoubleType())]
)


class MissingColumnsError(ValueError):
    """A loan source lacks a column that every loan job needs."""


def check_loan_columns(df: DataFrame) -> None:
    """Raise when a loan source lacks a column the loan jobs need."""
    missing = [c for c in LOAN_REQUIRED if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"loan source lacks required columns: {missing}")
