"""Reference SQL (DuckDB, over the source tables as views) for the cleaning maps and source checks."""

# Feature snapshot text -> date: 'YYYY-MM-DD', optionally a space and a time of day; else NULL.
_FEATURE_DATE = (
    "TRY_CAST(NULLIF(regexp_extract({c}, "
    "'^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?$', 1), '') AS DATE)"
)


def feature_date(column: str) -> str:
    """SQL reading a feature snapshot text column as a date (NULL when unreadable)."""
    return _FEATURE_DATE.format(c=column)


_NUMBER = "TRY_CAST(NULLIF(regexp_extract({c}, '-?[0-9]+\\.?[0-9]*', 0), '') AS FLOAT) AS {c}"

_MEASURES = [
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
    "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio", "Total_EMI_per_month",
    "Amount_invested_monthly", "Monthly_Balance",
]

# The 15 numeric financial measures as the first number in their text, as FLOAT.
EXTRACTED_NUMBERS = (
    "SELECT Customer_ID, snapshot_date, "
    + ", ".join(_NUMBER.format(c=c) for c in _MEASURES)
    + " FROM customer_financials"
)

# Credit history text 'X Years and Y Months' as 12X + Y months.
CREDIT_HISTORY_IN_MONTHS = r"""
SELECT Customer_ID, snapshot_date, Credit_History_Age,
       TRY_CAST(
         TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years', 1), '') AS BIGINT) * 12
         + TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Months', 1), '') AS BIGINT)
       AS INTEGER) AS months
FROM customer_financials
"""

_CATEGORY = """
SELECT '{c}' AS "column", {c} AS raw_value,
       CASE WHEN {c} IS NULL OR trim({c}) = '' OR NOT regexp_matches({c}, '[a-zA-Z0-9]') THEN 'na'
            ELSE trim(lower({c})) END AS cleaned,
       count(*) AS n_rows
FROM {t}
GROUP BY {c}
"""

# Cleaned category of every distinct raw categorical value, with its row count.
CLEANED_CATEGORIES = (
    _CATEGORY.format(c="Occupation", t="customer_attributes")
    + " UNION ALL "
    + _CATEGORY.format(c="Credit_Mix", t="customer_financials")
    + " UNION ALL "
    + _CATEGORY.format(c="Payment_of_Min_Amount", t="customer_financials")
    + """ UNION ALL
SELECT 'Payment_Behaviour' AS "column", Payment_Behaviour AS raw_value,
       CASE WHEN trim(lower(Payment_Behaviour)) IN (
              'low_spent_small_value_payments', 'low_spent_medium_value_payments',
              'low_spent_high_value_payments', 'high_spent_small_value_payments',
              'high_spent_medium_value_payments', 'high_spent_high_value_payments')
            THEN trim(lower(Payment_Behaviour)) ELSE 'unknown' END AS cleaned,
       count(*) AS n_rows
FROM customer_financials
GROUP BY Payment_Behaviour
"""
)

# Source rows whose snapshot date no monthly job of 2023-01-01 .. 2024-12-01 picks up.
QUARANTINED_SNAPSHOT_DATES = f"""
WITH f AS (
  SELECT 'customer_attributes' AS source, snapshot_date AS snapshot_text FROM customer_attributes
  UNION ALL SELECT 'customer_financials', snapshot_date FROM customer_financials
  UNION ALL SELECT 'feature_clickstream', snapshot_date FROM feature_clickstream
), dated AS (
  SELECT source, snapshot_text, {feature_date('snapshot_text')} AS d FROM f
  UNION ALL
  SELECT 'loan_daily', strftime(snapshot_date, '%Y-%m-%d'), snapshot_date FROM loan_daily
), r AS (
  SELECT source, snapshot_text,
         CASE WHEN d IS NULL THEN 'unreadable'
              WHEN day(d) <> 1 THEN 'mid_month'
              WHEN d < DATE '2023-01-01' OR d > DATE '2024-12-01' THEN 'out_of_range' END AS reason
  FROM dated
)
SELECT source, snapshot_text, reason, count(*) AS n_rows
FROM r WHERE reason IS NOT NULL
GROUP BY source, snapshot_text, reason
"""

_DUPLICATES = """
SELECT '{s}' AS source, CAST(coalesce(sum(r), 0) AS BIGINT) AS n_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE r > 1) AS n_repeated_keys, count(*) FILTER (WHERE v > 1) AS n_conflicting_keys,
       CAST(coalesce(sum(r), 0) - count(*) AS BIGINT) AS n_extra_rows
FROM (
  SELECT k0, k1, sum(c) AS r, count(*) AS v
  FROM (SELECT {k0} AS k0, {k1} AS k1, t.*, count(*) AS c FROM {s} AS t GROUP BY ALL)
  GROUP BY k0, k1
)
"""

# Repeated and conflicting natural keys per raw source.
DUPLICATE_KEYS_PER_SOURCE = " UNION ALL ".join(
    [_DUPLICATES.format(s="loan_daily", k0="loan_id", k1="snapshot_date")]
    + [
        _DUPLICATES.format(s=t, k0="trim(lower(Customer_ID))", k1=feature_date("snapshot_date"))
        for t in ("customer_attributes", "customer_financials", "feature_clickstream")
    ]
)

# Each distinct loan-product list text with its de-duplicated items (first occurrence order) and row count.
PARSED_LOAN_TYPES = r"""
WITH counts AS (
  SELECT Type_of_Loan, count(*) AS n_rows FROM customer_financials GROUP BY Type_of_Loan
), items AS (
  SELECT Type_of_Loan, n_rows,
         list_filter(list_transform(string_split(regexp_replace(lower(Type_of_Loan), '\s+and\s+', ',', 'g'), ','),
                                    lambda x: trim(x)),
                     lambda x: x <> '' AND x <> 'not specified') AS _items
  FROM counts
)
SELECT Type_of_Loan, list_filter(_items, lambda x, i: list_position(_items, x) = i) AS Loan_Types,
       coalesce(len(list_filter(_items, lambda x, i: list_position(_items, x) = i)), 0) AS Num_Loan_Types, n_rows
FROM items
"""

_EXPECTED = {
    "loan_daily": ["loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
                   "paid_amt", "overdue_amt", "balance", "snapshot_date"],
    "customer_attributes": ["Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date"],
    "customer_financials": ["Customer_ID", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
                            "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date",
                            "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix",
                            "Outstanding_Debt", "Credit_Utilization_Ratio", "Credit_History_Age",
                            "Payment_of_Min_Amount", "Total_EMI_per_month", "Amount_invested_monthly",
                            "Payment_Behaviour", "Monthly_Balance", "snapshot_date"],
    "feature_clickstream": ["Customer_ID", "snapshot_date"] + [f"fe_{i}" for i in range(1, 21)],
}

# Every expected column of every raw source: present or not, and its stored type in short form.
EXPECTED_COLUMN_CHECK = """
WITH expected AS (
""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS source, '{c}' AS \"column\"" for t, cols in _EXPECTED.items() for c in cols
) + """
), stored AS (
  SELECT table_name AS source, column_name AS "column", data_type FROM information_schema.columns
)
SELECT e.source, e."column", s.data_type IS NOT NULL AS present,
       CASE s.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(s.data_type) END AS found_type
FROM expected e LEFT JOIN stored s ON s.source = e.source AND s."column" = e."column"
"""
