"""Reference SQL (DuckDB, over the source tables as views) for the silver feature rows.

SILVER_FEATURE_ROWS states the silver layer in SQL: window months, normalised
keys, the two left joins, number extraction (truncated toward zero for the
integer columns), category cleaning and the loan-product lists.  The report
SQL in ``profiling_sql`` builds on it.
"""

from creditmart.operators import loans_sql

from creditmart.operators.quality_sql import feature_date

_NUMBER = "TRY_CAST(NULLIF(regexp_extract({c}, '-?[0-9]+\\.?[0-9]*', 0), '') AS FLOAT)"
_INTEGER = "TRY_CAST(trunc(" + _NUMBER + ") AS INTEGER)"
_CATEGORY = ("CASE WHEN {c} IS NULL OR trim({c}) = '' OR NOT regexp_matches({c}, '[a-zA-Z0-9]') THEN 'na' "
             "ELSE trim(lower({c})) END")
_BEHAVIOUR = ("CASE WHEN trim(lower({c})) IN ('low_spent_small_value_payments', 'low_spent_medium_value_payments', "
              "'low_spent_high_value_payments', 'high_spent_small_value_payments', "
              "'high_spent_medium_value_payments', 'high_spent_high_value_payments') "
              "THEN trim(lower({c})) ELSE 'unknown' END")
_HISTORY = ("CAST(TRY_CAST(TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]+)\\s+Years', 1), '') AS BIGINT) * 12 "
            "+ TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]+)\\s+Months', 1), '') AS BIGINT) AS INTEGER) AS FLOAT)")
# Items of the loan-product list, then the first occurrence of each, in order.
_LOAN_ITEMS = ("list_filter(list_transform(string_split(regexp_replace(lower(Type_of_Loan), "
               "'\\s+and\\s+', ',', 'g'), ','), lambda x: trim(x)), lambda x: x <> '' AND x <> 'not specified')")
_LOAN_TYPES = "list_filter(_items, lambda x, i: list_position(_items, x) = i)"

# Silver columns in order with the SQL expression computing each from the joined raw row.
_INTEGERS = {"Age", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date",
             "Num_of_Delayed_Payment", "Num_Credit_Inquiries"}
_FLOATS = {"Annual_Income", "Monthly_Inhand_Salary", "Changed_Credit_Limit", "Outstanding_Debt",
           "Credit_Utilization_Ratio", "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance"}
_ORDER = ["Customer_ID", "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
          "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date",
          "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt",
          "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month",
          "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance"]


def _expr(c: str) -> str:
    if c in _INTEGERS:
        return _INTEGER.format(c=c)
    if c in _FLOATS:
        return _NUMBER.format(c=c)
    if c in ("Occupation", "Credit_Mix", "Payment_of_Min_Amount"):
        return _CATEGORY.format(c=c)
    if c == "Payment_Behaviour":
        return _BEHAVIOUR.format(c=c)
    if c == "Credit_History_Age":
        return _HISTORY.format(c=c)
    return c


_SELECT = ",\n  ".join(
    [f"{_expr(c)} AS {c}" for c in _ORDER]
    + [f"CAST(fe_{i} AS FLOAT) AS fe_{i}" for i in range(1, 21)]
    + [f"{_LOAN_TYPES} AS Loan_Types", f"coalesce(len({_LOAN_TYPES}), 0) AS Num_Loan_Types", "snapshot_date"]
)

def silver_feature_rows(month_predicate: str) -> str:
    """Silver feature rows of the attribute months meeting a predicate on ``d`` (the parsed date)."""
    return _SILVER_FEATURE_ROWS.replace("{months}", month_predicate)


_SILVER_FEATURE_ROWS = f"""
WITH a AS (
  SELECT trim(lower(Customer_ID)) AS k, {feature_date('snapshot_date')} AS d, Age, Occupation
  FROM customer_attributes
), f AS (
  SELECT trim(lower(Customer_ID)) AS k, {feature_date('snapshot_date')} AS d,
         * EXCLUDE (Customer_ID, snapshot_date)
  FROM customer_financials
), c AS (
  SELECT trim(lower(Customer_ID)) AS k, {feature_date('snapshot_date')} AS d,
         * EXCLUDE (Customer_ID, snapshot_date)
  FROM feature_clickstream
), joined AS (
  SELECT a.k AS Customer_ID, a.d AS snapshot_date, a.Age, a.Occupation,
         f.* EXCLUDE (k, d), c.* EXCLUDE (k, d)
  FROM a LEFT JOIN f ON a.k = f.k AND a.d = f.d LEFT JOIN c ON a.k = c.k AND a.d = c.d
  WHERE {{months}}
), itemized AS (
  SELECT *, {_LOAN_ITEMS} AS _items FROM joined
)
SELECT
  {_SELECT}
FROM itemized
"""

# Silver feature rows of the 2023-01-01 .. 2024-12-01 window (46 columns).
SILVER_FEATURE_ROWS = silver_feature_rows("a.d BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(a.d) = 1")

# The plausibility bounds of the gold layer as one SQL predicate; NULL fails.
BOUNDS_PREDICATE = " AND ".join([
    "coalesce(Age BETWEEN 18 AND 100, false)",
    "coalesce(Interest_Rate BETWEEN 0 AND 100, false)",
    "coalesce(Num_Bank_Accounts BETWEEN 0 AND 50, false)",
    "coalesce(Num_Credit_Card BETWEEN 0 AND 50, false)",
    "coalesce(Num_of_Loan <= 20, false)",
    "coalesce(Num_of_Delayed_Payment <= 100, false)",
    "coalesce(Num_Credit_Inquiries <= 1000, false)",
    "coalesce(Total_EMI_per_month < 100000, false)",
    "coalesce(Amount_invested_monthly < 100000, false)",
    "coalesce(Monthly_Balance BETWEEN -100000 AND 100000, false)",
    "coalesce(Annual_Income < 10000000, false)",
    "coalesce(Outstanding_Debt < 10000000, false)",
    "coalesce(Monthly_Inhand_Salary < 1000000, false)",
])

_LOGGED = ["Annual_Income", "Monthly_Inhand_Salary", "Outstanding_Debt", "Total_EMI_per_month",
           "Amount_invested_monthly", "Num_Credit_Inquiries"]


def _log1p(x: str) -> str:
    return f"CASE WHEN {x} > -1 THEN ln(1 + {x}) END"


def _shifted(x: str, m: str) -> str:
    return _log1p(f"(CAST({x} AS DOUBLE) - CAST({m} AS DOUBLE) + 1.0)")


# Bounded silver rows with ln(1 + x) features; the balance is shifted by the minimum over all months.
GLOBAL_LOG_FEATURE_ROWS = f"""
WITH silver AS ({SILVER_FEATURE_ROWS}),
kept AS (SELECT * FROM silver WHERE {BOUNDS_PREDICATE}),
m AS (SELECT min(Monthly_Balance) AS mb FROM kept)
SELECT kept.*,
  {", ".join(_log1p(f"CAST({c} AS DOUBLE)") + f" AS {c}_log" for c in _LOGGED)},
  {_shifted("Monthly_Balance", "m.mb")} AS Monthly_Balance_log
FROM kept, m
"""

_DROPPED = {"Annual_Income", "Monthly_Inhand_Salary", "Monthly_Balance", "Amount_invested_monthly",
            "Outstanding_Debt", "Total_EMI_per_month"}
_KEPT = [c for c in _ORDER if c not in _DROPPED]


def _gold_column(c: str) -> str:
    if c in ("Occupation", "Credit_Mix"):
        return f"CASE WHEN {c} IS NULL OR {c} = 'na' THEN 'unknown' ELSE {c} END AS {c}"
    if c == "Payment_of_Min_Amount":
        return f"CASE WHEN {c} IS NULL OR {c} IN ('na', 'nm') THEN 'unknown' ELSE {c} END AS {c}"
    if c == "Payment_Behaviour":
        return f"coalesce({c}, 'unknown') AS {c}"
    return c


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) ELSE 0.0 END"


def gold_feature_rows(silver_sql: str) -> str:
    """Gold feature rows of the silver rows a query gives."""
    return _GOLD_FEATURE_ROWS.replace("{silver}", silver_sql)


_GOLD_FEATURE_ROWS = f"""
WITH silver AS ({{silver}}),
kept AS (SELECT * FROM silver WHERE {BOUNDS_PREDICATE}),
m AS (SELECT snapshot_date, min(Monthly_Balance) AS mb FROM kept GROUP BY snapshot_date)
SELECT
  {", ".join(_gold_column(c) for c in _KEPT)},
  {", ".join(f"fe_{i}" for i in range(1, 21))},
  coalesce(Loan_Types, []::VARCHAR[]) AS Loan_Types, Num_Loan_Types, kept.snapshot_date,
  {", ".join(_log1p(f"CAST({c} AS DOUBLE)") + f" AS {c}_log" for c in _LOGGED if c != "Monthly_Inhand_Salary")},
  {_shifted("Monthly_Balance", "m.mb")} AS Monthly_Balance_log,
  {_ratio("Outstanding_Debt", "Annual_Income")} AS Debt_to_Income_Ratio,
  {_ratio("Total_EMI_per_month", "Monthly_Inhand_Salary")} AS EMI_to_Income_Ratio,
  {_ratio("Amount_invested_monthly", "Monthly_Inhand_Salary")} AS Invest_to_Income_Ratio,
  {_ratio("Num_Credit_Inquiries", "Num_of_Loan")} AS Credit_Inquiry_to_Loan_Ratio,
  CASE WHEN Occupation = 'employed' THEN 1 ELSE 0 END AS is_employed
FROM kept JOIN m ON kept.snapshot_date = m.snapshot_date
"""

# Gold feature rows: bounds, logs (balance shifted by its month's minimum), ratios, drops, settled categories.
GOLD_FEATURE_ROWS = gold_feature_rows(SILVER_FEATURE_ROWS)

SILVER_NUMERIC = (["Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
                   "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
                   "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio",
                   "Credit_History_Age", "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance"]
                  + [f"fe_{i}" for i in range(1, 21)] + ["Num_Loan_Types"])
TRANSFORMED_NUMERIC = SILVER_NUMERIC + [f"{c}_log" for c in _LOGGED] + ["Monthly_Balance_log"]

# Window rows of the attribute source with their date parsed, as the bronze attribute store holds them.
BRONZE_ATTRIBUTE_ROWS = f"""
SELECT Customer_ID, Name, Age, SSN, Occupation, {feature_date('snapshot_date')} AS snapshot_date
FROM customer_attributes
WHERE {feature_date('snapshot_date')} BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
  AND day({feature_date('snapshot_date')}) = 1
"""

# Window rows of the clickstream source with their date parsed, as the bronze clickstream store holds them.
BRONZE_CLICKSTREAM_ROWS = f"""
SELECT Customer_ID, {feature_date('snapshot_date')} AS snapshot_date, {", ".join(f"fe_{i}" for i in range(1, 21))}
FROM feature_clickstream
WHERE {feature_date('snapshot_date')} BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
  AND day({feature_date('snapshot_date')}) = 1
"""

_CATEGORIES = ["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]

# Labels and defaults per category of the customer's latest feature month up to the label's.
DEFAULTS_PER_CATEGORY = f"""
WITH labels AS (
  SELECT row_number() OVER () AS id, lower(trim(Customer_ID)) AS customer, label, snapshot_date
  FROM ({loans_sql.GOLD_LABEL_ROWS})
), features AS (SELECT * FROM ({GOLD_FEATURE_ROWS})), latest AS (
  SELECT l.id, l.customer, l.label, max(f.snapshot_date) AS at
  FROM labels l LEFT JOIN features f ON f.Customer_ID = l.customer AND f.snapshot_date <= l.snapshot_date
  GROUP BY l.id, l.customer, l.label
)
""" + " UNION ALL ".join(f"""
SELECT '{c}' AS feature, value, count(*) AS n_labels, CAST(sum(label) AS BIGINT) AS n_defaults, sum(label) / count(*) AS default_rate
FROM (SELECT DISTINCT l.id, l.label, f.{c} AS value
      FROM latest l LEFT JOIN features f ON f.Customer_ID = l.customer AND f.snapshot_date = l.at)
GROUP BY value
""" for c in _CATEGORIES)
