"""Reference SQL (DuckDB, over the source tables as views) for the key-count profiles."""

from creditmart.operators.features_sql import (
    BOUNDS_PREDICATE,
    GLOBAL_LOG_FEATURE_ROWS,
    GOLD_FEATURE_ROWS,
    SILVER_FEATURE_ROWS,
    SILVER_NUMERIC,
    TRANSFORMED_NUMERIC,
)
from creditmart.operators.loans_sql import GOLD_LABEL_ROWS, SILVER_LOAN_ROWS
from creditmart.operators.quality_sql import feature_date
from creditmart.sources.months_sql import WINDOW_LOAN_ROWS

_DATED = f"""
WITH f AS (
  SELECT 'attributes' AS source, Customer_ID, snapshot_date FROM customer_attributes
  UNION ALL SELECT 'financials', Customer_ID, snapshot_date FROM customer_financials
  UNION ALL SELECT 'clickstream', Customer_ID, snapshot_date FROM feature_clickstream
), dated AS (
  SELECT source, Customer_ID, {feature_date('snapshot_date')} AS d FROM f
), w AS (
  SELECT * FROM dated WHERE d BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(d) = 1
)
"""

# Distinct raw customer keys per feature source and window month.
DISTINCT_RAW_KEYS_PER_MONTH = _DATED + """
SELECT source, d AS snapshot_date, count(DISTINCT Customer_ID) AS n_customers
FROM w GROUP BY source, d
"""

# Per window month: normalised keys in clickstream, in attributes, and in both.
COMMON_KEYS_PER_MONTH = _DATED + """
, c AS (SELECT DISTINCT d, trim(lower(Customer_ID)) AS k FROM w WHERE source = 'clickstream')
, a AS (SELECT DISTINCT d, trim(lower(Customer_ID)) AS k FROM w WHERE source = 'attributes')
, months AS (
  SELECT CAST(m AS DATE) AS d
  FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
)
SELECT months.d AS snapshot_date,
       (SELECT count(*) FROM c JOIN a USING (d, k) WHERE c.d = months.d) AS n_common,
       (SELECT count(*) FROM c WHERE c.d = months.d) AS n_clickstream,
       (SELECT count(*) FROM a WHERE a.d = months.d) AS n_attributes
FROM months
"""

# Customers that two sources and months have in common, for every pair of these.
COMMON_KEYS_OF_ALL_MONTHS = _DATED + """
, k AS (SELECT DISTINCT source, d, trim(lower(Customer_ID)) AS k FROM w WHERE Customer_ID IS NOT NULL)
, sizes AS (SELECT source, d, count(*) AS n FROM k GROUP BY source, d)
SELECT a.source, a.d AS snapshot_date, b.source AS other_source, b.d AS other_date, any_value(n) AS n_customers,
       count(*) AS n_common, count(*) / any_value(n) AS share
FROM k a JOIN k b USING (k) JOIN sizes s ON s.source = a.source AND s.d = a.d
GROUP BY a.source, a.d, b.source, b.d
"""

# Rows per feature source and window month copied into the bronze stores.
BRONZE_ROWS_PER_SOURCE_AND_MONTH = _DATED + """
SELECT source, d AS snapshot_date, count(*) AS n_rows
FROM w GROUP BY source, d
"""

_KEYED = f"""
WITH a AS (
  SELECT trim(lower(Customer_ID)) AS k, {feature_date('snapshot_date')} AS d, Age
  FROM customer_attributes
), f AS (
  SELECT trim(lower(Customer_ID)) AS k, {feature_date('snapshot_date')} AS d, * EXCLUDE (Customer_ID, snapshot_date)
  FROM customer_financials
), c AS (
  SELECT trim(lower(Customer_ID)) AS k, {feature_date('snapshot_date')} AS d
  FROM feature_clickstream
), aw AS (
  SELECT * FROM a WHERE d BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(d) = 1
), joined AS (
  SELECT aw.d, aw.Age, f.* EXCLUDE (k, d)
  FROM aw LEFT JOIN f ON aw.k = f.k AND aw.d = f.d LEFT JOIN c ON aw.k = c.k AND aw.d = c.d
)
"""

# Per window month: attribute rows, those with financial / clickstream rows of the same key, joined rows.
JOIN_COVERAGE_PER_MONTH = _KEYED + """
, flags AS (
  SELECT aw.d,
         EXISTS (SELECT 1 FROM f WHERE f.k = aw.k AND f.d = aw.d) AS has_f,
         EXISTS (SELECT 1 FROM c WHERE c.k = aw.k AND c.d = aw.d) AS has_c
  FROM aw
), per_month AS (
  SELECT d, count(*) AS n_attribute_rows, count(*) FILTER (WHERE has_f) AS n_with_financials,
         count(*) FILTER (WHERE has_c) AS n_with_clickstream
  FROM flags GROUP BY d
)
SELECT per_month.d AS snapshot_date, n_attribute_rows, n_with_financials, n_with_clickstream,
       (SELECT count(*) FROM joined WHERE joined.d = per_month.d) AS n_silver_rows
FROM per_month
"""

_AUDITED = ["Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card",
            "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
            "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio",
            "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance"]

# Per window month and cleaned numeric column: values the number extraction changed, and NULLs after it.
CLEANING_AUDIT_PER_MONTH = _KEYED + f"""
, long AS (
  SELECT d, unnest([{', '.join("'" + c + "'" for c in _AUDITED)}]) AS "column",
         unnest([{', '.join(_AUDITED)}]) AS raw
  FROM joined
), cleaned AS (
  SELECT d, "column", raw,
         TRY_CAST(NULLIF(regexp_extract(raw, '-?[0-9]+\\.?[0-9]*', 0), '') AS FLOAT) AS c
  FROM long
)
SELECT d AS snapshot_date, "column",
       count(*) FILTER (WHERE raw IS NOT NULL AND (TRY_CAST(raw AS FLOAT) IS NULL OR TRY_CAST(raw AS FLOAT) <> c))
         AS n_cleaned,
       count(*) FILTER (WHERE c IS NULL) AS n_null
FROM cleaned
GROUP BY d, "column"
"""

# --- reports over the silver feature rows ------------------------------------------------------

_SILVER_COLUMNS = (["Customer_ID", "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
                    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date",
                    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix",
                    "Outstanding_Debt", "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount",
                    "Total_EMI_per_month", "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance"]
                   + [f"fe_{i}" for i in range(1, 21)] + ["Loan_Types", "Num_Loan_Types", "snapshot_date"])
_FLOAT_COLUMNS = {"Annual_Income", "Monthly_Inhand_Salary", "Changed_Credit_Limit", "Outstanding_Debt",
                  "Credit_Utilization_Ratio", "Credit_History_Age", "Total_EMI_per_month", "Amount_invested_monthly",
                  "Monthly_Balance", *[f"fe_{i}" for i in range(1, 21)]}


def _names(cols) -> str:
    return "[" + ", ".join(f"'{c}'" for c in cols) + "]"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOAT_COLUMNS else f"({c} IS NULL)"


# Rows of the silver data, of the bounded rows, and of the transformed rows, with their column counts.
STAGE_SHAPES = f"""
WITH silver AS ({SILVER_FEATURE_ROWS})
SELECT 'silver' AS stage, count(*) AS n_rows, 46 AS n_columns FROM silver
UNION ALL SELECT 'thresholded', count(*) FILTER (WHERE {BOUNDS_PREDICATE}), 46 FROM silver
UNION ALL SELECT 'transformed', count(*) FILTER (WHERE {BOUNDS_PREDICATE}), 53 FROM silver
"""

# NULL (or NaN for floats) count of every silver column.
MISSING_PER_COLUMN = f"""
WITH silver AS ({SILVER_FEATURE_ROWS}),
long AS (
  SELECT unnest({_names(_SILVER_COLUMNS)}) AS "column",
         unnest([{", ".join(_missing(c) for c in _SILVER_COLUMNS)}]) AS m
  FROM silver
)
SELECT "column", count(*) FILTER (WHERE m) AS n_missing FROM long GROUP BY "column"
"""

_BY_MONTH_COLUMNS = [c for c in _SILVER_COLUMNS if c != "snapshot_date"]

# NULL (or NaN) count of every silver column but the date, per month.
MISSING_PER_MONTH_AND_COLUMN = f"""
WITH silver AS ({SILVER_FEATURE_ROWS}),
long AS (
  SELECT snapshot_date, unnest({_names(_BY_MONTH_COLUMNS)}) AS "column",
         unnest([{", ".join(_missing(c) for c in _BY_MONTH_COLUMNS)}]) AS m
  FROM silver
)
SELECT snapshot_date, "column", count(*) AS n_rows, count(*) FILTER (WHERE m) AS n_missing
FROM long GROUP BY snapshot_date, "column"
"""

_RULES = BOUNDS_PREDICATE.split(" AND coalesce")
_RULE_NAMES = ["Age", "Interest_Rate", "Num_Bank_Accounts", "Num_Credit_Card", "Num_of_Loan", "Num_of_Delayed_Payment",
               "Num_Credit_Inquiries", "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance",
               "Annual_Income", "Outstanding_Debt", "Monthly_Inhand_Salary"]
_RULE_SQL = [r if i == 0 else "coalesce" + r for i, r in enumerate(_RULES)]

# Rows failing each plausibility bound, and all of them together, per month.
RULE_FAILURES_PER_MONTH = f"""
WITH silver AS ({SILVER_FEATURE_ROWS}),
long AS (
  SELECT snapshot_date, unnest({_names(_RULE_NAMES + ["all"])}) AS rule,
         unnest([{", ".join(f"NOT ({r})" for r in _RULE_SQL)}, NOT ({BOUNDS_PREDICATE})]) AS failed
  FROM silver
)
SELECT snapshot_date, rule, count(*) AS n_rows, count(*) FILTER (WHERE failed) AS n_fail
FROM long GROUP BY snapshot_date, rule
"""

_TEXT_COLUMNS = ["Customer_ID", "Occupation", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount",
                 "Payment_Behaviour", "snapshot_date"]

# Distinct non-NULL values of each text column of the silver rows.
DISTINCT_VALUES_PER_TEXT_COLUMN = f"""
WITH silver AS ({SILVER_FEATURE_ROWS})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS n_unique FROM silver" for c in _TEXT_COLUMNS)

_TOP_COLUMNS = ["Occupation", "Type_of_Loan", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"]

# Ten most frequent values per categorical column and loan-product item; ties by value.
TOP_TEN_VALUES = f"""
WITH silver AS ({SILVER_FEATURE_ROWS}),
long AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS value FROM silver" for c in _TOP_COLUMNS)}
  UNION ALL SELECT 'Loan_Types', unnest(Loan_Types) FROM silver
), counts AS (
  SELECT col, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY col, value
), ranked AS (
  SELECT col, value, n, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, value) AS INTEGER) AS rank
  FROM counts
)
SELECT col AS "column", value, n, rank FROM ranked WHERE rank <= 10
"""


def _long_numeric(source: str, cols, finite: bool, by_month: bool = False) -> str:
    month = "snapshot_date, " if by_month else ""
    keep = "v IS NOT NULL AND NOT isnan(v)" + (" AND NOT isinf(v)" if finite else "")
    return f"""
long AS (
  SELECT {month}unnest({_names(cols)}) AS "column", unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in cols)}]) AS v
  FROM {source}
), vals AS (SELECT * FROM long WHERE {keep}),
names AS (SELECT unnest({_names(cols)}) AS "column")
"""


# n, mean, sample stddev, min, linear quartiles and max of every numeric silver column.
NUMERIC_SUMMARY = f"""
WITH silver AS ({SILVER_FEATURE_ROWS}),
{_long_numeric("silver", SILVER_NUMERIC, finite=False)},
stats AS (
  SELECT "column", count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM vals GROUP BY "column"
)
SELECT names."column", coalesce(n, 0) AS n, mean, stddev, min, p25, p50, p75, max
FROM names LEFT JOIN stats USING ("column")
"""

# n, mean, sample stddev, min and max of every numeric silver column per month.
NUMERIC_SUMMARY_PER_MONTH = f"""
WITH silver AS ({SILVER_FEATURE_ROWS}),
{_long_numeric("silver", SILVER_NUMERIC, finite=False, by_month=True)},
months AS (SELECT DISTINCT snapshot_date FROM silver),
stats AS (
  SELECT snapshot_date, "column", count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
  FROM vals GROUP BY snapshot_date, "column"
)
SELECT months.snapshot_date, names."column", coalesce(n, 0) AS n, mean, stddev, min, max
FROM months CROSS JOIN names LEFT JOIN stats ON stats.snapshot_date = months.snapshot_date
  AND stats."column" = names."column"
"""


def _histogram(source_sql: str, cols, finite: bool) -> str:
    return f"""
WITH src AS ({source_sql}),
{_long_numeric("src", cols, finite)},
raw_ranges AS (SELECT "column", min(v) AS a, max(v) AS b FROM vals GROUP BY "column"),
ranges AS (
  SELECT "column", CASE WHEN a = b THEN a - 0.5 ELSE a END AS a, CASE WHEN a = b THEN b + 0.5 ELSE b END AS b
  FROM raw_ranges
), binned AS (
  SELECT vals."column", CAST(least(greatest(floor((v - a) * 30 / (b - a)), 0), 29) AS INTEGER) AS bin
  FROM vals JOIN ranges USING ("column")
), counts AS (SELECT "column", bin, count(*) AS n FROM binned GROUP BY "column", bin),
grid AS (SELECT "column", a, b, CAST(unnest(range(30)) AS INTEGER) AS bin FROM ranges)
SELECT grid."column", grid.bin, a + grid.bin * ((b - a) / 30) AS lo,
       CASE WHEN grid.bin = 29 THEN b ELSE a + (grid.bin + 1) * ((b - a) / 30) END AS hi,
       coalesce(n, 0) AS n
FROM grid LEFT JOIN counts ON grid."column" = counts."column" AND grid.bin = counts.bin
"""


# Thirty equal-width bins per numeric silver column.
SILVER_HISTOGRAMS = _histogram(SILVER_FEATURE_ROWS, SILVER_NUMERIC, finite=False)

# Thirty equal-width bins per numeric column after bounds and log transforms.
TRANSFORMED_HISTOGRAMS = _histogram(GLOBAL_LOG_FEATURE_ROWS, TRANSFORMED_NUMERIC, finite=True)


def _correlations(cols, complete: bool) -> str:
    finite = " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in cols)
    rows = f"SELECT * FROM t WHERE {finite}" if complete else "SELECT * FROM t"
    return f"""
WITH t AS ({GLOBAL_LOG_FEATURE_ROWS}),
r AS (SELECT row_number() OVER () AS rid, * FROM ({rows})),
long AS (
  SELECT rid, unnest({_names(cols)}) AS "column", unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in cols)}]) AS v
  FROM r
), vals AS (SELECT * FROM long WHERE v IS NOT NULL AND isfinite(v)),
names AS (SELECT unnest({_names(cols)}) AS "column"),
pairs AS (
  SELECT x."column" AS a, y."column" AS b, corr(x.v, y.v) AS r, count(*) AS n,
         stddev_pop(x.v) AS sx, stddev_pop(y.v) AS sy
  FROM vals x JOIN vals y ON x.rid = y.rid GROUP BY x."column", y."column"
)
SELECT na."column" AS a, nb."column" AS b,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 AND NOT isnan(r)
            THEN CASE WHEN na."column" = nb."column" THEN 1.0 ELSE greatest(least(r, 1.0), -1.0) END END AS r
FROM names na CROSS JOIN names nb LEFT JOIN pairs ON pairs.a = na."column" AND pairs.b = nb."column"
"""


# Pearson correlation of every pair of transformed numeric columns on pairwise-complete rows.
PAIRWISE_CORRELATIONS = _correlations(TRANSFORMED_NUMERIC, complete=False)

_COLLINEARITY = [c for c in TRANSFORMED_NUMERIC if c not in (
    "Annual_Income", "Monthly_Inhand_Salary", "Monthly_Balance", "Amount_invested_monthly", "Outstanding_Debt",
    "Total_EMI_per_month", "Monthly_Inhand_Salary_log")]

# Pearson correlation matrix of the collinearity features on rows complete in all of them.
COMPLETE_ROW_CORRELATIONS = _correlations(_COLLINEARITY, complete=True)


# Rows, months and columns of the gold label and gold feature stores.
GOLD_STORE_SIZES = f"""
SELECT 'gold_labels' AS store, count(*) AS n_rows, count(DISTINCT snapshot_date) AS n_months, 5 AS n_columns
FROM ({GOLD_LABEL_ROWS})
UNION ALL
SELECT 'gold_features', count(*), count(DISTINCT snapshot_date), 51 FROM ({GOLD_FEATURE_ROWS})
"""

# Rows per store and month after building all eight stores for the window.
STORE_ROWS_PER_MONTH = f"""
WITH bronze AS ({BRONZE_ROWS_PER_SOURCE_AND_MONTH})
SELECT 'bronze_loans' AS store, snapshot_date, count(*) AS n_rows FROM ({WINDOW_LOAN_ROWS}) GROUP BY snapshot_date
UNION ALL SELECT 'bronze_' || source, snapshot_date, n_rows FROM bronze
UNION ALL SELECT 'silver_loans', snapshot_date, count(*) FROM ({SILVER_LOAN_ROWS}) GROUP BY snapshot_date
UNION ALL SELECT 'silver_features', snapshot_date, count(*) FROM ({SILVER_FEATURE_ROWS}) GROUP BY snapshot_date
UNION ALL SELECT 'gold_labels', snapshot_date, count(*) FROM ({GOLD_LABEL_ROWS}) GROUP BY snapshot_date
UNION ALL SELECT 'gold_features', snapshot_date, count(*) FROM ({GOLD_FEATURE_ROWS}) GROUP BY snapshot_date
"""

# Gaussian kernel density of each transformed numeric column on 200 points from its min to max.
DENSITY_CURVES = f"""
WITH src AS ({GLOBAL_LOG_FEATURE_ROWS}),
{_long_numeric("src", TRANSFORMED_NUMERIC, finite=True)},
params AS (
  SELECT "column", count(*) AS n, stddev_samp(v) AS s, min(v) AS xmin, max(v) AS xmax
  FROM vals GROUP BY "column"
  HAVING count(*) >= 2 AND stddev_samp(v) > 0
), grid AS (
  SELECT "column", n, s * pow(CAST(n AS DOUBLE), -0.2) AS h, xmin, xmax, CAST(unnest(range(200)) AS INTEGER) AS k
  FROM params
), points AS (
  SELECT "column", n, h, k, xmin + k * (xmax - xmin) / 199 AS x FROM grid
)
SELECT points."column", k, x,
       sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM points JOIN vals USING ("column")
GROUP BY points."column", k, x, n, h
"""
