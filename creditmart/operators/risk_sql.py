"""DuckDB SQL over the raw source tables that states what the risk reports return."""

from creditmart.operators.features_sql import GOLD_FEATURE_ROWS
from creditmart.operators.loans_sql import GOLD_LABEL_ROWS
from creditmart.sources import schemas

_FEATURES = [f.name for f in schemas.GOLD_FEATURES.fields if f.name not in ("Customer_ID", "snapshot_date")]
_TEXTS = [f.name for f in schemas.GOLD_FEATURES.fields if f.dataType.simpleString() == "string" and f.name in _FEATURES and f.name != "Type_of_Loan"]
_NUMBERS = [f.name for f in schemas.GOLD_FEATURES.fields if f.dataType.simpleString() in ("int", "float", "double")]

# Each label with its customer's latest feature rows up to the booking month.
LABELLED_FEATURE_ROWS = f"""
WITH l AS (SELECT *, row_number() OVER () AS label_row FROM ({GOLD_LABEL_ROWS})),
g AS (SELECT * FROM ({GOLD_FEATURE_ROWS})),
latest AS (
  SELECT label_row, max(g.snapshot_date) AS feature_date
  FROM l LEFT JOIN g ON g.Customer_ID = trim(lower(l.Customer_ID)) AND g.snapshot_date <= l.snapshot_date - INTERVAL 6 MONTH
  GROUP BY label_row
)
SELECT loan_id, l.Customer_ID, label, label_def, l.snapshot_date, feature_date, {", ".join(f"g.{c}" for c in _FEATURES)}
FROM l JOIN latest USING (label_row)
LEFT JOIN g ON g.Customer_ID = trim(lower(l.Customer_ID)) AND g.snapshot_date = feature_date
"""

_long = " UNION ALL ".join(
    [f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, CAST(NULL AS VARCHAR) AS t, label FROM r" for c in _NUMBERS]
    + [f"SELECT '{c}', NULL, {c}, label FROM r" for c in _TEXTS])

# Rows, defaults and weight of evidence per feature and bin.
EVIDENCE_PER_BIN = f"""
WITH r AS MATERIALIZED (SELECT * FROM ({LABELLED_FEATURE_ROWS}) WHERE feature_date IS NOT NULL),
long AS ({_long}),
ranked AS (SELECT *, count(v) OVER (PARTITION BY feature ORDER BY v RANGE UNBOUNDED PRECEDING) AS c, count(v) OVER (PARTITION BY feature) AS n FROM long),
binned AS (SELECT feature, label, CASE WHEN v IS NULL THEN t ELSE CAST((10 * c + n - 1) // n AS VARCHAR) END AS bin FROM ranked),
counts AS (SELECT feature, bin, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_defaults FROM binned GROUP BY feature, bin),
totals AS (SELECT count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1 FROM r),
shares AS (SELECT *, (n_rows - n_defaults + 0.5) / nullif(n0, 0) AS g, (n_defaults + 0.5) / nullif(n1, 0) AS b FROM counts, totals)
SELECT feature, bin, n_rows, n_defaults, ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
"""
