"""Reference SQL (DuckDB, over the source tables as views) for serving filed rebuild requests.

Requests are ordered by filing time (ties by id).  A bronze month, once
rebuilt, holds the source rows; a silver month ends with rows when its last
silver rebuild came at or after the month's first bronze rebuild; a gold
month ends with rows when the last silver rebuild at or before its last gold
rebuild did.  Layers of one request run bronze, silver, gold.  The result is
the row count of every store and month that ends with rows, starting from
empty stores.
"""

from creditmart.operators.features_sql import gold_feature_rows, silver_feature_rows
from creditmart.operators.loans_sql import gold_label_rows, silver_loan_rows
from creditmart.operators.quality_sql import feature_date

_FEATURE_SOURCES = [("bronze_attributes", "customer_attributes"), ("bronze_financials", "customer_financials"),
                    ("bronze_clickstream", "feature_clickstream")]

_BRONZE_FEATURES = "\nUNION ALL ".join(
    f"SELECT '{store}' AS store, d AS snapshot_date, count(*) AS n_rows "
    f"FROM (SELECT {feature_date('snapshot_date')} AS d FROM {table}) WHERE d IN (SELECT d FROM bronze_months) "
    f"GROUP BY d"
    for store, table in _FEATURE_SOURCES
)

# Rows per store and month after serving every filed request in filing order.
STORE_ROWS_AFTER_REQUESTS = f"""
WITH req AS (
  SELECT row_number() OVER (ORDER BY requested_at, request_id) AS o, start_date, end_date, layers
  FROM backfill_requests
), valid AS (
  SELECT o, layers, TRY_CAST(start_date AS DATE) AS s, TRY_CAST(end_date AS DATE) AS e
  FROM req
  WHERE regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), req_months AS (
  SELECT o, layers,
         CAST(unnest(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP), CAST(e AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS d
  FROM valid WHERE s IS NOT NULL AND e IS NOT NULL
), events AS (
  SELECT o, d, trim(lower(unnest(string_split(layers, ',')))) AS layer FROM req_months
), bronze_first AS (
  SELECT d, min(o) AS ob FROM events WHERE layer = 'bronze' GROUP BY d
), bronze_months AS (SELECT d FROM bronze_first),
silver_events AS (SELECT DISTINCT d, o FROM events WHERE layer = 'silver'),
silver_months AS (
  SELECT sl.d FROM (SELECT d, max(o) AS os FROM silver_events GROUP BY d) sl
  JOIN bronze_first b ON b.d = sl.d WHERE b.ob <= sl.os
), gold_last AS (
  SELECT d, max(o) AS og FROM events WHERE layer = 'gold' GROUP BY d
), gold_months AS (
  SELECT gs.d FROM (
    SELECT g.d, max(se.o) AS os FROM gold_last g JOIN silver_events se ON se.d = g.d AND se.o <= g.og GROUP BY g.d
  ) gs JOIN bronze_first b ON b.d = gs.d WHERE b.ob <= gs.os
)
SELECT 'bronze_loans' AS store, snapshot_date, count(*) AS n_rows
FROM loan_daily WHERE snapshot_date IN (SELECT d FROM bronze_months) GROUP BY snapshot_date
UNION ALL {_BRONZE_FEATURES}
UNION ALL SELECT 'silver_loans', snapshot_date, count(*)
  FROM ({silver_loan_rows("snapshot_date IN (SELECT d FROM silver_months)")}) GROUP BY snapshot_date
UNION ALL SELECT 'silver_features', snapshot_date, count(*)
  FROM ({silver_feature_rows("a.d IN (SELECT d FROM silver_months)")}) GROUP BY snapshot_date
UNION ALL SELECT 'gold_labels', snapshot_date, count(*)
  FROM ({gold_label_rows("snapshot_date IN (SELECT d FROM gold_months)")}) GROUP BY snapshot_date
UNION ALL SELECT 'gold_features', snapshot_date, count(*)
  FROM ({gold_feature_rows(silver_feature_rows("a.d IN (SELECT d FROM gold_months)"))}) GROUP BY snapshot_date
"""
