"""Reference SQL (DuckDB, over the source tables as views) for the month selection rules."""

# Loan rows dated exactly on a first-of-month date from 2023-01-01 to 2024-12-01.
WINDOW_LOAN_ROWS = """
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snapshot_date, loaded_at
FROM loan_daily
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
"""

# Loan rows of the single month 2024-06-01.
ONE_MONTH_LOAN_ROWS = """
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
       overdue_amt, balance, snapshot_date, loaded_at
FROM loan_daily
WHERE snapshot_date = DATE '2024-06-01'
"""

# First-of-month dates from each request's start month to its end date; none when reversed or unreadable.
REQUESTED_MONTHS = """
WITH r AS (
  SELECT request_id, TRY_CAST(start_date AS DATE) AS s, TRY_CAST(end_date AS DATE) AS e
  FROM backfill_requests
  WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT request_id, CAST(m AS DATE) AS snapshot_date
FROM (
  SELECT request_id,
         unnest(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
  FROM r
  WHERE s IS NOT NULL AND e IS NOT NULL
)
"""
