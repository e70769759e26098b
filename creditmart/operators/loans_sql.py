"""Reference SQL (DuckDB, over the source tables as views) for the loan layers and reports.

Amounts go through FLOAT as in the silver store, and divide as DOUBLE.
"""

# Exact first-of-month dates of the 2023-01-01 .. 2024-12-01 window.
WINDOW_MONTHS = "snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1"


def silver_loan_rows(month_predicate: str) -> str:
    """Silver loan rows (mob, arrears, first missed date, dpd) of the loan rows meeting a predicate."""
    return _SILVER_LOAN_ROWS.replace("{months}", month_predicate)


_SILVER_LOAN_ROWS = """
WITH typed AS (
  SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num,
         CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
         CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
         CAST(balance AS FLOAT) AS balance, snapshot_date, loaded_at
  FROM loan_daily
  WHERE {months}
), missed AS (
  SELECT *, installment_num AS mob,
         TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER) AS im
  FROM typed
), filled AS (
  SELECT loan_id, Customer_ID, loan_start_date,
         coalesce(tenure, 0) AS tenure, coalesce(installment_num, 0) AS installment_num,
         CAST(coalesce(loan_amt, 0) AS FLOAT) AS loan_amt, CAST(coalesce(due_amt, 0) AS FLOAT) AS due_amt,
         CAST(coalesce(paid_amt, 0) AS FLOAT) AS paid_amt, CAST(coalesce(overdue_amt, 0) AS FLOAT) AS overdue_amt,
         CAST(coalesce(balance, 0) AS FLOAT) AS balance, snapshot_date, loaded_at,
         coalesce(mob, 0) AS mob, coalesce(im, 0) AS installments_missed
  FROM missed
), dated AS (
  SELECT *, CASE WHEN installments_missed > 0
                 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM filled
)
SELECT *, CAST(CASE WHEN overdue_amt > 0 THEN date_diff('day', first_missed_date, snapshot_date) ELSE 0 END AS INTEGER) AS dpd
FROM dated
"""

# Silver loan rows of the window with mob, arrears, first missed date and dpd.
SILVER_LOAN_ROWS = silver_loan_rows(WINDOW_MONTHS)


def gold_label_rows(month_predicate: str) -> str:
    """Label rows (month on book 6, 30 days past due) of the loan rows meeting a predicate."""
    return f"""
SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM ({silver_loan_rows(month_predicate)})
WHERE mob = 6
"""


# Silver loan rows of the month 2024-06-01.
SILVER_LOAN_ROWS_OF_ONE_MONTH = f"""
SELECT * FROM ({SILVER_LOAN_ROWS}) WHERE snapshot_date = DATE '2024-06-01'
"""

# Label rows: silver rows at month on book 6, labelled 1 when 30 or more days past due.
GOLD_LABEL_ROWS = gold_label_rows(WINDOW_MONTHS)

# Label rows of every month but 2024-06-01.
GOLD_LABEL_ROWS_WITHOUT_ONE_MONTH = f"""
SELECT * FROM ({GOLD_LABEL_ROWS}) WHERE snapshot_date <> DATE '2024-06-01'
"""

# Labels, positives and positive share per snapshot month.
LABEL_RATE_PER_MONTH = f"""
SELECT snapshot_date, count(*) AS n_labels, CAST(sum(label) AS BIGINT) AS n_positive,
       sum(label) / count(*) AS positive_rate
FROM ({GOLD_LABEL_ROWS})
GROUP BY snapshot_date
"""

# Rows and share with dpd >= 30 per booking month and month on book.
BAD_RATE_PER_COHORT_AND_MOB = f"""
SELECT loan_start_date, mob, count(*) AS n_rows, count(*) FILTER (WHERE dpd >= 30) AS n_bad,
       (count(*) FILTER (WHERE dpd >= 30)) / count(*) AS bad_rate
FROM ({SILVER_LOAN_ROWS})
GROUP BY loan_start_date, mob
"""

# Share with dpd >= 30 per month on book, loans booked before 2024.
BAD_RATE_PER_MOB = f"""
SELECT mob, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate, count(*) AS n_rows
FROM ({SILVER_LOAN_ROWS})
WHERE loan_start_date < DATE '2024-01-01'
GROUP BY mob
ORDER BY mob
"""

# Labels under limits of 30, 60 and 90 days past due, each at months on book 6 and 10.
LABELS_OF_SIX_DEFINITIONS = f"""
SELECT loan_id, Customer_ID, CASE WHEN dpd >= t THEN 1 ELSE 0 END AS label,
       t || 'dpd_' || m || 'mob' AS label_def, snapshot_date
FROM ({SILVER_LOAN_ROWS}), (VALUES (30), (60), (90)) AS limits(t), (VALUES (6), (10)) AS months(m)
WHERE mob = m
"""

# Share with dpd >= 30 per month on book, loans booked before 2024 and seen at installment 10.
BAD_RATE_PER_MOB_OF_LOANS_AT_TEN = f"""
WITH booked AS (SELECT * FROM ({SILVER_LOAN_ROWS}) WHERE loan_start_date < DATE '2024-01-01')
SELECT mob, avg(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad_rate, count(*) AS n_rows
FROM booked
WHERE loan_id IN (SELECT loan_id FROM booked WHERE installment_num = 10)
GROUP BY mob
"""

# Defaults at each of the months on book 0 to 9 against those at month 10.
EARLY_AGAINST_FINAL_DEFAULTS = f"""
WITH latest AS (
  SELECT loan_id, mob, coalesce(dpd >= 30, false) AS bad
  FROM ({SILVER_LOAN_ROWS})
  WHERE loan_start_date < DATE '2024-01-01'
  QUALIFY row_number() OVER (PARTITION BY loan_id, mob ORDER BY loaded_at DESC, snapshot_date DESC) = 1
), pairs AS (
  SELECT a.mob, a.bad AS early, b.bad AS final
  FROM latest a JOIN latest b USING (loan_id)
  WHERE a.mob BETWEEN 0 AND 9 AND b.mob = 10
)
SELECT mob, count(*) AS n_loans, count(*) FILTER (WHERE early) AS n_early, count(*) FILTER (WHERE final) AS n_final,
       count(*) FILTER (WHERE early AND final) AS n_both,
       (count(*) FILTER (WHERE early AND final)) / nullif(count(*) FILTER (WHERE final), 0) AS caught,
       (count(*) FILTER (WHERE early AND final)) / nullif(count(*) FILTER (WHERE early), 0) AS confirmed
FROM pairs
GROUP BY mob
"""

# Moves between numbers of missed installments from one month to the next.
MOVES_BETWEEN_ARREARS = f"""
WITH latest AS (
  SELECT loan_id, snapshot_date, installments_missed AS missed
  FROM ({SILVER_LOAN_ROWS})
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY loaded_at DESC) = 1
), moves AS (
  SELECT a.missed AS from_missed, b.missed AS to_missed, count(*) AS n_moves
  FROM latest a JOIN latest b ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
  GROUP BY a.missed, b.missed
)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_missed) AS roll_rate FROM moves
"""

# Window months with rows loaded at or after 2025-01-01 00:00 UTC.
MONTHS_WITH_LATE_ROWS = """
SELECT snapshot_date, count(*) AS n_late_rows, max(loaded_at) AS last_loaded_at
FROM loan_daily
WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
GROUP BY snapshot_date
"""
