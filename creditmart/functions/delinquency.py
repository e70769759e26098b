"""Delinquency columns of the loan panel: month on book, arrears, days past due, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def installments_missed(overdue: Column, due: Column) -> Column:
    """ceil(overdue / due) as an int; NULL when either is NULL or ``due`` is 0."""
    return F.ceil(F.try_divide(overdue.cast("double"), due.cast("double"))).try_cast("int")


def first_missed_date(snapshot: Column, missed: Column) -> Column:
    """Snapshot date less ``missed`` calendar months when ``missed`` > 0, else NULL."""
    return F.when(missed > 0, F.add_months(snapshot, -missed))


def days_past_due(overdue: Column, snapshot: Column, first_missed: Column) -> Column:
    """Calendar days since the first missed installment when overdue, else 0."""
    return F.when(overdue > 0, F.datediff(snapshot, first_missed)).otherwise(F.lit(0)).cast("int")


def default_label(dpd: Column, threshold: int | Column) -> Column:
    """1 when ``dpd`` >= threshold, else 0 (NULL included)."""
    return F.when(dpd >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_definition(dpd: int, mob: int) -> Column:
    """The label's definition text, such as '30dpd_6mob'."""
    return F.lit(f"{dpd}dpd_{mob}mob")
