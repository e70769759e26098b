"""Snapshot-date parsing and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', optionally followed by a space and a time of day.
SNAPSHOT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse_snapshot_text(c: Column | str) -> Column:
    """Date of a snapshot text; the time of day is dropped, other forms give NULL.

    One anchored match validates the whole text; the date is then read from
    its first ten characters, so no capture group is extracted per row.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(SNAPSHOT_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_iso_date(c: Column | str) -> Column:
    """Strict 'YYYY-MM-DD' text to a date; unreadable text gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def month_starts(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start``'s month to ``end``, inclusive.

    Empty when ``end`` precedes ``start``'s month or either bound is NULL;
    ``sequence`` itself would raise on a reversed range.
    """
    first = F.trunc(start, "month")
    return F.when(
        first.isNotNull() & end.isNotNull() & (end >= first),
        F.sequence(first, F.trunc(end, "month"), F.expr("interval 1 month")),
    ).otherwise(F.array().cast("array<date>"))


def is_month_start(c: Column) -> Column:
    """True for a first-of-month date."""
    return F.dayofmonth(c) == 1
