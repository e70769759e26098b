"""Month spines: the first-of-month snapshot dates a job covers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.dates import month_starts, parse_iso_date


def month_list(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First-of-month dates from ``start``'s month up to ``end``, both inclusive.

    Empty when ``end`` precedes the first day of ``start``'s month.
    """
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    if isinstance(end, str):
        end = dt.date.fromisoformat(end)
    months = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def month_spine(requests: DataFrame, start: str = "start_date", end: str = "end_date",
                key: str = "request_id") -> DataFrame:
    """One row per request and first-of-month date it covers (request_id, snapshot_date)."""
    months = month_starts(parse_iso_date(start), parse_iso_date(end))
    return requests.select(F.col(key), F.explode(months).alias("snapshot_date"))


def in_months(c: Column | str, months: list[dt.date]) -> Column:
    """Exact-date membership in a month list; pushed down to Parquet scans."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isin(months) if months else F.lit(False)
