"""Numeric transforms of the gold feature layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log1p_or_null(x: Column) -> Column:
    """ln(1 + x); NULL when x <= -1 (and when x is NULL)."""
    x = x.cast("double")
    return F.when(x > -1, F.log1p(x))


def shifted_log(x: Column, minimum: Column) -> Column:
    """ln(2 + x - minimum): the smallest value maps to ln 2."""
    return log1p_or_null(x.cast("double") - minimum.cast("double") + F.lit(1.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or 0.0 when the denominator is NULL or <= 0."""
    return F.when(
        denominator > 0, F.try_divide(numerator.cast("double"), denominator.cast("double"))
    ).otherwise(F.lit(0.0))


def finite(x: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    d = x.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def nan_to_null(x: Column) -> Column:
    """NaN and infinities become NULL; other values become double."""
    d = x.cast("double")
    return F.when(finite(d), d)
