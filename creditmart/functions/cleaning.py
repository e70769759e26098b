"""Column functions that clean the dirty text of the feature sources.

All of them are built-in Spark expressions (no Python UDF), so they run
inside whole-stage code generation, and they use ``try_cast`` so the result
is the same whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First signed decimal number in a text: '-', digits, an optional '.', digits.
NUMBER_PATTERN = r"-?[0-9]+\.?[0-9]*"

# The payment-behaviour tiers kept by the silver layer; anything else is 'unknown'.
PAYMENT_BEHAVIOURS = [
    "low_spent_small_value_payments",
    "low_spent_medium_value_payments",
    "low_spent_high_value_payments",
    "high_spent_small_value_payments",
    "high_spent_medium_value_payments",
    "high_spent_high_value_payments",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str) -> Column:
    """Customer key as the feature jobs compare it: lower case, spaces trimmed."""
    return F.trim(F.lower(_col(c)))


def extract_number(c: Column | str) -> Column:
    """First number in a dirty text as a 32-bit float; NULL when there is none.

    '41_' -> 41, '__10000__' -> 10000, '1,234' -> 1, '.5' -> 5, '_' -> NULL.
    """
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 0).try_cast("float")


def number_was_cleaned(raw: Column | str, cleaned: Column) -> Column:
    """True when a non-NULL raw text does not read as the cleaned float."""
    as_float = _col(raw).try_cast("float")
    return _col(raw).isNotNull() & (as_float.isNull() | (as_float != cleaned))


def truncate_to_int(c: Column) -> Column:
    """Float to 32-bit integer, truncating toward zero; NULL when out of range."""
    return c.try_cast("int")


def clean_categorical(c: Column | str) -> Column:
    """Lower-cased, trimmed category; 'na' for NULL, blank or symbol-only text."""
    c = _col(c)
    missing = c.isNull() | (F.trim(c) == "") | ~c.rlike("[a-zA-Z0-9]")
    return F.when(missing, F.lit("na")).otherwise(F.trim(F.lower(c)))


def whitelist_category(c: Column | str, allowed: list[str] = PAYMENT_BEHAVIOURS) -> Column:
    """Lower-cased, trimmed value if it is in ``allowed``, else 'unknown'."""
    v = F.trim(F.lower(_col(c)))
    return F.when(v.isin(allowed), v).otherwise(F.lit("unknown"))


def credit_history_months(c: Column | str) -> Column:
    """'X Years and Y Months' -> 12X + Y as an int; NULL when a part is missing."""
    c = _col(c)
    years = F.regexp_extract(c, r"([0-9]+)\s+Years", 1).try_cast("long")
    months = F.regexp_extract(c, r"([0-9]+)\s+Months", 1).try_cast("long")
    return (years * 12 + months).try_cast("int")


def parse_loan_types(c: Column | str) -> Column:
    """Loan-product list text -> de-duplicated array of product names.

    Lower-cases, turns each whitespace-delimited 'and' into a comma, splits on
    commas, trims items, drops empty and 'not specified' items and keeps the
    first occurrence of each.  NULL text stays NULL.
    """
    parts = F.split(F.regexp_replace(F.lower(_col(c)), r"\s+and\s+", ","), ",")
    items = F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: (x != "") & (x != "not specified"))
    return F.array_distinct(items)


def count_items(c: Column | str) -> Column:
    """Number of items of an array column; 0 for NULL."""
    return F.coalesce(F.array_size(_col(c)), F.lit(0))


def default_empty_array(c: Column | str) -> Column:
    """NULL array -> empty array of strings."""
    return F.coalesce(_col(c), F.array().cast("array<string>"))


def remap_to_unknown(c: Column | str, values: list[str]) -> Column:
    """Replace the listed placeholder values (and NULL) by 'unknown'."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(values), F.lit("unknown")).otherwise(c)


def category_flag(c: Column | str, value: str) -> Column:
    """1 when the category equals ``value``, else 0."""
    return F.when(_col(c) == value, F.lit(1)).otherwise(F.lit(0))
