"""Feature store: join the three feature sources, clean them (silver), then
bound, transform and settle them (gold).

The join keys are the normalised customer key and the snapshot month, so a
join never crosses months.  One placeholder key can own a large share of the
clickstream; :func:`find_hot_keys` detects such keys with one bounded
aggregate, and :func:`left_join_spread` spreads their rows over several
tasks instead of sending them all to one, even if all of them are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions import cleaning as cl
from creditmart.functions.math import log1p_or_null, safe_ratio, shifted_log
from creditmart.sources import schemas
from creditmart.sources.paths import new_work_dir

JOIN_KEYS = ["Customer_ID", "snapshot_date"]

# Rows of one key that a task joins on average at most; a key with more is split over several.
HOT_KEY_ROWS = 250_000


def find_hot_keys(sides: dict[str, DataFrame], keys: list[str], min_rows: int) -> dict[str, DataFrame | None]:
    """Per named DataFrame, the keys holding over ``min_rows`` rows with the number of parts to split each into.

    One job for all sides: key columns only, combined map-side before the
    shuffle.  The keys are written to the shared work folder, so their number
    may grow with the data; None stands for a side without any.
    """
    parts = [df.select(F.lit(name).alias("_side"), *keys) for name, df in sides.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("_side", *keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_rows)
    spark = union.sparkSession
    path = new_work_dir(spark, "hot_keys")
    counts.select("_side", *keys, F.ceil(F.col("_n") / min_rows).alias("_parts")).write.parquet(path)
    hot = spark.read.parquet(path)
    held = {row["_side"] for row in hot.select("_side").distinct().collect()}
    return {name: hot.where(F.col("_side") == name).drop("_side") if name in held else None for name in sides}


def left_join_spread(left: DataFrame, right: DataFrame, keys: list[str], hot: DataFrame | None = None,
                     part_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` on ``keys`` that stays balanced on ``hot`` keys.

    Without hot keys this is a plain left join.  Rows of hot keys are joined
    apart from the others.  Equal right rows are first collapsed to one with a
    count, in pieces of at most ``part_rows`` copies; each piece gets a salt from a hash of
    the row and its number (the same after a recomputed task), the matching left rows are
    replicated once per salt, and the copies are made again after the join.  So the
    key's rows spread over as many tasks as ``hot`` asks for, even if all are
    equal.  NULL keys never match and keep their left rows.
    """
    if hot is None:
        return left.join(right, keys, "left")
    right_cols = [c for c in right.columns if c not in keys]
    others = left.join(hot, keys, "left_anti").join(right.join(hot, keys, "left_anti"), keys, "left")
    equal = right.join(hot, keys).groupBy(*right.columns, "_parts").agg(F.count(F.lit(1)).alias("_n"))
    div = lambda n: F.floor(n / F.lit(part_rows))
    pieces = equal.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), div(F.col("_n") - 1)))).select(
        *right.columns,
        F.least(F.lit(part_rows), F.col("_n") - F.col("_piece") * part_rows).alias("_copies"),
        F.pmod(F.pmod(F.xxhash64(*right.columns), F.col("_parts")) + F.col("_piece"), F.col("_parts")).alias("_salt"),
    )
    salted = left.join(hot, keys).select(*left.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_salt"))
    joined = salted.join(pieces, [*keys, "_salt"]).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
    return others.select(*left.columns, *right_cols).union(joined.select(*left.columns, *right_cols))


def prepare_attributes(attributes: DataFrame) -> DataFrame:
    """Dated attribute rows with normalised keys and without personal data."""
    return attributes.drop("Name", "SSN").withColumn("Customer_ID", cl.normalize_key("Customer_ID"))


def prepare_source(df: DataFrame) -> DataFrame:
    """Rows of a feature source with the normalised customer key."""
    return df.withColumn("Customer_ID", cl.normalize_key("Customer_ID"))


def join_feature_sources(attributes: DataFrame, financials: DataFrame, clickstream: DataFrame,
                         hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Attribute rows left-joined with financial, then clickstream rows of the same key and month.

    Inputs carry a parsed ``snapshot_date``.  Several matches give one row per
    combination; no match keeps the attribute row; NULL keys never match.
    """
    a = prepare_attributes(attributes)
    f = prepare_source(financials)
    c = prepare_source(clickstream)
    hot = find_hot_keys({"f": f, "c": c}, JOIN_KEYS, hot_key_rows) if hot_key_rows else {}
    part_rows = hot_key_rows or HOT_KEY_ROWS
    af = left_join_spread(a, f, JOIN_KEYS, hot.get("f"), part_rows)
    return left_join_spread(af, c, JOIN_KEYS, hot.get("c"), part_rows)


def clean_features(joined: DataFrame) -> DataFrame:
    """Silver feature columns from joined raw rows (46 columns, snapshot_date last)."""
    out = {}
    for name in schemas.CLEANED_NUMERIC:
        value = cl.extract_number(name)
        out[name] = cl.truncate_to_int(value) if name in schemas.INTEGER_FEATURES else value
    out["Credit_History_Age"] = cl.credit_history_months("Credit_History_Age").cast("float")
    for name in schemas.CATEGORICAL_FEATURES:
        out[name] = cl.clean_categorical(name)
    out["Payment_Behaviour"] = cl.whitelist_category("Payment_Behaviour")
    for name in schemas.CLICK_FEATURES:
        out[name] = F.col(name).cast("float")
    out["Loan_Types"] = cl.parse_loan_types("Type_of_Loan")
    df = joined.withColumns(out).withColumn("Num_Loan_Types", cl.count_items("Loan_Types"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SILVER_FEATURES.fields])


def _audit_sums(rows: DataFrame, names: list[str], weight: Column, *more: Column) -> DataFrame:
    """Per month and column the weights of rows whose value was cleaned, and of those it left NULL."""
    total = lambda flag: F.coalesce(F.sum(F.when(flag, weight)), F.lit(0))
    sums = []
    for name in names:
        cleaned = cl.extract_number(name)
        sums.append(total(cl.number_was_cleaned(name, cleaned)).alias(f"{name}__cleaned"))
        sums.append(total(cleaned.isNull()).alias(f"{name}__null"))
    return rows.groupBy("snapshot_date").agg(*sums, *more)


def cleaning_audit(attributes: DataFrame, financials: DataFrame, clickstream: DataFrame) -> DataFrame:
    """(snapshot_date, column, n_cleaned, n_null) over the joined feature rows before cleaning.

    The join itself is never built: a source row counts as often as the join would repeat it, which follows
    from the number of rows that each source holds for its customer and month.
    """
    a, f, c = prepare_attributes(attributes), prepare_source(financials), prepare_source(clickstream)
    count = lambda df, name: df.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias(name))
    clicks = count(c, "_clicks")
    per_click = F.coalesce("_clicks", F.lit(1))
    own = [n for n in schemas.CLEANED_NUMERIC if n in a.columns]
    others = [n for n in schemas.CLEANED_NUMERIC if n not in own]
    rows = a.select(*JOIN_KEYS, *own).join(count(f, "_financials"), JOIN_KEYS, "left").join(clicks, JOIN_KEYS, "left")
    unmatched = F.coalesce(F.sum(F.when(F.col("_financials").isNull(), per_click)), F.lit(0)).alias("_unmatched")
    from_a = _audit_sums(rows, own, F.coalesce("_financials", F.lit(1)) * per_click, unmatched)
    rows = f.select(*JOIN_KEYS, *others).join(count(a, "_attributes"), JOIN_KEYS).join(clicks, JOIN_KEYS, "left")
    from_f = _audit_sums(rows, others, F.col("_attributes") * per_click)
    wide = from_a.join(from_f, "snapshot_date", "left")
    pairs = []
    for name in schemas.CLEANED_NUMERIC:
        n_null = F.coalesce(f"{name}__null", F.lit(0)) + (F.lit(0) if name in own else F.col("_unmatched"))
        pairs.append(F.struct(F.lit(name).alias("column"), F.coalesce(f"{name}__cleaned", F.lit(0)).alias("n_cleaned"), n_null.alias("n_null")))
    return wide.select("snapshot_date", F.inline(F.array(*pairs)))


def silver_features(attributes: DataFrame, financials: DataFrame, clickstream: DataFrame,
                    hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Clean, join and type the three dated feature sources into silver rows."""
    return clean_features(join_feature_sources(attributes, financials, clickstream, hot_key_rows))


# Plausibility bounds of the gold layer: column, lower, upper, and whether the
# upper bound is strict.  A NULL value fails every bound.
PLAUSIBILITY_BOUNDS = [
    ("Age", 18, 100, False),
    ("Interest_Rate", 0, 100, False),
    ("Num_Bank_Accounts", 0, 50, False),
    ("Num_Credit_Card", 0, 50, False),
    ("Num_of_Loan", None, 20, False),
    ("Num_of_Delayed_Payment", None, 100, False),
    ("Num_Credit_Inquiries", None, 1000, False),
    ("Total_EMI_per_month", None, 100000, True),
    ("Amount_invested_monthly", None, 100000, True),
    ("Monthly_Balance", -100000, 100000, False),
    ("Annual_Income", None, 1e7, True),
    ("Outstanding_Debt", None, 1e7, True),
    ("Monthly_Inhand_Salary", None, 1e6, True),
]


def bound_rule(name: str, lower, upper, strict_upper: bool) -> Column:
    """True when the value meets its bound; NULL values give False."""
    c = F.col(name)
    ok = (c < upper) if strict_upper else (c <= upper)
    if lower is not None:
        ok = ok & (c >= lower)
    return F.coalesce(ok, F.lit(False))


def within_bounds(bounds=PLAUSIBILITY_BOUNDS) -> Column:
    """True for rows meeting every plausibility bound (a NULL value fails)."""
    return reduce(lambda a, b: a & b, [bound_rule(*b) for b in bounds])


def _log_columns(names: list[str]) -> dict[str, Column]:
    return {f"{n}_log": log1p_or_null(F.col(n)) for n in names}


def global_log_features(silver: DataFrame) -> DataFrame:
    """Bounded rows with log features; the balance shift uses the minimum of all months.

    The minimum is a scalar subquery evaluated once by Spark, not a value
    fetched into Python.
    """
    kept = silver.where(within_bounds())
    minimum = kept.select(F.min("Monthly_Balance")).scalar()
    return kept.withColumns(_log_columns(schemas.LOG_FEATURES)).withColumn(
        "Monthly_Balance_log", shifted_log(F.col("Monthly_Balance"), minimum)
    )


def gold_features(silver: DataFrame, employed_value: str = "employed") -> DataFrame:
    """Gold feature rows per month: bounds, log and ratio features, collinear drops, settled categories.

    The balance shift uses each month's own minimum: a per-month aggregate
    (one row per month) broadcast back to the rows.
    """
    kept = silver.where(within_bounds())
    month_min = kept.groupBy("snapshot_date").agg(F.min("Monthly_Balance").alias("_balance_min"))
    with_min = kept.join(F.broadcast(month_min), "snapshot_date", "inner")
    logs = _log_columns([n for n in schemas.LOG_FEATURES])
    logs["Monthly_Balance_log"] = shifted_log(F.col("Monthly_Balance"), F.col("_balance_min"))
    ratios = {name: safe_ratio(F.col(num), F.col(den)) for name, num, den in schemas.FINANCIAL_RATIOS}
    df = with_min.withColumns(logs).withColumns(ratios)
    settled = {
        "Occupation": cl.remap_to_unknown("Occupation", ["na"]),
        "Credit_Mix": cl.remap_to_unknown("Credit_Mix", ["na"]),
        "Payment_of_Min_Amount": cl.remap_to_unknown("Payment_of_Min_Amount", ["na", "nm"]),
        "Payment_Behaviour": F.coalesce("Payment_Behaviour", F.lit("unknown")),
        "Loan_Types": cl.default_empty_array("Loan_Types"),
    }
    df = df.withColumns(settled)
    df = df.withColumn("is_employed", cl.category_flag("Occupation", employed_value))
    kept_cols = [c for c in schemas.SILVER_FEATURE_COLUMNS if c not in schemas.COLLINEAR_DROP]
    log_cols = [f"{n}_log" for n in schemas.LOG_FEATURES if f"{n}_log" not in schemas.COLLINEAR_DROP]
    return df.select(*kept_cols, *log_cols, "Monthly_Balance_log",
                     *[r[0] for r in schemas.FINANCIAL_RATIOS], "is_employed")


GOLD_FEATURE_COLUMNS_COUNT = 51
