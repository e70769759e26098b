"""Profiles of the feature store and the raw sources.

Every report is a Spark aggregate whose result is small (one row per
column, month or bin); nothing row-sized is collected.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.cleaning import normalize_key
from creditmart.operators.features import PLAUSIBILITY_BOUNDS, bound_rule, within_bounds
from creditmart.operators.statistics import exact_quantiles, long_values, missing_flag, reshape_wide

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


# --- column selection -------------------------------------------------------------------------

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def select_by_type(df: DataFrame, kind: str, exclude: tuple[str, ...] = ()) -> list[str]:
    """Column names of one kind, from the schema: 'numeric', 'categorical' (text) or 'log' (``*_log``)."""
    names = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if f.name in exclude:
            continue
        if kind == "numeric" and (t in _NUMERIC_TYPES or t.startswith("decimal")):
            names.append(f.name)
        elif kind == "categorical" and t == "string":
            names.append(f.name)
        elif kind == "log" and f.name.endswith("_log"):
            names.append(f.name)
    return names


# --- shape and missing values ---------------------------------------------------------


def missing_values(df: DataFrame) -> DataFrame:
    """(column, n_missing): NULL, or NaN for floats, per column; most missing first."""
    aggs = [F.count_if(missing_flag(df, c)).alias(f"{c}__n_missing") for c in df.columns]
    wide = df.agg(*aggs)
    return reshape_wide(wide, [], df.columns, ["n_missing"]).orderBy(F.desc("n_missing"), "column")


def missing_values_by_month(df: DataFrame) -> DataFrame:
    """(snapshot_date, column, n_rows, n_missing) for every column but the date."""
    cols = [c for c in df.columns if c != "snapshot_date"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(missing_flag(df, c)).alias(f"{c}__n_missing") for c in cols]
    wide = df.groupBy("snapshot_date").agg(*aggs)
    return reshape_wide(wide, ["snapshot_date", "n_rows"], cols, ["n_missing"]).select(
        "snapshot_date", "column", "n_rows", "n_missing")


def dataset_shape(silver: DataFrame, transformed_columns: int) -> DataFrame:
    """Rows and columns before and after the plausibility bounds, in one pass."""
    counts = silver.agg(F.count(F.lit(1)).alias("n"), F.count_if(within_bounds()).alias("kept"))
    n_cols = len(silver.columns)
    return counts.select(F.inline(F.array(
        F.struct(F.lit("silver").alias("stage"), F.col("n").alias("n_rows"), F.lit(n_cols).alias("n_columns")),
        F.struct(F.lit("thresholded").alias("stage"), F.col("kept").alias("n_rows"), F.lit(n_cols).alias("n_columns")),
        F.struct(F.lit("transformed").alias("stage"), F.col("kept").alias("n_rows"),
                 F.lit(transformed_columns).alias("n_columns")),
    )))


# --- numeric summaries -------------------------------------------------------------------------


# Columns per moment aggregate: five statistics each keep the aggregate's
# output under Spark's whole-stage code generation field limit (100).
MOMENT_CHUNK = 19


def _moments(columns: list[str], ids: list[str], df: DataFrame) -> DataFrame:
    """(ids..., column, n, mean, stddev, min, max) over non-NULL, non-NaN values.

    Columns are aggregated in chunks; on a Parquet input each chunk reads
    only its own columns, so the chunks together read the data once.
    """
    metrics = ["n", "mean", "stddev", "min", "max"]
    parts = []
    for first in range(0, len(columns), MOMENT_CHUNK):
        chunk = columns[first:first + MOMENT_CHUNK]
        aggs = []
        for c in chunk:
            v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                     F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                     F.max(v).alias(f"{c}__max")]
        wide = df.groupBy(*ids).agg(*aggs) if ids else df.agg(*aggs)
        parts.append(reshape_wide(wide, ids, chunk, metrics))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def describe_numeric(df: DataFrame, columns: list[str], approximate: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """(column, n, mean, stddev, min, p25, p50, p75, max) over non-NULL, non-NaN values.

    Exact quartiles use a distributed rank computation; ``approximate``
    uses ``percentile_approx`` (rank error at most n / ``accuracy``) and
    returns values of the column.
    """
    moments = _moments(columns, [], df)
    if approximate:
        aggs = []
        for c in columns:
            v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            aggs.append(F.percentile_approx(v, list(QUARTILES.values()), accuracy).alias(f"{c}__q"))
        wide = df.agg(*aggs)
        qs = reshape_wide(wide, [], columns, ["q"]).select(
            "column", *[F.col("q")[i].alias(k) for i, k in enumerate(QUARTILES)])
    else:
        long = long_values(df, columns)
        picked = exact_quantiles(long, moments.select("column", "n"), QUARTILES)
        qs = picked.groupBy("column").pivot("quantile", list(QUARTILES)).agg(F.first("value"))
    out = moments.join(qs, "column", "left")
    return out.select("column", "n", "mean", "stddev", "min", *QUARTILES, "max")


def feature_drift_by_month(df: DataFrame, columns: list[str]) -> DataFrame:
    """(snapshot_date, column, n, mean, stddev, min, max) per month."""
    return _moments(columns, ["snapshot_date"], df).select(
        "snapshot_date", "column", "n", "mean", "stddev", "min", "max")


def categorical_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, n_unique): distinct non-NULL values per text column, compared exactly."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column", "value").where(F.col("value").isNotNull())
    distinct = long.distinct()
    return distinct.groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))


# --- distributions ---------------------------------------------------------------------------


def histograms(df: DataFrame, columns: list[str], bins: int = 30, finite_only: bool = False) -> DataFrame:
    """(column, bin, lo, hi, n): equal-width bins from each column's min to max.

    The last bin includes the maximum; a constant column spans value +- 0.5.
    Empty bins are listed with n = 0.
    """
    long = long_values(df, columns, finite_only=finite_only)
    ranges = long.groupBy("column").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    ranges = ranges.select(
        "column",
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("a"),
        F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b")).alias("b"),
    )
    # One row per column: small enough to broadcast whatever the data size.
    binned = long.join(F.broadcast(ranges), "column").select(
        "column",
        F.least(F.greatest(F.floor((F.col("value") - F.col("a")) * bins / (F.col("b") - F.col("a"))),
                           F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("column", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("b") - F.col("a")) / bins
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin",
        (F.col("a") + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("b")).otherwise(F.col("a") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


GRID_POINTS = 200
_SQRT_2PI = math.sqrt(2 * math.pi)


# Grid points per aggregate: keeps each aggregate's output under Spark's
# whole-stage code generation field limit (100 by default).
GRID_CHUNK = 50


def _kernel_sums(weighted: DataFrame, params: DataFrame, points: int, chunk: int = GRID_CHUNK) -> DataFrame:
    """Sum of count * exp(-((x_k - v) / h)^2 / 2) for every grid point, per column.

    ``weighted`` holds (column, v, c).  Each grid point is one aggregate
    expression, so a task folds its rows into partial sums per column and
    only those cross the network; the grid is split into chunks of ``chunk``
    points so every aggregate stays inside generated code.
    """
    joined = weighted.join(F.broadcast(params), "column")
    step = (F.col("xmax") - F.col("xmin")) / (points - 1)
    parts = []
    for first in range(0, points, chunk):
        ks = list(range(first, min(points, first + chunk)))
        sums = []
        for k in ks:
            z = (F.col("xmin") + F.lit(k) * step - F.col("v")) / F.col("h")
            sums.append(F.sum(F.col("c") * F.exp(F.lit(-0.5) * z * z)).alias(f"s{k}"))
        agg = joined.groupBy("column").agg(*sums)
        parts.append(agg.select("column", F.inline(F.array(*[
            F.struct(F.lit(k).alias("k"), F.col(f"s{k}").alias("s")) for k in ks]))))
    sums_long = parts[0]
    for part in parts[1:]:
        sums_long = sums_long.unionByName(part)
    out = sums_long.join(F.broadcast(params), "column")
    return out.select(
        "column", F.col("k").cast("int").alias("k"),
        (F.col("xmin") + F.col("k") * (F.col("xmax") - F.col("xmin")) / (points - 1)).alias("x"),
        (F.col("s") / (F.col("n") * F.col("h") * F.lit(_SQRT_2PI))).alias("density"),
    )


def _density_params(long: DataFrame) -> DataFrame:
    """Per column: n, bandwidth h = s * n^(-1/5), grid ends; columns with n < 2 or s = 0 dropped."""
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("xmin"), F.max("value").alias("xmax"))
    return stats.where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "column", "n", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        "xmin", "xmax")


def density_curves(df: DataFrame, columns: list[str], points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of each column on a grid of ``points`` from min to max (exact).

    Repeated values are weighted once; cost is (distinct values) x points.
    """
    long = long_values(df, columns, finite_only=True)
    params = _density_params(long)
    weighted = long.groupBy("column", F.col("value").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    return _kernel_sums(weighted, params, points)


# Bins per bandwidth used by the pre-binned density: a value moves at most
# h / 512 when replaced by its bin centre, which bounds the density error far
# below 1% of the curve's peak.
BINS_PER_BANDWIDTH = 256


def density_curves_binned(df: DataFrame, columns: list[str], points: int = GRID_POINTS,
                          bins_per_bandwidth: int = BINS_PER_BANDWIDTH) -> DataFrame:
    """Kernel density from values pre-binned to width h / ``bins_per_bandwidth``.

    The bandwidth, n and grid are exact; the kernel sum runs over bin centres,
    whose number depends on the spread of the data, not on the row count.
    """
    long = long_values(df, columns, finite_only=True)
    params = _density_params(long)
    width = F.col("h") / bins_per_bandwidth
    centres = long.join(F.broadcast(params), "column").select(
        "column", (F.col("xmin") + (F.floor((F.col("value") - F.col("xmin")) / width) + 0.5) * width).alias("v"))
    weighted = centres.groupBy("column", "v").agg(F.count(F.lit(1)).alias("c"))
    return _kernel_sums(weighted, params, points)


# --- categories ---------------------------------------------------------------------------------

TOP_K_BUCKETS = 64


def top_values(df: DataFrame, columns: list[str], list_columns: list[str] = (), k: int = 10,
               buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """(column, value, n, rank): the ``k`` most frequent non-NULL values per column.

    Items of array columns count once per occurrence.  Ties are broken by
    value.  Distinct values are ranked first within hash buckets, and the
    final ranking sees at most ``k`` candidates per bucket, so no column's
    distinct values are ever sorted in one task; the result is exact because
    a global top-k value is always in its bucket's top k.
    """
    # All pairs of column and value come out of one pass over the rows.
    pair = lambda name, value: F.struct(F.lit(name).alias("column"), value.cast("string").alias("value"))
    none = F.array().cast("array<struct<column:string,value:string>>")
    items = lambda name: F.coalesce(F.transform(name, lambda v: pair(name, v)), none)
    single = F.array(*[pair(c, F.col(c)) for c in columns]) if columns else none
    long = df.select(F.inline(F.concat(single, *[items(c) for c in list_columns])))
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.col("value").cast("binary")]
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    local = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("column", "_b").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k).drop("_r", "_b")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("column", "value", "n", F.col("rank").cast("int"))


# --- sources and keys -------------------------------------------------------------------------


def distinct_keys_by_month(sources: dict[str, DataFrame], normalize: bool = False,
                           approximate: bool = False, rsd: float = 0.01, exact_below: int = 150) -> DataFrame:
    """(source, snapshot_date, n_customers): distinct Customer_ID per source and month.

    Keys are compared raw unless ``normalize``.  ``approximate`` uses
    HyperLogLog sketches and recounts exactly the months whose estimate is
    under ``exact_below`` (a few hundred keys each, so the recount is cheap).
    """
    parts = []
    for name, df in sources.items():
        key = normalize_key("Customer_ID") if normalize else F.col("Customer_ID")
        parts.append(df.select(F.lit(name).alias("source"), "snapshot_date", key.alias("Customer_ID")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    groups = ["source", "snapshot_date"]
    if not approximate:
        return rows.groupBy(*groups).agg(F.count_distinct("Customer_ID").alias("n_customers"))
    est = rows.groupBy(*groups).agg(F.approx_count_distinct("Customer_ID", rsd).alias("n_est"))
    small = est.where(F.col("n_est") < exact_below).select(*groups)
    # At most one row per source and month: a bounded broadcast.
    exact = rows.join(F.broadcast(small), groups, "left_semi").groupBy(*groups).agg(
        F.count_distinct("Customer_ID").alias("n_exact"))
    return est.join(exact, groups, "left").select(
        *groups, F.coalesce("n_exact", "n_est").cast("long").alias("n_customers"))


def customer_overlap(clickstream: DataFrame, attributes: DataFrame, months: list[dt.date]) -> DataFrame:
    """Per month: distinct normalised keys in clickstream, in attributes, and in both."""
    spark = clickstream.sparkSession
    c = clickstream.select("snapshot_date", normalize_key("Customer_ID").alias("k")).distinct()
    a = attributes.select("snapshot_date", normalize_key("Customer_ID").alias("k")).distinct()
    common = c.join(a, ["snapshot_date", "k"], "inner")
    spine = spark.createDataFrame([(m,) for m in months], "snapshot_date date")

    def per_month(df, name):
        return df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias(name))

    out = (spine.join(per_month(common, "n_common"), "snapshot_date", "left")
           .join(per_month(c, "n_clickstream"), "snapshot_date", "left")
           .join(per_month(a, "n_attributes"), "snapshot_date", "left"))
    return out.select("snapshot_date", *[F.coalesce(n, F.lit(0)).cast("long").alias(n)
                                         for n in ("n_common", "n_clickstream", "n_attributes")])


def customer_retention(sources: dict[str, DataFrame]) -> DataFrame:
    """How many customers of each source and month are found in each other source or month.

    (source, snapshot_date, other_source, other_date, n_customers, n_common, share) for every ordered pair with common
    keys, each with itself included. Customers are first counted by the whole list of sources and months that
    they occur in. Lists are as long as there are sources and months, and many customers share one, so pairs are made from
    few rows and no two tables of keys are joined.
    """
    parts = [df.select(F.lit(name).alias("source"), "snapshot_date", normalize_key("Customer_ID").alias("k")) for name, df in sources.items()]
    rows = reduce(DataFrame.unionByName, parts).where(F.col("k").isNotNull())
    seen = rows.groupBy("k").agg(F.array_sort(F.collect_set(F.struct("source", "snapshot_date"))).alias("seen"))
    alike = seen.groupBy("seen").agg(F.count(F.lit(1)).alias("n"))
    one = alike.select("seen", "n", F.inline("seen"))
    pairs = one.select("source", "snapshot_date", "n", F.inline(F.transform("seen", lambda s: F.struct(
        s.source.alias("other_source"), s.snapshot_date.alias("other_date")))))
    counts = pairs.groupBy("source", "snapshot_date", "other_source", "other_date").agg(F.sum("n").alias("n_common"))
    group = Window.partitionBy("source", "snapshot_date")
    itself = (F.col("source") == F.col("other_source")) & (F.col("snapshot_date") == F.col("other_date"))
    counts = counts.withColumn("n_customers", F.max(F.when(itself, F.col("n_common"))).over(group))
    return counts.select("source", "snapshot_date", "other_source", "other_date", "n_customers", "n_common",
                         (F.col("n_common") / F.col("n_customers")).alias("share"))


def join_coverage_by_month(attributes: DataFrame, financials: DataFrame, clickstream: DataFrame,
                           silver_rows: DataFrame | None = None) -> DataFrame:
    """Per month: attribute rows, those with financial / clickstream matches, and silver rows.

    The silver row count is derived from per-key match counts (each
    attribute row yields max(1, financial matches) x max(1, clickstream
    matches) rows), so the fan-out join itself is never materialised.
    """
    keys = ["k", "snapshot_date"]

    def key_counts(df, name):
        return df.select(normalize_key("Customer_ID").alias("k"), "snapshot_date").where(
            F.col("k").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    a = attributes.select(normalize_key("Customer_ID").alias("k"), "snapshot_date")
    joined = a.join(key_counts(financials, "nf"), keys, "left").join(key_counts(clickstream, "nc"), keys, "left")
    nf, nc = F.coalesce("nf", F.lit(0)), F.coalesce("nc", F.lit(0))
    return joined.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_attribute_rows"),
        F.count_if(nf > 0).alias("n_with_financials"),
        F.count_if(nc > 0).alias("n_with_clickstream"),
        F.sum(F.greatest(nf, F.lit(1)) * F.greatest(nc, F.lit(1))).cast("long").alias("n_silver_rows"),
    )


def outlier_rule_attrition(silver: DataFrame, bounds=PLAUSIBILITY_BOUNDS) -> DataFrame:
    """(snapshot_date, rule, n_rows, n_fail) for each bound and for their conjunction 'all'."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    names = []
    for b in bounds:
        names.append(b[0])
        aggs.append(F.count_if(~bound_rule(*b)).alias(f"{b[0]}__n_fail"))
    names.append("all")
    aggs.append(F.count_if(~within_bounds(bounds)).alias("all__n_fail"))
    wide = silver.groupBy("snapshot_date").agg(*aggs)
    return reshape_wide(wide, ["snapshot_date", "n_rows"], names, ["n_fail"], "rule").select(
        "snapshot_date", "rule", "n_rows", "n_fail")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows ordered by snapshot_date, then every other column: a stable preview."""
    rest = [c for c in df.columns if c != "snapshot_date"]
    return df.orderBy("snapshot_date", *rest).limit(n)
