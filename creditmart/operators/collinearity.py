"""Pearson correlations and variance inflation factors.

Pairwise statistics over p columns need p x p sums.  Instead of p^2
aggregate expressions or exploding every row into p^2 pair rows, each task
folds its rows into Gram matrices with NumPy (X'X, X'M, M'M, X^2'M with M the
non-missing mask) and emits one small row per column pair; Spark then sums
those partial rows by pair.  Values are shifted by their column's mean first,
which keeps the sums well conditioned however large the mean is.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from creditmart.functions.math import nan_to_null

_MOMENT_SCHEMA = StructType(
    [
        StructField("i", IntegerType()),
        StructField("j", IntegerType()),
        StructField("n", LongType()),
        StructField("sx", DoubleType()),
        StructField("sy", DoubleType()),
        StructField("sxx", DoubleType()),
        StructField("syy", DoubleType()),
        StructField("sxy", DoubleType()),
    ]
)


def _gram_partials(p: int, complete_rows: bool):
    iu, ju = np.triu_indices(p)

    def fold(batches):
        n = np.zeros((p, p))
        sx = np.zeros((p, p))
        sxx = np.zeros((p, p))
        sxy = np.zeros((p, p))
        seen = False
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            if complete_rows:
                x = x[~np.isnan(x).any(axis=1)]
            m = ~np.isnan(x)
            x = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            n += mf.T @ mf
            sx += x.T @ mf
            sxx += (x * x).T @ mf
            sxy += x.T @ x
            seen = True
        if not seen:
            return
        yield pd.DataFrame({
            "i": iu.astype(np.int32), "j": ju.astype(np.int32), "n": n[iu, ju].astype(np.int64),
            "sx": sx[iu, ju], "sy": sx[ju, iu], "sxx": sxx[iu, ju], "syy": sxx[ju, iu], "sxy": sxy[iu, ju],
        })

    return fold


def pair_moments(df: DataFrame, columns: list[str], complete_rows: bool = False) -> tuple[DataFrame, np.ndarray]:
    """(i, j, n, sx, sy, sxx, syy, sxy) for i <= j over rows where both are present, and the shift.

    Missing means NULL, NaN or infinite.  Values are shifted by the mean of
    their column over all rows that count (returned, one per column), which
    one aggregate computes beforehand.  With ``complete_rows`` only
    rows present in every column count; that selection happens inside the
    tasks' fold, so the optimizer never has to push a many-column predicate
    through the plan that produced ``df``.
    """
    clean = df.select(*[nan_to_null(F.col(c)).alias(c) for c in columns])
    counted = reduce(and_, [F.col(c).isNotNull() for c in columns]) if complete_rows else F.lit(True)
    means = clean.agg(*[F.avg(F.when(counted, F.col(c).cast("double"))).alias(c) for c in columns]).first()
    shift = np.array([m if m is not None and np.isfinite(m) else 0.0 for m in means], dtype=np.float64)
    shifted = clean.select(*[(F.col(c) - F.lit(float(v))).alias(c) for c, v in zip(columns, shift)])
    partials = shifted.mapInPandas(_gram_partials(len(columns), complete_rows), _MOMENT_SCHEMA)
    sums = partials.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    return sums, shift


# Relative size below which a centred sum of squares counts as zero (constant column).
_CONSTANT_TOLERANCE = 1e-12


def _pearson():
    n = F.col("n").cast("double")
    cxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    cyy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    degenerate = ((F.col("n") < 2) | (cxx <= F.lit(_CONSTANT_TOLERANCE) * n * F.col("sxx"))
                  | (cyy <= F.lit(_CONSTANT_TOLERANCE) * n * F.col("syy")))
    r = F.least(F.greatest(cxy / F.sqrt(cxx * cyy), F.lit(-1.0)), F.lit(1.0))
    return F.when(degenerate, F.lit(None).cast("double")).otherwise(r)


def correlation_matrix(df: DataFrame, columns: list[str], complete_rows: bool = False) -> DataFrame:
    """(a, b, r) for every ordered pair of ``columns`` (a = b included).

    Pairwise-complete rows by default; ``complete_rows`` uses only rows
    present in all columns.  r is NULL with fewer than two rows or a
    constant column, 1 on the diagonal otherwise, and symmetric.
    """
    spark = df.sparkSession
    moments, _ = pair_moments(df, columns, complete_rows)
    upper = moments.select("i", "j", _pearson().alias("r"))
    lower = upper.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "r")
    names = spark.createDataFrame(list(enumerate(columns)), "idx int, name string")
    full = upper.unionByName(lower).withColumn(
        "r", F.when((F.col("i") == F.col("j")) & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r")))
    a = F.broadcast(names.withColumnsRenamed({"idx": "i", "name": "a"}))
    b = F.broadcast(names.withColumnsRenamed({"idx": "j", "name": "b"}))
    return full.join(a, "i").join(b, "j").select("a", "b", "r")


def _moment_matrices(rows, p: int):
    n = np.zeros((p, p))
    sx = np.zeros((p, p))
    sxx = np.zeros((p, p))
    sxy = np.zeros((p, p))
    for r in rows:
        i, j = r["i"], r["j"]
        n[i, j] = n[j, i] = r["n"]
        sx[i, j], sx[j, i] = r["sx"], r["sy"]
        sxx[i, j], sxx[j, i] = r["sxx"], r["syy"]
        sxy[i, j] = sxy[j, i] = r["sxy"]
    return n, sx, sxx, sxy


def vif(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, vif) for each column on rows complete in all, plus the intercept row 'const'.

    VIF_j = 1 / (1 - R^2_j) of column j regressed on the others with an
    intercept, i.e. the j-th diagonal of the inverse correlation matrix.
    'const' is 1 + m' C^-1 m with m the means and C the covariance (divisor
    n).  Exactly collinear columns get infinity, constant ones NULL.  Only
    the p x p moment matrix reaches the driver.
    """
    spark = df.sparkSession
    p = len(columns)
    moments, shift = pair_moments(df, columns, complete_rows=True)
    rows = moments.collect()
    results: list[tuple[str, float | None]] = []
    if not rows or rows[0]["n"] == 0:
        return spark.createDataFrame([(c, None) for c in [*columns, "const"]], "feature string, vif double")
    count, sx, _, sxy = _moment_matrices(rows, p)
    n = count[0, 0]
    mean_shifted = np.diag(sx) / n
    cov = sxy / n - np.outer(mean_shifted, mean_shifted)
    var = np.diag(cov).copy()
    constant = var <= _CONSTANT_TOLERANCE * np.maximum(np.diag(sxy) / n, 1e-300)
    live = np.where(~constant)[0]
    sd = np.sqrt(var[live])
    corr = cov[np.ix_(live, live)] / np.outer(sd, sd)
    vifs = {}
    for pos, j in enumerate(live):
        others = [q for q in range(len(live)) if q != pos]
        if not others:
            vifs[j] = 1.0
            continue
        r_jo = corr[pos, others]
        r_oo = corr[np.ix_(others, others)]
        r2 = float(r_jo @ np.linalg.pinv(r_oo, hermitian=True) @ r_jo)
        vifs[j] = float("inf") if 1.0 - r2 <= 1e-12 else 1.0 / (1.0 - r2)
    for j, c in enumerate(columns):
        results.append((c, None if constant[j] else vifs[j]))
    means = mean_shifted[live] + shift[live]
    c_live = cov[np.ix_(live, live)]
    results.append(("const", float(1.0 + means @ np.linalg.pinv(c_live, hermitian=True) @ means)))
    out = spark.createDataFrame(results, "feature string, vif double")
    return out.orderBy(F.desc_nulls_last("vif"), "feature")
