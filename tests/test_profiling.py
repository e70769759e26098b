"""Statistics checked against NumPy / pandas brute force on small made-up data with odd rows."""

import collections
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditmart.operators import collinearity, profiling
from creditmart.operators.statistics import exact_quantiles, long_values

COLS = ["a", "b", "c", "k", "one"]


@pytest.fixture(scope="module")
def frame(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        a = rnd.gauss(10, 3) if i % 17 else None
        b = (a or 0) * 2 + rnd.gauss(0, 1) if i % 11 else float("nan")
        c = float(rnd.randint(-5, 5))
        k = 7.0  # constant column
        one = 3.0 if i == 5 else None  # a single value
        rows.append((a, b, c, k, one))
    rows += [rows[3]] * 5  # repeated rows
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, one double").repartition(5)
    return df, pd.DataFrame(rows, columns=COLS)


def clean(series):
    return series.replace([np.inf, -np.inf], np.nan).dropna().to_numpy()


def test_describe_exact(frame):
    df, pdf = frame
    got = {r["column"]: r for r in profiling.describe_numeric(df, COLS).collect()}
    for c in COLS:
        v = clean(pdf[c])
        r = got[c]
        assert r["n"] == len(v)
        if len(v) == 0:
            continue
        assert math.isclose(r["mean"], v.mean(), rel_tol=1e-9)
        assert r["min"] == v.min() and r["max"] == v.max()
        for name, q in (("p25", .25), ("p50", .5), ("p75", .75)):
            assert math.isclose(r[name], np.quantile(v, q), rel_tol=1e-12, abs_tol=1e-12)
        if len(v) > 1:
            assert math.isclose(r["stddev"], v.std(ddof=1), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert r["stddev"] is None


def test_exact_quantiles_many_ranges(spark):
    values = [float(x % 13) for x in range(1000)] + [float(x) / 7 for x in range(333)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    long = long_values(df, ["x"])
    n = long.groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    got = {r["quantile"]: r["value"] for r in exact_quantiles(long, n, {"q1": .1, "q9": .9, "h": .5}, 6).collect()}
    for name, q in (("q1", .1), ("q9", .9), ("h", .5)):
        assert math.isclose(got[name], np.quantile(values, q), rel_tol=1e-12)


def test_describe_approx(frame):
    df, pdf = frame
    got = {r["column"]: r for r in profiling.describe_numeric(df, COLS, approximate=True).collect()}
    for c in ("a", "b", "c"):
        v = np.sort(clean(pdf[c]))
        for name, q in (("p25", .25), ("p50", .5), ("p75", .75)):
            ranks = np.where(v == got[c][name])[0]
            assert len(ranks) and min(abs(ranks - q * (len(v) - 1))) <= 0.01 * len(v) + 1


def test_histograms(frame):
    df, pdf = frame
    got = collections.defaultdict(dict)
    for r in profiling.histograms(df, COLS).collect():
        got[r["column"]][r["bin"]] = (r["lo"], r["hi"], r["n"])
    for c in COLS:
        v = clean(pdf[c])
        if len(v) == 0:
            assert c not in got
            continue
        a, b = v.min(), v.max()
        if a == b:
            a, b = a - 0.5, b + 0.5
        want, edges = np.histogram(v, bins=30, range=(a, b))
        assert [got[c][i][2] for i in range(30)] == list(want)
        assert np.allclose([got[c][i][0] for i in range(30)], edges[:-1])


def kde(v, xs):
    n, s = len(v), v.std(ddof=1)
    h = s * n ** -0.2
    return np.array([np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for x in xs])


def test_density_exact_and_binned(frame):
    df, pdf = frame
    exact = collections.defaultdict(dict)
    for r in profiling.density_curves(df, COLS).collect():
        exact[r["column"]][r["k"]] = (r["x"], r["density"])
    binned = collections.defaultdict(dict)
    for r in profiling.density_curves_binned(df, COLS).collect():
        binned[r["column"]][r["k"]] = (r["x"], r["density"])
    assert set(exact) == {"a", "b", "c"} == set(binned)  # constant and single-value columns omitted
    for c in exact:
        v = clean(pdf[c])
        xs = np.linspace(v.min(), v.max(), 200)
        want = kde(v, xs)
        got = np.array([exact[c][k][1] for k in range(200)])
        assert np.allclose([exact[c][k][0] for k in range(200)], xs)
        assert np.allclose(got, want, rtol=1e-9, atol=1e-12)
        approx = np.array([binned[c][k][1] for k in range(200)])
        assert np.max(np.abs(approx - want)) <= 0.01 * want.max()


def test_correlation_pairwise(frame):
    df, pdf = frame
    got = {(r["a"], r["b"]): r["r"] for r in collinearity.correlation_matrix(df, COLS).collect()}
    assert len(got) == len(COLS) ** 2
    want = pdf.corr()
    for x in COLS:
        for y in COLS:
            w = want.loc[x, y]
            if np.isnan(w):
                assert got[(x, y)] is None, (x, y)
            else:
                assert math.isclose(got[(x, y)], w, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            assert got[(x, y)] == got[(y, x)]


def test_correlation_complete_rows_and_vif(frame, spark):
    df, pdf = frame
    cols = ["a", "b", "c"]
    comp = pdf[cols].dropna()
    got = {(r["a"], r["b"]): r["r"] for r in collinearity.correlation_matrix(df, cols, complete_rows=True).collect()}
    want = np.corrcoef(comp.to_numpy().T)
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            assert math.isclose(got[(x, y)], want[i, j], rel_tol=1e-9, abs_tol=1e-9)
    vifs = {r["feature"]: r["vif"] for r in collinearity.vif(df, cols).collect()}
    X = comp.to_numpy()
    for j, c in enumerate(cols):
        others = np.column_stack([np.ones(len(X)), np.delete(X, j, axis=1)])
        coef, *_ = np.linalg.lstsq(others, X[:, j], rcond=None)
        resid = X[:, j] - others @ coef
        r2 = 1 - resid.var() / X[:, j].var()
        assert math.isclose(vifs[c], 1 / (1 - r2), rel_tol=1e-6)
    design = np.column_stack([np.ones(len(X)), X])
    const = np.linalg.inv(design.T @ design)[0, 0] * len(X)
    assert math.isclose(vifs["const"], const, rel_tol=1e-6)


def test_vif_collinear_and_constant(spark):
    rows = [(float(i), float(2 * i + 1), 5.0, float(i % 7)) for i in range(50)]
    df = spark.createDataFrame(rows, "x double, y double, k double, z double")
    vifs = {r["feature"]: r["vif"] for r in collinearity.vif(df, ["x", "y", "k", "z"]).collect()}
    assert vifs["x"] == float("inf") and vifs["y"] == float("inf") and vifs["k"] is None
    assert math.isfinite(vifs["z"])


def test_top_values_and_cardinality(spark):
    # Made-up categories with ties and list items.
    rows = [("x", ["p", "q"]), ("y", ["q"]), ("x", None), (None, ["p"]), ("z", []), ("y", ["r", "q"]),
            ("é", ["q"]), ("b", ["p"])]
    df = spark.createDataFrame(rows, "cat string, items array<string>")
    got = [tuple(r) for r in profiling.top_values(df, ["cat"], ["items"], k=3, buckets=4).orderBy("column", "rank").collect()]
    assert got == [("cat", "x", 2, 1), ("cat", "y", 2, 2), ("cat", "b", 1, 3),
                   ("items", "q", 4, 1), ("items", "p", 3, 2), ("items", "r", 1, 3)]
    card = {r["column"]: r["n_unique"] for r in profiling.categorical_cardinality(df, ["cat"]).collect()}
    assert card == {"cat": 5}


def test_missing_values(frame):
    df, pdf = frame
    got = [(r["column"], r["n_missing"]) for r in profiling.missing_values(df).collect()]
    want = sorted(((c, int(pdf[c].isna().sum())) for c in COLS), key=lambda t: (-t[1], t[0]))
    assert got == want


def test_distinct_keys_approx(spark):
    rows = [("s", f"k{i % 3000}") for i in range(9000)] + [("t", f"k{i % 40}") for i in range(200)]
    df = spark.createDataFrame(rows, "src string, Customer_ID string").withColumn("snapshot_date", F.current_date())
    sources = {"s": df.where("src = 's'"), "t": df.where("src = 't'")}
    got = {r["source"]: r["n_customers"] for r in profiling.distinct_keys_by_month(sources, approximate=True).collect()}
    assert abs(got["s"] - 3000) <= 0.05 * 3000 and got["t"] == 40


def test_feature_eda_report_sections(spark):
    from conftest import data_dir
    from creditmart.plans import jobs

    folder = data_dir("sf0.001")
    report = jobs.feature_eda_report_job(spark, folder)
    sizes = {r["section"]: r["count"] for r in report.groupBy("section").count().collect()}
    assert sizes == {"shape": 3, "types": 46, "missing": 46, "describe": 38 * 8, "cardinality": 7,
                     "histogram": 38 * 30, "correlation": 45 * 45, "vif": 39,
                     "top_values": sizes["top_values"]}
    missing = {r["column"]: r["value"] for r in report.where("section = 'missing'").collect()}
    direct = {r["column"]: r["n_missing"] for r in jobs.missing_values_job(spark, folder).collect()}
    assert missing == direct
    vifs = {r["column"]: r["value"] for r in report.where("section = 'vif'").collect()}
    assert vifs.keys() == {r["feature"] for r in jobs.vif_job(spark, folder).collect()}


def test_correlation_of_large_means_does_not_depend_on_row_order(spark):
    pairs = [(3e7 + i, 2.0 * i + 5) for i in range(500)]
    gaps = [(None, 1.0)] * 2000
    for rows in (gaps + pairs, pairs + gaps):
        df = spark.createDataFrame(rows, "x double, y double").coalesce(1)
        r = {(row.a, row.b): row.r for row in collinearity.correlation_matrix(df, ["x", "y"]).collect()}
        assert r["x", "y"] == pytest.approx(1.0, abs=1e-9)
