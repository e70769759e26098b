"""Profiles put together from months against the rows themselves."""

import datetime as dt

import numpy as np

from creditmart.plans import profiles
from creditmart.plans.warehouse import Warehouse
from creditmart.sources import schemas
from creditmart.sources.sinks import write_months

M = [dt.date(2024, m, 1) for m in range(1, 6)]


def test_rolling_profiles_match_the_rows(spark, work_dir):
    random = np.random.default_rng(1)
    values = {m: random.normal(1e6, 3, 4000).astype("float32").tolist() + [None, float("nan")] for m in M[:3]}
    names = [f.name for f in schemas.SILVER_FEATURES.fields]
    row = lambda m, v: tuple({"Monthly_Balance": v, "snapshot_date": m, "Age": 7 if m == M[0] else None}.get(n) for n in names)
    wh = Warehouse(spark, f"{work_dir}/wh", "")
    write = lambda month, vs: write_months(spark.createDataFrame([row(month, v) for v in vs], schemas.SILVER_FEATURES), wh.path("silver_features"), [month])
    for m in M[:3]:
        write(m, values[m])
    profiles.renew_profiles(wh, M)
    values[M[1]] = [5.0]
    write(M[1], values[M[1]])
    profiles.renew_profiles(wh, [M[1]])
    found = {(r["snapshot_date"], r["column"]): r for r in profiles.rolling_profiles(wh, M, width=2).collect()}
    assert len(found) == len(M) * len(schemas.SILVER_NUMERIC)
    for i, m in enumerate(M):
        held = np.sort([v for k in M[max(0, i - 1): i + 1] for v in values.get(k, []) if v is not None and v == v])
        r = found[m, "Monthly_Balance"]
        assert r["n"] == len(held)
        if not len(held):
            assert r["mean"] is r["stddev"] is r["min"] is r["p50"] is None
            continue
        assert np.isclose(r["mean"], held.mean(), rtol=1e-12) and (r["min"], r["max"]) == (held[0], held[-1])
        assert r["stddev"] is None if len(held) == 1 else np.isclose(r["stddev"], held.std(ddof=1), rtol=1e-9)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            low, high = np.searchsorted(held, r[name]), np.searchsorted(held, r[name], side="right") - 1
            wanted, slack = q * (len(held) - 1), 0.01 * len(held) + 1
            assert low <= high and low - slack <= wanted <= high + slack
    assert found[M[0], "Age"]["p50"] == 7 and found[M[0], "Age"]["stddev"] == 0 and found[M[2], "Age"]["n"] == 0
