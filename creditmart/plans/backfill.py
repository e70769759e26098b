"""Month-range backfills, their resumption, one-month refreshes and filed rebuild requests."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import loans
from creditmart.plans.warehouse import BRONZE_FEATURE_SOURCES, LAYERS, STORES, Warehouse
from creditmart.sources import readers
from creditmart.sources.months import in_months, month_list
from creditmart.sources.paths import list_children, new_work_dir, path_exists, touch
from creditmart.sources.sinks import WriteResult, materialize


class Progress:
    """Completion markers of backfill runs, kept beside the stores.

    Each run of a month range gets an id; a run marker named by its start
    time and id records the run, and an empty file named by run id and store
    is created after that store's write has committed; a run over all stores
    that completes is marked finished.  Markers are never rewritten or
    removed: resuming continues the latest unfinished run of the range and
    skips the stores it has marked, and starts a new run otherwise.
    """

    def __init__(self, wh: Warehouse, start: dt.date, end: dt.date):
        self.spark = wh.spark
        self.base = f"{wh.root}/_progress/{start.isoformat()}_{end.isoformat()}"

    def start(self, resume: bool) -> str:
        if resume:
            runs = sorted(list_children(self.spark, f"{self.base}/runs"))
            if runs:
                latest = runs[-1].split("_", 1)[1]
                if not self.done("_finished", latest):
                    return latest
        run_id = uuid.uuid4().hex
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        touch(self.spark, f"{self.base}/runs/{stamp}_{run_id}")
        return run_id

    def done(self, store: str, run_id: str) -> bool:
        return path_exists(self.spark, f"{self.base}/{run_id}/{store}")

    def mark(self, store: str, run_id: str) -> None:
        touch(self.spark, f"{self.base}/{run_id}/{store}")

    def finish(self, run_id: str) -> None:
        self.mark("_finished", run_id)


def backfill(spark: SparkSession, sources_dir: str, root: str, start: str, end: str,
             resume: bool = True, stores: list[str] | None = None) -> dict[str, WriteResult | None]:
    """Build the stores for every month of ``start``..``end``: one write per store.

    Layers run bronze, silver, gold; each reads the one below from its store.
    With ``resume`` a run that stopped part way continues with the stores it
    had not finished; a store caught mid-write is rewritten whole, so no
    partial month remains.  Once a run over all stores completes, the next
    call starts a new run.  ``stores`` limits the run to some stores (such a
    run can be continued later with all stores; repeated for the same stores, it
    builds them again).
    """
    wh = Warehouse(spark, root, sources_dir)
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    months = month_list(s, e)
    progress = Progress(wh, s, e)
    run_id = progress.start(resume)
    if stores and all(progress.done(name, run_id) for name in stores):
        run_id = progress.start(False)  # nothing of this request was left over: build it again
    results: dict[str, WriteResult | None] = {}
    for store in STORES:
        if stores is not None and store.name not in stores:
            continue
        if progress.done(store.name, run_id):
            results[store.name] = None
            continue
        results[store.name] = wh.build(store.name, months)
        progress.mark(store.name, run_id)
    if stores is None:
        progress.finish(run_id)
    return results


def refresh_snapshot(spark: SparkSession, sources_dir: str, root: str, snapshot: str) -> WriteResult:
    """Reload one month of raw loan rows into the bronze loan store; other months untouched."""
    wh = Warehouse(spark, root, sources_dir)
    month = dt.date.fromisoformat(snapshot)
    return wh.build("bronze_loans", [month])


BRONZE_FEATURE_STORES = list(BRONZE_FEATURE_SOURCES)
LOAN_STORES = ["bronze_loans", "silver_loans", "gold_labels"]


def refresh_feature_snapshot(spark: SparkSession, sources_dir: str, root: str, snapshot: str) -> dict[str, WriteResult]:
    """Reload one month of the three feature sources into their bronze stores; other months untouched.

    A source without rows for the month leaves its month empty.
    """
    wh = Warehouse(spark, root, sources_dir)
    return {store: wh.build(store, [dt.date.fromisoformat(snapshot)]) for store in BRONZE_FEATURE_STORES}


def catch_up_loans(spark: SparkSession, sources_dir: str, root: str, cutoff: dt.datetime | str,
                   months: list[dt.date]) -> DataFrame:
    """Rebuild the loan and label stores for those of ``months`` with rows loaded at or after ``cutoff``.

    Returns (store, snapshot_date, refreshed, n_before, n_after) for every month that holds rows before or after.
    """
    wh = Warehouse(spark, root, sources_dir)
    before = materialize(wh.store_counts(LOAN_STORES), new_work_dir(spark, "counts_before"))
    late_rows = loans.months_to_refresh(readers.read_source(spark, sources_dir, "loan_daily"), cutoff, months)
    late = sorted(r[0] for r in late_rows.select("snapshot_date").collect())
    if late:
        for store in LOAN_STORES:
            wh.build(store, late)
    both = before.withColumnRenamed("n_rows", "n_before").join(
        wh.store_counts(LOAN_STORES).withColumnRenamed("n_rows", "n_after"), ["store", "snapshot_date"], "full")
    return both.select("store", "snapshot_date", in_months("snapshot_date", late).alias("refreshed"),
                       *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_before", "n_after")])


_ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _request_months(start: str | None, end: str | None) -> list[dt.date]:
    """Months of a request; unreadable or reversed bounds give none."""
    if not (start and end and _ISO_DAY.match(start) and _ISO_DAY.match(end)):
        return []
    try:
        return month_list(dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    except ValueError:
        return []


def _layers(text: str | None) -> set[str]:
    return {p.strip().lower() for p in (text or "").split(",")} & set(LAYERS)


def plan_requests(requests: list[Row], known: set[dt.date]) -> list[tuple[str, list[dt.date]]]:
    """The few (layer, months) rebuilds, in order, that leave the stores as serving each request in turn would.

    The sources do not change meanwhile, so a month of a layer ends in one of few states, told by what the layer
    below held when it was last rebuilt. Months that depend on rows about to be replaced are built first: gold from
    the silver rows as they stood, silver and then gold from the bronze rows as they stood, and then all three from
    the sources. Only ``known`` months count; others hold no rows before or after.
    """
    bronze, silver, gold = {}, {}, {}
    for req in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        layers = _layers(req["layers"])
        for month in known.intersection(_request_months(req["start_date"], req["end_date"])):
            if "bronze" in layers:
                bronze[month] = "new"
            if "silver" in layers:
                silver[month] = bronze.get(month, "old")
            if "gold" in layers:
                gold[month] = silver.get(month, "kept")
    of = lambda states, state: {m for m, s in states.items() if s == state}
    steps = [
        ("gold", of(gold, "kept")),
        ("silver", of(silver, "old") | of(gold, "old")),
        ("gold", of(gold, "old")),
        ("bronze", of(bronze, "new")),
        ("silver", of(silver, "new")),
        ("gold", of(gold, "new")),
    ]
    return [(layer, sorted(months)) for layer, months in steps if months]


def _months_held(wh: Warehouse, store: str) -> set[dt.date]:
    names = list_children(wh.spark, wh.path(store))
    return {dt.date.fromisoformat(name.split("=", 1)[1]) for name in names if name.startswith("snapshot_date=")}


def _known_months(wh: Warehouse) -> set[dt.date]:
    """First-of-month dates with rows in a source or a folder in a store: at most one per calendar month."""
    dates = readers.read_source(wh.spark, wh.sources_dir, "loan_daily").select("snapshot_date")
    for table in BRONZE_FEATURE_SOURCES.values():
        dates = dates.union(readers.with_feature_date(readers.read_source(wh.spark, wh.sources_dir, table)).select("snapshot_date"))
    firsts = dates.where(F.dayofmonth("snapshot_date") == 1).distinct().collect()
    return {r[0] for r in firsts}.union(*[_months_held(wh, s.name) for s in STORES])


def serve_requests(spark: SparkSession, sources_dir: str, root: str, requests: DataFrame) -> DataFrame:
    """Serve filed rebuild requests in filing order; returns the served-request log.

    The request table is a small control table (one row per filed request). Serving is reduced to a few rebuilds
    of many months each (:func:`plan_requests`), whatever the stores hold beforehand.
    """
    wh = Warehouse(spark, root, sources_dir)
    rows = requests.select("request_id", "requested_at", "start_date", "end_date", "layers").collect()
    for layer, months in plan_requests(rows, _known_months(wh)):
        for store in STORES:
            if store.layer == layer:
                wh.build(store.name, months)
    served = requests.select(
        "request_id", "requested_at", "start_date", "end_date", "layers",
        F.current_timestamp().alias("served_at"),
    )
    served.write.mode("append").parquet(f"{wh.root}/_served_requests")
    return spark.read.parquet(f"{wh.root}/_served_requests")
