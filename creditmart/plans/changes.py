"""Bringing the stores up to date when nobody says what has changed in the sources.

A month of a source has changed if its rows, in any order and with repeats counted, differ from those in its bronze
store. Both are compared by fingerprints: the number of rows and sums of row hashes. The fingerprint of a
stored month is kept beside the stores for as long as the month's files stay the same, so only sources are read
again. The months to rebuild are written down first; a run that stops part way leaves them to the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.plans.warehouse import BRONZE_FEATURE_SOURCES, STORES, Warehouse
from creditmart.sources.months import in_months, month_list
from creditmart.sources.paths import folder_state, list_children, new_work_dir, touch
from creditmart.sources.sinks import materialize

#: Stores that each bronze store feeds, directly or through others.
FEEDS = {"bronze_loans": ["silver_loans", "gold_labels"]} | {name: ["silver_features", "gold_features"] for name in BRONZE_FEATURE_SOURCES}


def fingerprints(rows: DataFrame) -> DataFrame:
    """(snapshot_date, fingerprint) for every month with rows; equal for equal rows in any order, repeats counted."""
    columns = sorted(rows.columns)
    total = lambda *seed: F.sum(F.xxhash64(*seed, *columns).cast("decimal(20,0)")).cast("string")
    return rows.groupBy("snapshot_date").agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), total(), total(F.lit("again"))).alias("fingerprint"))


def _stored(wh: Warehouse, store: str, months: list[dt.date]) -> dict[dt.date, str]:
    """Fingerprints of a store's months: those kept from earlier runs if the files are still the same, else new ones."""
    kept = f"{wh.root}/_fingerprints/{store}"
    states = {m: state for m in months if (state := folder_state(wh.spark, f"{wh.path(store)}/snapshot_date={m}"))}
    known = {}
    if list_children(wh.spark, kept):
        rows = wh.spark.read.parquet(kept).where(F.col("state").isin(list(states.values())))
        known = {(r["snapshot_date"], r["state"]): r["fingerprint"] for r in rows.collect()}  # a row for each month at most
    unread = [m for m, state in states.items() if (m, state) not in known]
    if unread:
        found = {r[0]: r[1] for r in fingerprints(wh.read(store, unread)).collect()}
        new = [(m, states[m], found.get(m)) for m in unread]
        wh.spark.createDataFrame(new, "snapshot_date date, state string, fingerprint string").coalesce(1).write.mode("append").parquet(kept)
        known |= {(m, state): fingerprint for m, state, fingerprint in new}
    return {m: known[m, state] for m, state in states.items() if known[m, state]}


def changed_months(wh: Warehouse, months: list[dt.date]) -> dict[str, list[dt.date]]:
    """For each bronze store, the months whose source rows are no longer those that it holds."""
    out = {}
    for store in FEEDS:
        now = {r[0]: r[1] for r in fingerprints(wh.bronze_rows(store, months)).collect()}  # a row for each month at most
        held = _stored(wh, store, months)
        out[store] = [m for m in months if now.get(m) != held.get(m)]
    return out


class Plan:
    """Months to rebuild in each store, kept in the warehouse until the rebuild is complete."""

    def __init__(self, wh: Warehouse):
        self.spark, self.base = wh.spark, f"{wh.root}/_rebuilds"

    def left_over(self) -> dict[str, set[dt.date]]:
        names, out = set(list_children(self.spark, self.base)), {}
        for name in names:
            if name.endswith(".planned") and name.replace(".planned", ".done") not in names:
                for store in list_children(self.spark, f"{self.base}/{name}"):
                    out.setdefault(store, set()).update(dt.date.fromisoformat(m) for m in list_children(self.spark, f"{self.base}/{name}/{store}"))
        return out

    def write(self, stores: dict[str, set[dt.date]]) -> str:
        run = uuid.uuid4().hex
        for store, months in stores.items():
            for month in months:
                touch(self.spark, f"{self.base}/{run}.planned/{store}/{month}")
        return run

    def finish(self) -> None:
        names = set(list_children(self.spark, self.base))
        for name in names:
            if name.endswith(".planned") and name.replace(".planned", ".done") not in names:
                touch(self.spark, f"{self.base}/{name.replace('.planned', '.done')}")


def backfill_changed(spark: SparkSession, sources_dir: str, root: str, start: str, end: str) -> DataFrame:
    """Rebuild the months from ``start`` to ``end`` whose sources have changed, in every store that they feed.

    Returns (store, snapshot_date, refreshed, n_before, n_after) for every month with rows before or after. Without
    changes nothing is written.
    """
    wh, months = Warehouse(spark, root, sources_dir), month_list(start, end)
    before = materialize(wh.store_counts(), new_work_dir(spark, "counts_before"))
    plan = Plan(wh)
    todo = plan.left_over()
    new: dict[str, set[dt.date]] = {}
    for source, changed in changed_months(wh, months).items():
        for store in [source, *FEEDS[source]]:
            new.setdefault(store, set()).update(changed)
    if any(new.values()):
        plan.write(new)
    for store, changed in new.items():
        todo.setdefault(store, set()).update(changed)
    for store in STORES:
        if todo.get(store.name):
            wh.build(store.name, sorted(todo[store.name]))
    if any(todo.values()):
        plan.finish()
    refreshed = F.lit(False)
    for store, rebuilt in todo.items():
        refreshed = refreshed | ((F.col("store") == store) & in_months("snapshot_date", sorted(rebuilt)))
    both = before.withColumnRenamed("n_rows", "n_before").join(wh.store_counts().withColumnRenamed("n_rows", "n_after"), ["store", "snapshot_date"], "full")
    return both.select("store", "snapshot_date", refreshed.alias("refreshed"), *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_before", "n_after")])
