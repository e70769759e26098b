"""Merging the many small partitions that a long-running label stream leaves behind.

The stream keeps each batch's rows of a month in a partition of their own. A merge writes the months that have
gained batches once more, each as one partition, into a folder beside them; a marker then makes it valid,
in one step for all its months. Readers take a month from its latest valid merge and add the batches that came
later. So a merge that stops half-way is never read, and one that completes changes nothing for readers
that have begun. Files that no new reader needs are listed by :func:`superseded`; the library leaves their
removal to whoever runs the store, since only they know how long its readers take.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from creditmart.sources import readers, schemas
from creditmart.sources.months import in_months
from creditmart.sources.paths import list_children, path_exists, touch

LANDED_LOANS = StructType(schemas.LOAN_SOURCE.fields + [StructField("batch_id", LongType())])


def mark_landed(spark: SparkSession, landed: str, batch_id: int) -> None:
    """Record that all rows of a batch are in their partitions."""
    touch(spark, f"{landed}/_landed/{batch_id}")


def _merges(spark: SparkSession, landed: str) -> dict[dt.date, tuple[int, str]]:
    """For each merged month the last batch in its latest valid merge, and that merge's folder."""
    found = {}
    names = list_children(spark, f"{landed}/_merged")
    for name in sorted((n.removesuffix(".valid") for n in names if n.endswith(".valid")), key=lambda n: int(n.split("-")[0])):
        for month in list_children(spark, f"{landed}/_merged/{name}"):
            if month.startswith("snapshot_date="):
                found[dt.date.fromisoformat(month.split("=")[1])] = int(name.split("-")[0]), f"{landed}/_merged/{name}"
    return found


def read_landed(spark: SparkSession, landed: str, months: list[dt.date] | None = None, through: int | None = None) -> DataFrame:
    """Every loan row that the stream has received, exactly as often as it arrived; with ``through``, up to that batch."""
    merges = _merges(spark, landed)
    if months is not None:
        merges = {month: merge for month, merge in merges.items() if month in months}
    rows = readers.read_store(spark, landed, LANDED_LOANS, months)
    if through is not None:
        rows = rows.where(F.col("batch_id") <= through)
    for last in {last for last, _ in merges.values()}:
        rows = rows.where(~in_months("snapshot_date", [m for m, merge in merges.items() if merge[0] == last]) | (F.col("batch_id") > last))
    columns = schemas.LOAN_SOURCE.fieldNames()
    parts = [readers.read_store(spark, folder, schemas.LOAN_SOURCE, [m for m, merge in merges.items() if merge[1] == folder]).select(*columns)
             for folder in sorted({folder for _, folder in merges.values()})]
    return reduce(DataFrame.union, parts, rows.select(*columns))


def merge_landed(spark: SparkSession, landed: str) -> list[dt.date]:
    """Merge the batches of every month that has gained some since its last merge; returns these months.

    The stream may go on meanwhile: only batches that had landed completely are merged.
    """
    batches = [int(name) for name in list_children(spark, f"{landed}/_landed")]
    if not batches:
        return []
    last, merges = max(batches), _merges(spark, landed)
    gained = []
    for name in list_children(spark, landed):
        if name.startswith("snapshot_date="):
            month = dt.date.fromisoformat(name.split("=")[1])
            numbers = [int(n.split("=")[1]) for n in list_children(spark, f"{landed}/{name}") if n.startswith("batch_id=")]
            if any(merges.get(month, (-1,))[0] < n <= last for n in numbers):
                gained.append(month)
    if gained:
        folder = f"{landed}/_merged/{last}-{uuid.uuid4().hex}"
        read_landed(spark, landed, gained, last).hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(folder)
        touch(spark, f"{folder}.valid")
    return sorted(gained)


def superseded(spark: SparkSession, landed: str) -> list[str]:
    """Folders that no reader starting now needs: merged batches, older merges of a month, and merges that never became valid."""
    merges = _merges(spark, landed)
    out = []
    for month, (last, _) in merges.items():
        path = f"{landed}/snapshot_date={month}"
        out += [f"{path}/{name}" for name in list_children(spark, path) if name.startswith("batch_id=") and int(name.split("=")[1]) <= last]
    for name in list_children(spark, f"{landed}/_merged"):
        folder = f"{landed}/_merged/{name}"
        if not name.endswith(".valid"):
            valid = path_exists(spark, f"{folder}.valid")
            months = [m for m in list_children(spark, folder) if m.startswith("snapshot_date=")]
            out += [f"{folder}/{m}" for m in months if not valid or merges[dt.date.fromisoformat(m.split("=")[1])][1] != folder]
    return sorted(out)
