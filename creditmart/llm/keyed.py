"""Questions that every text asks about the whole corpus, such as "how often does this word run occur?".

A table is dealt into blocks of bounded size. Each block asks once for each of its
distinct 64-bit keys, however often a key occurs in it, so a key that a third of
all rows share costs one entry a block. Entries travel as packed arrays to the
task that owns their key range, and one small answer for each returns to the block.

    blocks = in_blocks(docs, "text")
    asked = by_block(blocks).applyInArrow(lambda t: ask(t, *keys_and_values(t), ranges), ASKED)
    answers = answer(asked, rule)
    by_block(blocks).cogroup(by_block(answers)).applyInArrow(lambda t, a: use(t, answered(a, np.uint8)), schema)
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditmart.llm.words import grouped, release_memory

#: Bytes of text in a block; a longer single text makes a block of its own size.
BLOCK_BYTES = 4 << 20
ASKED = "range int, block int, size int, keys binary, vals binary"
ANSWERS = "block int, range int, answers binary"


def in_blocks(frame: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The rows with a `block` number dealt by hash, and the number of blocks, which grows with the text."""
    total = frame.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = int(total // block_bytes) + 1
    spread = F.xxhash64(*[F.col(c) for c, kind in frame.dtypes if not kind.startswith("map")])
    return frame.withColumn("block", F.pmod(spread, F.lit(count)).cast("int")), count


def by_block(frame: DataFrame) -> GroupedData:
    return frame.groupBy("block")


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, first all lowest bytes, then the next; runs of zeros then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    kind = np.dtype(kind)
    planes = np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def squeeze(values: np.ndarray) -> bytes:
    """pack(), compressed, behind the number of its bytes."""
    data = pack(values)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(data: bytes, kind: np.dtype) -> np.ndarray:
    """The array that squeeze() was given."""
    return unpack(pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def ask(block: int, keys: np.ndarray, vals: np.ndarray, ranges: int) -> pa.Table:
    """Entries of one block for answer(). keys: sorted; vals: one value or record for each.

    Makes one row for each key range that holds a key, so never more rows than keys, however many ranges there are.
    """
    release_memory()
    owner = keys // np.uint64((1 << 64) // ranges + 1) if ranges > 1 else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(np.diff(owner, prepend=~owner[:1], append=~owner[-1:])).tolist()
    rows = [(int(owner[a]), a, b) for a, b in zip(cuts, cuts[1:])]
    gaps = lambda part: np.diff(part, prepend=np.uint64(0))
    return pa.table(
        {
            "range": pa.array([r for r, _, _ in rows], pa.int32()),
            "block": pa.array([block] * len(rows), pa.int32()),
            "size": pa.array([b - a for _, a, b in rows], pa.int32()),
            "keys": pa.array([squeeze(gaps(keys[a:b])) for _, a, b in rows], pa.binary()),
            "vals": pa.array([squeeze(vals[a:b]) for _, a, b in rows], pa.binary()),
        }
    )


def entries(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, values and row number of all entries of one key range."""
    keys = [np.cumsum(expand(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
    vals = [expand(x, kind) for x in table["vals"].to_pylist()]
    rows = np.repeat(np.arange(len(keys), dtype=np.int32), [len(k) for k in keys])
    return np.concatenate(keys), np.concatenate(vals), rows


def answer(asked: DataFrame, kind: np.dtype, rule: Callable[..., np.ndarray]) -> DataFrame:
    """Answers for every entry. rule(group, n_groups, vals, rows) gives one value for each entry.

    Entries with equal keys have the same group number; rows tells blocks apart and rises with the block number.
    """

    def one_range(table: pa.Table) -> pa.Table:
        release_memory()
        table = table.sort_by("block")
        keys, vals, rows = entries(table, kind)
        group, firsts = grouped(keys)
        out = rule(group, len(firsts), vals, rows)
        cuts = np.searchsorted(rows, np.arange(table.num_rows + 1))
        return pa.table(
            {
                "block": table["block"],
                "range": table["range"],
                "answers": pa.array([squeeze(out[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            }
        )

    return asked.groupBy("range").applyInArrow(one_range, ANSWERS)


def answered(table: pa.Table, kind: np.dtype) -> np.ndarray:
    """All answers to one block, in the order of its sorted keys."""
    release_memory()
    parts = [expand(x, kind) for x in table.sort_by("range")["answers"].to_pylist()]
    return np.concatenate(parts) if parts else np.empty(0, kind)
