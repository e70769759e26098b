"""Removal of long passages that repeat an earlier document word for word.

Every document is indexed by non-overlapping blocks of half the passage length, and
probed at every word. A repeated passage always covers a whole indexed block of the
document it came from, so probes that meet no block rule out all passages around them.
Around each hit, runs of the full passage length are looked up among the runs around
the other hits; consecutive runs found there form the maximal exact repeat.

Nothing is compared pair by pair: a passage that a third of all documents share costs
one entry for each block of text it occurs in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import keyed, words

LAST_ID = np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Each document without the words of passages that an earlier document holds.

    docs: an integer id and a text; other columns are ignored. A word goes if it lies in
    `window` consecutive words that also occur, in this order, in a document with a smaller
    id. Passages are judged on the texts as given, not on what is left of them, so the
    first holder keeps its copy.

    Returns one row for each row of docs: id_col, n_words, n_removed, and kept, the kept
    words joined by one space. Texts that are null, empty or shorter than the window lose
    nothing. Rows with equal ids never remove each other's words. A null id counts as the
    latest of all. An empty table gives an empty table.
    """
    block_words = window // 2
    blocks, ranges = keyed.in_blocks(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "text")

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes, text offsets, and for every word whether a probe that starts there lies in its text."""
        hashes, _, _, offsets = words.word_spans(table["text"])
        return hashes, offsets, words.run_starts(offsets, block_words)

    def ask_blocks(table: pa.Table) -> pa.Table:
        hashes, offsets, starts = read(table)
        probes = probe_keys(hashes, starts)
        text_start = np.repeat(offsets[:-1], np.maximum(np.diff(offsets) - block_words + 1, 0))
        indexed = ((starts - text_start) % block_words == 0).astype(np.uint64)
        marked, counts = words.sorted_distinct(probes | indexed)
        keys = marked & ~np.uint64(1)
        last = np.append(keys[1:] != keys[:-1], True)[: len(keys)]
        totals = np.diff(np.concatenate([[0], np.cumsum(counts)[last]]))
        flags = (marked[last] & np.uint64(1)).astype(np.uint8) | np.where(totals > 1, 2, 0).astype(np.uint8)
        return keyed.ask(block_of(table), keys[last], flags, ranges)

    def meets_block(group: np.ndarray, size: int, flags: np.ndarray, _: np.ndarray) -> np.ndarray:
        """1 where the run occurs more than once and is an indexed block somewhere."""
        indexed = np.bincount(group, flags & 1, size) > 0
        repeated = np.bincount(group, 1 + (flags >> 1), size) > 1
        return (indexed & repeated)[group].astype(np.uint8)

    def probe_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return words.run_hashes(hashes, block_words)[starts] & ~np.uint64(1)

    def passages(table: pa.Table, hits: pa.Table) -> tuple[np.ndarray, ...]:
        """First words of the runs around hits, their distinct keys, each run's number among these, each key's first run, text offsets."""
        hashes, offsets, starts = read(table)
        probes = probe_keys(hashes, starts)
        keys, _ = words.sorted_distinct(probes)
        hit = np.zeros(len(hashes) + 1, np.int32)
        hit[starts + 1] = keyed.answered(hits, np.uint8)[np.searchsorted(keys, probes)] if len(keys) else 0
        hit = np.cumsum(hit)
        runs = words.run_starts(offsets, window)
        runs = runs[hit[runs + window - block_words + 1] > hit[runs]]
        full = words.run_hashes(hashes, window)[runs]
        group, firsts = words.grouped(full)
        return runs, full[firsts], group, firsts, offsets

    def ask_passages(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows:
            return keyed.ask(0, np.empty(0, np.uint64), np.empty(0, np.int64), ranges)
        table, ids = by_id(table)
        runs, keys, _, firsts, offsets = passages(table, hits)
        return keyed.ask(block_of(table), keys, ids[text_of(runs[firsts], offsets)], ranges)

    def has_earlier(group: np.ndarray, size: int, ids: np.ndarray, _: np.ndarray) -> np.ndarray:
        earliest = np.full(size, LAST_ID)
        np.minimum.at(earliest, group, ids)
        return (earliest[group] < ids).astype(np.uint8)

    def strip(key: tuple, table: pa.Table, both: pa.Table) -> pa.Table:
        table, ids = by_id(table)
        runs, keys, group, firsts, offsets = passages(table, both.filter(pc.equal(both["kind"], 0)))
        earlier = keyed.answered(both.filter(pc.equal(both["kind"], 1)), np.uint8)
        holder = ids[text_of(runs, offsets)]
        repeated = runs[(earlier[group] > 0) | (holder[firsts][group] < holder)] if len(keys) else runs
        cover = np.bincount(repeated, minlength=offsets[-1] + 1) - np.bincount(repeated + window, minlength=offsets[-1] + 1)
        gone = np.cumsum(cover)[:-1] > 0
        totals = np.concatenate([[0], np.cumsum(gone)])
        removed = totals[offsets[1:]] - totals[offsets[:-1]]
        kept = []
        for text, cut, a, b in zip(table["text"], removed, offsets, offsets[1:]):
            found = (text.as_py() or "").encode().split()
            kept.append(b" ".join(found if not cut else [w for w, g in zip(found, gone[a:b].tolist()) if not g]).decode())
        return pa.table({"id": table["id"], "n_words": np.diff(offsets), "n_removed": removed, "kept": pa.array(kept, pa.string())})

    hits = keyed.answer(keyed.by_block(blocks).applyInArrow(ask_blocks, keyed.ASKED), np.uint8, meets_block)
    asked = keyed.by_block(blocks).cogroup(keyed.by_block(hits)).applyInArrow(ask_passages, keyed.ASKED)
    earlier = keyed.answer(asked, np.int64, has_earlier)
    both = hits.withColumn("kind", F.lit(0)).unionByName(earlier.withColumn("kind", F.lit(1)))
    out = keyed.by_block(blocks).cogroup(keyed.by_block(both)).applyInArrow(strip, "id long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)


def block_of(table: pa.Table) -> int:
    return table["block"][0].as_py()


def by_id(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts in order of their ids, and the ids, with the largest number for null."""
    table = table.sort_by("id").combine_chunks()
    return table, table["id"].fill_null(LAST_ID).to_numpy()


def text_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The text in which each word lies."""
    return np.searchsorted(offsets, positions, side="right") - 1


def repeated_passages(spark: SparkSession, sources: str) -> DataFrame:
    """Words of every document and how many of them repeat 50 or more words of an earlier one, with a digest of what is left."""
    docs = spark.read.parquet(f"{sources}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
