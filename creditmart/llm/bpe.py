"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words by the vocabulary's pattern. Each word starts as single bytes, and a
fold joins the adjacent pair of lowest rank until no pair has one. A task keeps the ids of a
bounded number of words that it has met, since few words make up most of a text.
"""

from __future__ import annotations

import base64
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.words import by_slices

#: The pattern that goes with the rank files.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of Latin letters, with classes that the faster module has: there, its digits are all numbers.
LATIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")
#: Words whose ids a task keeps at most, and the longest word kept, in bytes.
KNOWN_WORDS, KNOWN_BYTES = 400_000, 64
#: Longer words are joined with a heap.
LONG_BYTES = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ids from a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same ids as merge(), from a heap of pairs, so that time hardly grows faster than the word."""
    size = len(word)
    parts = [word[i : i + 1] for i in range(size)]
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(rank, i) for i in range(size - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        rank, at = heapq.heappop(heap)
        right = after[at]
        if not parts[at] or right >= size or ranks.get(parts[at] + parts[right]) != rank:
            continue  # one of the two has been joined with another part since
        parts[at], parts[right] = parts[at] + parts[right], b""
        after[at] = after[right]
        if after[at] < size:
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and after[left] < size and (new := ranks.get(parts[left] + parts[after[left]])) is not None:
                heapq.heappush(heap, (new, left))
    return [ranks[p] for p in parts if p]


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: its bytes, with the adjacent pair of lowest rank joined again and again."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_BYTES:
        return merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < none:
        at = pairs.index(least)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[p] for p in parts]


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """docs with a column of token ids.

    ranks holds all 256 single bytes. A null text counts as empty and has no ids. Special tokens are
    ordinary text. All other columns stay, but one named ids_col is replaced.
    """
    any_word, known = regex.compile(WORD), {}

    def packed(word: str) -> bytes:
        data = word.encode()
        own = np.array(merge(data, ranks), np.int32).tobytes()
        if len(data) <= KNOWN_BYTES and len(known) < KNOWN_WORDS:
            known[word] = own
        return own

    @F.arrow_udf("array<int>")
    @by_slices
    def ids(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for text in texts.to_pylist():
            words = (any_word if BEYOND_LATIN.search(text or "") else LATIN_WORD).findall(text or "")
            found.append(b"".join([known.get(word) or packed(word) for word in words]))
            ends.append(ends[-1] + len(found[-1]) // 4)
        return pa.ListArray.from_arrays(np.array(ends, np.int32), pa.array(np.frombuffer(b"".join(found), np.int32)))

    # Spark would repeat a deterministic function for every later use of its column.
    return docs.withColumn(ids_col, ids.asNondeterministic()(text_col))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """tokens with a column of the bytes that the ids stand for; unknown ids stand for none, null gives null."""
    by_rank = {rank: piece.hex() for piece, rank in ranks.items()}
    # One text literal, split when the plan is optimised: an array of as many literals would take long to build.
    pieces = F.split(F.lit(",".join(by_rank.get(i, "") for i in range(max(by_rank) + 1))), ",")
    return tokens.withColumn(bytes_col, F.unhex(F.array_join(F.transform(ids_col, lambda i: F.get(pieces, i)), "")))


def little_endian(ids: str) -> Column:
    """Token ids as unsigned 32-bit integers, lowest byte first."""

    @F.arrow_udf("binary")
    def as_bytes(lists: pa.Array) -> pa.Array:
        return pa.array([np.asarray(row.values.to_numpy(), "<u4").tobytes() for row in lists], pa.binary())

    return as_bytes(ids)


def encoded_documents(spark: SparkSession, sources: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the bytes they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = decode(encode(spark.read.parquet(f"{sources}/documents.parquet").select("doc_id", "text"), ranks), ranks)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(little_endian("ids"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
