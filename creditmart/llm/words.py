"""Word hashes of whole texts, computed with NumPy on the bytes of an Arrow column.

Words are runs of characters other than space and the ASCII controls tab to
carriage return. Hashes are 64-bit polynomial sums, so a run of words is hashed
from prefix sums in constant time, whatever its length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; bounds the temporary arrays.
CHUNK_BYTES = 1 << 17
#: Runs of words hashed at once, for the same reason.
CHUNK_RUNS = 1 << 16
_CHAR_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MODULUS = 1 << 64


def release_memory() -> None:
    """Give memory that is no longer used back to the system: a Python worker outlives its tasks, and its executor's other processes need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, rows: int = 100, most_bytes: int = 1 << 19) -> Iterator[tuple[int, pa.Array]]:
    """Neighbouring texts in parts of bounded number and size, with the position of the first; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right"))))
        yield at, texts.slice(at, end - at)
        at = end


def by_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """The function of several columns, applied to parts of bounded size, so that what it makes in between stays small."""

    @wraps(function)
    def whole(*columns: pa.Array) -> pa.Array:
        parts = [function(*[c.slice(at, len(texts)) for c in columns]) for at, texts in slices(columns[0], 1000, 4 << 20)]
        out = pa.concat_arrays(parts) if parts else function(*columns)
        release_memory()
        return out

    return whole


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64); distinct values stay distinct."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to size - 1 of an odd base and of its inverse, modulo 2**64."""
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
        for b in (base, pow(base, -1, _MODULUS))
    )


def _powers_for(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(base, 1 << max(17, (size - 1).bit_length()))
    return up[:size], down[:size]


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random number for each byte, 0 for those between words; A-Z count as a-z if lower."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_CHAR_BASE))
    if lower:
        values[65:91] = values[97:123]
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and each text's offsets in the list of words.

    Positions count from the first byte of the column. lower folds A-Z into a-z.
    """
    data, offsets = text_bytes(texts)
    values = _byte_values(lower)
    hashes, begins, ends = [], [], []
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(values[data[max(at, end - 4096) : end]] == 0)
            if len(gaps):
                end = max(at, end - 4096) + int(gaps[-1]) + 1
                break
            end = min(end + 4096, len(data))
        part = values[data[at:end]]
        inside = part != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[breaks] = inside[breaks]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers_for(_CHAR_BASE, len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up, dtype=np.uint64)])
        hashes.append(mix((sums[stop] - sums[begin]) * down[begin]))
        begins.append(begin + at)
        ends.append(stop + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    begin = join(begins, np.int64)
    return join(hashes, np.uint64), begin, join(ends, np.int64), np.searchsorted(begin, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of `length` words that starts at each word; the last length - 1 words start none."""
    found = [np.empty(0, np.uint64)]
    for at in range(0, len(words) - length + 1, CHUNK_RUNS):
        part = words[at : at + CHUNK_RUNS + length - 1]
        up, down = _powers_for(_WORD_BASE, len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up, dtype=np.uint64)])
        found.append(mix((sums[length:] - sums[:-length]) * down[: len(part) - length + 1] + np.uint64(length)))
    return np.concatenate(found)


def run_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions in the list of words at which a run of `length` words lies within one text."""
    counts = np.diff(offsets) - (length - 1)
    counts = np.maximum(counts, 0)
    firsts = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return firsts + np.arange(counts.sum())


def sorted_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
    return values[first], np.diff(np.append(first, len(values)))


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each value, equal for equal values and rising with them, and the first position of each distinct value."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(values) else np.empty(0, bool)
    group = np.empty(len(values), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, order[new]


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and the text of each, in order; a shorter text is one run, an empty one none."""
    starts = run_starts(offsets, size)
    runs = run_hashes(hashes, size)[starts] if len(starts) else np.empty(0, np.uint64)
    text = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.diff(offsets)
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            runs = np.concatenate([runs, run_hashes(hashes, few)[offsets[short]]])
            text = np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    return runs[order], text[order]
