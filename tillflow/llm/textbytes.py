"""Vectorised hashing of texts held in Arrow columns.

Texts are handled as UTF-8 bytes in slices of whole texts, so temporary arrays
stay small however large an Arrow batch is.  A span's hash is a difference of
polynomial prefix sums modulo 2^64, mixed afterwards; equal spans have equal hashes
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough that a slice's arrays of eight bytes per byte of text stay in a processor's cache.
SLICE_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15
_TABLES: dict[int, np.ndarray] = {}


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of whole texts; a null text is empty."""
    if len(texts) == 0:
        return
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def small_batches(batches: Iterator[pa.RecordBatch], *texts: str, limit: int = 16 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of the named text columns, or of one row.

    For work that makes Python objects of a whole batch: a batch as Spark sends it may hold very much text.
    """
    for batch in batches:
        if batch.num_rows == 0:
            yield batch
            continue
        ends = np.cumsum(sum(pc.fill_null(pc.binary_length(batch.column(t)), 0).to_numpy().astype(np.int64) for t in texts))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    have = _TABLES.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        have = np.cumprod(table)
        if len(have) <= SLICE_BYTES + 1:  # larger ones are rare, and Python workers would hold on to them
            _TABLES[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))  # a new array; the rest works in place
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(seed: int, fold_case: bool = False) -> np.ndarray:
    """A random 64-bit code per byte value; with ``fold_case`` A-Z share those of a-z."""
    codes = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


class SpanHasher:
    """Hashes of any spans of one slice, from one pass over its bytes."""

    def __init__(self, data: np.ndarray, codes: np.ndarray, base: int = BASE):
        n = len(data)
        self.inverse = pow(base, -1, 2**64)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data] * powers(base, n), out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        undo = powers(self.inverse, len(self.prefix))
        return mix((self.prefix[ends] - self.prefix[starts]) * undo[starts])

    def each(self, size: int) -> np.ndarray:
        """The hashes of all spans of ``size`` bytes, by their start."""
        spans = self.prefix[size:] - self.prefix[:-size]
        return mix(spans * powers(self.inverse, len(self.prefix))[: len(spans)])


def separators(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = separators(b" \t\n\v\f\r")
WORD_CODES = byte_codes(11, fold_case=True)


def word_spans(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without separators; none crosses a text's end."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    return np.flatnonzero(inside & (before | edge[:-1])), np.flatnonzero(inside & (after | edge[1:])) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A case-folded hash per word, and the index of each text's first word (one more at the end)."""
    starts, ends = word_spans(data, bounds, separator)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return SpanHasher(data, WORD_CODES)(starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its word runs of length ``size``.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words, first = word_hashes(data, bounds)
    weights = mix(np.arange(1, size + 2, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = (words[a:b] * weights[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + weights[size : size + 1] * np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
