"""Document fingerprints that change only where the text does.

A rolling hash over seven bytes picks the places where a text is cut, so an edit moves no cut
but those beside it.  Each chunk gives one character.  The cuts are chosen for a block size near
a 64th of the text, and a second signature has twice that size, so texts whose lengths differ by up to a
factor of two or so still compare: by the edit distance of the signatures with the same block size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.textbytes import SpanHasher, byte_codes, mix, slices, small_batches

WINDOW = 7
SMALLEST_BLOCK = 3
CHUNKS = 64
#: Signatures without a common run of so many characters are taken as unrelated.
COMMON_RUN = 4

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CODES = byte_codes(23)


def fingerprints(texts: pa.Array) -> list[str]:
    """``block size:signature:signature at twice the size`` for each text; null is empty.

    Equal texts have equal fingerprints; an empty text has two empty signatures.
    """
    out = []
    for _, data, bounds in slices(texts):
        hasher = SpanHasher(data, CODES)
        ends = np.arange(WINDOW, len(data) + 1)
        rolling = mix(hasher(ends - WINDOW, ends) >> np.uint64(8))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            windows = rolling[a : max(a, b - WINDOW + 1)]
            block = SMALLEST_BLOCK
            while block * CHUNKS < b - a:
                block *= 2
            cuts = np.flatnonzero(windows % np.uint64(block) == block - 1)
            while len(cuts) < CHUNKS // 2 and block > SMALLEST_BLOCK:
                block //= 2
                cuts = np.flatnonzero(windows % np.uint64(block) == block - 1)
            wide = cuts[windows[cuts] % np.uint64(2 * block) == 2 * block - 1]
            signatures = []
            for chosen in (cuts, wide):
                edges = np.unique(np.concatenate(([a], a + chosen + WINDOW, [b])))
                signatures.append(ALPHABET[(hasher(edges[:-1], edges[1:]) >> np.uint64(58)).astype(np.int64)].tobytes().decode())
            out.append(f"{block}:{signatures[0]}:{signatures[1]}")
    return out


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table as one number's bits."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rises, falls, distance = every, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        more, less = falls | (~(level | rises) & every), rises & level
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        rises, falls = (less | ~(level | more)) & every, more & level & every
    return distance


def _alike(a: str, b: str) -> float:
    if a == b:
        return 1.0
    runs = {a[i : i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i : i + COMMON_RUN] in runs for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def likeness(a: str | None, b: str | None) -> float | None:
    """From 0 (unrelated, or block sizes too far apart) to 1 (equal); null if either is."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (size_a, a1, a2), (size_b, b1, b2) = a.split(":"), b.split(":")
    at = {int(size_a): a1, 2 * int(size_a): a2}
    other = {int(size_b): b1, 2 * int(size_b): b2}
    return max((_alike(at[s], other[s]) for s in at.keys() & other.keys() if at[s] and other[s]), default=0.0)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint, under the name given there."""
    kept = [c for c in df.columns if c not in columns]
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"`{new}` string" for new in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, *columns):
            prints = [pa.array(fingerprints(batch.column(c)), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *prints], [*kept, *columns.values()])

    return df.select(*kept, *columns).mapInArrow(run, schema)


def with_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add, under each name of ``pairs``, the likeness of two fingerprint columns."""
    names = list(df.columns)
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in names] + [f"`{new}` double" for new in pairs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [pa.array([likeness(x, y) for x, y in zip(batch.column(a).to_pylist(), batch.column(b).to_pylist())], pa.float64())
                      for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *values], [*names, *pairs])

    return df.mapInArrow(run, schema)
