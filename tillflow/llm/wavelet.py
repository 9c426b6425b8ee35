"""Token ids in compact, searchable shards.

A shard holds the ids of consecutive documents as a wavelet matrix: one plane of bits per
bit of an id, highest first, the ids stably parted by each bit before the next.  Running counts of ones
make rank and select cheap, so a shard answers which id stands at a place, how often an id
occurs and where, without being unpacked.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import stored
from tillflow.llm.tokens import encoded_texts, encoder, partition_number, tokenizer_file, with_offsets
from tillflow.session import read_table

MAGIC = b"WVM1"
END_ID = 2
#: Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 18
#: Bytes of a plane between two running counts.
STEP = 64

ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
SHARDS = "part int, before long, n long, shard binary"


class WaveletMatrix:
    """Unsigned ids below 2^width with access, counting and lookup.

    File layout, little-endian: magic, width (u4), ids (u8), then per plane its zeros (u8), its bits
    packed with the first in the highest bit, and its running counts of ones (u4 each).
    """

    def __init__(self, n: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        self.n, self.planes = n, planes

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = []
        for level in range(width - 1, -1, -1):
            bits = (ids & ids.dtype.type(1 << level)) != 0
            packed = np.packbits(bits)
            padded = np.zeros(-(-len(packed) // STEP) * STEP, np.uint8)
            padded[: len(packed)] = ONES[packed]
            counts = np.concatenate(([0], np.cumsum(padded.reshape(-1, STEP).sum(1, dtype=np.int64)))).astype("<u4")
            rest = np.compress(~bits, ids)
            planes.append((len(rest), packed, counts))
            ids = np.concatenate((rest, np.compress(bits, ids)))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        out = [MAGIC, struct.pack("<IQ", len(self.planes), self.n)]
        for zeros, packed, counts in self.planes:
            out += [struct.pack("<Q", zeros), packed.tobytes(), counts.tobytes()]
        return b"".join(out)

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> WaveletMatrix:
        if data[at : at + 4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        width, n = struct.unpack_from("<IQ", data, at + 4)
        at, size = at + 16, -(-n // 8)
        steps = -(-size // STEP) + 1
        planes = []
        for _ in range(width):
            (zeros,) = struct.unpack_from("<Q", data, at)
            planes.append((zeros, np.frombuffer(data, np.uint8, size, at + 8), np.frombuffer(data, "<u4", steps, at + 8 + size)))
            at += 8 + size + 4 * steps
        return cls(n, planes)

    def _ones(self, plane: int, i: int) -> int:
        """Ones before place i of a plane."""
        _, packed, counts = self.planes[plane]
        byte, bit = divmod(i, 8)
        step = byte // STEP
        n = int(counts[step]) + int(ONES[packed[step * STEP : byte]].sum())
        return n + (int(packed[byte]) >> (8 - bit)).bit_count() if bit else n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for k, (zeros, packed, _) in enumerate(self.planes):
            bit = int(packed[i // 8]) >> (7 - i % 8) & 1
            ones = self._ones(k, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where, below the last plane, the occurrences of ``token`` before ``end`` stand."""
        if token >> len(self.planes):
            return 0, 0
        a, b = 0, end
        for k, (zeros, _, _) in enumerate(self.planes):
            x, y = self._ones(k, a), self._ones(k, b)
            a, b = (zeros + x, zeros + y) if token >> (len(self.planes) - 1 - k) & 1 else (a - x, b - y)
        return a, b

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end``."""
        a, b = self._span(token, self.n if end is None else end)
        return b - a

    def find(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``token``."""
        a, b = self._span(token, self.n)
        if not 0 <= k < b - a:
            raise IndexError(k)
        i = a + k
        for plane in range(len(self.planes) - 1, -1, -1):
            zeros = self.planes[plane][0]
            i = self._select(plane, i - zeros, True) if i >= zeros else self._select(plane, i, False)
        return i

    def _select(self, plane: int, k: int, one: bool) -> int:
        _, packed, counts = self.planes[plane]
        before = counts.astype(np.int64) if one else np.arange(len(counts)) * (8 * STEP) - counts
        step = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(packed[step * STEP : (step + 1) * STEP])
        return step * STEP * 8 + int(np.flatnonzero(bits == one)[k - int(before[step])])

    def ids(self) -> np.ndarray:
        """All ids in order, from the last plane back to the first."""
        small = len(self.planes) <= 16
        values = np.zeros(self.n, np.uint16 if small else np.uint32)
        for level, (zeros, packed, _) in enumerate(reversed(self.planes)):
            bits = np.unpackbits(packed, count=self.n).view(bool)
            merged = np.empty_like(values)
            merged[np.flatnonzero(~bits)] = values[:zeros]
            merged[np.flatnonzero(bits)] = values[zeros:] | values.dtype.type(1 << level)
            values = merged
        return values


def write_shard(docs: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A shard file: documents (u8), their ids with null as the smallest value (i8), their lengths (u8), the matrix."""
    numbers = np.array([np.iinfo("<i8").min if d is None else d for d in docs], "<i8")
    return struct.pack("<Q", len(docs)) + numbers.tobytes() + np.array(lengths, "<u8").tobytes() + WaveletMatrix.build(ids).to_bytes()


def read_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    (n,) = struct.unpack_from("<Q", data)
    docs = np.frombuffer(data, "<i8", n, 8).tolist()
    none = np.iinfo("<i8").min
    return [None if d == none else d for d in docs], np.frombuffer(data, "<u8", n, 8 + 8 * n).astype(np.int64), WaveletMatrix.from_bytes(data, 8 + 16 * n)


def _shards(vocabulary, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = encoder(vocabulary.value, spaces=True), partition_number(), 0
        docs, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            lengths = [len(x) // code.dtype.itemsize for x in held]
            shard = write_shard(docs, lengths, np.frombuffer(b"".join(held), code.dtype))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": [before], "n": [sum(lengths)], "shard": pa.array([shard], pa.binary())})

        for batch in batches:
            numbers = batch.column("doc_id").to_pylist()
            for row, ids in encoded_texts(batch.column("text"), code, end_id):
                for doc, x in zip(numbers[row:], ids):
                    n = len(x) // code.dtype.itemsize
                    if held and size + n > shard_tokens:
                        yield close()
                        before, docs, held, size = before + size, [], [], 0
                    docs.append(doc)
                    held.append(x)
                    size += n
        if held:
            yield close()

    return run


def write_token_shards(docs: DataFrame, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS,
                       tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Store all documents' ids, in ascending doc_id order, as shards: part, before, n, shard.

    Shards are ordered by ``part``, then ``before``, the ids of the part's earlier shards.  A null or
    empty text is ``end_id`` alone; rows without doc_id come first; repeated rows are each written, in the
    order of their texts.  Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, folder))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(_shards(vocabulary, end_id, shard_tokens), SHARDS), "token_shards")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data in zip(batch.column("at").to_pylist(), batch.column("shard")):
            docs, lengths, matrix = read_shard(data.as_py())
            ids, ends = matrix.ids().astype("<u4"), np.cumsum(lengths)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(docs, pa.int64()), "start": at + ends - lengths, "n_tokens": lengths,
                "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())})


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, and its unsigned 32-bit ids."""
    placed = with_offsets(shards, "n").select((F.col("base") + F.col("before")).alias("at"), "shard")
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def token_shard_table(spark, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, and list what the shards hold of each."""
    shards = write_token_shards(read_table(spark, tables_dir, "documents"))
    return read_token_shards(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
