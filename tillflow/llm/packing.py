"""Packing documents into training sequences by concatenating and cutting.

All documents' tokens form one long line that is cut every ``length`` tokens, so only
the last sequence has padding.  The line is never built: each task numbers its own tokens,
a second pass adds what all earlier partitions hold, and a document's place tells which
sequences it falls into.  A document that crosses a cut gives one piece per sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import stored
from tillflow.llm.textbytes import small_batches
from tillflow.llm.tokens import encoded_texts, encoder, partition_number, tokenizer_file, with_offsets
from tillflow.session import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENS = "doc_id long, part int, before long, n long, width int, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _tokenized(vocabulary, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = encoder(vocabulary.value, spaces=False), partition_number(), 0
        width = code.dtype.itemsize
        for batch in batches:
            for row, ids in encoded_texts(batch.column("text"), code, end_id):
                n = np.array([len(x) // width for x in ids], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, len(ids)), "part": np.full(len(ids), part, np.int32),
                    "before": before + np.cumsum(n) - n, "n": n, "width": np.full(len(ids), width, np.int32), "ids": pa.array(ids, pa.binary()),
                })
                before += int(n.sum())

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "ids"):
            rows = []
            for doc, at, n, width, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "at", "n", "width", "ids"))):
                wide = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(n - start, length - offset)
                    rows.append((doc, start, size, n, sequence, offset, wide[4 * start : 4 * (start + size)]))
                    start += size
            names = [x.split()[0] for x in PIECES.split(", ")]
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def pack(docs: DataFrame, length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """The pieces of all documents: where each lies in its document and in its sequence, and its ids.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's; ``ids`` holds
    unsigned 32-bit little-endian values.  Every document ends with ``end_id``; a null or empty text is that id
    alone.  Each row of ``docs`` is packed, repeated rows and rows without doc_id too; other columns are
    ignored.  No rows give no pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, folder))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = stored(texts.mapInArrow(_tokenized(vocabulary, end_id), TOKENS), "packing_tokens")
    placed = with_offsets(tokens, "n").select("doc_id", (F.col("base") + F.col("before")).alias("at"), "n", "width", "ids")
    return placed.mapInArrow(_cut(length), PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its documents and ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.col("p.doc_id").alias("doc_ids"), F.col("p.length").alias("lengths"),
        F.expr("aggregate(p.ids, X'', (a, x) -> a || x)").alias("ids"))


def piece_table(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents as pieces of full training sequences."""
    return piece_table(pack(read_table(spark, tables_dir, "documents")))


def pack_stage(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces, with ids, of the documents that earlier stages kept."""
    return pack(docs)
