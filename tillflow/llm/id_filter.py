"""Finding some documents' texts without shuffling all texts.

A bit table of fixed size is sent to all tasks, which pass on the texts it may hold.  It holds
every wanted id and few others; beyond some ten million wanted ids it lets more through,
which costs time but changes no result, as exact joins follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.textbytes import mix

FILTER_BITS, BLOCK_BITS = 25, 16


def _bits(ids: pa.Array) -> np.ndarray:
    return (mix(ids.to_numpy().view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _marked_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.zeros(1 << FILTER_BITS, bool)
    for batch in batches:
        marks[_bits(batch.column("doc_id"))] = True
    blocks = marks.reshape(-1, 1 << (BLOCK_BITS + 3))
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(used, pa.int32()), "cells": pa.array([np.packbits(blocks[k]).tobytes() for k in used], pa.binary())})


def _merged_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
            total[block] = total.get(block, 0) | np.frombuffer(cells, np.uint8)
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(list(total), pa.int32()), "cells": pa.array([x.tobytes() for x in total.values()], pa.binary())})


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit table of fixed size that holds all of ``ids`` and few others, so texts needn't be shuffled to find them."""
    blocks = np.zeros((1 << (FILTER_BITS - BLOCK_BITS - 3), 1 << BLOCK_BITS), np.uint8)
    parts = ids.mapInArrow(_marked_blocks, "block int, cells binary").repartition("block")
    for row in parts.mapInArrow(_merged_blocks, "block int, cells binary").collect():  # at most 4 MB
        blocks[row["block"]] = np.frombuffer(row["cells"], np.uint8)
    return blocks.ravel()


def may_hold(table: np.ndarray, ids: pa.Array) -> np.ndarray:
    bits = _bits(ids)
    return (table[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).astype(bool)


def split_texts(texts: DataFrame, ids: DataFrame, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
                schema: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text) rows that may be among ``ids``, and what ``then`` makes of those that are not, by default the rows.

    ``then`` runs in the worker that picks the rows; a mapInArrow after this one would hold a second Python worker for every task.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(id_filter(ids))

    def part(held: bool, then=iter):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return then(batch.filter(pa.array(may_hold(wanted.value, batch.column("doc_id")) == held)) for batch in batches)

        return run

    return texts.mapInArrow(part(True), texts.schema), texts.mapInArrow(part(False, then), schema or texts.schema)
