"""Nearest neighbours by largest inner product, with an inverted multi-index.

Each half of the vectors has its own centroids, and a cell is a pair of them: few centroids make
many cells.  A query visits cells in the order of their summed nearness, taken from a heap, until they hold
enough vectors, which are then scored exactly.  Cells that share their first centroid lie together, so a query
is sent once to each such row of cells, with the list of those it visits there.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import stored
from tillflow.session import read_table

NEIGHBOURS = 20
#: Vectors that the centroids are fitted to, at most; every vector is indexed.
FIT_VECTORS = 20_000
#: Of n distinct vectors, a query scores VISITED * n ** 0.9: a share that falls as the table grows.
VISITED = 1.4
#: Centroids of each half: CENTRES * n ** 0.25, so that there are as many cells as sqrt(n), times a constant.
CENTRES = 3.2
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 256


def kmeans(x: np.ndarray, k: int, steps: int = 15, seed: int = 3) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)].astype(np.float64)
    for _ in range(steps):
        near = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def cells_by_nearness(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells (i * len(second) + j) by falling first[i] + second[j] until they hold ``enough`` vectors."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap, out, held = [(-(first[a[0]] + second[b[0]]), 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if counts[cell]:
            out.append(cell)
            held += counts[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _cells(halves):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("v"))
                cut = x.shape[1] // 2
                cell = nearest(x[:, :cut], halves[0]) * len(halves[1]) + nearest(x[:, cut:], halves[1])
                yield pa.RecordBatch.from_arrays([batch.column("vid"), batch.column("v"), pa.array(cell.astype(np.int32))], ["vid", "v", "cell"])

    return run


def _visits(halves, counts: np.ndarray, enough: int):
    """The cells each query visits, as one list per first centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("v"))
                cut = x.shape[1] // 2
                first, second = x[:, :cut] @ halves[0].T, x[:, cut:] @ halves[1].T
                rows = []
                for a, b in zip(first, second):
                    cells = np.sort(np.array(cells_by_nearness(a, b, counts, enough), np.int32))
                    rows.append(np.split(cells, np.searchsorted(cells, np.arange(1, len(a)) * len(b))))
                yield pa.RecordBatch.from_arrays([batch.column("vid"), batch.column("v"), pa.array(rows, pa.list_(pa.list_(pa.int32())))], ["vid", "v", "rows"])

    return run


def _best(k: int):
    """The k best vectors of one block for each of its queries, among the cells that the query visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, vectors in zip(batch.column("queries"), batch.column("vectors")):
                q, v = queries.values, vectors.values
                by_cell = np.argsort(v.field("cell").to_numpy(), kind="stable")
                q_ids, v_ids = q.field("vid").to_numpy(), v.field("vid").to_numpy()[by_cell]
                asked, held = _matrix(q.field("v")), _matrix(v.field("v"))[by_cell]
                cells, starts = np.unique(v.field("cell").to_numpy()[by_cell], return_index=True)
                visited = np.zeros((len(q_ids), len(cells)), bool)
                wanted = q.field("cells").flatten().to_numpy()
                asker = np.repeat(np.arange(len(q_ids)), q.field("cells").value_lengths().to_numpy())
                at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
                here = cells[at] == wanted
                visited[asker[here], at[here]] = True
                scores = np.full((len(q_ids), len(v_ids)), -np.inf)
                for c, (start, end) in enumerate(zip(starts, [*starts[1:], len(v_ids)])):
                    some = np.flatnonzero(visited[:, c])
                    scores[some, start:end] = asked[some] @ held[start:end].T
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(v_ids) > k else -np.inf
                row, col = np.nonzero((scores >= least) & (scores > -np.inf))
                order = np.lexsort((v_ids[col], -scores[row, col], row))
                row, col = row[order], col[order]
                top = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, col = row[top], col[top]
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[row]), pa.array(v_ids[col]), pa.array(scores[row, col])], ["query", "vid", "score"])

    return run


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, visited: float = VISITED) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k vectors with the largest inner products found for each query.

    Both tables hold (vec_id, embedding), and ``queries`` are rows of ``vectors``; a query isn't its own neighbour.  Ties go to the smaller vec_id.
    Vectors that are null, all zero, or hold null or non-finite components take no part.  Vectors of unlike length have no
    inner product, so each length is indexed and searched by itself.  Equal vectors are indexed and searched once, with their smallest ids.
    """
    usable = "vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    sound = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("v"))
    lengths = [r["length"] for r in sound.groupBy(F.size("v").alias("length")).count().where("count > 1").orderBy("length").collect()]
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return functools.reduce(DataFrame.unionByName, [_search(sound.where(F.size("v") == n), asked, n, k, visited) for n in lengths])


def _search(sound: DataFrame, queries: DataFrame, length: int, k: int, visited: float) -> DataFrame:
    # a neighbour list can hold at most k ids of equal vectors, and the query itself
    numbered = sound.selectExpr("vec_id", "v", "row_number() over (partition by v order by vec_id) as n").where(f"n <= {k + 1}")
    distinct = stored(numbered.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("vid", F.col("ids")[0]), "vectors")
    n = distinct.count()
    sample = _matrix(distinct.orderBy(F.xxhash64("vid")).limit(FIT_VECTORS).select("v").toArrow().column("v").combine_chunks())
    centres, cut = round(CENTRES * n**0.25), length // 2
    halves = kmeans(sample[:, :cut], centres), kmeans(sample[:, cut:], centres)

    entries = stored(distinct.select("vid", "v").mapInArrow(_cells(halves), "vid long, v array<double>, cell int"), "vector_cells")
    counts = np.zeros(len(halves[0]) * len(halves[1]), np.int64)
    for cell, c in entries.groupBy("cell").count().collect():  # a row per cell, about 10 * sqrt(n)
        counts[cell] = c
    enough = max(k + 1, round(visited * n**0.9))

    asked = stored(queries.join(distinct.select("v", "vid"), "v").select("query_id", "vid"), "vector_queries")
    askers = asked.select("vid").distinct()
    visits = (
        distinct.join(askers, "vid", "left_semi").select("vid", "v")
        .mapInArrow(_visits(halves, counts, enough), "vid long, v array<double>, rows array<array<int>>")
        .select("vid", "v", F.posexplode("rows").alias("first", "cells")).where("size(cells) > 0")
    )
    row_sizes = counts.reshape(len(halves[0]), -1).sum(axis=1)
    parts = F.array(*[F.lit(int(c) // BLOCK_VECTORS + 1) for c in row_sizes])
    first = F.expr(f"cell div {len(halves[1])}").cast("int")
    blocks = entries.withColumn("first", first).groupBy("first", F.pmod(F.xxhash64("vid"), parts[F.col("first")]).alias("part")).agg(
        F.collect_list(F.struct("vid", "v", "cell")).alias("vectors")
    )
    groups = visits.groupBy("first", F.expr(f"pmod(xxhash64(vid), {askers.count() // BLOCK_QUERIES + 1})").alias("some")).agg(
        F.collect_list(F.struct("vid", "v", "cells")).alias("queries")
    )
    scored = groups.join(blocks, "first").select("queries", "vectors").mapInArrow(_best(k + 1), "query long, vid long, score double")
    best = scored.selectExpr("*", "row_number() over (partition by query order by score desc, vid) as n").where(f"n <= {k + 1}")
    near = best.join(distinct.select("vid", "ids"), "vid").select("query", "score", F.explode("ids").alias("vec_id"))
    lists = near.groupBy("query").agg(F.expr("array_sort(collect_list(struct(-score as s, vec_id)))").alias("found"))
    return asked.join(lists, asked["vid"] == lists["query"]).select(
        "query_id", F.posexplode(F.expr(f"slice(filter(found, x -> x.vec_id <> query_id), 1, {k})"))
    ).select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.s")).alias("score"))


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
