"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join follows the token-group matrix: similar documents are put into groups, the
matrix stores which tokens occur anywhere in a group, the overlap of a query with a
group's tokens bounds its overlap with every member, and only groups that this bound
lets through are opened and compared document by document.  The result is exact.

1. One pass over the texts gives each document a digest of its shingle set, a few
   min-hashes, and a fixed-size table of approximate shingle frequencies.
2. Documents with equal digests have equal sets; their smallest id stands for them.
3. Documents that share a min-hash are compared with one leader of that min-hash.
   What links forms the groups, so a family of thousands of near copies becomes one
   group after a number of comparisons that grows with its size, not its square.
4. Each document contributes its rarest shingles, as many as must hold at least one
   common shingle of any similar pair, to its group's row of the matrix.  Groups that share
   enough of them are opened.  Very common passages come last in the rarity order, so they
   do not bring unrelated documents together.
5. The links of steps 3 and 4 give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.id_filter import split_texts
from tillflow.llm.repeated_rows import by_id
from tillflow.llm.storage import discard, stored
from tillflow.llm.textbytes import mix, shingle_sets, slices
from tillflow.session import read_table

MIN_HASHES = 4
#: Shingle frequencies are counted in 2^22 cells, 64 blocks of 2^16.
CELL_BITS, BLOCK_BITS = 22, 16
#: Members of a group whose shingle sets travel together.
BLOCK_DOCS = 64

PROFILE = "doc_id long, n_shingles long, digest_a long, digest_b long, min_hashes array<long>, block int, cells binary"


def _profiles(size: int):
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest_a", pa.int64()), ("digest_b", pa.int64()),
        ("min_hashes", pa.list_(pa.int64())), ("block", pa.int32()), ("cells", pa.binary()),
    ])
    seeds = mix(np.arange(1, MIN_HASHES + 3, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        seen = False
        for batch in batches:
            ids = batch.column("doc_id")
            for row, data, bounds in slices(batch.column("text")):
                sets = shingle_sets(data, bounds, size)
                counts = np.array([len(s) for s in sets])
                out = np.zeros((MIN_HASHES + 2, len(sets)), np.uint64)
                full = np.flatnonzero(counts)
                if len(full):
                    seen = True
                    tokens = np.concatenate(sets)
                    at = (np.cumsum(counts) - counts)[full]
                    np.add.at(cells, (tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
                    for k, seed in enumerate(seeds):
                        fold = np.add if k < 2 else np.minimum
                        out[k, full] = fold.reduceat(mix(tokens ^ seed), at)
                out = out.view(np.int64)
                n = len(sets)
                hashes = pa.ListArray.from_arrays(np.arange(0, (n + 1) * MIN_HASHES, MIN_HASHES, dtype=np.int32), pa.array(out[2:].T.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, n), pa.array(counts, pa.int64()), pa.array(out[0]), pa.array(out[1]), hashes, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                    schema=schema,
                )
        if seen:
            blocks = np.minimum(cells, 255).astype(np.uint8).reshape(-1, 1 << BLOCK_BITS)
            n = len(blocks)
            none = [pa.nulls(n, f.type) for f in list(schema)[:5]]
            yield pa.RecordBatch.from_arrays(
                [*none, pa.array(range(n), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], schema=schema)

    return run


def _levels(mean: float):
    """Per block of cells, summed over all tasks: 0 for the usual load and one more for each doubling beyond it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(cells, np.uint8).astype(np.int64)
        for block, cells in total.items():
            over = np.maximum(cells - mean, 1) / (6 * np.sqrt(mean) + 8)
            level = np.clip(np.ceil(np.log2(over)), 0, 31).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "cells": pa.array([level.tobytes()], pa.binary())})

    return run


def _commonness(profiles: DataFrame) -> np.ndarray:
    """A level of commonness per cell, in one byte.

    The table has the same size (4 MB) for any corpus.  It only orders shingles; every order gives the same result.
    """
    levels = np.zeros((1 << (CELL_BITS - BLOCK_BITS), 1 << BLOCK_BITS), np.uint8)
    mean = (profiles.agg(F.sum("n_shingles")).first()[0] or 0) / levels.size
    parts = profiles.where("block is not null").select("block", "cells").repartition("block")
    for row in parts.mapInArrow(_levels(mean), "block int, cells binary").collect():
        levels[row["block"]] = np.frombuffer(row["cells"], np.uint8)
    return levels.ravel()


def _prefixes(size: int, percent: int, levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = levels.value
        for batch in batches:
            groups = batch.column(0).to_numpy()  # a document in no group is its own
            for row, data, bounds in slices(batch.column("text")):
                tokens, sizes = [], []
                for s in shingle_sets(data, bounds, size):
                    kept = len(s) + (-len(s) * percent // 100) + 1 if len(s) else 0
                    level = common[(s >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                    # s is sorted, so a stable sort by level orders by (level, hash)
                    tokens.append(s[np.argsort(level, kind="stable")[:kept]] if level.any() else s[:kept])
                    sizes.append((kept, len(s)))
                kept, n = np.array(sizes).T
                # six bytes tell tokens apart and travel lighter than eight
                yield pa.RecordBatch.from_pydict({
                    "token": (np.concatenate(tokens) >> np.uint64(16)).view(np.int64),
                    "grp": np.repeat(groups[row : row + len(n)], kept),
                    "n": np.repeat(n, kept).astype(np.int32),
                })

    return run


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common elements of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == 0:
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _opened(size: int, percent: int):
    """Bound each query against its group's token union; open the group only if a member can qualify."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sets, union = None, [], np.zeros(0, np.uint64)
        for batch in batches:
            queries, groups = batch.column("query").to_pylist(), batch.column("members")
            a, b = [], []
            for row, data, bounds in slices(batch.column("text")):
                for at, q in enumerate(shingle_sets(data, bounds, size), row):
                    members = groups[at].values
                    ids = members.field("doc_id").to_pylist()
                    if ids != key:  # rows of one group follow each other
                        key = ids
                        sets = [s for _, d, e in slices(members.field("text")) for s in shingle_sets(d, e, size)]
                        union = np.unique(np.concatenate(sets)) if len(sets) > 1 else sets[0]
                    if (100 + percent) * _overlap(q, union) < percent * (len(q) + min(len(s) for s in sets)):
                        continue
                    for doc, s in zip(key, sets):
                        if min(len(q), len(s)) * 100 >= percent * max(len(q), len(s)) and (100 + percent) * _overlap(q, s) >= percent * (len(q) + len(s)):
                            a.append(queries[at])
                            b.append(doc)
                            break  # the members of a group are connected already
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(texts: DataFrame, pairs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between each query and the first qualifying member per block of its group.

    ``pairs`` holds (query, grp), ``members`` (grp, doc_id) with one document per group, or (grp, doc_id, part)
    with the documents of each group in blocks.  Texts travel rather than their shingle sets, which are larger.
    """
    needed = pairs.select(F.col("query").alias("doc_id")).unionByName(members.select("doc_id")).distinct()
    held = stored(split_texts(texts, needed)[0], "shingle_texts")
    blocks = members.join(held, "doc_id")
    member = F.struct("doc_id", "text")
    if "part" in members.columns:
        blocks = blocks.groupBy("grp", "part").agg(F.collect_list(member).alias("members"))
    else:
        blocks = blocks.select("grp", F.array(member).alias("members"))
    queries = pairs.join(held.withColumnRenamed("doc_id", "query"), "query")
    opened = queries.join(blocks, "grp").select("query", "text", "members")
    links = stored(opened.mapInArrow(_opened(size, percent), "a long, b long"), "shingle_links")
    discard(held)
    return links


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked with, directly or through others).

    Words are runs without white space, A-Z folded; a document's set holds its distinct runs of
    ``size`` words, or its whole word sequence if it has fewer.  Two documents link when their sets'
    Jaccard similarity is at least ``percent`` / 100.  A null, empty or blank text has no shingles and stays
    alone.  Rows without a doc_id take no part; repeated rows count once.  Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(texts.mapInArrow(_profiles(size), PROFILE), "shingle_profiles")
    rows = profiles.where("block is null").dropDuplicates(["doc_id"])
    digest = ["digest_a", "digest_b", "n_shingles"]
    alike = rows.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("doc_id").alias("rep"), F.first("min_hashes").alias("min_hashes"))
    alike = stored(alike, "shingle_classes")

    # groups: what links to the leader of a shared min-hash
    keyed = alike.select("rep", "n_shingles", F.posexplode("min_hashes").alias("k", "h"))
    leaders = keyed.groupBy("k", "h").agg(F.min(F.struct("rep", "n_shingles")).alias("lead"), F.count("*").alias("c")).where("c > 1")
    led = (
        keyed.join(leaders, ["k", "h"])
        .where(f"rep <> lead.rep and 100 * least(n_shingles, lead.n_shingles) >= {percent} * greatest(n_shingles, lead.n_shingles)")
        .select(F.col("rep").alias("query"), F.col("lead.rep").alias("grp")).distinct()
    )
    led = stored(led, "shingle_led")
    lead = led.select("grp").distinct().select("grp", F.col("grp").alias("doc_id"))
    near = _links(texts, led, lead, size, percent)
    groups = connected_components(near)
    grouped = stored(
        alike.select(F.col("rep").alias("doc_id"), F.col("n_shingles").alias("n"))
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n", F.coalesce("component", "doc_id").alias("grp")),
        "shingle_groups",
    )

    # the matrix: rare tokens by group, and groups that share enough of them
    levels = docs.sparkSession.sparkContext.broadcast(_commonness(profiles))
    alone = grouped.where("doc_id = grp").select("doc_id")
    prefixes, schema = _prefixes(size, percent, levels), "token long, grp long, n int"
    grouped_texts, others = split_texts(texts, rows.select("doc_id").join(alone, "doc_id", "left_anti"), prefixes, schema)
    matrix = (
        # shuffled even if small: after a broadcast join both Python steps would run in one task, with two workers
        grouped_texts.join(grouped.select("doc_id", "grp").hint("shuffle_hash"), "doc_id").select("grp", "text")
        .mapInArrow(prefixes, schema).unionByName(others)
        .repartition("token").groupBy("token", "grp").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    )
    other = matrix.select("token", *(F.col(c).alias(f"{c}_b") for c in ("grp", "low", "high")))
    shared = (
        matrix.join(other, "token")
        .where(f"grp < grp_b and 100 * high >= {percent} * low_b and 100 * high_b >= {percent} * low")
        .groupBy("grp", "grp_b").agg(F.count("*").alias("common"))
    )
    spread = grouped.groupBy("grp").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("docs"))
    spread_b = spread.select(*(F.col(c).alias(f"{c}_b") for c in spread.columns))
    # common rare tokens, and at most all tokens that follow them, against the least overlap of a similar pair
    possible = f"common + ceil(greatest(high, high_b) * {percent} / 100) - 1 >= ceil({percent} * (low + low_b) / {100 + percent})"
    open_ = stored(
        shared.join(spread, "grp").join(spread_b, "grp_b").where(possible)
        .select(F.expr("if(docs <= docs_b, grp, grp_b)").alias("few"), F.expr("if(docs <= docs_b, grp_b, grp)").alias("grp")),
        "shingle_open",
    )
    members = (
        grouped.join(open_.select("grp").distinct(), "grp").join(spread.select("grp", "docs"), "grp")
        .select("grp", "doc_id", F.expr(f"pmod(xxhash64(doc_id), ceil(docs / {BLOCK_DOCS}))").alias("part"))
    )
    queries = open_.join(grouped.select(F.col("grp").alias("few"), F.col("doc_id").alias("query")), "few").select("query", "grp")
    far = _links(texts, queries, members, size, percent)

    links = reduce(DataFrame.unionByName, [near, far])
    found = connected_components(links)
    classes = alike.join(found.withColumnRenamed("id", "rep"), "rep", "left").select(
        *digest, F.coalesce("component", "rep").alias("component_id"))
    return rows.join(classes, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark, tables_dir: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id stays.

    Of rows that repeat both doc_id and text one stays.  Rows without a doc_id aren't compared and all stay.
    """
    kept = jaccard_components(docs).where("doc_id = component_id").select("doc_id")
    named, unnamed = by_id(docs)
    return named.join(kept, "doc_id", "left_semi").unionByName(unnamed)
