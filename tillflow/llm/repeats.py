"""Removing passages that occur more than once in a corpus.

Repeats are found as in a suffix array built by prefix doubling: positions get ranks that are equal
when the text after them is, and ranks of ever longer prefixes come from pairs of ranks at growing
offsets, dropping positions as soon as theirs is unique.  Two things keep this affordable for a whole corpus:

* Only anchors take part, about one byte in 64.  Each window of bytes chooses its anchor by its content
  alone, so two copies of a passage have the same anchors.  Doubling stops before a prefix could reach beyond the
  passage length.
* What is left is settled exactly.  An anchor answers for the passages whose first window chose it; if all
  of them together occur elsewhere, they are repeats, and only near the ends of a repeat is each passage
  compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.id_filter import split_texts
from tillflow.llm.storage import discard, stored
from tillflow.llm.textbytes import SpanHasher, byte_codes, mix, slices
from tillflow.llm.tokens import partition_number
from tillflow.session import read_table

PASSAGE_BYTES = 400
#: Start positions in a window (a power of two), and bytes whose hash makes one an anchor.
WINDOW, GRAM = 128, 12
#: Neighbouring passages that are first looked for together, by the bytes they share.
RUN = 16
#: Prefixes of one, two and four stretches between anchors.
OFFSETS = (1, 2)

CODES = byte_codes(31)
FOUND = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
KEPT = "doc_id long, n_bytes long, removed array<array<bigint>>, kept binary"
ANCHORS = "place long, doc_id long, anchor int, low int, high int, reach int, token long, span long"


def _anchors(passage: int):
    limit = passage + 1 - 2 * WINDOW - GRAM
    if limit < 0:
        raise ValueError(f"passages must have at least {2 * WINDOW + GRAM - 1} bytes")
    names = [x.split()[0] for x in ANCHORS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = partition_number() << 40
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, bounds in slices(batch.column("text")):
                n = len(data) - WINDOW - GRAM + 2
                if n <= 0:
                    continue
                hasher = SpanHasher(data, CODES)
                bits = np.uint64(max(24, len(data).bit_length()))
                least = hasher.each(GRAM) >> bits << bits
                least |= np.arange(len(least), dtype=np.uint64)  # the first of equal ones wins
                step = 1
                while step < WINDOW:
                    least = np.minimum(least[:-step], least[step:])
                    step *= 2
                owner = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                inside = np.zeros(n + 1, np.int64)  # windows that lie in one text
                first, last = bounds[:-1], bounds[1:] - WINDOW - GRAM + 2
                full = last > first
                np.add.at(inside, first[full], 1)
                np.add.at(inside, last[full], -1)
                inside = np.cumsum(inside)[:n] > 0
                new = inside.copy()
                new[1:] &= (owner[1:] != owner[:-1]) | ~inside[:-1]
                low = np.flatnonzero(new)
                if len(low) == 0:
                    continue
                anchor = owner[low]
                text = np.searchsorted(bounds, low, "right") - 1
                final = np.searchsorted(text, text, "right") - 1  # the text's last anchor
                i = np.arange(len(low))
                high = np.minimum(np.append(low[1:], 0), bounds[text + 1]) - 1
                high[final == i] = bounds[text + 1][final == i]
                high = np.minimum(high, bounds[text + 1] - passage)
                has_next = np.flatnonzero(final > i)
                if len(has_next) == 0:
                    place += len(low)
                    continue
                reach = np.minimum(np.searchsorted(anchor, anchor + limit, "right"), final) - i
                token = hasher(anchor[has_next], anchor[has_next + 1] + GRAM)
                low_, high_, anchor_, text_ = (x[has_next] for x in (low, high, anchor, text))
                span = hasher(low_, np.maximum(high_ + passage, low_)) ^ mix((anchor_ - low_).astype(np.uint64))
                start = bounds[text_]
                yield pa.RecordBatch.from_arrays([
                    pa.array(place + has_next), pa.array(ids[row + text_]), *(pa.array((x - start).astype(np.int32)) for x in (anchor_, low_, high_)),
                    pa.array(reach[has_next].astype(np.int32)), pa.array(token.view(np.int64)), pa.array(span.view(np.int64))], names)
                place += len(low)

    return run


def _lookup(keyed: DataFrame) -> DataFrame:
    """A table with one narrow row a key, whose shares are hashed for a join, so that nothing is sorted."""
    return keyed.hint("shuffle_hash")


def _repeated(positions: DataFrame, *keys: str) -> DataFrame:
    """The positions whose keys occur more than once, ranked by the first place that has them."""
    ranks = positions.groupBy(*keys).agg(F.min("place").alias("rank_"), F.count("*").alias("c")).where("c > 1").drop("c")
    return positions.join(_lookup(ranks), [*keys]).drop(*keys).withColumnRenamed("rank_", "rank")


def _doubled(positions: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Positions whose text recurs for as many stretches as the passage length and OFFSETS allow, and the tables they are read from."""
    ranked, settled = stored(_repeated(positions, "token"), "repeat_ranks"), []
    discard(positions)
    held = [ranked]
    for offset in OFFSETS:
        if settled:
            ranked = stored(ranked, "repeat_ranks")
            held.append(ranked)
        settled.append(ranked.where(F.col("reach") < 2 * offset))
        later = ranked.select((F.col("place") - offset).alias("place"), F.col("rank").alias("then"))
        pairs = ranked.where(F.col("reach") >= 2 * offset).join(_lookup(later), "place")
        ranked = _repeated(pairs, "rank", "then")
    for part in settled:
        ranked = ranked.unionByName(part)
    return ranked, held


def _passages(passage: int):
    """The passages that the given anchors answer for, in runs of up to RUN that start next to each other.

    Equal passages have equal ``keys``, and the runs they lie in have an equal ``core``, a hash of the bytes that all passages at these
    distances from the anchor share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column("text")):
                hasher, lists = SpanHasher(data, CODES), batch.column("anchors").slice(row, len(bounds) - 1)
                held, text = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                start = bounds[text]
                low, high, anchor, rank = (held.field(c).to_numpy().astype(np.int64) for c in ("low", "high", "anchor", "rank"))
                sizes = high - low + 1
                which = np.repeat(np.arange(len(held)), sizes)
                at = np.arange(len(which)) - (np.cumsum(sizes) - sizes)[which] + low[which]
                back = anchor[which] - at
                place = start[which] + at
                keys = hasher(place, place + passage) ^ mix((rank[which] << 8 | back).astype(np.uint64))
                new = np.ones(len(which), bool)
                new[1:] = (which[1:] != which[:-1]) | (back[1:] // RUN != back[:-1] // RUN)
                first = np.flatnonzero(new)
                of, least = which[first], back[first] // RUN * RUN
                shared = start[of] + anchor[of] - least
                core = hasher(shared, shared + passage - RUN + 1) ^ mix((rank[of] << 8 | least).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(lists)).take(pa.array(text[of])), pa.array(at[first].astype(np.int32)), pa.array(core.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(which)).astype(np.int32)), pa.array(keys.view(np.int64))),
                    held.field("alone").take(pa.array(of))], ["doc_id", "low", "core", "keys", "alone"])

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the spans in ``found``, or whole where there is no such column."""
    for batch in batches:
        found = batch.column("found") if "found" in batch.schema.names else pa.nulls(batch.num_rows, FOUND)
        for row, data, bounds in slices(batch.column("text")):
            lists = found.slice(row, len(bounds) - 1)
            held, text = lists.flatten(), np.repeat(np.arange(len(lists)), pc.fill_null(lists.value_lengths(), 0).to_numpy())
            change = np.zeros(len(data) + len(lists) + 1, np.int32)  # a place more per text parts it from the next
            begin = bounds[:-1] + np.arange(len(lists))
            np.add.at(change, begin[text] + held.field("start").to_numpy(), 1)
            np.add.at(change, begin[text] + held.field("stop").to_numpy(), -1)
            gone = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
            owner = np.searchsorted(begin, edges[:, 0], "right") - 1
            spans = pa.ListArray.from_arrays(pa.array(np.arange(0, edges.size + 1, 2, dtype=np.int32)), pa.array((edges - begin[owner, None]).ravel().astype(np.int64)))
            removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(lists) + 1)).astype(np.int32)), spans)
            inside = np.ones(len(gone), bool)
            inside[begin + np.diff(bounds)] = inside[-1] = False
            stays = ~gone[inside]
            ends = np.append(0, np.cumsum(stays))[bounds].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data[stays])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(lists)), pa.array(np.diff(bounds)), removed, kept], ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, passage: int = PASSAGE_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, removed ([start, stop) byte spans) and kept, the bytes left.

    Every byte is removed that lies in a string of ``passage`` bytes which also starts anywhere else, in another
    document or the same one, overlaps included.  All strings are judged on the input.  A null text is empty, and shorter texts stay
    whole.  doc_id identifies a document; rows without one take no part.  Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = stored(texts.mapInArrow(_anchors(passage), ANCHORS), "repeat_anchors")
    ranked, held = _doubled(anchors)
    found = stored(ranked.where("low <= high").select("place", "doc_id", "anchor", "low", "high", "rank", "span"), "repeat_positions")
    discard(*held)

    spans = stored(found.groupBy("rank", "span").agg(F.min("place").alias("place"), F.count("*").alias("c")), "repeat_spans")
    whole = found.join(_lookup(spans.where("c > 1").select("rank", "span")), ["rank", "span"]).select("doc_id", F.col("low").alias("start"), (F.col("high") + passage).alias("stop"))
    mixed = spans.groupBy("rank").agg(F.count("*").alias("n"), F.min("c").alias("least")).where("n > 1 and least = 1").select("rank")
    open_ = spans.join(mixed, "rank").select("place", (F.col("c") == 1).alias("alone"))
    open_ = found.join(open_, "place").groupBy("doc_id").agg(F.collect_list(F.struct("rank", "anchor", "low", "high", "alone")).alias("anchors"))
    open_ = stored(open_, "repeat_open")
    some, _ = split_texts(texts, open_.select("doc_id"))
    runs = stored(some.join(open_, "doc_id").mapInArrow(_passages(passage), "doc_id long, low int, core long, keys array<long>, alone boolean"), "repeat_runs")
    discard(open_)
    again = runs.groupBy("core").agg(F.count("*").alias("c"), F.max("alone").alias("wanted")).where("c > 1 and wanted").select("core")
    passages = runs.join(_lookup(again), "core").select("doc_id", "alone", "low", F.posexplode("keys").alias("k", "key"))
    passages = stored(passages.select("doc_id", (F.col("low") + F.col("k")).alias("low"), "key", "alone"), "repeat_passages")
    discard(runs)
    again = passages.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key")
    single = passages.where("alone").join(_lookup(again), "key").select("doc_id", F.col("low").alias("start"), (F.col("low") + passage).alias("stop"))

    repeats = whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    repeats = stored(repeats, "repeats")
    discard(found, spans, passages)
    some, others = split_texts(texts, repeats.select("doc_id"), _kept, KEPT)
    return some.join(repeats, "doc_id", "left").mapInArrow(_kept, KEPT).unionByName(others)


def repeat_report(spark, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from each document, with a checksum of what is left."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
