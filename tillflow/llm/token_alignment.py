"""How two tokenizers cut the same texts, and which of their ids correspond.

Where tokens of both end at the same byte, a text falls into groups; ids that share a group are linked.  Most groups
hold one token of each side with the same bytes.  A map from each id to its twin on the other
side settles those links: their documents are counted in a vector as long as the vocabulary.  Only the other pairs of ids, from
groups that the two cut differently, are shuffled to be counted.

Both vocabularies start a word with its space, so no token reaches over the beginning of a word.  Texts are therefore
aligned word by word, in chunks of many texts: each word that a chunk holds is encoded once, and each pair's count is
asked for once, however often its documents hold them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.storage import stored
from tillflow.llm.tokens import partition_number, tokenizer_file
from tillflow.session import read_table

CHUNK_CHARS = 1 << 22
#: Words that a tokenizer gets in one text.
LINE_WORDS = 500
#: How the second vocabulary writes a space.
SPACE = "▁"
WORD_START = re.compile(r"(?<=\S) ")

DOCUMENTS = "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>"
CHUNKS = (f"chunk long, {DOCUMENTS}, words binary, doc_words binary, word_links binary, link_a binary, link_pair binary, "
          "pairs array<long>, pair_docs array<long>, twin_docs array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

_ALIGNERS: dict[int, Aligner] = {}


def byte_level_chars() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encodes words with a byte-level vocabulary (a) and a piece vocabulary with byte fallback (b)."""

    def __init__(self, vocabulary_a: str, model_b: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(vocabulary_a)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=model_b)
        byte_of, vocabulary = byte_level_chars(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(byte_of.__getitem__, token))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        self.space = [self.b.piece_to_id(SPACE)]
        #: Whether a piece may reach over the beginning of a word.
        self.whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        same = {held: i for i, held in reversed(list(enumerate(self.b_bytes))) if not self.b.is_byte(i)}
        self.twins = np.array([same.get(held, -1) for held in self.a_bytes])
        #: An id as text with what may follow it.
        self.signs = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(pieces))) for mark in ",|;"]

    def words(self, text: str | None) -> list[str]:
        """Parts of a space and the text that both vocabularies encode by themselves; they begin with a space."""
        if not text or SPACE in text:  # b can't tell its sign for a space from one
            return []
        return [f" {text}"] if self.whole or "\0" in text else WORD_START.sub("\0 ", f" {text}").split("\0")

    def encoded(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words that both vocabularies give back, in another order, and their ids in a row."""
        inner, last = [], []
        for w in words:
            (last if w[-1].isspace() else inner).append(w)  # white space at the end needs the end of a text behind it
        lines = [inner[i : i + LINE_WORDS] for i in range(0, len(inner), LINE_WORDS)] + [[w] for w in last]
        kept, held_a, held_b = [], [], []
        while lines:
            again, texts = [], ["".join(line) for line in lines]
            encoded_a = self.a.encode_batch_fast(texts, add_special_tokens=False)
            encoded_b = self.b.encode([t[1:] for t in texts], num_threads=1)  # it adds the space in front itself
            for line, text, a, b in zip(lines, texts, encoded_a, encoded_b):
                a, b, wanted = a.ids, b if text != " " else self.space, text.encode()
                if b"".join(map(self.a_bytes.__getitem__, a)) == wanted == b"".join(map(self.b_bytes.__getitem__, b)):
                    kept += line
                    held_a.append(a)
                    held_b.append(b)
                elif len(line) > 1:
                    again += [[w] for w in line]
            lines = again
        return kept, *(np.fromiter(chain.from_iterable(held), np.int64) for held in (held_a, held_b))


def aligner(vocabulary_a: str, model_b: bytes) -> Aligner:
    key = hash((vocabulary_a, model_b))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(vocabulary_a, model_b)
    return _ALIGNERS[key]


def _spread(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts of a list that end at ``ends``: which choice each item of the chosen parts is from, and its place."""
    sizes = np.diff(ends, prepend=0)
    starts, sizes = (ends - sizes)[chosen], sizes[chosen]
    of = np.repeat(np.arange(len(chosen)), sizes)
    return of, np.arange(len(of)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each part of ``values``, given where the parts end."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends], prepend=0)


class Links(NamedTuple):
    """The aligned tokens of some words: per word its counts and groups, and all links in a row."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    a: np.ndarray
    b: np.ndarray
    #: Where each word's links end.
    ends: np.ndarray


def _link(code: Aligner, words: list[str], a: np.ndarray, b: np.ndarray) -> Links:
    word_ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
    ends_a, ends_b = np.cumsum(code.a_sizes[a]), np.cumsum(code.b_sizes[b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    of, at = _spread(np.cumsum(np.bincount(group_b, minlength=len(cuts))), group_a)
    last_a, last_b = np.searchsorted(ends_a, word_ends, "right"), np.searchsorted(ends_b, word_ends, "right")

    side = np.concatenate((2 * group_a, 2 * group_b + 1))
    order = np.argsort(side, kind="stable")
    side = side[order]
    closes = np.diff(side, append=-1) != 0
    signs = list(map(code.signs.__getitem__, (3 * np.concatenate((a, b))[order] + closes * (1 + side % 2)).tolist()))
    bounds = [0, *(last_a + last_b).tolist()]
    return Links(
        np.diff(last_a, prepend=0), np.diff(last_b, prepend=0), np.diff(np.searchsorted(cuts, word_ends, "right"), prepend=0),
        ["".join(signs[i:j]) for i, j in zip(bounds, bounds[1:])], a[of], b[at], np.searchsorted(of, last_a))


def _chunk(code: Aligner, docs: list[int | None], texts: list[str | None], twin_docs: np.ndarray, hashed: bool) -> dict:
    """One row of CHUNKS; adds to ``twin_docs`` the documents that hold each id linked with its twin."""
    split = list(map(code.words, texts))
    names, a, b = code.encoded(list(set(chain.from_iterable(split))))
    number = dict(zip(names, range(len(names))))
    changed = [i for i, words in enumerate(split) if not all(map(number.__contains__, words))]
    if changed:  # a vocabulary changes one of the words: see whether it gives back the text as a whole
        more, more_a, more_b = code.encoded([f" {texts[i]}" for i in changed])
        names, a, b = names + more, np.concatenate((a, more_a)), np.concatenate((b, more_b))
        number = dict(zip(names, range(len(names))))
        for i in changed:
            split[i] = [w for w in [f" {texts[i]}"] if w in number]
    links = _link(code, names, a, b)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int32, sum(map(len, split)))
    ends = np.cumsum([len(s) for s in split], dtype=np.int64)

    # number the pairs: an id with its twin has the id's number, the others follow
    twin = code.twins[links.a] == links.b
    pairs, place = np.unique((links.a << 32 | links.b)[~twin], return_inverse=True)
    pair = links.a.copy()
    pair[~twin] = len(code.twins) + place

    # count each pair once a document
    n_words, n_pairs = max(1, len(names)), len(code.twins) + len(pairs)
    doc_word = np.unique(np.repeat(np.arange(len(docs)), np.diff(ends, prepend=0)) * n_words + words)
    of, at = _spread(links.ends, doc_word % n_words)
    counts = np.bincount(np.unique((doc_word // n_words)[of] * n_pairs + pair[at]) % n_pairs, minlength=n_pairs)
    twin_docs += counts[: len(code.twins)]

    groups = ["".join(map(links.groups.__getitem__, part.tolist()))[:-1] for part in np.split(words, ends[:-1])]
    return {
        "doc_id": docs, "n_a": _sums(links.n_a[words], ends), "n_b": _sums(links.n_b[words], ends),
        "n_groups": _sums(links.n_groups[words], ends), "n_links": _sums(np.diff(links.ends, prepend=0)[words], ends),
        "groups": [g and sha256(g.encode()).hexdigest() for g in groups] if hashed else groups,
        "words": words.tobytes(), "doc_words": ends.tobytes(), "word_links": links.ends.tobytes(),
        "link_a": links.a.astype("<i4").tobytes(), "link_pair": np.where(twin, -1, pair - len(code.twins)).astype("<i4").tobytes(),
        "pairs": pairs, "pair_docs": counts[len(code.twins) :],
    }


def _chunks(vocabularies, hashed: bool):
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    types = [kinds[field.split()[1]] for field in CHUNKS.split(", ")]

    def batch_of(row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row.get(n)], t) for n, t in zip(names, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, number = aligner(*vocabularies.value), partition_number() << 32
        docs, texts, chars, twin_docs = [], [], 0, np.zeros(len(code.twins), np.int64)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                docs.append(doc.as_py())
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= CHUNK_CHARS:
                    yield batch_of(_chunk(code, docs, texts, twin_docs, hashed) | {"chunk": number})
                    number, docs, texts, chars = number + 1, [], [], 0
        if docs:
            yield batch_of(_chunk(code, docs, texts, twin_docs, hashed) | {"chunk": number})
        yield batch_of({"twin_docs": twin_docs})

    return run


def _scored(known):
    """Per document the counts of its links, from its chunk and the counts of the chunk's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twin_docs, best = known.value
        for batch in batches:
            for r in range(batch.num_rows):
                row = {name: batch.column(name)[r] for name in batch.schema.names}
                ints = lambda name, kind: np.frombuffer(row[name].as_py(), kind)
                link_a, pair = ints("link_a", "<i4"), ints("link_pair", "<i4")
                count = twin_docs[link_a]
                if row["counted"].is_valid:
                    counted = row["counted"].values
                    order = np.argsort(counted.field("pair").to_numpy())
                    count[pair >= 0] = counted.field("docs").to_numpy()[order][pair[pair >= 0]]
                words, per_word = ints("words", "<i4"), ints("word_links", "<i8")
                sums = [_sums(_sums(value, per_word)[words], ints("doc_words", "<i8")) for value in (count == best[link_a], count)]
                held = {name.split()[0]: row[name.split()[0]].values for name in DOCUMENTS.split(", ")}
                held |= {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
                names = [field.split()[0] for field in RESULT.split(", ")]
                yield pa.RecordBatch.from_arrays([held[n] for n in names], names)

    return run


def align(docs: DataFrame, hashed: bool = False, vocabulary_a: str = "byte_bpe_50k.json",
          model_b: str = "piece_bpe_32k.model", folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """How the vocabularies cut each document, and in how many documents each pair of ids is linked.

    The first table has a row per row of ``docs``: doc_id; n_a and n_b (tokens), n_groups, n_links; n_best (links with the pair that is
    the most common for its a id); count_sum (the links' document counts); groups, as ``a1,a2|b1;a3|b2,b3``, or with
    ``hashed`` its sha256.  The second has a, b, docs.  Texts that are null, empty or changed by a vocabulary have no tokens:
    zeros and an empty ``groups``.  Repeated rows count each; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], model_b), "rb") as f:
        vocabularies = spark.sparkContext.broadcast((tokenizer_file(vocabulary_a, folder), f.read()))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = stored(texts.mapInArrow(_chunks(vocabularies, hashed), CHUNKS), "aligned_chunks", wide=True)

    asked = chunks.select("chunk", F.inline(F.arrays_zip("pairs", "pair_docs"))).withColumnRenamed("pairs", "pair")
    counts = stored(asked.groupBy("pair").agg(F.sum("pair_docs").alias("docs")), "aligned_pairs")
    twins = chunks.where("chunk is null").select(F.posexplode("twin_docs").alias("a", "docs")).groupBy("a").agg(F.sum("docs").alias("docs"))
    most = counts.groupBy(F.shiftright("pair", 32).cast("int").alias("a")).agg(F.max("docs").alias("most"))
    # a row per id of the vocabulary
    rows = twins.join(most, "a", "left").select("a", "docs", F.greatest("docs", F.coalesce("most", F.lit(0)))).toPandas().to_numpy(np.int64)
    known = np.zeros((2, int(rows[:, 0].max(initial=-1)) + 1), np.int64)
    known[:, rows[:, 0]] = rows[:, 1:].T

    counted = asked.join(counts, "pair").groupBy("chunk").agg(F.collect_list(F.struct("pair", "docs")).alias("counted"))
    held = chunks.where("chunk is not null").drop("pairs", "pair_docs", "twin_docs").join(counted, "chunk", "left")
    documents = held.mapInArrow(_scored(spark.sparkContext.broadcast((known[0], known[1]))), RESULT)

    code = aligner(*vocabularies.value)
    same = spark.createDataFrame([(a, int(b)) for a, b in enumerate(code.twins) if b >= 0], "a int, b int")
    pairs = counts.selectExpr("cast(shiftright(pair, 32) as int) as a", "cast(pair & 4294967295 as int) as b", "docs").unionByName(
        twins.where("docs > 0").join(same, "a").select("a", "b", "docs"))
    return documents, pairs


def aligned_documents(spark, tables_dir: str) -> DataFrame:
    """How two public vocabularies cut each document and how common the links between their ids are."""
    documents, _ = align(read_table(spark, tables_dir, "documents"), hashed=True)
    return documents.withColumnRenamed("groups", "groups_sha256")
