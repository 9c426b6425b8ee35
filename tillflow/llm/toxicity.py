"""Toxic documents, learned from confirmed examples and unlabelled text.

Few toxic documents are confirmed, and the unlabelled rest holds toxic ones too.  The classifier therefore
minimises a positive-unlabelled risk: the unlabelled texts' loss as clean, less the share that
the class prior says is due to toxic ones, never taken below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.textbytes import WORD_CODES, SpanHasher, separators, slices, word_spans
from tillflow.session import read_table

#: Training rows, at most: confirmed toxic documents and unlabelled ones, drawn by a hash of their ids.
MAX_POSITIVES, MAX_UNLABELLED = 10_000, 30_000
#: Words and word beginnings the classifier looks at, and the share of confirmed examples that must hold each.
MAX_WORDS, WORD_SHARE = 600, 0.03
#: Lengths in bytes of word beginnings; they catch inflected and compound forms.
STEMS = (4, 5, 6, 7, 8)
#: Separate features tell that a text holds a word at least so many times.
TIMES = (1, 2, 4)
TOXIC_SCORE = 0.7

#: Words are runs of letters and digits; all bytes beyond ASCII count as letters.
NOT_IN_WORDS = separators(bytes(c for c in range(128) if not chr(c).isalnum()))


def text_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word and word beginning in one slice, with repeats."""
    starts, ends = word_spans(data, bounds, NOT_IN_WORDS)
    if len(starts) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hasher, text = SpanHasher(data, WORD_CODES), np.searchsorted(bounds, starts, "right") - 1
    texts, hashes = [text], [hasher(starts, ends)]
    for size in STEMS:
        long = np.flatnonzero(ends - starts > size)
        texts.append(text[long])
        hashes.append(hasher(starts[long], starts[long] + size) ^ np.uint64(size))
    return np.concatenate(texts), np.concatenate(hashes)


@dataclass
class WordModel:
    """A linear model over how often a text holds ``words`` (sorted hashes of words and beginnings).

    ``weights`` has one weight for each word and step of TIMES.
    """

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def found(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) indices for the model's words in one slice, each pair once."""
        texts, hashes = text_words(data, bounds)
        if len(hashes) == 0 or len(self.words) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = np.flatnonzero(self.words[at] == hashes)
        pairs, times = np.unique(texts[hit] * len(self.words) + at[hit], return_counts=True)
        text, feature = pairs // len(self.words), pairs % len(self.words) * len(TIMES)
        reached = [np.flatnonzero(times >= t) for t in TIMES]
        text = np.concatenate([text[r] for r in reached])
        feature = np.concatenate([feature[r] + k for k, r in enumerate(reached)])
        order = np.argsort(text, kind="stable")
        return text[order], feature[order]

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for row, data, bounds in slices(texts):
            text, word = self.found(data, bounds)
            out[row : row + len(bounds) - 1] = np.bincount(text, self.weights[word], len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def fit_positive_unlabelled(rows: np.ndarray, features: np.ndarray, positive: np.ndarray, n_features: int, prior: float,
                            steps: int = 400, rate: float = 0.05, shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative positive-unlabelled risk.

    ``rows`` and ``features`` list the features that each example has; ``positive`` marks confirmed examples, the rest is
    unlabelled.  When the corrected loss of the clean part falls below zero, that part is undone instead of lowered.
    """
    n_pos, n_unl = max(1, int(positive.sum())), max(1, int((~positive).sum()))
    w, m, v = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[features], len(positive)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean = as_clean[~positive].sum() / n_unl - prior * as_clean[positive].sum() / n_pos
        toxic_part = np.where(positive, prior * (p - 1) / n_pos, 0)
        clean_part = np.where(positive, -prior * p / n_pos, p / n_unl)
        slope = toxic_part + clean_part if clean >= 0 else -clean_part
        g = np.append(np.bincount(features, slope[rows], n_features) + shrink * w[:-1], slope.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many confirmed and unlabelled texts hold each word, and each so many times, per slice."""
    for batch in batches:
        positive = batch.column("positive").to_numpy(zero_copy_only=False)
        for row, data, bounds in slices(batch.column("text")):
            texts, hashes = text_words(data, bounds)
            order = np.argsort(texts, kind="stable")
            first, hashes = np.searchsorted(texts[order], np.arange(len(bounds))), hashes[order]
            sets = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
            marks = np.repeat(positive[row : row + len(sets)], [len(s) for s, _ in sets])
            held, times = np.concatenate([s for s, _ in sets]), np.concatenate([t for _, t in sets])
            for step in TIMES:
                often = times >= step
                words, at = np.unique(held[often], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "word": words.view(np.int64), "times": np.full(len(words), step, np.int32),
                    "pos": np.bincount(at, marks[often], len(words)).astype(np.int64),
                    "unl": np.bincount(at, ~marks[often], len(words)).astype(np.int64)})


def _examples(model: WordModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column("text")):
                n = len(bounds) - 1
                text, word = model.found(data, bounds)
                ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("positive").slice(row, n), pa.ListArray.from_arrays(ends, pa.array(word.astype(np.int32)))], ["positive", "words"])

    return run


def _draw(ids: DataFrame, n: int) -> DataFrame:
    return ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> WordModel:
    """Fit the classifier to ``docs`` and the confirmed rows (toxic = 1) of ``labels``.

    ``prior`` is the share of toxic documents in the corpus, by default that among the labelled rows.  Labels of
    0 serve for this share only.  Without confirmed examples or texts, every score is the prior.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share, n = marked.agg(F.avg("toxic"), F.count("*")).first()
    prior = min(max(prior if prior is not None else share or 0.01, 0.001), 0.5)
    empty = WordModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not n or not share:
        return empty
    positives = _draw(marked.where("toxic = 1").select("doc_id"), MAX_POSITIVES).withColumn("positive", F.lit(True))
    unlabelled = _draw(docs.select("doc_id").where("doc_id is not null"), MAX_UNLABELLED).withColumn("positive", F.lit(False))
    chosen = positives.unionByName(unlabelled)  # at most MAX_POSITIVES + MAX_UNLABELLED ids
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text")

    counts = examples.mapInArrow(_word_counts, "word long, times int, pos long, unl long").groupBy("word", "times").agg(
        F.sum("pos").alias("pos"), F.sum("unl").alias("unl"))
    n_pos, n_unl = examples.agg(F.sum(F.col("positive").cast("long")), F.sum((~F.col("positive")).cast("long"))).first()
    if not n_pos or not n_unl:
        return empty
    p, u = F.col("pos") / n_pos, (F.col("unl") + 1) / (n_unl + 2)
    strength = (p - u) / F.sqrt(u * (1 - u) / n_pos)
    best = (
        counts.where((F.col("pos") >= max(3, WORD_SHARE * n_pos)) & (p > 2 * u))
        .orderBy(strength.desc(), "word", "times").limit(MAX_WORDS).select("word").collect()
    )
    words = np.unique(np.array([r["word"] for r in best], np.int64).view(np.uint64))
    if not len(words):
        return empty
    rows = examples.mapInArrow(_examples(WordModel(words, np.zeros(len(words) * len(TIMES)), 0.0)), "positive boolean, words array<int>").toArrow()
    held = rows.column("words").combine_chunks()
    sizes = np.diff(held.offsets.to_numpy())
    weights, bias = fit_positive_unlabelled(
        np.repeat(np.arange(len(sizes)), sizes), held.flatten().to_numpy(),
        rows.column("positive").to_numpy().astype(bool), len(words) * len(TIMES), prior)
    return WordModel(words, weights, bias)


def with_scores(docs: DataFrame, model: WordModel) -> DataFrame:
    """(row, score): every row of ``docs`` as a struct with its text's score, from 0 to 1."""

    @F.arrow_udf("double")  # only texts go to Python, and only scores come back
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.scores(batch))

    return docs.select(F.struct("*").alias("row"), score("text").alias("score"))


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def _trained(spark, docs: DataFrame, tables_dir: str) -> WordModel:
    return train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from the classifier.

    A null or empty text has the score of a text without any telling word.
    """
    docs = read_table(spark, tables_dir, "documents")
    texts = docs.select("doc_id", "text")
    rows = with_scores(texts, _trained(spark, docs, tables_dir)).select("row.doc_id", "score")
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def drop_toxic(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that don't score as toxic, with all their columns."""
    model = _trained(spark, docs, tables_dir)
    return with_scores(docs, model).where(F.col("score") < TOXIC_SCORE).select("row.*")
