"""Licenses that documents name or quote, found by diagonal voting.

Every run of words in a text is hashed and joined to the places where license texts hold the same run.  A quote
of a license matches it at one distance between the two places after another: its diagonal.  The
matches are counted per diagonal; near ones are merged, as a lost or added word moves the rest of a quote to the
next; and a quote counts once enough of the license's runs stand close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.textbytes import BASE, mix, separators, slices, word_hashes
from tillflow.session import read_table

#: Everything in ASCII but letters and digits.
BETWEEN_WORDS = separators(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Words in a hashed run: two for phrases, more for notices, whose pairs of words occur everywhere.
PHRASE_RUN, NOTICE_RUN = 2, 4
WEIGHTS = mix(np.arange(1, NOTICE_RUN + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
#: Stands for the document itself, so that one without any match keeps a row.
ITSELF = 0
#: Words that may be lost or added between two parts of a quoted notice.
DRIFT = 8
#: Up to so many runs of license texts are sent to every task; more are joined by shuffling.
SENT_RUNS = 200_000
#: Share of a notice's runs that a quote must hold.
QUOTED = 0.6


class Template(NamedTuple):
    label: str
    text: str
    #: "base" and "phrase" must stand word for word; a "notice" may be changed in places.
    kind: str


#: Names of licenses.
PHRASES = [
    Template("gpl", "gnu general public license", "base"),
    Template("apache", "apache license", "base"),
    Template("cc-by", "cc by", "base"),
    Template("mit", "mit license", "base"),
    Template("lgpl", "gnu lesser general public license", "phrase"),
    Template("mpl", "mozilla public license", "phrase"),
    Template("cc-by-nc", "cc by nc", "phrase"),
    Template("cc-by-nd", "cc by nd", "phrase"),
    Template("cc-by-sa", "cc by sa", "phrase"),
]

#: The notices that the licenses ask to be put into files.
NOTICES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
             "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
             "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
             "this permission notice shall be included in all copies or substantial portions of the Software.", "notice"),
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
             "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
             "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
             "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
             "governing permissions and limitations under the License.", "notice"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
             "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
             "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
             "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more "
             "details.", "notice"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
             "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
             "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
             "distribution.", "notice"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this "
             "license, visit http://creativecommons.org/licenses/by/4.0/", "notice"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
             "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", "notice"),
]


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; those of different sizes differ."""
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * WEIGHTS[k]
    return mix(total).view(np.int64)


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its number of words, and in one list ITSELF, its short runs and its long runs."""
    for batch in batches:
        for row, data, bounds in slices(batch.column("text")):
            words, first = word_hashes(data, bounds, BETWEEN_WORDS)
            short, long = _runs(words, PHRASE_RUN), _runs(words, NOTICE_RUN)
            held, itself = [], np.array([ITSELF])
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                held += [itself, short[a : max(a, b - PHRASE_RUN + 1)], long[a : max(a, b - NOTICE_RUN + 1)]]
            ends = np.cumsum([0, *map(len, held)])[::3]
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row").slice(row, len(bounds) - 1), "doc_id": batch.column("doc_id").slice(row, len(bounds) - 1),
                "n_words": np.diff(first).astype(np.int64), "runs": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(held)))})


def _template_runs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """(hash, template, at, label, kind, runs, words): every run of the license texts."""
    rows = [(ITSELF, -1, 0, None, None, 1, 0)]
    for i, t in enumerate(templates):
        _, data, bounds = next(slices(pa.array([t.text])))
        words, _ = word_hashes(data, bounds, BETWEEN_WORDS)
        runs = _runs(words, NOTICE_RUN if t.kind == "notice" else PHRASE_RUN).tolist()
        if not runs:
            raise ValueError(f"too few words for a {t.kind}: {t.text!r}")
        rows += [(h, i, at, t.label, t.kind, len(runs), len(words)) for at, h in enumerate(runs)]
    table = spark.createDataFrame(rows, "hash long, template int, at long, label string, kind string, runs int, words int")
    return F.broadcast(table) if len(rows) <= SENT_RUNS else table


def license_spans(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """row, doc_id, n_words, label, kind, first, last, held, found: where a text's words resemble a license.

    ``first`` and ``last`` are the places, from 0, of the first and last matching run, ``held`` the share of the license's runs
    among them, and ``found`` tells whether that is enough.  Each document also has one row without a label.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = texts.mapInArrow(_word_runs, "row long, doc_id long, n_words long, runs array<long>")
    # short runs come after the first entry, long ones after those
    shorts = f"greatest(n_words - {PHRASE_RUN - 1}, 0)"
    matches = (
        runs.select("row", "doc_id", "n_words", F.posexplode("runs").alias("i", "hash"))
        .join(_template_runs(docs.sparkSession, templates), "hash")
        .where("(i = 0) = (template = -1)")
        .withColumn("place", F.expr(f"i - 1 - if(i > {shorts}, {shorts}, 0)"))
        .repartition("row")
    )
    which = ["row", "doc_id", "n_words", "template", "label", "kind", "runs", "words"]
    diagonals = matches.groupBy(*which, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_list("at").alias("ats"), F.min("place").alias("first"), F.max("place").alias("last"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("kind") == "notice", DRIFT).otherwise(0)
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("quote", F.sum("apart").over(along))
        .groupBy(*which, "quote")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"))
        .withColumn("held", F.size("ats") / F.col("runs"))
    )
    close = F.col("last") - F.col("first") < F.col("words") + 2 * DRIFT
    found = F.when(F.col("kind") == "notice", (F.col("held") >= QUOTED) & close).otherwise(F.col("held") == 1)
    return merged.select("row", "doc_id", "n_words", "label", "kind", "first", "last", "held", found.alias("found"))


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score for every row of ``docs``.

    ``n_base`` counts the places of base phrases, of which ``first_word`` and ``last_word`` are the outermost.  Labels are distinct, sorted and
    joined by commas.  ``score`` is the largest share of a notice that the text holds, or 1 if it names a license.
    Null and empty texts have no words and no labels.  Repeated rows and rows without doc_id are each scanned; other
    columns are ignored.
    """
    spans = license_spans(docs, templates or PHRASES + NOTICES)
    base = F.col("found") & (F.col("kind") == "base")
    told = F.col("found") | (F.col("kind") == "notice")
    labels = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"), F.max(F.when(base, F.col("first"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found") & F.col("kind").isNotNull()).alias("labels"),
        F.coalesce(F.max(F.when(told & F.col("kind").isNotNull(), F.col("held"))), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
