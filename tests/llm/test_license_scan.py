"""License phrases against a plain search, and changed notices."""

from __future__ import annotations

import random
import re

import pytest

from tillflow.llm.license_scan import NOTICES, PHRASES, Template, scan_licenses
from tests.llm.made_texts import documents, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    held = WORD.findall((text or "").translate(LOWER))
    found = []
    for t in PHRASES:
        if t.kind == "base":
            phrase = t.text.split()
            found += [(i, t.label) for i in range(len(held)) if held[i : i + len(phrase)] == phrase]
    return len(held), sorted(found)


def test_phrases(spark):
    rng = random.Random(3)
    parts = ["GNU", "General", "public", "LICENSE", "apache", "License", "CC", "BY", "by-nc", "MIT", "licenſe", "x9", "é", "\n", "-"]
    made = [rng.choice([" ", "-", ". "]).join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    held = texts() + made + ["MIT License", "the MITLicense", "cc,by", "CC\x7fBY", "mit", "gnu general public license " * 400]
    docs = documents(spark, held)
    out = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert len(out) == len(held)
    for i, text in enumerate(held):
        r, (n, found) = out[3 * i + 1], places(text)
        assert (r["n_words"], r["n_base"]) == (n, len(found))
        assert (r["first_word"], r["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))
        base = sorted({label for _, label in found})
        assert r["base_labels"] == ",".join(base) and set(base) <= set(filter(None, r["labels"].split(",")))
        assert 0 <= r["score"] <= 1 and (r["score"] == 1 or not found)


def test_changed_notices(spark):
    rng = random.Random(4)
    rows, wanted = [], []
    for t in NOTICES:
        words = t.text.split()
        for lost in (0, 3):
            kept = [w for i, w in enumerate(words) if not lost or i % 12 != lost]
            filler = [f"word{rng.randrange(10_000)}" for _ in range(200)]
            rows.append(" ".join(filler[:90] + kept + filler[90:]))
            wanted.append(t.label)
        rng.shuffle(words)
        rows.append(" ".join(words))
        wanted.append(None)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    for i, label in enumerate(wanted):
        labels = out[i]["labels"].split(",")
        assert label in labels if label else out[i]["labels"] == out[i]["base_labels"]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "mit license", "a"), (None, "mit license", "a"), (1, None, "b")], "doc_id long, text string, label string")
    out = scan_licenses(docs).collect()
    assert sorted((r["doc_id"] or 0, r["labels"]) for r in out) == [(0, "mit"), (0, "mit"), (1, "")]
    assert scan_licenses(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(docs, [Template("x", "word", "phrase")])
