"""Aligned tokens against whole texts encoded and counted in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillflow.llm.token_alignment import align, byte_level_chars
from tests.llm.made_texts import documents, texts

ODD = ["a  b", " a ", "  ", "x\n y", "x \n\n  y", "tab\tand\r\nend ", "null\0byte here", "▁sign", "a ▁ b", "<|endoftext|> <s> </s> <unk>", "½ İ é ﬁ 　 wide", "日本語 テキスト 🙂🙂 x", "don't WON'T", "1234567890 12 3", "﻿mark", "<0x41>A"]


def groups_of(text: str | None, a, b, a_bytes, b_bytes) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    ids_a, ids_b, wanted = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text), f" {text}".encode()
    if b"".join(map(a_bytes, ids_a)) != wanted or b"".join(map(b_bytes, ids_b)) != wanted:
        return []
    ends = [list(accumulate(len(size(i)) for i in ids)) for ids, size in ((ids_a, a_bytes), (ids_b, b_bytes))]
    place_a, place_b = ({end: i + 1 for i, end in enumerate(side)} for side in ends)
    out, i, j = [], 0, 0
    for end in sorted(place_a.keys() & place_b.keys()):
        out.append((ids_a[i : place_a[end]], ids_b[j : place_b[end]]))
        i, j = place_a[end], place_b[end]
    return out


def test_alignment(spark):
    rng = random.Random(5)
    letters = "abcXYZ .,'\n\t0123éßİж中🙂-_/(){}"
    noise = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(150)]
    held = texts() + ODD + noise
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    chars = byte_level_chars()
    a_bytes = lambda i: bytes(chars[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    groups = [groups_of(t, a, b, a_bytes, b_bytes) for t in held]
    links = [[(x, y) for xs, ys in g for x in xs for y in ys] for g in groups]
    count = Counter(pair for doc in links for pair in set(doc))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)

    out, pairs = align(documents(spark, held))
    rows = {r["doc_id"]: r for r in out.collect()}
    assert len(rows) == len(held)
    for i, (g, doc) in enumerate(zip(groups, links)):
        r = rows[3 * i + 1]
        assert r["groups"] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g), repr(held[i][:80])
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(doc))
        assert (r["n_best"], r["count_sum"]) == (sum(count[p] == best[p[0]] for p in doc), sum(count[p] for p in doc))
    assert {(r["a"], r["b"]): r["docs"] for r in pairs.collect()} == dict(count)


def test_no_documents(spark):
    out, pairs = align(spark.createDataFrame([], "doc_id long, text string, groups string"), hashed=True)
    assert out.count() == 0 and pairs.count() == 0
    out, _ = align(spark.createDataFrame([(None, None), (None, ""), (1, "▁")], "doc_id long, text string"), hashed=True)
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
