"""The hash tree against one built in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillflow.llm.merkle import FIELDS, folded, merkle_proofs, proof_hash
from tests.llm.made_texts import SCHEMA, documents, texts


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def climb(nodes: list[tuple[str, list]]) -> str:
    """Hash (hash, members below) up to one; each member gathers the siblings on its way."""
    while len(nodes) > 1:
        up = []
        for i in range(0, len(nodes), 16):
            run = nodes[i : i + 16]
            for k, (_, below) in enumerate(run):
                for proof in below:
                    proof.extend(h for j, (h, _) in enumerate(run) if j != k)
            up.append((digest(*(h for h, _ in run)), [p for _, below in run for p in below]))
        nodes = up
    return nodes[0][0]


def expected(rows) -> dict:
    sources, out = defaultdict(list), {}
    for r in rows:
        sources[r["source"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
    tops = []
    for name in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        members = [(leaf, [[]]) for _, _, leaf in sorted(sources[name])]
        proofs = [(leaf, below[0]) for leaf, below in members]
        subroot = climb(members)
        tops.append((subroot, [p for _, p in proofs]))
        out |= {leaf: (subroot, proof) for leaf, proof in proofs}
    root = climb(tops)
    return {leaf: (subroot, root, digest(*proof)) for leaf, (subroot, proof) in out.items()}


@pytest.mark.parametrize("n", [1, 17, 300])
def test_tree(spark, n):
    rows = [(i * 7 % 1000, f"Text {i} É", None if i % 3 else "en", "hot" if i % 3 == 0 else (None if i % 5 == 0 else f"s{i % 40}"), i) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    same(docs)


def test_odd_rows(spark):
    docs = documents(spark, texts())
    none = docs.where("doc_id < 10").withColumn("doc_id", F.lit(None).cast("long"))
    repeated = docs.where("doc_id > 100 and doc_id < 110").withColumn("text", F.concat("text", F.lit("x")))
    same(docs.unionByName(none).unionByName(repeated))
    empty = merkle_proofs(spark.createDataFrame([], SCHEMA), {"grp": F.col("grp")})
    assert empty.count() == 0 and empty.columns == ["doc_id", "leaf", "steps", "subroot", "root", "grp"]


def same(docs) -> None:
    rows = docs.collect()
    want = expected(rows)
    out = merkle_proofs(docs, {"chars": F.col("n_chars")}).select(
        "*", proof_hash(F.col("steps")).alias("proof"), folded(F.col("leaf"), F.col("steps")).alias("back"),
        folded(F.sha2(F.lit("other"), 256), F.col("steps")).alias("forged")).collect()
    assert sorted(r["leaf"] for r in out) == sorted(map(leaf_of, rows))
    for r in out:
        assert (r["subroot"], r["root"], r["proof"]) == want[r["leaf"]]
        assert r["back"] == r["root"] != r["forged"]
    assert sorted((str(r["doc_id"]), str(r["chars"])) for r in out) == sorted((str(r["doc_id"]), str(r["n_chars"])) for r in rows)
