"""Vector search, mixing and url judgement against plain computations."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillflow.llm import mixing, secret_scan, url_filter, vector_search
from tillflow.llm.storage import stored


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[100:400] = x[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(4000, None), (4020, [0.0] * 16), (4040, [float("nan")] * 16), (4060, [None] * 16), (4080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), k=10).toPandas()
    exact, hits = x.astype(float), 0
    for q, found in out.groupby("query_id"):
        found = found.sort_values("rank")
        scores = exact @ exact[q]
        assert list(found["rank"]) == list(range(1, 11)) and q not in set(found.vec_id) and np.allclose(found.score, scores[found.vec_id])
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(x)), -scores))[:10]) & set(found.vec_id))
    assert out.query_id.nunique() == 150 and hits >= 0.9 * 1500
    equal = [v for v in out[out.query_id == 200].sort_values("rank").vec_id if 100 <= v < 400]
    assert equal == list(range(100, 100 + len(equal))) and equal


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_search.search(none, none).count() == 0


def test_shortages_go_to_siblings_first():
    held = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 100.0}
    assert mixing.budgets(held, 80, {}) == {("a", "x"): 10, ("a", "y"): 30, ("b", "x"): 40}
    assert mixing.budgets({("a", "x"): 10.0, ("b", "x"): 100.0}, 80, {}) == {("a", "x"): 10, ("b", "x"): 70}
    assert mixing.budgets({}, 5, {}) == {}


def test_mix_takes_whole_passes_and_a_prefix(spark):
    rows = [(i, "big" if i < 90 else "small", 10) for i in range(100)] + [(200, None, 0), (201, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    out = mixing.mix(docs, F.col("tokens"), {"source": F.col("source")}, {}, share=0.505, epochs=3)
    taken = {r["source"]: r["t"] for r in out.groupBy("row.source").agg(F.sum("taken").alias("t")).collect()}
    assert taken == {"big": 252, "small": 252}
    small = out.where("row.source = 'small'").groupBy("row.doc_id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(small) == (2, 3)
    again = mixing.mix(docs, F.col("tokens"), {"source": F.col("source")}, {}, share=0.505, epochs=3)
    assert out.exceptAll(again).count() == 0
    assert mixing.mix(docs.limit(0), F.col("tokens"), {"source": F.col("source")}, {}).count() == 0


def test_urls(spark):
    cases = [
        ("https://a.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"), ("http://b.net/q", "b.net", "/q", "net/", "block"),
        ("http://planet/q", "planet", "/q", None, "allow"), ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://x.org/fr/#top", "x.org", "/fr/", "org/fr/", "allow"), ("http://x.net", "x.net", "", None, "allow"), (None, "", "", None, "allow"), ("no url", "", "", None, "allow"),
        ("http://grand-casino.example.org/en/", "grand-casino.example.org", "/en/", None, "block"), ("http://village-library.example.org/en/", "village-library.example.org", "/en/", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    out = url_filter.judge_urls(pages, url_filter.fit_urls(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in out] == [c[1:] for c in cases]


def test_models_work_after_an_observation(spark):
    """Sessions in which a job observed its rows can't be sent to tasks, so models must not hold them."""
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 5}
    pages = spark.createDataFrame([(1, "http://a.org/en/x")], "page_id long, url string")
    assert url_filter.judge_urls(pages, url_filter.fit_urls(url_filter.labelled_urls(spark))).count() == 1
    docs = spark.createDataFrame([(1, "token = 0123456789abcdef0123456789abcdef01234567", "s")], "doc_id long, text string, source string")
    assert secret_scan.find_secrets(docs, secret_scan.fit_findings(secret_scan.labelled_findings(spark))).collect()[0]["is_secret"]


def test_wide_rows_are_held_one_at_a_time(spark):
    table = stored(spark.range(0, 7, 1, 1).selectExpr("id", "cast(repeat('x', 1000) as binary) as held"), "wide_rows", wide=True)
    (file,) = table.inputFiles()
    footer = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert footer.num_row_groups == table.count() == 7
    assert not any(footer.row_group(i).column(1).is_stats_set for i in range(7))
