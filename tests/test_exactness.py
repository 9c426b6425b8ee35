"""Results that must hold at any size and for any text: ranks, money, JSON and staged files."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillflow.functions.money import money_avg, money_sum
from tillflow.functions.parse import strict_int
from tillflow.operators import anomaly, reports, star
from tillflow.schemas import LANDED_SALE, SALE_EVENT
from tillflow.session import run_dir
from tillflow.sources.envelope import sale_object
from tillflow.sources.raw_load import FileAutoIngest, raw_rows, start_auto_ingest
from tillflow.streaming.ingest import read_bronze


def test_ranks_of_many_stores(spark):
    n = 100_000
    revenue = F.pmod(F.xxhash64("id"), F.lit(60_000)).cast("double") / 100
    stores = spark.range(n).select(
        F.format_string("S%06d", "id").alias("store_id"), F.lit("a").alias("store_name"), F.lit("N").alias("region"),
        F.lit("X").alias("state"), revenue.alias("total_revenue"), F.lit(1).alias("total_orders"))
    got = reports.store_percentiles(stores).toPandas()
    want = stores.toPandas().sort_values(["total_revenue", "store_id"], ascending=[False, True]).reset_index(drop=True)
    quartile = dict(zip(want.store_id, want.index // (n // 4) + 1))
    after = n - want.total_revenue.rank(ascending=False, method="max")
    percentile = dict(zip(want.store_id, after / (n - 1)))
    assert len(got) == n
    assert all(quartile[s] == q for s, q in zip(got.store_id, got.revenue_quartile))
    assert all(abs(percentile[s] - p) < 1e-12 for s, p in zip(got.store_id, got.revenue_percentile))


def test_equal_totals_tie(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 0.3), ("c", None)], "k string, amount double")
    out = {r["k"]: (r["s"], r["m"]) for r in df.groupBy("k").agg(money_sum("amount").alias("s"), money_avg("amount").alias("m")).collect()}
    assert out["a"][0] == out["b"][0] == 0.3 and out["a"][1] == 0.15 and out["c"] == (None, None)


@pytest.mark.parametrize("text,order", [
    ('{"order_id":"a"}', "a"), (' {"order_id":"a"} ', "a"), ('{"order_id":"a"} xyz', None), ('{"order_id":"a"}{"order_id":"b"}', None),
    ('{"order_id":"a"},{"order_id":"b"}', None), ('{"order_id":"a"', None), ("", None), ("7", None), (None, None)])
def test_one_json_object(spark, text, order):
    row = spark.createDataFrame([(text,)], "t string").select(sale_object(F.col("t"), SALE_EVENT)["order_id"]).first()
    assert row[0] == order


def test_text_is_no_number(spark):
    df = spark.createDataFrame([('{"order_id":"a","unit_price":"NaN"}', "3\n")], "t string, n string")
    price, order, n = df.select(sale_object(F.col("t"), SALE_EVENT)["unit_price"], sale_object(F.col("t"), SALE_EVENT)["order_id"], strict_int("n")).first()
    assert (price, order, n) == (None, "a", None)


def test_table_without_rejected_messages_is_empty(spark):
    assert read_bronze(spark, run_dir(spark, "never_written")).count() == 0


def test_files_staged_in_parts_and_again(spark):
    """The first staging holds only part of a file; the second all of it, in several parts."""
    names = LANDED_SALE.fieldNames()
    values = {"quantity": "1", "unit_price": "2.5", "total_amount": "2.5", "transaction_timestamp": "2025-01-01 10:00:00", "source_file": "a"}
    rows = [tuple(i if n == "file_row" else values.get(n, "x") for n in names) for i in range(20)]
    base = run_dir(spark, "staged_parts")
    load = FileAutoIngest(f"{base}/raw", f"{base}/loaded", f"{base}/skipped", dt.datetime(2026, 1, 1))
    for epoch, (part, path) in enumerate([(rows[5:9], "p0"), (rows[:12], "p1"), (rows[10:], "p2"), (rows, "p3")]):
        random.Random(epoch).shuffle(part)
        load(spark.createDataFrame(part, LANDED_SALE).withColumn("_path", F.lit(path)), epoch)
    assert sorted(r["file_row"] for r in raw_rows(spark, f"{base}/raw").collect()) == list(range(20))


def test_backlog_of_small_files_is_one_micro_batch(spark):
    """Bounded by size, a backlog doesn't take more micro-batches the more files it comes in."""
    base, names = run_dir(spark, "backlog"), LANDED_SALE.fieldNames()
    rows = [tuple(0 if n == "file_row" else f"f{i}" if n == "source_file" else None for n in names) for i in range(9)]
    spark.createDataFrame(rows, LANDED_SALE).repartition(9, "source_file").write.option("maxRecordsPerFile", 1).parquet(f"{base}/stage")
    load = FileAutoIngest(f"{base}/raw", f"{base}/loaded", f"{base}/skipped", dt.datetime(2026, 1, 1))
    start_auto_ingest(spark, f"{base}/stage", load, f"{base}/checkpoint", max_bytes_per_trigger=1 << 20).awaitTermination()
    loaded = spark.read.parquet(f"{base}/loaded")
    assert loaded.select("source_file").distinct().count() == 9 and loaded.select("epoch").distinct().count() == 1


def test_revenue_anomalies(spark):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=2 * i), r) for i, r in enumerate([90.0, 110.0] * 15 + [125.0, 100.0, 60.0])]
    out = anomaly.revenue_anomalies(spark.createDataFrame(days, "full_date date, total_revenue double")).collect()
    assert [(r["revenue"], r["direction"]) for r in out] == [(125.0, "spike"), (60.0, "drop")]
    assert out[0]["mean"] == 100 and out[0]["std"] == pytest.approx(10) and out[0]["z_score"] == pytest.approx(2.5) and out[0]["severity"] == "WARNING"


def test_categories_and_returns(spark):
    products = spark.createDataFrame(
        [("k1", "p1", "Tea", "Grocery", True), ("k1", "p1", "Old tea", "Old", False), ("k2", "p2", "Pan", "Home", True)],
        "product_key string, product_id string, product_name string, category string, is_current boolean")
    sales = spark.createDataFrame([("o1", "k1"), ("o2", "k2"), ("o3", None)], "order_id string, product_key string")
    assert {r["order_id"]: r["category"] for r in reports.in_categories(sales, products).collect()} == {"o1": "Grocery", "o2": "Home", "o3": None}
    assert [r["order_id"] for r in reports.in_categories(sales, products, ["Grocery", "Grocery"]).collect()] == ["o1"]
    silver = spark.createDataFrame(
        [("p1", " Purchase", 4, 10.0), ("p1", "return", -1, -2.5), ("p2", "return", -1, -9.0), ("p2", "refund", 5, 1.0), (None, "purchase", 1, 1.0)],
        "product_id string, event_type string, quantity int, total_amount double")
    out = {r["product_id"]: tuple(r)[1:] for r in reports.return_rates(silver, products).collect()}
    assert out == {"p1": ("Tea", "Grocery", 4, 10.0, 1, 2.5, 0.25), "p2": ("Pan", "Home", 0, 0.0, 1, 9.0, None)}


def test_reports_on_a_small_star(spark):
    fact = spark.createDataFrame(
        [("o1", "k1", "s1", 20250105, 1, 0.1), ("o2", "k1", "s2", 20250106, 2, 0.2), ("o3", "k2", "s1", 20250106, 1, 0.3), ("o4", "k3", "s1", 20250201, 5, None),
         ("o5", "k3", "s2", 20250203, 1, 0.2)],
        "order_id string, product_key string, store_key string, date_key int, quantity int, total_amount double")
    products = spark.createDataFrame([(f"k{i}", f"p{i}", f"n{i}", "c", True) for i in (1, 2, 3)], "product_key string, product_id string, product_name string, category string, is_current boolean")
    stores = spark.createDataFrame([("s1", "S1", "one", "N", "X", None), ("s2", "S2", "two", "N", "Y", "b")], "store_key string, store_id string, store_name string, region string, state string, city string")
    ranks = {r["product_id"]: (r["total_revenue"], r["total_units"], r["revenue_rank"]) for r in reports.top_products(fact, products).collect()}
    assert ranks == {"p1": (0.3, 3, 1), "p2": (0.3, 1, 1), "p3": (0.2, 6, 3)}
    by_store = {r["store_id"]: (r["total_orders"], r["total_revenue"], r["avg_order_value"], r["total_units_sold"]) for r in reports.store_performance(fact, stores).collect()}
    assert by_store == {"S1": (3, 0.4, 0.2, 7), "S2": (2, 0.4, 0.2, 3)}
    months = {(r["region"], r["month"]): (r["total_revenue"], r["total_orders"], r["active_stores"]) for r in reports.region_month_revenue(fact, star.calendar(spark), stores).collect()}
    assert months == {("N", 1): (0.6, 3, 2), ("N", 2): (0.2, 2, 2)}
