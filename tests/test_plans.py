"""Physical plan properties of the reports: JVM-only, no pairwise joins, pushed-down date filters."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillflow.operators import clean, merge, reports
from tillflow.plans import jobs, loads, refresh
from tillflow.plans.layers import BATCH_RUN_ID, Layers
from tillflow.sources.files import write_partitioned
from tillflow.streaming.ingest import bronze_batch

NOW = dt.datetime(2026, 1, 1)

REPORTS = [
    "daily_revenue", "top_products", "category_top_products", "store_performance", "store_percentiles",
    "region_month_revenue", "mom_growth", "payment_mix", "recent_hourly", "segment_quarterly",
    "hourly_heatmap", "kpi_summary", "revenue_trend", "top_n_products", "top_n_stores", "distinct_regions",
    "daily_counts", "count_anomalies", "daily_count_zscore", "revenue_moving_avg", "filter_sales",
    "check_unique", "check_references", "latest_stores", "latest_products", "dedup_first",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand"]


def _plan(df) -> str:
    """The physical plan text with scan metadata (pushed filters) printed in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(refresh, f"{name}_job")


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(_job(name)(spark, sf001))
    assert not [node for node in FORBIDDEN if node in plan]


@pytest.mark.parametrize("name", ["filter_sales", "recent_hourly", "top_n_products"])
def test_date_bounds_reach_the_fact_scan(spark, sf001, name):
    plan = _plan(_job(name)(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "date_key" in line]
    assert scans and all("GreaterThanOrEqual(date_key" in s for s in scans)


def test_top_products_reads_only_needed_columns(spark, sf001):
    layers = Layers(spark, sf001)
    plan = _plan(reports.product_revenue(layers.fact, layers.dim_product))  # its ranks are computed from a stored table
    fact_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "product_key" in line and "sale_key" not in line]
    assert fact_scans, plan


def test_checks_build_only_the_layers_they_read(spark):
    only_bronze = SimpleNamespace(bronze=spark.createDataFrame([("a",)], "order_id string"))
    rows = jobs.layer_checks(only_bronze, {"column_exists"}).collect()
    assert [(r["column"], r["success"]) for r in rows] == [("order_id", True), ("ingestion_timestamp", False)]


def test_silver_shuffles_no_row_hashes(spark, sf001):
    bronze = Layers(spark, sf001, stored=False).bronze
    order = ["order_id"]
    assert clean.to_silver(bronze.drop("row_hash"), NOW).orderBy(*order).collect() == clean.to_silver(bronze, NOW).orderBy(*order).collect()


def test_fact_layer_is_built_without_a_shuffle(spark, sf001, monkeypatch):
    layers = Layers(spark, sf001)
    layers.silver  # stored before the fact is built from it
    monkeypatch.setattr(Layers, "stored_layer", lambda self, name, build: build())
    plan = _plan(layers.fact)
    assert "Exchange" not in plan and plan.index("sale_key") < plan.index("Sort [transaction_date")


def test_only_rejected_messages_are_shuffled_for_the_dead_letter(spark, sf001):
    plan = _plan(bronze_batch(Layers(spark, sf001).messages, F.col("kafka_timestamp"), BATCH_RUN_ID)[1])
    assert "from_json" in plan[plan.rindex("Exchange"):]


def test_merge_without_known_keys_joins_nothing(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(merge, "write_partitioned", lambda df, path, *a, **k: written.append(_plan(df)) or write_partitioned(df, path, *a, **k))
    path = f"{tmp_path}/sales"
    for first, last in ((0, 5), (5, 9), (7, 12)):
        sales = spark.range(first, last).selectExpr("id", "id % 2 as day", f"{first} as load")
        merge.insert_new(spark, sales, path, ["id"], "day", ["id"])
    assert ["Join" in plan for plan in written] == [False, False, True]
    assert "BroadcastHashJoin" in written[2]
    assert {r["id"]: r["load"] for r in spark.read.parquet(path).collect()} == {i: 0 if i < 5 else 5 if i < 9 else 7 for i in range(12)}


def test_loaded_fact_is_hashed_after_its_shuffle(spark, sf001, tmp_path):
    wh = refresh.Warehouse(str(tmp_path))
    Layers(spark, sf001).silver.write.parquet(f"{wh.loads}/sales/1")
    plans = []
    original = loads.stamped_fact
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loads, "stamped_fact", lambda sales, at: plans.append(_plan(sales)) or original(sales, at))
        loads._arrive(spark, wh, "1", NOW, resumed=False)
    assert "rangepartitioning" in plans[0] and "sha2" not in plans[0]
