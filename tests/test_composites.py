"""Composite jobs checked against the operators they are built from."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillflow.operators import reports
from tillflow.plans import refresh
from tillflow.plans.layers import Layers
from tillflow.session import run_dir


def test_dashboard_panels_equal_the_reports(spark, sf001):
    L = Layers(spark, sf001)
    end = L.as_of_date
    start = end - dt.timedelta(days=30)
    panels = refresh.dashboard_refresh(L.fact, L.dim_date, L.dim_store, L.dim_product, start, end, [], L.as_of).cache()
    sel = reports.filtered_sales(L.fact, L.dim_date, L.dim_store, start, end, [])
    kpi = reports.kpi_summary(sel).first()
    got = {r["metric"]: r["value"] for r in panels.where("panel = 'kpi'").collect()}
    assert got["orders"] == kpi["orders"] and got["units"] == kpi["units"]
    assert abs(got["revenue"] - kpi["revenue"]) < 1e-6
    trend = {str(r["full_date"]): r["rev"] for r in reports.revenue_trend(sel).collect()}
    assert {r["label"]: r["value"] for r in panels.where("panel = 'revenue_trend'").collect()} == trend
    stores = reports.top_n_stores(sel).collect()
    assert [r["value"] for r in panels.where("panel = 'top_stores'").collect()] == [r["rev"] for r in stores]
    hourly = reports.hourly_volume(L.fact, L.as_of).collect()
    assert sorted(r["value"] for r in panels.where("panel = 'hourly_volume'").collect()) == sorted(float(r["cnt"]) for r in hourly)
    assert panels.where("panel = 'top_products'").count() == reports.top_n_products(L.fact, L.dim_product, L.dim_date, start, end).count()


def test_published_views_equal_the_reports(spark, sf001):
    L = Layers(spark, sf001)
    wh = refresh.Warehouse(run_dir(spark, "test_publish"))
    refresh.refresh_star(spark, L.messages, wh, "publish", processed_at=L.as_of)
    listed = {(r["namespace"], r["name"]): r["row_count"] for r in refresh.publish_star(spark, wh, L.as_of).collect()}
    assert {ns for ns, _ in listed} == {"raw", "staging", "analytics", "monitoring"}
    assert listed[("analytics", "fact_sales")] == L.fact.count()
    assert "_loaded_at" in spark.table("analytics.fact_sales").columns
    fact = spark.table("analytics.fact_sales").drop("_loaded_at")
    dim_date = spark.table("analytics.dim_date")
    dim_store = spark.table("analytics.dim_store").drop("_loaded_at")
    dim_product = spark.table("analytics.dim_product").drop("_loaded_at")
    pairs = [
        ("v_daily_revenue", reports.daily_revenue(fact, dim_date)),
        ("v_store_performance", reports.store_performance(fact, dim_store)),
        ("v_revenue_by_region_month", reports.region_month_revenue(fact, dim_date, dim_store)),
        ("v_payment_analysis", reports.payment_mix(fact, dim_date)),
        ("v_top_products", reports.top_products(fact, dim_product)),
    ]
    for view, df in pairs:
        want = df.toPandas()
        got = spark.table(f"analytics.{view}").toPandas()
        assert_same_rows(got, want, list(want.columns))
    assert spark.table("monitoring.quality_results").where(F.col("run_name") == "publish").count() == 23


def test_quality_gate_raises_on_failure(spark):
    import pytest

    report = spark.createDataFrame([("s", "c", None, 1, 1, False)], "suite string, check string, column string, evaluated long, failed long, success boolean")
    anomalies = spark.createDataFrame([], "date date")
    with pytest.raises(refresh.QualityGateError):
        refresh.quality_gate(report, anomalies)
    ok = spark.createDataFrame([("s", "c", None, 1, 0, True)], report.schema)
    row = refresh.quality_gate(ok, anomalies).first()
    assert (row["checks"], row["failed_checks"], row["anomalies"], row["passed"]) == (1, 0, 0, True)


def test_sql_models_refresh_raises_on_repeated_orders(spark, sf001):
    import pytest

    L = Layers(spark, sf001)
    wh = refresh.Warehouse(run_dir(spark, "test_sql_models"))
    with pytest.raises(refresh.QualityGateError, match="unique_stg_transactions_order_id"):
        refresh.sql_models_refresh(spark, L.landed, wh, L.as_of_staged, L.as_of_staged.date())


def test_only_complete_layers_are_read(spark, sf001):
    L = Layers(spark, sf001)
    name = f"test_{uuid.uuid4().hex}"
    unfinished = spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{L.store_dir}/{name}/0")  # as another session leaves it while it writes
    assert L.stored_layer(name, lambda: spark.range(5)).count() == 5
    assert L.stored_layer(name, lambda: spark.range(7)).count() == 5
