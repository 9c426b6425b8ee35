"""Sales by product version, and every dashboard figure on one selection of categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillflow.functions.keys import surrogate_key
from tillflow.operators import reports, star
from tillflow.plans import refresh
from tillflow.plans.layers import Layers

DAY = dt.date.fromisoformat


def test_versions_at_their_edges(spark):
    held = [("P", 1, "a", "2025-02-01", "2025-03-01"), ("P", 2, "b", "2025-03-01", "2025-03-05"), ("P", 3, "c", "2025-03-05", None), ("Q", 1, "q", "2025-02-01", None)]
    history = spark.createDataFrame(
        [(p, v, n, None, 1.0, DAY(a), b and DAY(b), b is None) for p, v, n, a, b in held],
        "product_id string, version int, product_name string, category string, current_unit_price double, effective_from date, effective_to date, is_current boolean",
    ).withColumn("product_key", surrogate_key("product_id"))
    days = ["2025-01-01", "2025-02-28", "2025-03-01", "2025-03-04", "2025-03-05", "2025-12-31", None]
    sales = spark.createDataFrame([(f"o{i}", "P", d and int(d.replace("-", "")), 2, 0.1) for i, d in enumerate(days)] + [("x", None, 20250301, 1, 1.0), ("y", "R", 20250301, 1, 1.0)],
                                  "order_id string, product_id string, date_key int, quantity int, total_amount double").withColumn("product_key", surrogate_key("product_id"))
    out = reports.sales_by_version(sales, history).orderBy("product_id", "version").collect()
    assert [(r["product_id"], r["version"], r["total_orders"], r["total_units"], r["total_revenue"]) for r in out] == [
        ("P", 1, 2, 4, 0.2), ("P", 2, 2, 4, 0.2), ("P", 3, 2, 4, 0.2), ("Q", 1, 0, 0, 0.0)]


def test_every_dated_sale_counts_once(spark, sf_small):
    L = Layers(spark, sf_small)
    out = refresh.sales_by_product_version_job(spark, sf_small)
    dated = L.silver.where("product_id is not null and transaction_date is not null").count()
    assert out.agg(F.sum("total_orders")).first()[0] == dated
    assert out.count() == refresh.stored_history(L).count()


def test_figures_take_a_category_selection(spark, sf_small):
    L = Layers(spark, sf_small)
    start, end = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
    history = refresh.stored_history(L)
    sold = reports.filtered_sales(L.fact, L.dim_date, L.dim_store, start, end)
    chosen = reports.in_categories(sold, history, ["Grocery", "Grocery"])
    orders = chosen.collect()
    assert orders and {r["category"] for r in orders} == {"Grocery"}
    revenue = sum(r["total_amount"] for r in orders)
    near = lambda a, b: abs(a - b) < 1e-6
    assert near(reports.kpi_summary(chosen).first()["revenue"], revenue)
    assert near(sum(r["rev"] for r in reports.revenue_trend(chosen).collect()), revenue)
    products = reports.top_n_products(chosen, history, L.dim_date, start, end, n=10**6).collect()
    assert {r["category"] for r in products} == {"Grocery"} and near(sum(r["rev"] for r in products), revenue)
    assert near(sum(r["rev"] for r in reports.top_n_stores(chosen, 10**6).collect()), revenue)
    assert reports.in_categories(sold, history).count() == sold.count()
