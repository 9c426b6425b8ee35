"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

from tests.frames import assert_same_rows
from tillflow.operators import reports
from tillflow.plans.layers import Layers


def _reports(L: Layers):
    return {
        "top_products": reports.top_products(L.fact, L.dim_product),
        "store_percentiles": reports.store_percentiles(reports.store_performance(L.fact, L.dim_store)),
        "daily_revenue": reports.daily_revenue(L.fact, L.dim_date),
        "category_top_products": reports.category_top_products(reports.product_revenue(L.fact, L.dim_product)),
    }


def test_same_results_with_another_shuffle_width(spark, sf001):
    stored = {k: v.toPandas() for k, v in _reports(Layers(spark, sf001)).items()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        lazy = {k: v.toPandas() for k, v in _reports(Layers(spark, sf001, stored=False)).items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for name, want in stored.items():
        assert_same_rows(lazy[name], want, list(want.columns))
