"""Laws of the stored-table jobs: merges, refreshes, history and layouts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillflow.operators import star
from tillflow.plans import jobs, refresh
from tillflow.plans.layers import Layers
from tillflow.schemas import FACT_COLUMNS, SILVER_COLUMNS
from tillflow.session import run_dir

STABLE_SILVER = [c for c in SILVER_COLUMNS if c not in ("batch_id", "processed_timestamp")]


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_two_loads_equal_one_refresh(spark, sf001):
    merged = jobs.merge_silver_job(spark, sf001)
    full = jobs.refresh_silver_job(spark, sf001)
    assert _rows(merged, STABLE_SILVER) == _rows(full, STABLE_SILVER)
    fact_two = jobs.merge_fact_job(spark, sf001)
    fact_one = jobs.fact_sales_job(spark, sf001)
    assert _rows(fact_two, FACT_COLUMNS) == _rows(fact_one, FACT_COLUMNS)


def test_refresh_twice_changes_nothing_and_increments_agree(spark, sf001):
    L = Layers(spark, sf001)
    wh = refresh.Warehouse(run_dir(spark, "test_refresh"))
    first = _rows(refresh.refresh_star(spark, L.messages, wh, "r1", processed_at=L.as_of), FACT_COLUMNS)
    again = refresh.refresh_star(spark, L.messages, wh, "r2", processed_at=L.as_of)
    assert _rows(again, FACT_COLUMNS) == first
    assert spark.read.parquet(wh.bronze).count() == L.bronze.count()
    inc = refresh.Warehouse(run_dir(spark, "test_refresh_inc"))
    early = L.messages.where(F.col("timestamp") < F.lit(dt.datetime(2025, 7, 1)))
    refresh.refresh_star(spark, early, inc, "a", processed_at=L.as_of)
    later = refresh.refresh_star(spark, L.messages, inc, "b", processed_at=L.as_of)
    assert _rows(later, FACT_COLUMNS) == first
    assert _rows(later, FACT_COLUMNS) == _rows(L.fact, FACT_COLUMNS)
    report = spark.read.parquet(wh.quality_results)
    assert {r["run_name"] for r in report.select("run_name").distinct().collect()} == {"r1", "r2"}
    assert report.where("run_name = 'r1'").count() == 23


def test_product_history_laws(spark, sf001):
    hist = refresh.product_history_scd2_job(spark, sf001).collect()
    by_product = {}
    for r in hist:
        by_product.setdefault(r["product_id"], []).append(r)
    for versions in by_product.values():
        versions.sort(key=lambda r: r["version"])
        assert [v["version"] for v in versions] == list(range(1, len(versions) + 1))
        assert sum(v["is_current"] for v in versions) == 1 and versions[-1]["is_current"]
        for a, b in zip(versions, versions[1:]):
            assert a["effective_to"] == b["effective_from"]
    # the open versions carry the latest attributes over all of Silver
    latest = {r["product_id"]: r for r in star.latest_products(Layers(spark, sf001).silver, ("order_id",)).collect()}
    for pid, versions in by_product.items():
        cur = versions[-1]
        assert (cur["product_name"], cur["category"], cur["current_unit_price"]) == (
            latest[pid]["product_name"], latest[pid]["category"], latest[pid]["current_unit_price"])


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_partitioned_write_keeps_each_date_in_its_folder(spark, sf001):
    df = jobs.write_partitioned_job(spark, sf001)
    files = df.select(F.col("_metadata.file_path").alias("p"), "transaction_date").distinct().collect()
    for r in files:
        folder = os.path.basename(os.path.dirname(_local(r["p"])))
        want = "__HIVE_DEFAULT_PARTITION__" if r["transaction_date"] is None else str(r["transaction_date"])
        assert folder == f"transaction_date={want}"


def test_clustered_fact_files_are_ordered(spark, sf001):
    df = jobs.write_clustered_job(spark, sf001)
    paths = sorted({_local(r["p"]) for r in df.select(F.col("_metadata.file_path").alias("p")).distinct().collect()})
    ranges = []
    for p in paths:
        t = pq.read_table(p, columns=["date_key", "store_key"]).to_pylist()
        keys = [(r["date_key"] if r["date_key"] is not None else -1, r["store_key"]) for r in t]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_overwrite_leaves_no_old_rows(spark, sf001):
    got = jobs.overwrite_table_job(spark, sf001)
    want = Layers(spark, sf001).dim_store
    assert _rows(got, got.columns) == _rows(want, got.columns)
