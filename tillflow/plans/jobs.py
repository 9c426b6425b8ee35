"""One job per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
tables put them under a fresh run folder inside the shared folder named by
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import anomaly, clean, quality, reports, star
from tillflow.operators.merge import insert_new
from tillflow.plans.layers import Layers
from tillflow.schemas import (
    BRONZE_COLUMNS,
    DIM_STORE_COLUMNS,
    FACT_COLUMNS,
    RAW_COLUMNS,
    RECORD_KEY,
    SILVER_COLUMNS,
)
from tillflow.session import run_dir
from tillflow.sources import files
from tillflow.sources.envelope import parse_messages
from tillflow.sources.raw_load import bulk_load
from tillflow.streaming.encode import encode_events, write_messages
from tillflow.streaming.ingest import bronze_rows

log = logging.getLogger(__name__)

SILVER_TYPES = {"transaction_date": "date"}
FACT_TYPES = {"date_key": "int"}

# Incremental loads split the stream at this broker time.
SECOND_LOAD_FROM = dt.datetime(2025, 7, 1)


def _layers(spark: SparkSession, tables_dir: str) -> Layers:
    return Layers(spark, tables_dir)


# ------------------------------------------------------------------ Bronze steps


def parse_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded envelope and parsed payload of every message, copies included."""
    return parse_messages(_layers(spark, tables_dir).messages)


def row_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages with lineage columns and the Bronze row hash."""
    L = _layers(spark, tables_dir)
    return bronze_rows(L.messages, F.current_timestamp(), "batch")


def dedup_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest-ingested Bronze row of each order id."""
    return clean.dedup_first(_layers(spark, tables_dir).bronze).select(*BRONZE_COLUMNS)


def fill_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with Silver defaults filled."""
    return clean.fill_defaults(_layers(spark, tables_dir).bronze).select(*BRONZE_COLUMNS)


def standardize_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled Bronze rows with typed event time, date and tidied text."""
    return clean.standardize(clean.fill_defaults(_layers(spark, tables_dir).bronze)).select(
        *BRONZE_COLUMNS, "transaction_date"
    )


def flag_late_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late-arrival flag of each standardised Bronze row."""
    std = clean.standardize(clean.fill_defaults(_layers(spark, tables_dir).bronze))
    return clean.flag_late(std).select(*RECORD_KEY, "order_id", "is_late_arrival")


# ------------------------------------------------------------------ Silver and Gold


def refresh_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written partitioned by date through an insert-only merge, read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'refresh_silver')}/silver"
    insert_new(spark, clean.to_silver(L.bronze, L.as_of), path, ["order_id"], "transaction_date", ["order_id"])
    written = files.read_partitioned(spark, path, SILVER_COLUMNS, SILVER_TYPES)
    rows_in, kept = L.bronze.count(), written.count()
    log.info("silver refresh: %s rows in, %s kept, %s removed by dedup", rows_in, kept, rows_in - kept)
    return written


def surrogate_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale, product and store keys of each Silver row."""
    return star.sale_keys(_layers(spark, tables_dir).silver)


def fact_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact written partitioned by date key through an insert-only merge, read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'fact_sales')}/fact_sales"
    insert_new(spark, star.fact_sales(L.silver), path, ["sale_key"], "date_key", ["store_key", "sale_key"])
    written = files.read_partitioned(spark, path, FACT_COLUMNS, FACT_TYPES)
    log.info("fact build: %s rows", written.count())
    return written


def write_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written one folder per transaction date, read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'write_partitioned')}/silver"
    files.write_partitioned(L.silver, path, "transaction_date", ["order_id"], mode="errorifexists")
    return files.read_partitioned(spark, path, SILVER_COLUMNS, SILVER_TYPES)


def overwrite_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension written over an older table, read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'overwrite_table')}/dim_store"
    # The older content: the master store list keyed the same way.
    files.overwrite_table(star.dim_store(L.table("store_directory")), path)
    files.overwrite_table(L.dim_store, path)
    return spark.read.parquet(path).select(*DIM_STORE_COLUMNS)


def write_clustered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact clustered by (date_key, store_key), products by (category, is_current),
    stores by region; returns the fact read back."""
    L = _layers(spark, tables_dir)
    base = run_dir(spark, "write_clustered")
    files.write_clustered(L.fact, f"{base}/fact_sales", ["date_key", "store_key"])
    files.write_clustered(L.dim_product, f"{base}/dim_product", ["category", "is_current"])
    files.write_clustered(L.dim_store, f"{base}/dim_store", ["region"])
    return spark.read.parquet(f"{base}/fact_sales").select(*FACT_COLUMNS)


def encode_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales as keyed JSON messages, written to a file sink and read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'encode_events')}/messages"
    write_messages(encode_events(L.silver), path)
    return spark.read.parquet(path).select("key", "value", "order_id")


def _silver_of_loads(spark: SparkSession, L: Layers, path: str) -> None:
    """Silver built by two insert-only loads split at ``SECOND_LOAD_FROM``."""
    rows = L.bronze_all_rows.where(F.col("order_id").isNotNull())
    first = rows.where(F.col("kafka_timestamp") < F.lit(SECOND_LOAD_FROM))
    second = rows.where(F.col("kafka_timestamp") >= F.lit(SECOND_LOAD_FROM))
    for load in (first, second):
        insert_new(spark, clean.to_silver(load, L.as_of), path, ["order_id"], "transaction_date", ["order_id"])


def merge_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after two insert-only loads; equal to one refresh over all of Bronze."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'merge_silver')}/silver"
    _silver_of_loads(spark, L, path)
    return files.read_partitioned(spark, path, SILVER_COLUMNS, SILVER_TYPES)


def merge_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after two insert-only loads on sale key."""
    L = _layers(spark, tables_dir)
    base = run_dir(spark, "merge_fact")
    rows = L.bronze_all_rows.where(F.col("order_id").isNotNull())
    bounds = [F.col("kafka_timestamp") < F.lit(SECOND_LOAD_FROM), F.col("kafka_timestamp") >= F.lit(SECOND_LOAD_FROM)]
    for i, cond in enumerate(bounds):
        silver_path = f"{base}/silver"
        before = None
        if i > 0:
            before = spark.read.parquet(silver_path).select("order_id")
        insert_new(spark, clean.to_silver(rows.where(cond), L.as_of), silver_path, ["order_id"], "transaction_date", ["order_id"])
        new_silver = files.read_partitioned(spark, silver_path, SILVER_COLUMNS, SILVER_TYPES)
        if before is not None:
            new_silver = new_silver.join(before, "order_id", "left_anti")
        insert_new(spark, star.fact_sales(new_silver), f"{base}/fact_sales", ["sale_key"], "date_key", ["store_key", "sale_key"])
    return files.read_partitioned(spark, f"{base}/fact_sales", FACT_COLUMNS, FACT_TYPES)


# ------------------------------------------------------------------ dimensions


def latest_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attributes of each store from its newest Silver sale."""
    return star.latest_stores(_layers(spark, tables_dir).silver)


def dim_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension, fully rebuilt (overwritten) and read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'dim_store')}/dim_store"
    files.overwrite_table(star.dim_store(star.latest_stores(L.silver)), path)
    return spark.read.parquet(path).select(*DIM_STORE_COLUMNS)


def dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension 2020-01-01 .. 2030-12-31, overwritten and read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'dim_date')}/dim_date"
    files.overwrite_table(L.dim_date, path)
    return spark.read.parquet(path)


def dim_date_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL-path calendar: Sunday = 0, three-letter names."""
    return star.calendar(_layers(spark, tables_dir).spark, short=True)


# ------------------------------------------------------------------ reports


def daily_revenue_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.daily_revenue(L.fact, L.dim_date)


def top_products_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.top_products(L.fact, L.dim_product)


def category_top_products_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.category_top_products(reports.product_revenue(L.fact, L.dim_product))


def store_performance_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.store_performance(L.fact, L.dim_store)


def store_percentiles_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.store_percentiles(reports.store_performance(L.fact, L.dim_store))


def region_month_revenue_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.region_month_revenue(L.fact, L.dim_date, L.dim_store)


def mom_growth_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.mom_growth(reports.region_month_revenue(L.fact, L.dim_date, L.dim_store))


def payment_mix_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.payment_mix(L.fact, L.dim_date)


def recent_hourly_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.recent_hourly(L.fact, L.as_of)


def hourly_volume_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.hourly_volume(L.fact, L.as_of)


def recent_sales_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.recent_sales(L.fact, L.as_of)


def segment_quarterly_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.segment_quarterly(L.fact, L.dim_date)


def hourly_heatmap_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.hourly_heatmap(L.fact, L.dim_date)


def revenue_moving_avg_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return reports.revenue_moving_avg(reports.daily_revenue(L.fact, L.dim_date))


def _selection(L: Layers, regions=None):
    end = L.as_of_date
    return reports.filtered_sales(L.fact, L.dim_date, L.dim_store, end - dt.timedelta(days=30), end, regions)


def filter_sales_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    end = L.as_of_date
    return reports.filter_sales(L.fact, L.dim_date, L.dim_store, end - dt.timedelta(days=30), end, [])


def kpi_summary_job(spark, tables_dir):
    return reports.kpi_summary(_selection(_layers(spark, tables_dir)))


def revenue_trend_job(spark, tables_dir):
    return reports.revenue_trend(_selection(_layers(spark, tables_dir)))


def top_n_stores_job(spark, tables_dir):
    return reports.top_n_stores(_selection(_layers(spark, tables_dir)))


def top_n_products_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    end = L.as_of_date
    return reports.top_n_products(L.fact, L.dim_product, L.dim_date, end - dt.timedelta(days=30), end)


def distinct_regions_job(spark, tables_dir):
    return reports.distinct_regions(_layers(spark, tables_dir).dim_store)


def daily_counts_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return anomaly.daily_counts(L.fact, L.as_of_date - dt.timedelta(days=40))


def count_anomalies_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return anomaly.count_anomalies(anomaly.daily_counts(L.fact, anomaly.anomaly_cutoff(L.as_of_date)))


def revenue_anomalies_job(spark, tables_dir):
    """Days of unusual revenue over all of history."""
    L = _layers(spark, tables_dir)
    return anomaly.revenue_anomalies(reports.daily_revenue(L.fact, L.dim_date))


def daily_count_zscore_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return anomaly.daily_count_zscore(L.fact, L.dim_date)


# ------------------------------------------------------------------ quality


def layer_checks(L: Layers, kinds: set[str], run_name: str | None = None) -> DataFrame:
    """Report rows of the chosen check kinds over Bronze, Silver and the fact; builds only the layers they read."""
    refs = {}
    if "relationships" in kinds:
        refs = {"dim_product": L.dim_product.where("is_current"), "dim_store": L.dim_store, "dim_date": L.dim_date}
    parts = []
    for suite, layer in ((quality.bronze_suite(), "bronze"), (quality.silver_suite(), "silver"), (quality.gold_suite(), "fact")):
        chosen = [c for c in suite.checks if c.kind in kinds]
        if chosen:
            parts.append(quality.run_suite(quality.Suite(suite.name, chosen), getattr(L, layer), refs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if run_name is None else out.withColumn("run_name", F.lit(run_name))


def _check_job(kind: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return layer_checks(_layers(spark, tables_dir), {kind})

    job.__name__ = f"check_{kind}_job"
    job.__doc__ = f"Report rows of the '{kind}' checks of the layer suites."
    return job


check_row_count_job = _check_job("row_count_between")
check_column_exists_job = _check_job("column_exists")
check_not_null_job = _check_job("not_null")
check_unique_job = _check_job("unique")
check_regex_job = _check_job("regex")
check_in_set_job = _check_job("in_set")
check_between_job = _check_job("between")
check_references_job = _check_job("relationships")

ALL_CHECKS = {"row_count_between", "column_exists", "not_null", "unique", "regex", "in_set", "between", "relationships"}


def check_non_negative_job(spark, tables_dir):
    """Fact sales with negative revenue."""
    return quality.non_negative(_layers(spark, tables_dir).fact)


def validate_layers_job(spark, tables_dir, run_name: str = "validate_layers"):
    """All three suites, appended to a results table under the run name and read back."""
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'validate_layers')}/quality_results"
    store_report(layer_checks(L, ALL_CHECKS, run_name), path)
    return spark.read.parquet(path).where(F.col("run_name") == run_name).select(*quality.REPORT_COLUMNS, "run_name")


def store_report(report: DataFrame, path: str) -> None:
    """Append a report under its run name; re-running a run name replaces its rows."""
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_name")
        .parquet(path)
    )


# ------------------------------------------------------------------ SQL path


def bulk_load_raw_job(spark, tables_dir):
    """Typed raw rows of the staged exports appended to the raw table; skipped rows reported."""
    L = _layers(spark, tables_dir)
    base = run_dir(spark, "bulk_load_raw")
    loaded, skipped = bulk_load(L.landed, L.as_of_staged)
    loaded.write.mode("append").parquet(f"{base}/raw_sales")
    seen = Observation("skipped")
    skipped.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(f"{base}/raw_sales_skipped")
    log.info("bulk load: %s rows skipped for failed casts", seen.get["rows"])
    return spark.read.parquet(f"{base}/raw_sales").select(*RAW_COLUMNS)


def require_keys_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return clean.require_keys(L.raw).select("order_id", "product_id", "store_id", "source_file")


def stage_transactions_job(spark, tables_dir):
    return _layers(spark, tables_dir).staged


def stage_then_dedup_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return clean.dedup_staged(L.staged_lineage).select(
        "order_id", "product_id", "total_amount", "transaction_timestamp", "payment_method"
    )


def latest_products_job(spark, tables_dir):
    return _layers(spark, tables_dir).staged_products


def dim_product_snapshot_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'dim_product_snapshot')}/dim_product"
    files.overwrite_table(star.dim_product_snapshot(L.staged_products, L.as_of_staged.date()), path)
    return spark.read.parquet(path)


def price_discrepancy_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    return star.price_discrepancy(L.staged, L.staged_products)


def fact_sales_staged_job(spark, tables_dir):
    L = _layers(spark, tables_dir)
    path = f"{run_dir(spark, 'fact_sales_staged')}/fact_sales"
    fact = star.fact_sales_staged(star.price_discrepancy(L.staged, L.staged_products))
    files.write_clustered(fact, path, ["date_key", "store_key"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def late_arrivals_job(spark, tables_dir):
    """How late sales reach ingestion, per event date."""
    return reports.late_arrivals(_layers(spark, tables_dir).silver)
