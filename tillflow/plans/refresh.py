"""End-to-end plans: refreshes, product history, SQL models, publishing and gates."""

from __future__ import annotations

import datetime as dt
import functools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import anomaly, clean, quality, reach, reports, sequences, star
from tillflow.plans.jobs import ALL_CHECKS, FACT_TYPES, SILVER_TYPES, layer_checks, store_report
from tillflow.plans.layers import Layers
from tillflow.plans.loads import carry_new_sales, newest_sales
from tillflow.schemas import DIM_PRODUCT_COLUMNS, FACT_COLUMNS, SILVER_COLUMNS
from tillflow.session import ensure_utc, has_data_files, path_exists, run_dir
from tillflow.sources import files
from tillflow.sources.raw_load import bulk_load
from tillflow.streaming.ingest import BronzeSink, backfill, read_bronze

log = logging.getLogger(__name__)

HISTORY_RUN_DATE = dt.date(2026, 1, 1)
HISTORY_YEAR = 2025


class QualityGateError(RuntimeError):
    """Raised when a quality gate or model test fails."""


# ------------------------------------------------------------------ product history


def product_history(spark: SparkSession, silver: DataFrame, runs, base_dir: str) -> DataFrame:
    """Run the product history once per scheduled run; returns every version after the last.

    Silver is read once: each product's latest sale per run bucket is kept, so
    every run works on a table of at most products x runs rows.  The
    dimension is rewritten after each run (``<base>/dim_product/run=k``), which
    also cuts the lineage between runs.
    """
    buckets_dir = f"{base_dir}/latest_by_run"
    star.latest_products_by_run(silver, runs).write.mode("overwrite").parquet(buckets_dir)
    buckets = spark.read.parquet(buckets_dir)
    history = star.empty_history(spark)
    for k, (_, run_date) in enumerate(runs, start=1):
        stepped = star.scd2_apply(history, star.latest_as_of_run(buckets, k), run_date)
        out = f"{base_dir}/dim_product/run={k:02d}"
        stepped.write.mode("overwrite").parquet(out)
        history = spark.read.parquet(out).select(*DIM_PRODUCT_COLUMNS)
    return history


def product_history_scd2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions after twelve monthly runs over the year's arrivals."""
    L = Layers(spark, tables_dir)
    return product_history(spark, L.silver, star.monthly_runs(HISTORY_YEAR), run_dir(spark, "product_history"))


def stored_history(L: Layers) -> DataFrame:
    """All product versions of the year, built once per input snapshot."""
    runs = star.monthly_runs(HISTORY_YEAR)
    return L.stored_layer("product_history", lambda: product_history(L.spark, L.silver, runs, run_dir(L.spark, "product_history")))


def return_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of each product's sales came back."""
    L = Layers(spark, tables_dir)
    return reports.return_rates(L.silver, stored_history(L))


def category_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year's sales of two product categories."""
    L = Layers(spark, tables_dir)
    sold = reports.filter_sales(L.fact, L.dim_date, L.dim_store, dt.date(HISTORY_YEAR, 1, 1), dt.date(HISTORY_YEAR, 12, 31))
    return reports.in_categories(sold, stored_history(L), ["Grocery", "Home & Garden"])


def sales_by_product_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each version of each product sold."""
    L = Layers(spark, tables_dir)
    return reports.sales_by_version(L.fact, stored_history(L))


# ------------------------------------------------------------------ drill-down and sequences


def revenue_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales at every level of place and time."""
    L = Layers(spark, tables_dir)
    return reports.revenue_rollup(L.fact, L.dim_date, L.dim_store)


def revenue_calendar_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily revenue over the last calendar days."""
    L = Layers(spark, tables_dir)
    return reports.revenue_calendar_avg(reports.daily_revenue(L.fact, L.dim_date))


def store_rushes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When sales followed closely on one another at a store."""
    return sequences.store_rushes(Layers(spark, tables_dir).silver)


def match_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return with the purchase that it most likely undoes."""
    return sequences.match_returns(Layers(spark, tables_dir).silver)


def range_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different products and stores per month, quarter, year and one range across months."""
    path = f"{run_dir(spark, 'range_reach')}/day_summaries"
    reach.add_sales(spark, Layers(spark, tables_dir).silver, path)
    firsts = [dt.date(HISTORY_YEAR + m // 12, m % 12 + 1, 1) for m in range(13)]
    until = lambda m: firsts[m] - dt.timedelta(days=1)
    ranges = [(firsts[m], until(m + n)) for n in (1, 3, 12) for m in range(0, 12, n)]
    return reach.range_reach(spark, path, [*ranges, (dt.date(HISTORY_YEAR, 2, 10), dt.date(HISTORY_YEAR, 3, 20))])


# ------------------------------------------------------------------ refresh


@dataclass(frozen=True)
class Warehouse:
    """Table folders of one deployment."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def _latest_child(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))
    return f"{path}/{names[-1]}" if names else None


def refresh_star(
    spark: SparkSession,
    messages: DataFrame,
    wh: Warehouse,
    run_name: str,
    run_date: dt.date = HISTORY_RUN_DATE,
    processed_at: dt.datetime | None = None,
) -> DataFrame:
    """One re-runnable refresh: messages -> Bronze -> Silver -> dimensions -> fact -> checks.

    Only Bronze files that came since the last run are cleaned and loaded.  A second
    run over the same messages changes no table's content.
    """
    ensure_utc(spark)
    processed_at = processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Bronze: the stream's sink over the archive in bounded micro-batches (broker time = ingestion).
    backfill(messages, BronzeSink(wh.bronze, wh.dead_letter, wh.ingest_report, run_id=run_name, broker_time=True))
    bronze = read_bronze(spark, wh.bronze)
    carry_new_sales(spark, wh, processed_at)
    silver = files.read_partitioned(spark, wh.silver, SILVER_COLUMNS, SILVER_TYPES)

    previous = _latest_child(spark, wh.dim_product)
    history = spark.read.parquet(previous).select(*DIM_PRODUCT_COLUMNS) if previous else star.empty_history(spark)
    version = 1 if previous is None else int(previous.rsplit("=", 1)[-1]) + 1
    stepped = star.scd2_apply(history, star.latest_products(newest_sales(spark, wh, "products"), ("order_id",)), run_date)
    stepped.write.mode("overwrite").parquet(f"{wh.dim_product}/version={version:06d}")
    dim_product = spark.read.parquet(f"{wh.dim_product}/version={version:06d}")

    files.overwrite_table(star.dim_store(star.latest_stores(newest_sales(spark, wh, "stores"))), wh.dim_store)
    dim_store = spark.read.parquet(wh.dim_store)
    if not has_data_files(spark, wh.dim_date):
        files.overwrite_table(star.calendar(spark), wh.dim_date)
    dim_date = spark.read.parquet(wh.dim_date)

    fact = files.read_partitioned(spark, wh.fact_sales, FACT_COLUMNS, FACT_TYPES)

    report = quality.validate_layers(
        bronze, silver, fact, dim_product.where("is_current"), dim_store, dim_date, run_name
    )
    store_report(report, wh.quality_results)
    counts = layer_counts(
        {
            "bronze": bronze,
            "dead_letter": read_bronze(spark, wh.dead_letter) if has_data_files(spark, wh.dead_letter) else None,
            "silver": silver,
            "dim_product": dim_product,
            "dim_store": dim_store,
            "dim_date": dim_date,
            "fact_sales": fact,
        }
    )
    log.info("refresh %s row counts: %s", run_name, {r["measure"]: r["value"] for r in counts.collect()})
    return fact


def layer_counts(tables: dict[str, DataFrame | None]) -> DataFrame:
    """One (measure, value) row per table: its row count, in one job."""
    spark = next(t for t in tables.values() if t is not None).sparkSession
    parts = [
        (t.agg(F.count(F.lit(1)).alias("value")) if t is not None else spark.range(1).select(F.lit(0).alias("value"))).select(
            F.lit(name).alias("measure"), F.col("value").cast("long")
        )
        for name, t in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def refresh_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full refresh into a fresh warehouse; returns the fact."""
    L = Layers(spark, tables_dir)
    wh = Warehouse(run_dir(spark, "refresh_star"))
    return refresh_star(spark, L.messages, wh, "refresh", processed_at=L.as_of)


# ------------------------------------------------------------------ SQL-path models


def _table_tests(name: str, df: DataFrame, columns: list[str], unique: str | None = None, **failing) -> DataFrame:
    """All tests of one table in one scan: no NULL in ``columns``, no repeats in ``unique``, no row that is ``failing``.

    The uniqueness test fails once for each value that occurs more than once.
    """
    rows = {f"not_null_{name}_{c}": F.col(c).isNull() for c in columns} | failing
    counts = [F.count_if(condition).alias(test) for test, condition in rows.items()]
    totals = [F.sum(test).alias(test) for test in rows]
    if unique:
        test = f"unique_{name}_{unique}"
        df = df.groupBy(F.col(unique).alias("_value")).agg(F.count(F.lit(1)).alias("_n"), *counts)
        found = df.agg(F.count_if(F.col("_value").isNotNull() & (F.col("_n") > 1)).alias(test), *totals)
    else:
        found = df.agg(*counts)
    return found.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("test"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("failed")) for c in found.columns
    ])).alias("_t")).select("_t.*")


def _relationship_test(child: DataFrame, col: str, parent: DataFrame) -> DataFrame:
    """Fact rows whose key the dimension lacks, counted per key before the join."""
    used = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    orphans = used.join(parent.select(col), col, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failed")).select(
        F.lit(f"relationships_fact_sales_{col}").alias("test"), "failed"
    )


def model_tests(raw, staged, products, stores, dim_product, dim_store, dim_date, fact) -> DataFrame:
    """The SQL-path model tests as (test, failed, success) rows."""
    ids = ["order_id", "product_id", "store_id"]
    dimensions = {"product_key": dim_product, "store_key": dim_store, "date_key": dim_date}
    tests = [
        _table_tests("raw_sales", raw, ids),
        _table_tests("stg_transactions", staged, ids, "order_id"),
        _table_tests("stg_products", products, ["product_id"], "product_id"),
        _table_tests("stg_stores", stores, ["store_id"], "store_id"),
        _table_tests("fact_sales", fact, ["sale_key", *dimensions], "sale_key", assert_positive_revenue=F.col("total_amount") < 0),
    ]
    for key, dimension in dimensions.items():
        tests.append(_table_tests(f"dim_{key.removesuffix('_key')}", dimension, [key], key))
        tests.append(_relationship_test(fact, key, dimension))
    out = functools.reduce(DataFrame.unionByName, tests)
    return out.select("test", "failed", (F.col("failed") == 0).alias("success"))


def sql_models_refresh(
    spark: SparkSession,
    landed: DataFrame,
    wh: Warehouse,
    loaded_at: dt.datetime,
    run_date: dt.date,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load, stage, build the SQL-path star, then run the model tests.

    Raises :class:`QualityGateError` when a test fails and ``raise_on_failure``.
    """
    ensure_utc(spark)
    loaded, skipped = bulk_load(landed, loaded_at)
    loaded.write.mode("append").parquet(wh.raw_sales)
    skipped.write.mode("append").parquet(wh.raw_sales_skipped)
    raw = spark.read.parquet(wh.raw_sales)
    clean.stage_transactions(raw).write.mode("overwrite").parquet(wh.stg_transactions)
    staged = spark.read.parquet(wh.stg_transactions)
    staged.createOrReplaceTempView("stg_transactions")
    products = star.latest_products(staged)
    stores = star.latest_stores(staged)
    files.overwrite_table(star.dim_product_snapshot(products, run_date), wh.dim_product)
    files.overwrite_table(star.dim_store(stores), wh.dim_store)
    files.overwrite_table(star.calendar(spark, short=True), wh.dim_date)
    fact = star.fact_sales_staged(star.price_discrepancy(staged, products))
    files.write_clustered(fact, wh.fact_sales, ["date_key", "store_key"])
    results = model_tests(
        raw,
        staged,
        products,
        stores,
        spark.read.parquet(wh.dim_product),
        spark.read.parquet(wh.dim_store),
        spark.read.parquet(wh.dim_date),
        spark.read.parquet(wh.fact_sales),
    )
    results.write.mode("overwrite").parquet(wh.model_tests)
    results = spark.read.parquet(wh.model_tests)
    if raise_on_failure:
        failed = [r["test"] for r in results.where(~F.col("success")).select("test").collect()]
        if failed:
            raise QualityGateError(f"model tests failed: {', '.join(sorted(failed))}")
    return results


def sql_models_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL-path build and its model test results (failing tests are reported, not raised)."""
    L = Layers(spark, tables_dir)
    wh = Warehouse(run_dir(spark, "sql_models"))
    return sql_models_refresh(spark, L.landed, wh, L.as_of_staged, L.as_of_staged.date(), raise_on_failure=False)


# ------------------------------------------------------------------ gates and audits


def quality_gate(report: DataFrame, anomalies: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """One row: checks, failed checks, anomalies and whether the run passed."""
    one, zero = F.lit(1), F.lit(0)
    stats = report.select(
        one.alias("_c"), F.when(F.col("success"), zero).otherwise(one).alias("_f"), zero.alias("_a")
    ).unionByName(anomalies.select(zero.alias("_c"), zero.alias("_f"), one.alias("_a")))
    totals = stats.agg(*[F.coalesce(F.sum(c), zero).cast("long").alias(n) for c, n in
                         (("_c", "checks"), ("_f", "failed_checks"), ("_a", "anomalies"))])
    out = totals.withColumn("passed", (F.col("failed_checks") == 0) & (F.col("anomalies") == 0))
    if raise_on_failure:
        first = out.first()
        if not first["passed"]:
            raise QualityGateError(
                f"quality gate failed: {first['failed_checks']} failed checks, {first['anomalies']} anomalies"
            )
    return out


def quality_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suites and the count anomaly detector; stores the report and returns the verdict row."""
    L = Layers(spark, tables_dir)
    path = f"{run_dir(spark, 'quality_gate')}/quality_results"
    store_report(layer_checks(L, ALL_CHECKS, "quality_gate"), path)
    report = spark.read.parquet(path)
    anomalies = anomaly.count_anomalies(anomaly.daily_counts(L.fact, anomaly.anomaly_cutoff(L.as_of_date)))
    return quality_gate(report, anomalies, raise_on_failure=False)


def layer_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts through the layers as (measure, value) rows."""
    L = Layers(spark, tables_dir)
    silver = L.silver
    counts = {
        "messages": L.messages.select("topic", "partition", "offset").distinct(),
        "bronze_valid": L.bronze,
        "dead_letter": L.dead_letter,
        "silver_kept": silver,
        "late_rows": silver.where(F.col("is_late_arrival")),
        "fact_rows": L.fact,
        "dim_store_rows": L.dim_store,
        "dim_date_rows": L.dim_date,
        "dim_product_rows": stored_history(L),
    }
    base_counts = layer_counts(counts)
    by = {r["measure"]: r["value"] for r in base_counts.collect()}
    derived = [
        ("silver_input", by["bronze_valid"]),
        ("dedup_removed", by["bronze_valid"] - by["silver_kept"]),
    ]
    extra = spark.createDataFrame(derived, "measure string, value long")
    return base_counts.unionByName(extra)


# ------------------------------------------------------------------ dashboard


def dashboard_refresh(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    start: dt.date,
    end: dt.date,
    regions: list[str] | None,
    as_of: dt.datetime,
) -> DataFrame:
    """All dashboard panels for one selection, in long form (panel, label, metric, value)."""
    sel = reports.filtered_sales(fact, dim_date, dim_store, start, end, regions)

    def long(df: DataFrame, panel: str, label, metrics: list[str]) -> DataFrame:
        stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        return df.select(F.lit(panel).alias("panel"), label.cast("string").alias("label"), stacked.alias("_m")).select(
            "panel", "label", "_m.metric", "_m.value"
        )

    panels = [
        long(reports.kpi_summary(sel), "kpi", F.lit(None), ["orders", "revenue", "aov", "units"]),
        long(reports.revenue_trend(sel), "revenue_trend", F.col("full_date"), ["rev"]),
        long(
            reports.top_n_products(fact, dim_product, dim_date, start, end),
            "top_products",
            F.concat_ws(" | ", "product_name", "category"),
            ["rev"],
        ),
        long(reports.top_n_stores(sel), "top_stores", F.concat_ws(" | ", "store_name", "region"), ["rev"]),
        long(reports.hourly_volume(fact, as_of), "hourly_volume", F.col("hr"), ["cnt"]),
    ]
    return functools.reduce(DataFrame.unionByName, panels)


def dashboard_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard panels for the trailing 30 days, all regions."""
    L = Layers(spark, tables_dir)
    end = L.as_of_date
    return dashboard_refresh(L.fact, L.dim_date, L.dim_store, L.dim_product, end - dt.timedelta(days=30), end, [], L.as_of)


# ------------------------------------------------------------------ publishing

NAMESPACES = ("raw", "staging", "analytics", "monitoring")

_REVENUE = "CAST(SUM(TRY_CAST(total_amount AS DECIMAL(20, 4))) AS DOUBLE)"
_SUMS = f"COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units, {_REVENUE} AS revenue, COUNT(total_amount) AS priced"
_MONTHS = "(SELECT DISTINCT date_key DIV 100 AS month_key, year, month, month_name FROM analytics.dim_date)"

# Report views over the published tables: the fact is summed per key before anything is joined.
# Product ranks are computed when publishing, across tasks; their view reads that result.
REPORT_VIEWS = {
    "v_daily_revenue": f"""
        WITH days AS (SELECT date_key, COUNT(DISTINCT store_key) AS stores, {_SUMS} FROM analytics.fact_sales GROUP BY date_key)
        SELECT full_date, year, month_name, day_name, is_weekend, orders AS total_orders, units AS total_units_sold,
               revenue AS total_revenue, try_divide(revenue, priced) AS avg_order_value, stores AS active_stores
        FROM days JOIN analytics.dim_date USING (date_key)""",
    "v_top_products": "SELECT * FROM parquet.`{root}/published/ranked_products`",
    "v_store_performance": f"""
        WITH stores AS (SELECT store_key, {_SUMS} FROM analytics.fact_sales GROUP BY store_key)
        SELECT store_id, store_name, region, state, city, orders AS total_orders, revenue AS total_revenue,
               try_divide(revenue, priced) AS avg_order_value, units AS total_units_sold
        FROM stores JOIN analytics.dim_store USING (store_key)""",
    "v_revenue_by_region_month": f"""
        WITH sold AS (SELECT date_key DIV 100 AS month_key, store_key, COUNT(DISTINCT order_id) AS orders,
                             SUM(TRY_CAST(total_amount AS DECIMAL(20, 4))) AS revenue
                      FROM analytics.fact_sales GROUP BY ALL),
             regions AS (SELECT region, month_key, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, SUM(orders) AS total_orders,
                                COUNT(DISTINCT store_id) AS active_stores
                         FROM sold JOIN analytics.dim_store USING (store_key) GROUP BY ALL)
        SELECT region, year, month, month_name, total_revenue, total_orders, active_stores
        FROM regions JOIN {_MONTHS} USING (month_key)""",
    "v_payment_analysis": f"""
        WITH paid AS (SELECT payment_method, date_key DIV 100 AS month_key, {_SUMS} FROM analytics.fact_sales GROUP BY ALL),
             months AS (SELECT month_key, SUM(revenue) AS all_revenue FROM paid GROUP BY month_key)
        SELECT payment_method, year, month, orders AS order_count, revenue AS total_revenue,
               try_divide(revenue, all_revenue) AS revenue_share
        FROM paid JOIN months USING (month_key) JOIN {_MONTHS} USING (month_key)""",
    "v_recent_transactions": f"""
        WITH latest AS (SELECT date_trunc('HOUR', transaction_timestamp) AS hour_bucket, total_amount
                        FROM analytics.fact_sales WHERE transaction_timestamp >= current_timestamp() - INTERVAL 1 DAY)
        SELECT hour_bucket, COUNT(*) AS transaction_count, {_REVENUE} AS hourly_revenue FROM latest GROUP BY hour_bucket""",
}


def _register(spark: SparkSession, name: str, path: str) -> None:
    """(Re)register an external Parquet table over ``path``; partition folders are
    discovered when the table is read.  Dropping the old entry removes metadata only."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def publish_star(spark: SparkSession, wh: Warehouse, published_at: dt.datetime) -> DataFrame:
    """Expose the layers and the six report views under four SQL namespaces.

    Fact, product and store tables have a ``_loaded_at`` stamp: the fact since it was loaded, the dimensions,
    which each refresh rebuilds, since they are published.
    Returns one row per published object with its row count.
    """
    for ns in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{wh.root}/namespaces/{ns}.db'")
    stamp = F.lit(published_at).cast("timestamp")
    latest_product = _latest_child(spark, wh.dim_product)
    stamped = {
        "dim_product": spark.read.parquet(latest_product),
        "dim_store": spark.read.parquet(wh.dim_store),
    }
    for name, df in stamped.items():
        df.withColumn("_loaded_at", stamp).write.mode("overwrite").parquet(f"{wh.root}/published/{name}")
    # The stored fact has a folder per day, too many small files for views that read all of it.  A task reads many
    # of them, so sorting what it has read gives few files in order of date and store without a shuffle.
    fact = spark.read.parquet(wh.fact_sales).sortWithinPartitions("date_key", "store_key")
    fact.write.mode("overwrite").parquet(f"{wh.root}/published/fact_sales")
    objects = {
        "raw.bronze": wh.bronze,
        "raw.dead_letter": wh.dead_letter,
        "staging.silver": wh.silver,
        "analytics.fact_sales": f"{wh.root}/published/fact_sales",
        "analytics.dim_product": f"{wh.root}/published/dim_product",
        "analytics.dim_store": f"{wh.root}/published/dim_store",
        "analytics.dim_date": wh.dim_date,
        "monitoring.quality_results": wh.quality_results,
    }
    for name, path in objects.items():
        if has_data_files(spark, path):
            _register(spark, name, path)
    ranked = reports.top_products(spark.read.parquet(wh.fact_sales), spark.read.parquet(latest_product))
    ranked.write.mode("overwrite").parquet(f"{wh.root}/published/ranked_products")
    for view, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW analytics.{view} AS {sql.replace('{root}', wh.root)}")
    listed = [(n.split(".")[0], n.split(".")[1], "table") for n in objects if spark.catalog.tableExists(n)]
    listed += [("analytics", v, "view") for v in REPORT_VIEWS]
    parts = [
        spark.table(f"{ns}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(ns).alias("namespace"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.col("row_count").cast("long")
        )
        for ns, name, kind in listed
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def publish_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a fresh warehouse, then publish it to SQL users."""
    L = Layers(spark, tables_dir)
    wh = Warehouse(run_dir(spark, "publish_star"))
    refresh_star(spark, L.messages, wh, "publish", processed_at=L.as_of)
    return publish_star(spark, wh, L.as_of)
