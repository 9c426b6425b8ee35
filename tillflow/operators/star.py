"""The Gold star schema: dimensions, product history and sales facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.keys import date_key, surrogate_key
from tillflow.schemas import (
    DIM_DATE_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIM_PRODUCT_SNAPSHOT_COLUMNS,
    DIM_STORE_COLUMNS,
    FACT_COLUMNS,
    STAGED_COLUMNS,
)

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

PRODUCT_ATTRIBUTES = ["product_name", "category", "current_unit_price"]
STORE_ATTRIBUTES = ["store_name", "region", "state", "city"]


def latest_by(df: DataFrame, key: str, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Per non-NULL ``key``, the ``values`` of the row greatest under ``order``.

    A single aggregate (``max_by`` over a struct), so each map task sends one
    partial row per key across the shuffle however hot the key is.  Put a
    not-NULL flag first in ``order`` to sort NULLs last.
    """
    picked = F.max_by(
        F.struct(*[v.alias(k) for k, v in values.items()]),
        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)]),
    )
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(picked.alias("_v"))
        .select(key, *[F.col(f"_v.{k}").alias(k) for k in values])
    )


def _newest_first(ts: str, *ties: str) -> list[Column]:
    return [F.col(ts).isNotNull(), F.col(ts)] + [F.col(t) for t in ties]


def latest_stores(sales: DataFrame) -> DataFrame:
    """Name, region, state and city of each store from its newest sale (ties: greater order id)."""
    return latest_by(
        sales,
        "store_id",
        _newest_first("transaction_timestamp", "order_id"),
        {c: F.col(c) for c in STORE_ATTRIBUTES},
    )


def latest_products(sales: DataFrame, ties: tuple[str, ...] = ("order_id", "row_hash")) -> DataFrame:
    """Name, category and price (as ``current_unit_price``) of each product from its newest sale."""
    return latest_by(
        sales,
        "product_id",
        _newest_first("transaction_timestamp", *ties),
        {
            "product_name": F.col("product_name"),
            "category": F.col("category"),
            "current_unit_price": F.col("unit_price"),
        },
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Store dimension: latest attributes plus ``store_key`` = SHA-256 of the id."""
    return stores.withColumn("store_key", surrogate_key("store_id")).select(*DIM_STORE_COLUMNS)


def dim_product_snapshot(products: DataFrame, run_date: dt.date) -> DataFrame:
    """Product dimension without history: one open, current row per product."""
    return products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "category",
        "current_unit_price",
        F.lit(run_date).cast("date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"),
    ).select(*DIM_PRODUCT_SNAPSHOT_COLUMNS)


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, short: bool = False) -> DataFrame:
    """Calendar dimension, one row per day from ``start`` to ``end`` inclusive.

    Default: Sunday = 1 ... Saturday = 7, full English names.  ``short``: the
    SQL-path variant, Sunday = 0 ... Saturday = 6 and three-letter names.
    Rows come from a distributed ``range``, so the size is known to the planner.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("full_date"))
    dow = F.dayofweek("full_date")
    if short:
        dow = dow - 1
        month_name, day_name = F.date_format("full_date", "MMM"), F.date_format("full_date", "EEE")
        weekend = dow.isin(0, 6)
    else:
        month_name, day_name = F.date_format("full_date", "MMMM"), F.date_format("full_date", "EEEE")
        weekend = dow.isin(1, 7)
    return base.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        month_name.alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.cast("int").alias("day_of_week"),
        day_name.alias("day_name"),
        weekend.alias("is_weekend"),
    ).select(*DIM_DATE_COLUMNS)


def fact_sales(silver: DataFrame) -> DataFrame:
    """Sales fact: one row per Silver row with hashed sale, product, store keys and ``date_key``.

    No dimension lookup and no row dropped; keys hash the natural ids.
    """
    return silver.select(
        surrogate_key("order_id", "transaction_timestamp").alias("sale_key"),
        "order_id",
        surrogate_key("product_id").alias("product_key"),
        surrogate_key("store_id").alias("store_key"),
        date_key("transaction_date").alias("date_key"),
        "quantity",
        "unit_price",
        "total_amount",
        "payment_method",
        "customer_segment",
        "transaction_timestamp",
    ).select(*FACT_COLUMNS)


def sale_keys(silver: DataFrame) -> DataFrame:
    """The three surrogate keys of each sale."""
    return silver.select(
        "order_id",
        surrogate_key("order_id", "transaction_timestamp").alias("sale_key"),
        surrogate_key("product_id").alias("product_key"),
        surrogate_key("store_id").alias("store_key"),
    )


def price_discrepancy(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Staged rows with the product's latest price and whether the sale price differs."""
    latest = products.select("product_id", F.col("current_unit_price").alias("catalog_unit_price"))
    return staged.join(latest, "product_id", "left").select(
        *STAGED_COLUMNS,
        "catalog_unit_price",
        F.coalesce(F.col("unit_price") != F.col("catalog_unit_price"), F.lit(False)).alias("has_price_discrepancy"),
    )


def fact_sales_staged(enriched: DataFrame) -> DataFrame:
    """Sales fact of the SQL path: the same keys over staged rows (repeats stay)."""
    return fact_sales(enriched)


# ---------------------------------------------------------------- product history


HISTORY_SCHEMA = (
    "product_key string, product_version_key string, product_id string, version int, "
    "product_name string, category string, current_unit_price double, "
    "effective_from date, effective_to date, is_current boolean"
)


def empty_history(spark: SparkSession) -> DataFrame:
    """A product history with no versions yet."""
    return spark.createDataFrame([], HISTORY_SCHEMA)


def _version_row(product_id, version, name, category, price, valid_from, valid_to, current) -> Column:
    return F.struct(
        surrogate_key(product_id).alias("product_key"),
        surrogate_key(product_id, version).alias("product_version_key"),
        product_id.alias("product_id"),
        version.cast("int").alias("version"),
        name.alias("product_name"),
        category.alias("category"),
        price.cast("double").alias("current_unit_price"),
        valid_from.cast("date").alias("effective_from"),
        valid_to.cast("date").alias("effective_to"),
        current.alias("is_current"),
    )


def scd2_apply(history: DataFrame, latest: DataFrame, run_date: dt.date) -> DataFrame:
    """One slowly-changing-dimension step over the product history.

    A product without a version gets version 1.  When its open version differs
    in any attribute (NULL equals NULL only), that version closes on
    ``run_date`` and version + 1 opens on it.  Unchanged products and products
    absent from ``latest`` keep their rows.  Validity is [from, to).

    One full outer join of open versions with the latest attributes; each
    joined row emits its old version and, when needed, a new one.
    """
    run = F.lit(run_date).cast("date")
    closed = history.where(~F.col("is_current"))
    new = latest.select(
        "product_id", F.lit(True).alias("_seen"), *[F.col(a).alias(f"_n_{a}") for a in PRODUCT_ATTRIBUTES]
    )
    j = history.where(F.col("is_current")).join(new, "product_id", "full")
    has_old = F.col("version").isNotNull()
    same = F.lit(True)
    for a in PRODUCT_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"_n_{a}"))
    changed = has_old & F.col("_seen").isNotNull() & ~same
    pid = F.col("product_id")
    old_row = _version_row(
        pid,
        F.col("version"),
        F.col("product_name"),
        F.col("category"),
        F.col("current_unit_price"),
        F.col("effective_from"),
        F.when(changed, run).otherwise(F.col("effective_to")),
        ~changed,
    )
    new_row = _version_row(
        pid,
        F.coalesce(F.col("version") + 1, F.lit(1)),
        F.col("_n_product_name"),
        F.col("_n_category"),
        F.col("_n_current_unit_price"),
        run,
        F.lit(None).cast("date"),
        F.lit(True),
    )
    rows = F.filter(
        F.array(F.when(has_old, old_row), F.when(~has_old | changed, new_row)), lambda x: x.isNotNull()
    )
    stepped = j.select(F.explode(rows).alias("_r")).select("_r.*")
    return closed.select(*DIM_PRODUCT_COLUMNS).unionByName(stepped.select(*DIM_PRODUCT_COLUMNS))


def monthly_runs(year: int) -> list[tuple[dt.datetime | None, dt.date]]:
    """Twelve monthly runs over one year of arrivals: (arrival cutoff, run date).

    Run k < 12 sees arrivals before the first day of month k + 1 and is dated
    that day; run 12 sees everything and is dated January 1 of the next year.
    """
    runs = []
    for k in range(1, 13):
        run_date = dt.date(year + k // 12, k % 12 + 1, 1)
        cutoff = dt.datetime.combine(run_date, dt.time()) if k < 12 else None
        runs.append((cutoff, run_date))
    return runs


def arrival_run(ts: Column, runs: list[tuple[dt.datetime | None, dt.date]]) -> Column:
    """1-based index of the first run that sees an arrival time (NULL: the last run)."""
    expr = None
    for i, (cutoff, _) in enumerate(runs, start=1):
        if cutoff is None:
            break
        cond = ts < F.lit(cutoff)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(runs))
    return last if expr is None else expr.otherwise(last)


def latest_products_by_run(silver: DataFrame, runs, arrival_col: str = "ingestion_timestamp") -> DataFrame:
    """Per product and run bucket, the latest attributes among arrivals first seen by that run.

    One pass over Silver.  Run k's latest attributes are the latest over
    buckets 1..k, so each run then works on this small table only.
    """
    tagged = silver.where(F.col("product_id").isNotNull()).withColumn("_run", arrival_run(F.col(arrival_col), runs))
    order = F.struct(
        F.col("transaction_timestamp").isNotNull().alias("o0"),
        F.col("transaction_timestamp").alias("o1"),
        F.col("order_id").alias("o2"),
    )
    vals = F.struct(
        F.col("product_name").alias("product_name"),
        F.col("category").alias("category"),
        F.col("unit_price").alias("current_unit_price"),
    )
    return tagged.groupBy("product_id", "_run").agg(F.max_by(F.struct(order.alias("o"), vals.alias("v")), order).alias("_b"))


def latest_as_of_run(buckets: DataFrame, k: int) -> DataFrame:
    """Latest product attributes seen by run ``k`` (from :func:`latest_products_by_run`)."""
    best = F.max_by(F.col("_b.v"), F.col("_b.o"))
    return (
        buckets.where(F.col("_run") <= k)
        .groupBy("product_id")
        .agg(best.alias("_v"))
        .select("product_id", *[F.col(f"_v.{a}").alias(a) for a in PRODUCT_ATTRIBUTES])
    )
