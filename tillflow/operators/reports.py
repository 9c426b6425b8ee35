"""Revenue, ranking and trend reports over the star schema.

Every report aggregates first (map-side partial aggregation) and applies
windows only to the aggregated rows.  Joins name no strategy: the calendar is
a ``range`` of known size and is broadcast by the planner; dimensions built
from aggregates are broadcast by adaptive execution once their measured size
is below the broadcast threshold, and otherwise joined by a sort-merge join
with skew splitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.keys import date_key
from tillflow.functions.money import money_avg, money_sum
from tillflow.operators.ranking import ntile_of, with_global_position
from tillflow.schemas import FACT_COLUMNS


def _orders() -> Column:
    """Number of orders.

    The Gold fact holds one row per order id (Silver is deduplicated on it and
    the quality suite checks it), so counting ids is exact and avoids the
    row expansion and full shuffle of a distinct aggregate.  Use
    :func:`distinct_orders` for inputs with repeated orders.
    """
    return F.count("order_id")


def distinct_orders() -> Column:
    """Number of distinct order ids, for inputs where an order can repeat."""
    return F.count_distinct("order_id")


def _units(c: str = "quantity") -> Column:
    return F.sum(c).cast("long")


def with_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact inner-joined to the calendar: undated sales and days outside it drop out."""
    return fact.join(dim_date, "date_key")


def current_products(dim_product: DataFrame) -> DataFrame:
    """Open versions of the product history (one per product)."""
    return dim_product.where(F.col("is_current"))


def daily_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per day with sales: orders, units, revenue, mean amount per row and active stores; newest first."""
    return (
        with_calendar(fact, dim_date)
        .groupBy("full_date", "year", "month_name", "day_name", "is_weekend")
        .agg(
            _orders().alias("total_orders"),
            _units().alias("total_units_sold"),
            money_sum("total_amount").alias("total_revenue"),
            money_avg("total_amount").alias("avg_order_value"),
            F.count_distinct("store_key").alias("active_stores"),
        )
        .orderBy(F.desc("full_date"))
    )


def product_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, units and orders per product under its current attributes."""
    return (
        fact.join(current_products(dim_product).select("product_key", "product_id", "product_name", "category"), "product_key")
        .groupBy("product_id", "product_name", "category")
        .agg(
            money_sum("total_amount").alias("total_revenue"),
            _units().alias("total_units"),
            _orders().alias("total_orders"),
        )
    )


def top_products(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Products ranked by revenue over all history (ties share a rank, gaps follow)."""
    ranked = with_global_position(
        product_revenue(fact, dim_product),
        [F.col("total_revenue").desc_nulls_last()],
        rank_col="revenue_rank",
    )
    return ranked.select(
        "product_id",
        "product_name",
        "category",
        "total_revenue",
        "total_units",
        "total_orders",
        F.col("revenue_rank").cast("int"),
    )


def category_top_products(products: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by revenue within each category, ties kept.

    The rank filter lets Spark cut each category to its top rows on the map
    side before the shuffle.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc_nulls_last())
    return (
        products.withColumn("category_rank", F.rank().over(w))
        .where(F.col("category_rank") <= n)
        .select(
            "product_id",
            "product_name",
            "category",
            "total_revenue",
            "total_units",
            F.col("category_rank").cast("int"),
        )
        .orderBy("category", "category_rank", "product_id")
    )


def store_performance(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders, revenue, mean amount per row and units per store."""
    return (
        fact.join(dim_store, "store_key")
        .groupBy("store_id", "store_name", "region", "state", "city")
        .agg(
            _orders().alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
            money_avg("total_amount").alias("avg_order_value"),
            _units().alias("total_units_sold"),
        )
    )


def store_percentiles(stores: DataFrame) -> DataFrame:
    """Revenue quartile (1 = best; ties by store id) and percent rank of revenue (1.0 = best)."""
    ranked = with_global_position(
        stores,
        [F.col("total_revenue").desc_nulls_last(), F.col("store_id").asc_nulls_last()],
        rank_keys=[F.col("total_revenue").desc_nulls_last()],
        row_number_col="_pos",
        at_or_before_col="_ge",
        total_col="_n",
    )
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_n") - F.col("_ge")) / (F.col("_n") - 1))
    return ranked.select(
        "store_id",
        "store_name",
        "region",
        "state",
        "total_revenue",
        "total_orders",
        ntile_of(F.col("_pos"), F.col("_n"), 4).alias("revenue_quartile"),
        pct.cast("double").alias("revenue_percentile"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "store_id")


def region_month_revenue(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue, orders and active stores per store region and calendar month."""
    return (
        with_calendar(fact, dim_date)
        .join(dim_store.select("store_key", "store_id", "region"), "store_key")
        .groupBy("region", "year", "month", "month_name")
        .agg(
            money_sum("total_amount").alias("total_revenue"),
            _orders().alias("total_orders"),
            F.count_distinct("store_id").alias("active_stores"),
        )
        .orderBy("region", "year", "month")
    )


def revenue_rollup(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders, units, revenue and active stores at every level of place (all, region, store) and time (all, year, quarter, month).

    Sales are summed per store and month first; all twelve levels come from that small table in one pass.  Columns below
    a row's levels are NULL; ``place_level`` tells a total from a store without a region.
    """
    months = dim_date.select((F.col("date_key") / 100).cast("int").alias("_month"), "year", "quarter", "month").distinct()
    # days outside the calendar don't count, so its edges cut the sales, not the months
    edges = dim_date.agg(F.min("date_key").alias("_first"), F.max("date_key").alias("_last")).first()
    sold = (
        fact.where(F.col("date_key").between(edges["_first"], edges["_last"]))
        .groupBy("store_key", (F.col("date_key") / 100).cast("int").alias("_month"))
        .agg(_orders().alias("orders"), _units().alias("units"), F.sum(F.col("total_amount").try_cast("decimal(20,4)")).alias("revenue"))
        .join(months, "_month").join(dim_store.select("store_key", "store_id", "region"), "store_key")
        .withColumn("_store", F.col("store_id"))
    )
    places, times = ["region", "store_id"], ["year", "quarter", "month"]
    levels = [[F.col(c) for c in places[:i] + times[:j]] for i in range(3) for j in range(4)]
    level = lambda columns, names: F.element_at(F.array(*map(F.lit, names)), len(names) - sum(F.grouping(c).cast("int") for c in columns))
    return sold.groupingSets(levels, *places, *times).agg(
        level(places, ["all", "region", "store"]).alias("place_level"), level(times, ["all", "year", "quarter", "month"]).alias("time_level"),
        F.sum("orders").alias("total_orders"), F.sum("units").alias("total_units"), F.sum("revenue").cast("double").alias("total_revenue"),
        F.count_distinct("_store").alias("active_stores"),
    ).select("place_level", "time_level", *places, *times, "total_orders", "total_units", "total_revenue", "active_stores")


def payment_mix(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and revenue per payment method and month, with the method's share of the month."""
    per = (
        with_calendar(fact, dim_date)
        .groupBy("payment_method", "year", "month")
        .agg(_orders().alias("order_count"), money_sum("total_amount").alias("total_revenue"))
    )
    month_total = F.sum("total_revenue").over(Window.partitionBy("year", "month"))
    return per.withColumn("revenue_share", F.try_divide(F.col("total_revenue"), month_total).cast("double")).orderBy(
        "year", "month", "payment_method"
    )


def trailing(fact: DataFrame, as_of: dt.datetime, period: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Sales from ``as_of - period`` onward, with no upper bound; NULL times drop out."""
    since = as_of - period
    out = fact.where(F.col("transaction_timestamp") >= F.lit(since))
    # The same bound on the date key lets a date-partitioned fact skip old partitions.
    return out.where(F.col("date_key") >= F.lit(int(since.strftime("%Y%m%d"))))


def recent_sales(fact: DataFrame, as_of: dt.datetime, period: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Fact rows of the trailing period."""
    return trailing(fact, as_of, period).select(*FACT_COLUMNS)


def recent_hourly(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sales count and revenue per hour over the trailing day; newest first."""
    return (
        trailing(fact, as_of)
        .groupBy(F.date_trunc("hour", "transaction_timestamp").alias("hour_bucket"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), money_sum("total_amount").alias("hourly_revenue"))
        .orderBy(F.desc("hour_bucket"))
    )


def hourly_volume(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sales per hour over the trailing day, oldest first."""
    return (
        trailing(fact, as_of)
        .groupBy(F.date_trunc("hour", "transaction_timestamp").alias("hr"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("hr")
    )


def segment_quarterly(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders, revenue and mean amount per customer segment and calendar quarter."""
    return (
        with_calendar(fact, dim_date)
        .groupBy("customer_segment", "year", "quarter")
        .agg(
            _orders().alias("orders"),
            money_sum("total_amount").alias("revenue"),
            money_avg("total_amount").alias("avg_order_value"),
        )
        .orderBy("customer_segment", "year", "quarter")
    )


def hourly_heatmap(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales count and revenue by weekday and hour of day, Monday first."""
    grouped = (
        with_calendar(fact, dim_date)
        .groupBy("day_name", "day_of_week", F.hour("transaction_timestamp").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("txn_count"), money_sum("total_amount").alias("revenue"))
    )
    # day_of_week counts Sunday as 1; shift so that Monday sorts first.
    monday_first = (F.col("day_of_week") + 5) % 7
    return grouped.orderBy(monday_first, "hour_of_day").select("day_name", "hour_of_day", "txn_count", "revenue")


def filtered_sales(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_store: DataFrame,
    start: dt.date,
    end: dt.date,
    regions: list[str] | None = None,
) -> DataFrame:
    """Fact rows with ``full_date``, ``region`` and ``store_name`` inside a date range
    and, when ``regions`` is non-empty, inside those regions (exact text)."""
    dated = fact.where(
        F.col("date_key").between(int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d")))
    ).join(dim_date.select("date_key", "full_date"), "date_key")
    out = dated.where(F.col("full_date").between(F.lit(start), F.lit(end))).join(
        dim_store.select("store_key", "region", "store_name"), "store_key"
    )
    if regions:
        out = out.where(F.col("region").isin(list(regions)))
    return out


def filter_sales(fact, dim_date, dim_store, start, end, regions=None) -> DataFrame:
    """Fact columns plus ``full_date`` and ``region`` of the selected sales."""
    return filtered_sales(fact, dim_date, dim_store, start, end, regions).select(*FACT_COLUMNS, "full_date", "region")


def in_categories(selected: DataFrame, dim_product: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Selected sales with the current ``category`` of their product, only those in ``categories`` if any are given.

    The result goes into the headline figures, trends and rankings like any selection.  A sale without a known
    product has no category and passes only when none is chosen.
    """
    named = current_products(dim_product).select("product_key", "category")
    out = selected.join(named, "product_key", "left").select(*selected.columns, "category")
    return out.where(F.col("category").isin(list(categories))) if categories else out


def sales_by_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Orders, units and revenue of each product version, over the dates it was valid on.

    A version is valid from ``effective_from`` to before ``effective_to``; the first one also takes earlier sales.
    Versions without sales have zeros.  Undated sales and sales of unknown products are left out.  Sales are summed per
    product and day before they meet the versions, so a product with very many sales brings one row a day.
    """
    days = fact.where(F.col("date_key").isNotNull()).groupBy("product_key", "date_key").agg(
        _orders().alias("orders"), _units().alias("units"), F.sum(F.col("total_amount").try_cast("decimal(20,4)")).alias("revenue"))
    day = lambda c: date_key(F.col(c))
    since = F.when(F.col("version") == 1, F.lit(0)).otherwise(day("effective_from"))
    valid = (F.col("date_key") >= F.col("_since")) & (F.col("_until").isNull() | (F.col("date_key") < F.col("_until")))
    versions = history.withColumn("_since", since).withColumn("_until", day("effective_to"))
    named = ["product_id", "version", "product_name", "category", "current_unit_price", "effective_from", "effective_to"]
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return (
        versions.join(days.withColumnRenamed("product_key", "_sold"), (F.col("product_key") == F.col("_sold")) & valid, "left")
        .where(F.col("product_id").isNotNull())
        .groupBy(*named)
        .agg(total("orders", "long").alias("total_orders"), total("units", "long").alias("total_units"), total("revenue", "double").alias("total_revenue"))
    )


def return_rates(silver: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units and money sold and given back per product, and the share of units that came back.

    Returns aren't matched to earlier orders, so a rate can exceed 1; it is NULL without sales.
    """
    kind = F.lower(F.trim("event_type"))
    sold, back = kind == "purchase", kind == "return"
    zero = lambda c: F.coalesce(c, F.lit(0))
    totals = (
        silver.where(F.col("product_id").isNotNull() & (sold | back)).groupBy("product_id")
        .agg(
            zero(F.sum(F.when(sold, F.col("quantity")))).cast("long").alias("units_sold"),
            zero(money_sum(F.when(sold, F.col("total_amount")))).cast("double").alias("revenue"),
            zero(F.sum(F.when(back, F.abs("quantity")))).cast("long").alias("units_returned"),
            zero(money_sum(F.when(back, F.abs("total_amount")))).cast("double").alias("refunded"),
        )
    )
    named = current_products(dim_product).select("product_id", "product_name", "category")
    rate = F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold"))
    return totals.join(named, "product_id", "left").select(
        "product_id", "product_name", "category", "units_sold", "revenue", "units_returned", "refunded", rate.alias("return_rate"))


def kpi_summary(selected: DataFrame) -> DataFrame:
    """Exactly one row: orders, revenue, mean amount per row and units."""
    return selected.agg(
        _orders().cast("long").alias("orders"),
        money_sum("total_amount").alias("revenue"),
        money_avg("total_amount").alias("aov"),
        _units().alias("units"),
    )


def revenue_trend(selected: DataFrame) -> DataFrame:
    """Revenue per day of the selection, oldest first."""
    return selected.groupBy("full_date").agg(money_sum("total_amount").alias("rev")).orderBy("full_date")


def top_n_products(
    fact: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
    start: dt.date,
    end: dt.date,
    n: int = 10,
    regions: list[str] | None = None,
    dim_store: DataFrame | None = None,
) -> DataFrame:
    """The ``n`` best (product_name, category) groups by revenue in a date range.

    The region selection is ignored unless ``regions`` (with ``dim_store``) is given.
    """
    # a selection made before may hold attributes that are joined again here
    sel = fact.select("date_key", "store_key", "product_key", "total_amount").where(
        F.col("date_key").between(int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d")))
    ).join(dim_date.select("date_key", "full_date"), "date_key").where(F.col("full_date").between(F.lit(start), F.lit(end)))
    if regions and dim_store is not None:
        sel = sel.join(dim_store.select("store_key", "region"), "store_key").where(F.col("region").isin(list(regions)))
    return (
        sel.join(current_products(dim_product).select("product_key", "product_name", "category"), "product_key")
        .groupBy("product_name", "category")
        .agg(money_sum("total_amount").alias("rev"))
        .orderBy(F.col("rev").desc_nulls_last(), F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last())
        .limit(n)
    )


def top_n_stores(selected: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` best (store_name, region) groups by revenue of the selection."""
    return (
        selected.groupBy("store_name", "region")
        .agg(money_sum("total_amount").alias("rev"))
        .orderBy(F.col("rev").desc_nulls_last(), F.col("store_name").asc_nulls_last(), F.col("region").asc_nulls_last())
        .limit(n)
    )


def distinct_regions(dim_store: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL regions (exact text)."""
    return dim_store.select("region").where(F.col("region").isNotNull()).distinct().orderBy("region")


def mom_growth(region_months: DataFrame) -> DataFrame:
    """Month-over-month revenue growth per region; a missing month is skipped.

    The window is partitioned by region over at most one row per month.
    """
    w = Window.partitionBy("region").orderBy("year", "month")
    prev = F.lag("total_revenue").over(w)
    out = region_months.select("region", "year", "month", "total_revenue").withColumn("prev_month", prev)
    pct = F.when(
        F.col("prev_month") > 0,
        F.round((F.col("total_revenue") - F.col("prev_month")) / F.col("prev_month") * 100, 2),
    )
    return out.withColumn("mom_growth_pct", pct.cast("double")).orderBy("region", "year", "month")


def revenue_moving_avg(daily: DataFrame, shown: int = 90) -> DataFrame:
    """7- and 30-row moving averages of daily revenue; the newest ``shown`` days.

    The series has one row per calendar day with sales, so the ordered window
    holds at most the calendar's length.
    """
    w = Window.orderBy("full_date")
    out = daily.select(
        "full_date",
        "total_revenue",
        F.avg("total_revenue").over(w.rowsBetween(-6, 0)).alias("rev_7day_ma"),
        F.avg("total_revenue").over(w.rowsBetween(-29, 0)).alias("rev_30day_ma"),
    )
    return out.orderBy(F.desc("full_date")).limit(shown)



def revenue_calendar_avg(daily: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Mean revenue of the last 7 and 30 calendar days for each day with sales; a day without sales counts as zero.

    Unlike :func:`revenue_moving_avg`, whose windows are rows, a closed week lowers these means.  Near the
    beginning they cover the days since the first sale.
    """
    day = F.unix_date("full_date")
    first = F.min(day).over(Window.partitionBy())
    series = Window.orderBy(day)  # one row per day with sales
    mean = lambda n: F.sum("total_revenue").over(series.rangeBetween(1 - n, 0)) / F.least(F.lit(n), day - first + 1)
    return daily.select("full_date", "total_revenue", *(mean(n).alias(f"rev_{n}day_mean") for n in days)).orderBy("full_date")


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Per event date: sales, late sales, their share, and the largest and mean lag.

    Lag is whole seconds of ingestion minus whole seconds of event time, as in
    the late flag; undated sales drop out.  Oldest first.
    """
    lag = F.unix_seconds("ingestion_timestamp") - F.unix_seconds("transaction_timestamp")
    return (
        silver.where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_if("is_late_arrival").alias("late_sales"),
            F.max(lag).alias("max_lag_seconds"),
            F.avg(lag).alias("mean_lag_seconds"),
        )
        .withColumn("late_share", F.col("late_sales") / F.col("sales"))
        .select("transaction_date", "sales", "late_sales", "late_share", "max_lag_seconds", "mean_lag_seconds")
        .orderBy("transaction_date")
    )
