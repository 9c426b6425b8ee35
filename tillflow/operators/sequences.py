"""Sales in the order of their times: rushes at a store, and returns with the purchases they undo.

A store or product may have a third of all sales, so no window holds all of its rows.  Rows are ordered within an
hour; what an hour passes on to the next is one or two rows, and only those are ordered over the whole time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES, MIN_SALES = 30, 3


def _hour():
    return F.date_trunc("hour", "transaction_timestamp")


def _runs(rows: DataFrame, within: list[str], gap_minutes: int) -> DataFrame:
    """Join rows (started_at, ended_at and sums) that follow each other in less than the gap."""
    order = Window.partitionBy(*within).orderBy("started_at", "ended_at")
    # rows come in the order of their start, so the latest end before a row is that of the run so far
    last = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros(last) >= gap_minutes * 60_000_000
    numbered = rows.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *(F.sum(c).alias(c) for c in ("sales", "units", "revenue"))).drop("_run")


def store_rushes(silver: DataFrame, gap_minutes: int = GAP_MINUTES, min_sales: int = MIN_SALES) -> DataFrame:
    """Runs of at least ``min_sales`` sales of a store, each less than the gap after the one before.

    Gives store_id, started_at, ended_at, sales, units and revenue.  Sales without store or event time are left out.
    Gaps may be at most an hour, so that an hour passes on few runs.
    """
    if not 0 < gap_minutes <= 60:
        raise ValueError(f"a gap of {gap_minutes} minutes isn't between 1 and 60")
    at = F.col("transaction_timestamp")
    sales = silver.where(F.col("store_id").isNotNull() & at.isNotNull()).select(
        "store_id", _hour().alias("_hour"), at.alias("started_at"), at.alias("ended_at"), F.lit(1).cast("long").alias("sales"),
        F.col("quantity").cast("long").alias("units"), F.col("total_amount").try_cast("decimal(20,4)").alias("revenue"))
    runs = _runs(_runs(sales, ["store_id", "_hour"], gap_minutes).drop("_hour"), ["store_id"], gap_minutes)
    return runs.where(F.col("sales") >= min_sales).select("store_id", "started_at", "ended_at", "sales", "units", F.col("revenue").cast("double").alias("revenue"))


def match_returns(silver: DataFrame) -> DataFrame:
    """Each return with the latest earlier purchase of its store and product that no return before it has taken.

    Purchases pile up and each return takes the top one.  With the height of the pile after each row, a return and its
    purchase are neighbours among the rows that step between the same two heights, so no rows are paired up to be
    compared.  A return that finds no pile steps to a new low and has no neighbour: it stays unmatched.

    Among equal times returns come before purchases, and smaller order ids first.  Returns without store, product or event
    time stay unmatched; other event types are ignored.
    """
    kind = F.lower(F.trim("event_type"))
    rows = silver.withColumn("_back", kind == "return").where(kind.isin("purchase", "return")).select(
        "order_id", "store_id", "product_id", "transaction_timestamp", "quantity", "unit_price", "_back")
    placed = F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    rows = rows.withColumn("_step", F.when(F.col("_back"), -1).otherwise(1).cast("long")).withColumn("_hour", _hour())

    goods, order = ["store_id", "product_id"], ["transaction_timestamp", "_step", "order_id"]
    hours = rows.where(placed).groupBy(*goods, "_hour").agg(F.sum("_step").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*goods).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*goods, "_hour", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum("_step").over(Window.partitionBy(*goods, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    heights = rows.where(placed).withColumn("_inside", inside).join(hours, [*goods, "_hour"])
    # the upper of the two heights that a row steps between
    upper = heights.withColumn("_upper", F.col("_before") + F.col("_inside") + F.col("_back").cast("int"))
    taken = F.lag(F.struct("order_id", "transaction_timestamp", "quantity", "unit_price")).over(Window.partitionBy(*goods, "_upper").orderBy(*order))
    found = upper.withColumn("_taken", taken).where("_back").drop("_inside", "_before", "_upper")
    alone = rows.where(F.col("_back") & ~placed).withColumn("_taken", F.lit(None).cast(found.schema["_taken"].dataType))
    return found.select(*alone.columns).unionByName(alone).select(
        "order_id", *goods, F.col("transaction_timestamp").alias("returned_at"), F.abs("quantity").alias("units_returned"), F.col("unit_price").alias("refund_price"),
        F.col("_taken.order_id").alias("purchase_order_id"), F.col("_taken.transaction_timestamp").alias("purchased_at"),
        F.col("_taken.quantity").alias("units_bought"), F.col("_taken.unit_price").alias("paid_price"))
