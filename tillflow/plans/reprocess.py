"""Rebuilding a range of dates after a cleaning fault was mended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.parse import parse_utc_time, utc_date
from tillflow.operators import clean
from tillflow.plans.loads import stamped_fact
from tillflow.schemas import RECORD_KEY
from tillflow.session import run_dir
from tillflow.sources.files import replace_partitions


def first_messages_dated(bronze: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Record key and event date of each order whose first message is dated in the range.

    Only keys and times of all other messages are read and shuffled.
    """
    narrow = bronze.where(F.col("order_id").isNotNull()).select("order_id", "ingestion_timestamp", "transaction_timestamp", *RECORD_KEY)
    event = F.col("transaction_timestamp")
    dated = clean.dedup_first(narrow).withColumn("event_date", utc_date(event, parse_utc_time(event)))
    return dated.where(F.col("event_date").between(F.lit(first), F.lit(last))).select(*RECORD_KEY, "event_date")


def _held(spark: SparkSession, path: str, column: str, lowest, highest) -> set:
    """Partition values of a stored table in a range."""
    return {r[0] for r in spark.read.parquet(path).select(column).where(F.col(column).between(lowest, highest)).distinct().collect()}


def reprocess_dates(
    spark: SparkSession, bronze: DataFrame, silver_dir: str, fact_dir: str, first: dt.date, last: dt.date, processed_at: dt.datetime
) -> None:
    """Replace the Silver and fact rows dated from ``first`` to ``last`` by what Bronze gives today.

    Files of other dates stay as they are.  An order belongs to the date of its first message; if the fault also
    moved orders to other dates, choose a range that holds both.  Repeating a run changes nothing, so one that was stopped
    can simply be started again.
    """
    path = run_dir(spark, "reprocess_dates")
    first_messages_dated(bronze, first, last).write.parquet(path)
    orders = spark.read.parquet(path)
    dates = {r[0] for r in orders.select("event_date").distinct().collect()}  # at most the days of the range
    silver = clean.to_silver(bronze.join(orders.drop("event_date"), RECORD_KEY, "left_semi"), processed_at)
    stale = _held(spark, silver_dir, "transaction_date", first, last) - dates
    replace_partitions(silver, silver_dir, "transaction_date", ["order_id"], sorted(stale))

    rebuilt = spark.read.parquet(silver_dir).where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
    key = lambda day: int(day.strftime("%Y%m%d"))
    stale = _held(spark, fact_dir, "date_key", key(first), key(last)) - {key(day) for day in dates}
    replace_partitions(stamped_fact(rebuilt, processed_at), fact_dir, "date_key", ["store_key", "sale_key"], sorted(stale))
