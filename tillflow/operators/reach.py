"""How many different products and stores sold in any range of dates, from one stored summary per day.

A summary is a sketch of the day's ids.  Sketches of several days can be joined, and an id that they share counts once, which sums of
daily counts could not give.  With 2^14 cells a count is off by about 0.8 %, and hardly at all below a few hundred ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import has_data_files, run_dir
from tillflow.sources.files import replace_partitions

CELLS_LOG2 = 14
IDS = {"products": "product_id", "stores": "store_id"}


def day_summaries(silver: DataFrame) -> DataFrame:
    """transaction_date and a sketch of its product and store ids; undated sales are left out."""
    return silver.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        *(F.hll_sketch_agg(F.col(c), F.lit(CELLS_LOG2)).alias(name) for name, c in IDS.items()))


def add_sales(spark: SparkSession, sales: DataFrame, path: str) -> None:
    """Bring new or late sales into the stored summaries; only those of their dates are written.

    Sales that were added before change nothing, so a stopped run can be repeated.
    """
    new = day_summaries(sales)
    if has_data_files(spark, path):
        touched = [r[0] for r in sales.select("transaction_date").where("transaction_date is not null").distinct().collect()]  # days, not sales
        new = new.unionByName(spark.read.parquet(path).where(F.col("transaction_date").isin(touched)).select(*new.columns))
    joined = new.groupBy("transaction_date").agg(*(F.hll_union_agg(name).alias(name) for name in IDS))
    held = run_dir(spark, "day_summaries")  # the old summaries are read until these are complete
    joined.write.parquet(held)
    replace_partitions(spark.read.parquet(held), path, "transaction_date", [], [])


def range_reach(spark: SparkSession, path: str, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """range_start, range_end, products and stores for each range, both ends included; 0 without sales."""
    wanted = spark.createDataFrame(sorted(set(ranges)), "range_start date, range_end date")
    days = wanted.select("*", F.explode(F.sequence("range_start", "range_end")).alias("transaction_date"))
    return days.join(spark.read.parquet(path), "transaction_date", "left").groupBy("range_start", "range_end").agg(
        *(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("long").alias(name) for name in IDS))
