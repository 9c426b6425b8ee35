"""Carrying new Bronze rows on into Silver and the fact.

A load covers the Bronze files that no load before it has.  It cleans their rows alone, keeps the orders that
Silver lacks, and stores them and the list of files before it changes a table.  A load that was stopped on its way is
finished first by the next run, which then skips the rows that had arrived.  Per product and store it keeps the newest
sale, so dimensions are brought up to date from those and not from all of Silver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.keys import date_key
from tillflow.operators import clean, star
from tillflow.operators.merge import insert_new, unseen
from tillflow.session import complete_children, has_data_files
from tillflow.sources.files import laid_out, write_partitioned
from tillflow.streaming.ledger import KEY_SCHEMA

NEWEST = {"products": "product_id", "stores": "store_id"}


def stamped_fact(sales: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Fact rows with the time they are loaded at."""
    return star.fact_sales(sales).withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))


def _newest(sales: DataFrame, key: str) -> DataFrame:
    """The newest sale of each product or store; ties go to the greater order id."""
    order = [F.col("transaction_timestamp").desc_nulls_last(), F.col("order_id").desc()]
    return clean.first_per_key(sales.where(F.col(key).isNotNull()), [key], order)


def _last(spark: SparkSession, wh, kind: str) -> str | None:
    held = complete_children(spark, f"{wh.loads}/{kind}")
    return held[-1] if held else None


def _arrive(spark: SparkSession, wh, number: str, loaded_at: dt.datetime, resumed: bool) -> None:
    """Bring the stored sales of a load into Silver and the fact."""
    sales = spark.read.parquet(f"{wh.loads}/sales/{number}")
    if resumed:
        insert_new(spark, sales, wh.silver, ["order_id"], "transaction_date", ["order_id"])
        insert_new(spark, stamped_fact(sales, loaded_at), wh.fact_sales, ["sale_key"], "date_key", ["store_key", "sale_key"])
    else:
        write_partitioned(sales, wh.silver, "transaction_date", ["order_id"])
        # hashed keys more than double a sale's width, so they are made after the shuffle
        by_day = laid_out(sales, date_key("transaction_date"), "store_id", "order_id")
        stamped_fact(by_day, loaded_at).write.mode("append").partitionBy("date_key").parquet(wh.fact_sales)
    spark.range(1).write.mode("overwrite").parquet(f"{wh.loads}/done/{number}")


def carry_new_sales(spark: SparkSession, wh, processed_at: dt.datetime) -> int:
    """Load the Bronze files that came since the last run; returns how many there were.

    The first message of an order decides, and no later load changes it.  One run at a time may load a warehouse.
    """
    last = _last(spark, wh, "files")
    number = last.rsplit("/", 1)[-1] if last else None
    if last and number not in {p.rsplit("/", 1)[-1] for p in complete_children(spark, f"{wh.loads}/done")}:
        _arrive(spark, wh, number, processed_at, resumed=True)
    known = {r["file"] for r in spark.read.parquet(last).collect()} if last else set()
    held = spark.read.schema(KEY_SCHEMA).parquet(wh.bronze).inputFiles() if has_data_files(spark, wh.bronze) else []
    new = sorted(set(held) - known)
    if not new and last:
        return 0
    rows = spark.read.option("mergeSchema", "true").parquet(*new)
    silver = spark.read.parquet(wh.silver) if has_data_files(spark, wh.silver) else None
    number = f"{int(number or 0) + 1:08d}"
    found = unseen(clean.to_silver(rows, processed_at), silver and silver.select("order_id"), ["order_id"])
    found.write.mode("overwrite").parquet(f"{wh.loads}/sales/{number}")
    sales = spark.read.parquet(f"{wh.loads}/sales/{number}")
    for kind, key in NEWEST.items():
        before = spark.read.parquet(f"{wh.loads}/{kind}/{last.rsplit('/', 1)[-1]}") if last else silver
        both = sales.unionByName(before.select(*sales.columns)) if before else sales
        _newest(both, key).write.mode("overwrite").parquet(f"{wh.loads}/{kind}/{number}")
    files = spark.createDataFrame([(f,) for f in held], "file string")
    files.coalesce(1).write.mode("overwrite").parquet(f"{wh.loads}/files/{number}")
    _arrive(spark, wh, number, processed_at, resumed=False)
    return len(new)


def newest_sales(spark: SparkSession, wh, kind: str) -> DataFrame:
    """The newest sale per product (``products``) or store (``stores``) of everything loaded."""
    return spark.read.parquet(_last(spark, wh, kind))
