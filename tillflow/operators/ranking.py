"""Global ranks and positions computed without a single-task window.

A window with no ``partitionBy`` runs in one task.  Here the rows are range
partitioned on the ranking keys instead: every row of one key value lands in
one partition, and partitions hold ascending key ranges.  Ranking inside each
partition, plus the number of rows in all earlier partitions, gives the global
rank.  The only gathered data is one count per partition, a table bounded by
the partition count.

Spark picks range boundaries from a sample each time it runs a plan, so the
partitioned rows are stored once: counts and ranks then speak of the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import run_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_position(
    df: DataFrame,
    order: list[Column],
    rank_keys: list[Column] | None = None,
    row_number_col: str | None = None,
    rank_col: str | None = None,
    at_or_before_col: str | None = None,
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add global ``row_number`` / ``rank`` columns under ``order``.

    ``rank_keys`` (default ``order``) are the leading sort keys that ranks
    compare; ``rank_col`` gets 1 + the number of rows ahead on them (ties
    share, gaps follow).  ``at_or_before_col`` gets the number of rows whose
    rank keys sort at or before the row's own, i.e. the row's rank counting
    its ties.  ``row_number_col`` numbers rows 1..n under the full ``order``.
    ``total_col`` gets n, the number of rows.
    """
    keys = rank_keys if rank_keys is not None else order
    n = _partitions(df, num_partitions)
    path = run_dir(df.sparkSession, "ranking")
    df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    parted = df.sparkSession.read.parquet(path)
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    out = parted.join(F.broadcast(offsets), "_part")
    local = Window.partitionBy("_part").orderBy(*order)
    if row_number_col:
        out = out.withColumn(row_number_col, (F.col("_offset") + F.row_number().over(local)).cast("long"))
    if rank_col or at_or_before_col:
        by_keys = Window.partitionBy("_part").orderBy(*keys)
        if rank_col:
            out = out.withColumn(rank_col, (F.col("_offset") + F.rank().over(by_keys)).cast("long"))
        if at_or_before_col:
            peers = by_keys.rangeBetween(Window.unboundedPreceding, Window.currentRow)
            out = out.withColumn(at_or_before_col, (F.col("_offset") + F.count(F.lit(1)).over(peers)).cast("long"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("long"))
    return out.drop("_part", "_offset", "_total")


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position among ``total`` rows, as NTILE:
    sizes differ by at most one, larger buckets first."""
    q = F.floor(total / buckets)
    r = total % buckets
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big - 1) / q) + 1)
        .cast("int")
    )
