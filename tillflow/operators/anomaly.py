"""Daily sale counts and z-score anomaly detection.

Counts are aggregated per day first; the rolling windows then run over one
row per day with sales, a series bounded by the number of distinct days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_DAYS = 30
STD_THRESHOLD = 2.0
CRITICAL_Z = 3.0
SCORING_HORIZON_DAYS = 10


def daily_counts(fact: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Fact rows per event date from ``cutoff`` (None: all dates); oldest first."""
    d = F.to_date("transaction_timestamp")
    out = fact.where(d.isNotNull())
    if cutoff is not None:
        out = out.where(d >= F.lit(cutoff))
    return out.groupBy(d.alias("d")).agg(F.count(F.lit(1)).alias("c")).orderBy("d")


def anomaly_cutoff(as_of: dt.date, lookback: int = LOOKBACK_DAYS, horizon: int = SCORING_HORIZON_DAYS) -> dt.date:
    """First date read by the detector: ``lookback + horizon`` days before ``as_of``."""
    return as_of - dt.timedelta(days=lookback + horizon)


def count_anomalies(counts: DataFrame, lookback: int = LOOKBACK_DAYS, threshold: float = STD_THRESHOLD) -> DataFrame:
    """Days whose count is more than ``threshold`` population deviations from the
    ``lookback`` preceding days with sales.

    Only days with a full prior frame are scored; a zero deviation is skipped.
    Thresholds compare unrounded values; outputs are rounded half up to 2 places.
    """
    w = Window.orderBy("d")
    prior = w.rowsBetween(-lookback, -1)
    scored = counts.select(
        "d",
        "c",
        F.row_number().over(w).alias("_pos"),
        F.avg("c").over(prior).alias("_m"),
        F.stddev_pop("c").over(prior).alias("_s"),
    ).where((F.col("_pos") > lookback) & (F.col("_s") > 0))
    z = (F.col("c") - F.col("_m")) / F.col("_s")
    flagged = scored.withColumn("_z", z).where(F.abs("_z") > threshold)
    return flagged.select(
        F.col("d").alias("date"),
        F.col("c").cast("long").alias("count"),
        F.round("_m", 2).alias("mean"),
        F.round("_s", 2).alias("std"),
        F.round("_z", 2).alias("z_score"),
        F.when(F.col("_z") > 0, "spike").otherwise("drop").alias("direction"),
        F.when(F.abs("_z") > CRITICAL_Z, "CRITICAL").otherwise("WARNING").alias("severity"),
    ).orderBy("date")


def revenue_anomalies(daily: DataFrame, lookback: int = LOOKBACK_DAYS, threshold: float = STD_THRESHOLD) -> DataFrame:
    """Days (``full_date``, ``total_revenue``) more than ``threshold`` population deviations from the
    ``lookback`` preceding days with sales.

    Days with fewer days before them, or with equal revenue on all of those, aren't scored.
    """
    order = Window.orderBy("full_date")  # one row per day with sales
    prior = order.rowsBetween(-lookback, -1)
    revenue = F.col("total_revenue")
    scored = daily.select(
        F.col("full_date").alias("date"),
        revenue.alias("revenue"),
        F.avg(revenue).over(prior).alias("mean"),
        F.stddev_pop(revenue).over(prior).alias("std"),
        F.row_number().over(order).alias("_day"),
        (F.max(revenue).over(prior) > F.min(revenue).over(prior)).alias("_varied"),
    ).where((F.col("_day") > lookback) & F.col("_varied"))
    return (
        scored.withColumn("z_score", (F.col("revenue") - F.col("mean")) / F.col("std"))
        .where(F.abs("z_score") > threshold)
        .select(
            "date", "revenue", "mean", "std", "z_score",
            F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("direction"),
            F.when(F.abs("z_score") > CRITICAL_Z, "CRITICAL").otherwise("WARNING").alias("severity"),
        )
    )


def daily_count_zscore(fact: DataFrame, dim_date: DataFrame, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Every calendar day's sale count scored against up to ``lookback`` preceding days.

    Mean and sample deviation of the prior rows; days with fewer than two prior
    rows are dropped.  ``ANOMALY`` when the distance exceeds two deviations.
    """
    counts = fact.join(dim_date.select("date_key", "full_date"), "date_key").groupBy("full_date").agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    prior = Window.orderBy("full_date").rowsBetween(-lookback, -1)
    stats = counts.select(
        "full_date",
        "txn_count",
        F.avg("txn_count").over(prior).alias("_m"),
        F.stddev_samp("txn_count").over(prior).alias("_s"),
    ).where(F.col("_s").isNotNull())
    dist = F.col("txn_count") - F.col("_m")
    flag = F.when((F.col("_s") > 0) & (F.abs(dist) > STD_THRESHOLD * F.col("_s")), "ANOMALY").otherwise("NORMAL")
    z = F.when(F.col("_s") > 0, F.round(dist / F.col("_s"), 2)).otherwise(F.lit(0.0))
    return stats.select(
        "full_date",
        F.col("txn_count").cast("long"),
        F.round("_m", 2).alias("avg_30d"),
        F.round("_s", 2).alias("std_30d"),
        flag.alias("flag"),
        z.cast("double").alias("z_score"),
    ).orderBy(F.desc("full_date"))
