"""Hourly sales per store, kept up to date while messages stream in.

Each order counts once, with the values of its earliest message by broker time, however late or out of order its
messages come.  Spark's state store keeps that message per order.  Every micro-batch adds what changed: new
orders count in their hour, and an order whose earliest message turns up only now moves from what it counted as
before.  Changes are stored per micro-batch and replaced if it runs again, so none counts twice.  Every so many
micro-batches they are folded into one table of totals.

A micro-batch is told by its start time, so the clock must not run backwards between two of them.  State grows with the number of orders: use the RocksDB state store on a cluster
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators import clean
from tillflow.session import complete_children
from tillflow.streaming.ingest import bronze_rows, valid_rows

FOLD_EVERY = 20
ARRIVAL = ["ingestion_timestamp", "kafka_partition", "kafka_offset", "source_topic"]
SUMS = {"sales": "long", "units": "long", "revenue": "decimal(38,4)"}


def _hour() -> Column:
    return F.date_trunc("hour", "transaction_timestamp")


def _totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("store_id", "hour").agg(*(F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()))


def _as_changes(orders: DataFrame, sign: int) -> DataFrame:
    """What orders (store_id, hour, quantity, total_amount) add to, or take from, their hours."""
    amount = F.coalesce(F.col("total_amount").try_cast("decimal(20,4)"), F.lit(0))
    return orders.where("hour is not null").select(
        "store_id", "hour", F.lit(sign).cast("long").alias("sales"), (sign * F.col("quantity")).cast("long").alias("units"), (sign * amount).cast(SUMS["revenue"]).alias("revenue"))


def store_hours(silver: DataFrame) -> DataFrame:
    """The same totals over a whole Silver table: store_id, hour, sales, units, revenue."""
    return _totals(_as_changes(silver.withColumn("hour", _hour()), 1)).withColumn("revenue", F.col("revenue").cast("double"))


def first_messages(messages: DataFrame) -> DataFrame:
    """Per order its earliest message, when that came in, and when the order's first one did; for streams and tables."""
    rows = clean.standardize(clean.fill_defaults(valid_rows(bronze_rows(messages, F.col("kafka_timestamp"))))).withColumn("came_at", F.current_timestamp())
    sale = F.struct("store_id", _hour().alias("hour"), "quantity", "total_amount", "came_at")
    order = F.struct(*(c for name in ARRIVAL for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))))
    return rows.groupBy("order_id").agg(F.min_by(sale, order).alias("sale"), F.min("came_at").alias("known_since"), F.max("came_at").alias("now"))


class LiveSales:
    """``foreachBatch`` writer of the totals in ``folder``."""

    def __init__(self, folder: str, fold_every: int = FOLD_EVERY):
        self.folder, self.fold_every = folder, fold_every

    def _epochs(self, spark: SparkSession, kind: str, before: int) -> list[str]:
        return [p for p in complete_children(spark, f"{self.folder}/{kind}") if int(p.rsplit("/", 1)[-1]) < before]

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark, name = batch.sparkSession, f"{epoch:012d}"
        # orders whose earliest message is from this micro-batch; all others count as before
        changed = batch.where("sale.came_at = now").select("order_id", (F.col("known_since") < F.col("now")).alias("known"), "sale.*").drop("came_at")
        changed.write.mode("overwrite").parquet(f"{self.folder}/orders/{name}")
        changed = spark.read.parquet(f"{self.folder}/orders/{name}")
        changes = _as_changes(changed, 1)
        moved = changed.where("known").select("order_id")
        earlier = self._epochs(spark, "orders", epoch)
        if earlier and not moved.isEmpty():
            counted = spark.read.parquet(*earlier).withColumn("epoch", F.regexp_extract("_metadata.file_path", r"/(\d+)/[^/]*$", 1)).join(moved, "order_id", "left_semi")
            last = counted.groupBy("order_id").agg(F.max_by(F.struct("store_id", "hour", "quantity", "total_amount"), "epoch").alias("sale")).select("sale.*")
            changes = changes.unionByName(_as_changes(last, -1))
        _totals(changes).write.mode("overwrite").parquet(f"{self.folder}/changes/{name}")
        if epoch % self.fold_every == self.fold_every - 1:
            self.current(spark, epoch + 1).write.mode("overwrite").parquet(f"{self.folder}/totals/{name}")

    def current(self, spark: SparkSession, before: int = 2**62) -> DataFrame:
        """The totals after all micro-batches before ``before``, exact amounts as decimals."""
        folded = self._epochs(spark, "totals", before)[-1:]
        since = folded[0].rsplit("/", 1)[-1] if folded else ""
        parts = folded + [p for p in self._epochs(spark, "changes", before) if p.rsplit("/", 1)[-1] > since]
        schema = "store_id string, hour timestamp, " + ", ".join(f"{c} {kind}" for c, kind in SUMS.items())
        held = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
        return _totals(held).where("sales > 0")


def read_live_sales(spark: SparkSession, folder: str) -> DataFrame:
    """store_id, hour, sales, units, revenue as of the last finished micro-batch."""
    return LiveSales(folder).current(spark).withColumn("revenue", F.col("revenue").cast("double"))


def start_live_sales(messages: DataFrame, folder: str, checkpoint_dir: str, available_now: bool = False, processing_time: str = "30 seconds") -> StreamingQuery:
    """Keep the totals in ``folder`` up to date from a stream of message envelopes."""
    writer = first_messages(messages).writeStream.outputMode("update").foreachBatch(LiveSales(folder)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
