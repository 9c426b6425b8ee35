"""Bronze ingest, in batch and as a stream.

Both paths share one transform: decode the envelope, parse the payload, add
lineage, then route each record to Bronze (parsed ``order_id`` present) or
to the dead letter (absent).  The stream writes through ``foreachBatch``.
Each micro-batch is persisted once, counted in a single aggregate, parsed once, and
appended only for records whose (topic, partition, offset) is in neither
sink yet.  A replayed or re-run micro-batch therefore adds no rows, and a
restart from the checkpoint neither loses nor repeats records.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import operator
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import BRONZE_COLUMNS, ENVELOPE, RECORD_KEY
from tillflow.session import has_data_files
from tillflow.sources.envelope import add_lineage, parse_messages, sale_object
from tillflow.streaming.ledger import OffsetLedger

log = logging.getLogger(__name__)

SOURCE_SYSTEM = "kafka"
#: Stored micro-batches keep the tasks of their shuffles, however few records there are; a task and its file get about this many.
RECORDS_PER_FILE = 5_000


def bronze_rows(messages: DataFrame, ingestion_time: Column | None = None, batch_id: str = "batch") -> DataFrame:
    """All parsed messages with lineage, copies included, valid and rejected alike.

    ``ingestion_time`` defaults to the query's current time.  A backfill from
    a message archive passes ``F.col("kafka_timestamp")``, the broker's append
    time, which is when each message really arrived.
    """
    ing = F.current_timestamp() if ingestion_time is None else ingestion_time
    return add_lineage(parse_messages(messages), ing, F.lit(batch_id), SOURCE_SYSTEM)


def valid_rows(rows: DataFrame) -> DataFrame:
    """Rows whose parsed ``order_id`` is present (empty text counts as present)."""
    return rows.where(F.col("order_id").isNotNull())


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows whose ``order_id`` could not be read: NULL, malformed, '{}' or missing."""
    return rows.where(F.col("order_id").isNull())


def read_order_id() -> Column:
    """The order id of a message alone; malformed JSON gives NULL as in the full parse."""
    return sale_object(F.col("value").cast("string"), "order_id string").getField("order_id")


def bronze_batch(messages: DataFrame, ingestion_time: Column | None = None, batch_id: str = "batch"):
    """Batch equivalent of the stream: (Bronze, dead letter), one row per record."""
    record = ["topic", "partition", "offset"]
    valid = messages.dropDuplicates(record)  # before parsing, which makes rows wider
    rejected = messages.where(read_order_id().isNull()).dropDuplicates(record)  # few, so little is shuffled
    return valid_rows(bronze_rows(valid, ingestion_time, batch_id)), rejected_rows(bronze_rows(rejected, ingestion_time, batch_id))


def read_message_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message envelopes from Parquet files arriving in a landing folder.

    The rate limit is files per micro-batch; a landing folder written with at
    most N records per file caps every micro-batch at N records times the limit.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def read_message_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int = 10_000,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream message envelopes from a Kafka topic (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def _range_filter(ranges) -> Column:
    """Predicate selecting the offset range of each (topic, partition) of a batch."""
    preds = [
        (F.col("source_topic") == r["source_topic"])
        & (F.col("kafka_partition") == r["kafka_partition"])
        & F.col("kafka_offset").between(r["lo"], r["hi"])
        for r in ranges
    ]
    return functools.reduce(operator.or_, preds)


class BronzeSink:
    """``foreachBatch`` writer routing each micro-batch to Bronze and the dead letter.

    Records stored before are looked up in the files that the offset ledger names, beside ``bronze_dir``.
    ``report_dir`` receives one row per non-empty micro-batch (records in,
    valid and rejected counts), overwritten per epoch so a re-run stays single.
    The sink is also called directly on a static DataFrame for batch loads.
    """

    def __init__(
        self,
        bronze_dir: str,
        dead_letter_dir: str,
        report_dir: str,
        run_id: str | None = None,
        broker_time: bool = False,
    ):
        self.bronze_dir = bronze_dir
        self.dead_letter_dir = dead_letter_dir
        self.report_dir = report_dir
        self.run_id = run_id or uuid.uuid4().hex[:8]
        self.ledger = OffsetLedger(f"{bronze_dir}_ledger", [bronze_dir, dead_letter_dir])
        # A backfill from an archive takes the broker's append time as ingestion time.
        self.broker_time = broker_time

    def batch_id(self, epoch_id: int) -> str:
        return f"{self.run_id}-{epoch_id}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        processed_at = dt.datetime.now(dt.timezone.utc)
        has_order = read_order_id().isNotNull().alias("has_order")
        env = batch.select(*ENVELOPE.fieldNames(), has_order).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # One small aggregate: a row per (topic, partition), bounded by the topic's partitions.
            ranges = (
                env.groupBy(F.col("topic").alias("source_topic"), F.col("partition").alias("kafka_partition"))
                .agg(
                    F.min("offset").alias("lo"),
                    F.max("offset").alias("hi"),
                    F.count(F.lit(1)).alias("n"),
                    F.count_if("has_order").alias("valid"),
                )
                .collect()
            )
            counts = {"records_in": sum(r["n"] for r in ranges), "valid_rows": sum(r["valid"] for r in ranges)}
            counts["invalid_rows"] = counts["records_in"] - counts["valid_rows"]
            if counts["records_in"] == 0:
                return
            records, existing = env, self.ledger.stored_keys(spark, ranges)
            if existing is not None:
                existing = existing.where(_range_filter(ranges)).toDF("topic", "partition", "offset")
                records = env.join(existing, ["topic", "partition", "offset"], "left_anti")
            ingestion = F.col("kafka_timestamp") if self.broker_time else F.lit(processed_at)
            for n, chosen, path in (
                (counts["valid_rows"], F.col("has_order"), self.bronze_dir),
                (counts["invalid_rows"], ~F.col("has_order"), self.dead_letter_dir),
            ):
                rows = records.where(chosen)
                # a batch of known records leaves no files behind; their keys tell, so no text is shuffled or parsed for them
                if n == 0 or (existing is not None and rows.select("topic", "partition", "offset").isEmpty()):
                    continue
                # Exact copies are equal in every envelope column, so they collapse before parsing.
                rows = rows.drop("has_order").distinct().coalesce(1 + n // RECORDS_PER_FILE)
                rows = bronze_rows(rows, ingestion, self.batch_id(epoch_id)).sortWithinPartitions(*RECORD_KEY)
                rows.write.mode("append").parquet(path)
            report = spark.createDataFrame(
                [
                    (
                        self.batch_id(epoch_id),
                        processed_at,
                        int(counts["records_in"]),
                        int(counts["valid_rows"]),
                        int(counts["invalid_rows"]),
                    )
                ],
                "batch_id string, processed_at timestamp, records_in long, valid_rows long, invalid_rows long",
            )
            report.write.mode("overwrite").parquet(f"{self.report_dir}/epoch={int(epoch_id)}")
            log.info(
                "micro-batch %s: %s records, %s valid, %s rejected",
                epoch_id,
                counts["records_in"],
                counts["valid_rows"],
                counts["invalid_rows"],
            )
        finally:
            env.unpersist()


def start_ingest(
    source: DataFrame,
    sink: BronzeSink,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str = "30 seconds",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the Bronze stream; progress is recorded in ``checkpoint_dir``."""
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(
    spark: SparkSession,
    landing_dir: str,
    sink: BronzeSink,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    timeout_seconds: int | None = None,
) -> StreamingQuery:
    """Ingest everything that has landed so far, then stop (a backfill or catch-up run)."""
    q = start_ingest(
        read_message_files(spark, landing_dir, max_files_per_trigger), sink, checkpoint_dir, available_now=True
    )
    q.awaitTermination(timeout_seconds)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"ingest did not finish within {timeout_seconds} s")
    if q.exception() is not None:
        raise q.exception()
    return q


def backfill(messages: DataFrame, sink: BronzeSink, files_per_batch: int = 64, first_epoch: int = 0) -> int:
    """Ingest an archive of messages through ``sink`` in bounded micro-batches.

    The archive is split by input file, ``files_per_batch`` files at a time, so
    each persisted batch stays bounded however large the archive is; filters on
    ``messages`` are kept.  The sink's record-level anti join makes a re-run
    after a failure safe.  Returns the number of micro-batches.
    """
    jvm = messages.sparkSession.sparkContext._jvm
    # Hadoop's Path spelling, which is the one the _metadata column carries.
    files = sorted(jvm.org.apache.hadoop.fs.Path(f).toString() for f in messages.inputFiles())
    path = F.col("_metadata.file_path")
    for i in range(0, max(len(files), 1), files_per_batch):
        chunk = files[i : i + files_per_batch]
        sink(messages.where(path.isin(chunk)) if len(files) > files_per_batch else messages, first_epoch + i // files_per_batch)
    return max(1, -(-len(files) // files_per_batch))


def batch_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Per-micro-batch counts with ``batch_seq`` 0, 1, 2, ... in processing order."""
    from tillflow.operators.ranking import with_global_position

    rep = spark.read.parquet(report_dir).where(F.col("records_in") > 0)
    ranked = with_global_position(rep, [F.col("epoch").asc()], row_number_col="_pos")
    return ranked.select(
        (F.col("_pos") - 1).cast("long").alias("batch_seq"),
        F.col("records_in").cast("long"),
        F.col("valid_rows").cast("long"),
        F.col("invalid_rows").cast("long"),
    )


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read a Bronze (or dead-letter) table, tolerating columns added over time.

    A table that no micro-batch has written to yet is empty.
    """
    if not has_data_files(spark, bronze_dir):
        nothing = spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
        return bronze_rows(nothing, F.col("kafka_timestamp"), "")
    return spark.read.option("mergeSchema", "true").parquet(bronze_dir)
