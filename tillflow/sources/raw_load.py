"""Bulk and incremental loading of staged export files into the typed raw table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.parse import EXPORT_TIME_PATTERN, parse_utc_time, strict_double, strict_int
from tillflow.schemas import LANDED_SALE, RAW_COLUMNS
from tillflow.session import has_data_files

log = logging.getLogger(__name__)

SOURCE_SYSTEM = "kafka"

_TYPED = {
    "quantity": strict_int,
    "unit_price": strict_double,
    "total_amount": strict_double,
    "transaction_timestamp": lambda c: parse_utc_time(c, EXPORT_TIME_PATTERN),
}


def cast_failed(landed: DataFrame) -> DataFrame:
    """Flag ``_cast_failed``: some non-NULL text whose cast gives NULL (an empty text fails)."""
    failed = F.lit(False)
    for name, parse in _TYPED.items():
        failed = failed | (F.col(name).isNotNull() & parse(F.col(name)).isNull())
    return landed.withColumn("_cast_failed", failed)


def cast_landed(flagged: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Typed raw columns; strings copied unchanged, lineage (``source_file``, ``file_row``) kept."""
    stamp = F.lit(loaded_at).cast("timestamp")
    return flagged.withColumns(
        {
            **{name: parse(F.col(name)) for name, parse in _TYPED.items()},
            "ingestion_timestamp": stamp,
            "_loaded_at": stamp,
            "source_system": F.lit(SOURCE_SYSTEM),
        }
    )


def bulk_load(landed: DataFrame, loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, skipped rows).

    A row with any failed cast is skipped whole; repeated rows stay.  Loaded
    rows carry the raw table's columns plus ``source_file`` and ``file_row``;
    skipped rows keep their original text, with their file, for inspection.
    """
    flagged = cast_failed(landed)
    loaded = cast_landed(flagged.where(~F.col("_cast_failed")), loaded_at).select(*RAW_COLUMNS, "source_file", "file_row")
    skipped = flagged.where(F.col("_cast_failed")).drop("_cast_failed")
    return loaded, skipped


def raw_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of a raw table written by :class:`FileAutoIngest` (load partitions dropped)."""
    return spark.read.parquet(raw_dir).drop("epoch")


class FileAutoIngest:
    """``foreachBatch`` loader: each record of each staged file is loaded exactly once.

    A record is a row number in a named export file.  A file may come in several parts, and be
    staged again whole or in part: a micro-batch keeps one copy of each record and drops those that earlier
    ones have read.  Its raw rows and its loaded-file records are
    written to the micro-batch's own ``epoch=`` partition with overwrite, so
    a re-run after a failure replaces rather than repeats its output.
    """

    def __init__(self, raw_dir: str, loaded_dir: str, skipped_dir: str, loaded_at: dt.datetime | None = None):
        self.raw_dir = raw_dir
        self.loaded_dir = loaded_dir
        self.skipped_dir = skipped_dir
        self.loaded_at = loaded_at

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        loaded_at = self.loaded_at or dt.datetime.now(dt.timezone.utc)
        record = ["source_file", "file_row"]
        files = batch.dropDuplicates(record)
        if has_data_files(spark, self.loaded_dir):
            again = spark.read.parquet(self.loaded_dir).where(F.col("epoch") != int(epoch_id)).select("source_file").distinct()
            for path in (self.raw_dir, self.skipped_dir):
                if has_data_files(spark, path):
                    done = spark.read.parquet(path).where(F.col("epoch") != int(epoch_id)).select(*record)
                    files = files.join(done.join(again, "source_file", "left_semi"), record, "left_anti")
        files = files.coalesce(max(1, batch.rdd.getNumPartitions())).cache()  # no more output files than the input has parts
        try:
            names = files.select("source_file", "_path").distinct()
            if names.isEmpty():
                return
            loaded, skipped = bulk_load(files.drop("_path"), loaded_at)
            part = f"epoch={int(epoch_id)}"
            loaded.write.mode("overwrite").parquet(f"{self.raw_dir}/{part}")
            skipped.write.mode("overwrite").parquet(f"{self.skipped_dir}/{part}")
            names.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")).write.mode("overwrite").parquet(
                f"{self.loaded_dir}/{part}"
            )
            log.info("load batch %s written", epoch_id)
        finally:
            files.unpersist()


def start_auto_ingest(
    spark: SparkSession,
    stage_dir: str,
    loader: FileAutoIngest,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream newly staged export files (Parquet) into the raw table.

    ``max_bytes_per_trigger`` bounds a micro-batch by the size of its files instead of their number, so
    a backlog of many small files takes few micro-batches.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    source = (
        spark.readStream.schema(LANDED_SALE)
        .option(limit[0], int(limit[1]))
        .option("recursiveFileLookup", "true")
        .parquet(stage_dir)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    writer = source.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
