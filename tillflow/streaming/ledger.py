"""Which offsets each stored file of messages holds.

A micro-batch must find the records that are stored already.  The ledger notes per file the offset range of
each topic partition, so only files that overlap the batch are opened, however many there are.  Every file is
read once to note it; one that a stopped run left unnoted is caught up with by the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import complete_children, path_exists

KEY_SCHEMA = "source_topic string, kafka_partition int, kafka_offset bigint"
ENTRY_SCHEMA = "file string, source_topic string, kafka_partition int, lo long, hi long"


class OffsetLedger:
    """The offset ranges of all files in some flat Parquet folders, kept in ``ledger_dir``.

    The driver holds one entry per file and topic partition, as it holds the folders' file lists.  One process
    at a time may write.
    """

    def __init__(self, ledger_dir: str, tables: list[str]):
        self.ledger_dir, self.tables = ledger_dir, tables
        self._entries: dict[str, list[tuple[str, int, int, int]]] | None = None
        self._written = ""

    def _note(self, spark: SparkSession, rows: list[tuple]) -> None:
        for file, *entry in rows:
            ranges = self._entries.setdefault(file, [])
            if entry[0] is not None:
                ranges.append(tuple(entry))
        spark.createDataFrame(rows, ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(self._written)

    def _load(self, spark: SparkSession) -> None:
        """Read the newest ledger and go on in a new one, which starts as a single file."""
        self._entries = {}
        held = complete_children(spark, self.ledger_dir)
        rows = [tuple(r) for r in spark.read.schema(ENTRY_SCHEMA).parquet(held[-1]).collect()] if held else []
        number = int(held[-1].rsplit("/", 1)[-1]) + 1 if held else 0
        self._written = f"{self.ledger_dir}/{number:08d}"
        if rows:
            self._note(spark, rows)

    def files(self, spark: SparkSession) -> dict[str, str]:
        """Path of each stored file by its name; new ones are noted."""
        if self._entries is None:
            self._load(spark)
        paths = {}
        for table in self.tables:
            if path_exists(spark, f"{table}/_SUCCESS"):
                paths |= {p.rsplit("/", 1)[-1]: p for p in spark.read.schema(KEY_SCHEMA).parquet(table).inputFiles()}
        new = paths.keys() - self._entries.keys()
        if new:
            ranges = (
                spark.read.schema(KEY_SCHEMA).parquet(*(paths[name] for name in new))
                .groupBy(F.col("_metadata.file_name").alias("file"), "source_topic", "kafka_partition")
                .agg(F.min("kafka_offset"), F.max("kafka_offset")).collect()
            )
            rows = [tuple(r) for r in ranges]
            self._note(spark, rows + [(name, None, None, None, None) for name in new - {r[0] for r in rows}])
        return paths

    def overlapping(self, spark: SparkSession, ranges: list) -> list[str]:
        """Files that may hold records of ``ranges`` (source_topic, kafka_partition, lo, hi)."""
        wanted = {(r["source_topic"], r["kafka_partition"]): (r["lo"], r["hi"]) for r in ranges}
        none = (1, 0)
        meets = lambda topic, part, lo, hi: lo <= wanted.get((topic, part), none)[1] and hi >= wanted.get((topic, part), none)[0]
        return sorted(path for name, path in self.files(spark).items() if any(meets(*entry) for entry in self._entries[name]))

    def stored_keys(self, spark: SparkSession, ranges: list) -> DataFrame | None:
        """Keys of the stored records in files that overlap ``ranges``; None without such files."""
        paths = self.overlapping(spark, ranges)
        return spark.read.schema(KEY_SCHEMA).parquet(*paths) if paths else None
