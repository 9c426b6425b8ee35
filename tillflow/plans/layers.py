"""Every layer built from the input tables, once per input snapshot.

``Layers`` builds Bronze, Silver and the star schema from the input tables.
Each layer is written once to the shared folder, under a key of the input
files' paths, sizes and modification times, and later jobs read the stored
table: reports scan the compact star instead of re-parsing every message,
and the lineage of each job starts at a durable table.  ``stored=False``
keeps everything as one lazy plan instead.  Bronze here is the archive
backfill view of the stream: each message's broker append time is its
ingestion time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import inspect
import sys
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions import keys, money, parse, text
from tillflow.operators import clean, star
from tillflow.session import complete_children, ensure_utc, read_table, shared_dir
from tillflow.sources import envelope, raw_load
from tillflow.sources.raw_load import bulk_load
from tillflow.streaming import ingest
from tillflow.streaming.ingest import bronze_batch, bronze_rows, valid_rows

BATCH_RUN_ID = "backfill"

INPUT_TABLES = ("sale_messages", "landed_sales")


@cache
def definition_version() -> str:
    """Key of the code that defines the layers: when it changes, stored layers are rebuilt."""
    modules = (sys.modules[__name__], schemas, keys, money, parse, text, clean, star, envelope, raw_load, ingest)
    return hashlib.sha256("".join(map(inspect.getsource, modules)).encode()).hexdigest()


def input_signature(spark: SparkSession, tables_dir: str) -> str:
    """Key of an input snapshot: paths, sizes and modification times of the input files."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [definition_version()]
    for name in INPUT_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        parts.append(str(fs.makeQualified(p)))
        if fs.exists(p):
            it = fs.listFiles(p, True)
            while it.hasNext():
                st = it.next()
                parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


@dataclass
class Layers:
    spark: SparkSession
    tables_dir: str
    run_date: dt.date | None = None
    stored: bool = True
    _as_of: dt.datetime | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    @cached_property
    def store_dir(self) -> str:
        return f"{shared_dir(self.spark)}/tillflow/layers/{input_signature(self.spark, self.tables_dir)}"

    def stored_layer(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The layer ``name``: built and written once per input snapshot, then read back.

        Each session writes to a folder of its own, and only complete ones are read, so sessions
        that build a layer at the same time don't disturb each other.
        """
        if not self.stored:
            return build()
        complete = complete_children(self.spark, f"{self.store_dir}/{name}")
        if complete:
            return self.spark.read.parquet(complete[0])
        path = f"{self.store_dir}/{name}/{uuid.uuid4().hex}"
        build().write.option("compression", "zstd").parquet(path)  # halves the hashes, which snappy can't
        return self.spark.read.parquet(path)

    # --------------------------------------------------------------- inputs
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("sale_messages")

    @cached_property
    def landed(self) -> DataFrame:
        return self.table("landed_sales")

    @property
    def as_of(self) -> dt.datetime:
        """The stream's 'now': the newest broker append time, stored once per snapshot."""
        if self._as_of is None:
            newest = self.stored_layer("as_of", lambda: self.messages.agg(F.max("timestamp").alias("as_of"))).first()[0]
            self._as_of = (newest or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None)
        return self._as_of

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    # --------------------------------------------------------------- stream path
    @cached_property
    def bronze_all_rows(self) -> DataFrame:
        """Every message with lineage, copies included."""
        return bronze_rows(self.messages, F.col("kafka_timestamp"), BATCH_RUN_ID)

    @cached_property
    def bronze_and_dead(self) -> tuple[DataFrame, DataFrame]:
        return bronze_batch(self.messages, F.col("kafka_timestamp"), BATCH_RUN_ID)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze: one row per distinct record with an order id."""
        return self.stored_layer("bronze", lambda: self.bronze_and_dead[0])

    @cached_property
    def dead_letter(self) -> DataFrame:
        return self.stored_layer("dead_letter", lambda: self.bronze_and_dead[1])

    @cached_property
    def silver(self) -> DataFrame:
        # Exact copies tie on every dedup ordering column, so deduplicating the
        # valid rows directly saves the shuffle that removes copies first.
        return self.stored_layer("silver", lambda: clean.to_silver(valid_rows(self.bronze_all_rows), self.as_of))

    @cached_property
    def fact(self) -> DataFrame:
        # Every file is in order of date and store, so date-bounded reports skip most of its pages.  Sorting comes
        # before the keys are hashed, while rows are narrow, and nothing is shuffled.
        return self.stored_layer("fact_sales", lambda: star.fact_sales(self.silver.sortWithinPartitions("transaction_date", "store_id")))

    @cached_property
    def dim_store(self) -> DataFrame:
        return self.stored_layer("dim_store", lambda: star.dim_store(star.latest_stores(self.silver)))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.calendar(self.spark)

    @cached_property
    def dim_product(self) -> DataFrame:
        """Current product versions: one history run over all of Silver."""
        run = self.run_date or self.as_of_date
        build = lambda: star.scd2_apply(star.empty_history(self.spark), star.latest_products(self.silver, ("order_id",)), run)
        return self.stored_layer(f"dim_product_{run:%Y%m%d}", build)

    # --------------------------------------------------------------- SQL path
    @cached_property
    def raw(self) -> DataFrame:
        """Typed raw rows of the staged exports, with their file lineage."""
        return bulk_load(self.landed, self.as_of_staged)[0]

    @cached_property
    def as_of_staged(self) -> dt.datetime:
        """Load time of the staged exports: the newest valid staged sale time."""
        from tillflow.functions.parse import EXPORT_TIME_PATTERN, parse_utc_time

        newest = self.landed.agg(F.max(parse_utc_time(F.col("transaction_timestamp"), EXPORT_TIME_PATTERN))).first()[0]
        return (newest or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None)

    @cached_property
    def staged_lineage(self) -> DataFrame:
        return clean.stage_transactions(self.raw, keep_lineage=True)

    @property
    def staged(self) -> DataFrame:
        return self.staged_lineage.drop("source_file", "file_row")

    @cached_property
    def staged_products(self) -> DataFrame:
        return star.latest_products(self.staged)

    @cached_property
    def staged_stores(self) -> DataFrame:
        return star.dim_store(star.latest_stores(self.staged))
