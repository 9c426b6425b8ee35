"""Layer tables and seed files on shared storage.

Writers lay data out for the reads that follow.  Partitioned and clustered
writes range-partition on (layout column, tie-break), so a hot day or store
spreads over several balanced tasks while each file still covers a narrow
key range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def laid_out(df: DataFrame, *by) -> DataFrame:
    """Rows dealt to tasks by ranges of ``by``, and in that order within each."""
    return df.repartitionByRange(*by).sortWithinPartitions(*by)


def write_partitioned(df: DataFrame, path: str, partition_col: str, tie_break: list[str], mode: str = "append") -> None:
    """Write one folder per value of ``partition_col`` (NULL in its own folder)."""
    (
        df.repartitionByRange(F.col(partition_col), *[F.col(c) for c in tie_break])
        .sortWithinPartitions(partition_col, *tie_break)
        .write.mode(mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str, tie_break: list[str], emptied: list) -> None:
    """Replace only the partitions that ``df`` has rows for, and leave those in ``emptied`` without rows."""
    (
        df.repartitionByRange(F.col(partition_col), *[F.col(c) for c in tie_break])
        .sortWithinPartitions(partition_col, *tie_break)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    for value in emptied:
        df.drop(partition_col).where("false").write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def read_partitioned(spark: SparkSession, path: str, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Read a partitioned table back in its declared column order and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(types[c]) if c in types else F.col(c) for c in columns])


def write_clustered(df: DataFrame, path: str, cluster_by: list[str], mode: str = "overwrite") -> None:
    """Write rows grouped and ordered by ``cluster_by`` so that range filters skip files.

    Range partitioning gives each file a narrow, little-overlapping slice of
    the leading key; sorting inside files tightens row-group statistics.
    """
    (
        df.repartitionByRange(*[F.col(c) for c in cluster_by])
        .sortWithinPartitions(*cluster_by)
        .write.mode(mode)
        .parquet(path)
    )


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole table.  ``df`` must not be read from ``path`` itself."""
    df.write.mode("overwrite").parquet(path)


# CSV options that round-trip text exactly: spaces kept, RFC 4180 quoting,
# NULL as an empty field and the empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV that :func:`read_csv_seed` reads back unchanged."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with a declared schema (seed master lists)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "PERMISSIVE").csv(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files each holding one top-level JSON array: one row per element.

    A JSON array file is one record to the reader, so each file is read whole
    by one task; export files are bounded by their producer.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .json(path)
    )
