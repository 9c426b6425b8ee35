"""Insert-only merges into stored tables.

A merge appends the source rows whose key is not yet in the target and never
updates an existing row: the first write of a key wins.  Only the key columns
of the target are read, and the anti join spans every partition of the
target, because a repeated key can carry another date.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import has_data_files
from tillflow.sources.files import write_partitioned


def _match(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = functools.reduce(operator.and_, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how)


def unseen(source: DataFrame, target_keys: DataFrame | None, keys: list[str]) -> DataFrame:
    """Source rows whose key (NULL-safe) is absent from ``target_keys``.

    The target keys are first semi-joined with the source keys.  A new load is
    small next to the table it enters, so adaptive execution can broadcast its
    keys and stream the target without shuffling it; only the keys that
    already exist then meet the source in the anti join.  A large load falls
    back to a sort-merge join.
    """
    if target_keys is None:
        return source
    hits = _match(target_keys.select(*keys), source.select(*keys), keys, "left_semi")
    return _match(source, hits, keys, "left_anti")


def insert_new(
    spark: SparkSession,
    source: DataFrame,
    target_dir: str,
    keys: list[str],
    partition_col: str,
    tie_break: list[str],
) -> None:
    """Append ``source`` rows with unseen keys to a partitioned table; create it when absent.

    ``source`` must hold one row per key (deduplicate it first).  The keys that both hold are found first:
    mostly few, they are then broadcast, and whole source rows aren't shuffled to look them up.
    """
    if not has_data_files(spark, target_dir):
        write_partitioned(source, target_dir, partition_col, tie_break, mode="append")
        return
    known = _match(spark.read.parquet(target_dir).select(*keys), source.select(*keys), keys, "left_semi").persist()
    try:
        new = _match(source, known, keys, "left_anti") if known.count() else source
        write_partitioned(new, target_dir, partition_col, tie_break, mode="append")
    finally:
        known.unpersist()
