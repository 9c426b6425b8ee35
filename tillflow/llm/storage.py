"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillflow.session import run_dir

#: Folders written by this process, by the table that reads them.
_WRITTEN: dict[int, tuple[DataFrame, str]] = {}


#: For rows of megabytes: Parquet buffers 100 rows before it looks at their size, and keeps the extremes of each column.
WIDE_ROWS = {"parquet.block.row.count.limit": "1", "parquet.column.statistics.enabled": "false"}


def stored(df: DataFrame, name: str, wide: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later steps see the same rows whatever happens to the tasks that made them.
    Tasks write and read ``wide`` rows one at a time, so their memory doesn't grow with the table.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").options(**WIDE_ROWS if wide else {}).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[id(table)] = table, path
    return table


def reloaded(model: PipelineModel) -> PipelineModel:
    """The fitted model as read back from the shared folder.

    A model fresh from its training holds on to the session, and tasks can't be sent one that does.
    """
    path = run_dir(SparkSession.active(), "model")
    model.save(path)
    return PipelineModel.load(path)


def discard(*tables: DataFrame) -> None:
    """Delete the folders of tables made by ``stored`` once nothing reads them any more."""
    for table in tables:
        _, path = _WRITTEN.pop(id(table))
        jvm = table.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
