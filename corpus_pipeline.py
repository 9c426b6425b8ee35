"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on everything the stage before it kept, and
returns the columns of documents; the last one returns the pieces of full sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.mixing import mix_stage
from tillflow.llm.packing import pack_stage
from tillflow.llm.secret_scan import mask_secrets
from tillflow.llm.shingle_join import keep_one_of_each
from tillflow.llm.storage import stored
from tillflow.llm.toxicity import drop_toxic
from tillflow.session import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mixing", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents through all stages, storing what each one returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
