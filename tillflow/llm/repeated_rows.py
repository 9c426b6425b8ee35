"""Rows of a documents table that repeat or can't be told apart by an id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.llm.storage import stored


def by_id(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with a doc_id, one of those that repeat both doc_id and text, and all rows without a doc_id."""
    named = docs.where("doc_id is not null")
    # stored, so its size is known and texts are shuffled only where ids repeat
    repeated = stored(named.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    again = named.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.join(repeated, "doc_id", "left_anti").unionByName(again), docs.where("doc_id is null")
