"""Decoding of stream messages into parsed sale rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.keys import record_hash
from tillflow.schemas import BRONZE_COLUMNS, ENVELOPE_COLUMNS, SALE_EVENT, SALE_FIELDS


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Name the envelope columns and decode key and value as UTF-8 text."""
    return messages.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("raw_json"),
        F.col("topic").alias("source_topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def sale_object(text: Column, schema) -> Column:
    """``text`` read as exactly one JSON object; NULL when more, less or anything else stands there.

    Spark's parser stops after the first value, so the text must also be the only element of an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone, F.from_json(text, schema, {"allowNonNumericNumbers": "false"}))


def parse_payload(decoded: DataFrame) -> DataFrame:
    """Parse ``raw_json`` against the fixed 17-field sale schema.

    Fields are matched by exact name; a field with a value of the wrong type is
    NULL on its own; NULL or malformed JSON gives all fields NULL.  Unknown
    fields are ignored and survive only in ``raw_json``.
    """
    parsed = sale_object(F.col("raw_json"), SALE_EVENT)
    return decoded.select(*ENVELOPE_COLUMNS, parsed.alias("_p")).select(
        *ENVELOPE_COLUMNS, *[F.col(f"_p.{f}").alias(f) for f in SALE_FIELDS]
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Envelope decoding and payload parsing: one row per message, copies included."""
    return parse_payload(decode_envelope(messages))


def add_lineage(parsed: DataFrame, ingestion_time, batch_id, source_system: str = "kafka") -> DataFrame:
    """Add Bronze lineage: ingestion time, batch id, source system and the row hash.

    ``row_hash`` is SHA-256 of order, product and store id and the raw event
    time text joined by '||', NULL parts skipped.
    """
    return parsed.select(
        *ENVELOPE_COLUMNS,
        *SALE_FIELDS,
        ingestion_time.cast("timestamp").alias("ingestion_timestamp"),
        batch_id.cast("string").alias("batch_id"),
        F.lit(source_system).alias("source_system"),
        record_hash().alias("row_hash"),
    ).select(*BRONZE_COLUMNS)

