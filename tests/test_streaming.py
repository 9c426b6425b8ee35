"""Stream ingest laws on a small made-up message set: routing, replay, restart, rate limit."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tillflow.schemas import ENVELOPE, RECORD_KEY
from tillflow.streaming import ingest
from tillflow.streaming.ingest import BronzeSink, read_bronze

T0 = dt.datetime(2025, 5, 1, 8, 0, 0)


def _messages(spark, n=60):
    rows = []
    for i in range(n):
        part, off = i % 3, i // 3
        if i % 10 == 0:
            value = None
        elif i % 10 == 1:
            value = b'{"order_id": "cut'
        else:
            value = json.dumps({"order_id": f"o{i % 40}", "store_id": f"STR-{part}", "quantity": i}).encode()
        rows.append((f"STR-{part}".encode(), value, "sales", part, off, T0 + dt.timedelta(seconds=i)))
    rows += rows[:5]  # exact redelivered copies
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.fixture()
def dirs():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return {k: f"{base}/{k}" for k in ("landing", "bronze", "dead", "report", "ckpt")}


def _keys(spark, path):
    return sorted(tuple(r) for r in read_bronze(spark, path).select(*RECORD_KEY).collect())


def _distinct_keys(msgs):
    return sorted((r["topic"], r["partition"], r["offset"]) for r in msgs.select("topic", "partition", "offset").distinct().collect())


def test_records_are_parsed_once_and_known_ones_not_at_all(spark, dirs, monkeypatch):
    """Only new records reach the full parse, whose results aren't kept, also where a batch overlaps stored records."""
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        parsed.add(1)
        return text

    rows = ingest.bronze_rows
    monkeypatch.setattr(ingest, "bronze_rows", lambda m, *more: rows(m.withColumn("value", counted(F.col("value").cast("string")).cast("binary")), *more))
    msgs, sink = _messages(spark, 90), BronzeSink(dirs["bronze"], dirs["dead"], dirs["report"])
    sink(msgs.where("offset < 20"), 0)
    assert parsed.value == 60
    sink(msgs, 1)
    assert parsed.value == 90
    sink(msgs, 2)
    assert parsed.value == 90
    assert sorted(_keys(spark, dirs["bronze"]) + _keys(spark, dirs["dead"])) == _distinct_keys(msgs)
