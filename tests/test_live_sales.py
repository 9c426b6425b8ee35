"""Live hourly sales against one batch computation, for messages in any order and micro-batches of any size."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tillflow.operators import clean
from tillflow.schemas import ENVELOPE
from tillflow.session import ensure_utc
from tillflow.streaming.ingest import bronze_rows, read_message_files, valid_rows
from tillflow.streaming.live_sales import LiveSales, first_messages, read_live_sales, start_live_sales, store_hours

T0 = dt.datetime(2025, 5, 1, 8)


def made_messages(rng: random.Random, n: int) -> list[tuple]:
    """Made-up sales of which many orders have several messages with other stores, hours and amounts."""
    rows = []
    for i in range(n):
        sale = {"order_id": f"o{rng.randrange(n // 2)}", "store_id": rng.choice(["A", "B", None]), "quantity": rng.randint(-2, 5),
                "total_amount": rng.randint(-500, 9999) / 100, "transaction_timestamp": rng.choice([None, "bad", *(f"2025-05-0{d}T{h:02d}:15:00" for d in (1, 2) for h in (1, 2, 3))])}
        rows.append((b"k", None if i % 17 == 0 else json.dumps(sale).encode(), "sales", i % 3, i // 3, T0 + dt.timedelta(seconds=rng.randrange(50))))
    return rows + rng.sample(rows, n // 10)


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_restarts(spark, seed):
    ensure_utc(spark)
    rng, base = random.Random(seed), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = made_messages(rng, 240)
    rng.shuffle(rows)
    want = rows_of(store_hours(clean.to_silver(valid_rows(bronze_rows(spark.createDataFrame(rows, ENVELOPE), F.col("kafka_timestamp"))))))
    size = len(rows) // 3 + 1
    for i in range(0, len(rows), size):  # each part lands while the stream is stopped
        spark.createDataFrame(rows[i : i + size], ENVELOPE).coalesce(2).write.mode("append").parquet(f"{base}/landing")
        query = start_live_sales(read_message_files(spark, f"{base}/landing", 1), f"{base}/live", f"{base}/checkpoint", available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    assert rows_of(read_live_sales(spark, f"{base}/live")) == want


def test_repeated_micro_batches_and_folding(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live = LiveSales(f"{base}/live", fold_every=2)
    sale = lambda order, amount: (b"k", json.dumps({"order_id": order, "store_id": "A", "quantity": 1, "total_amount": amount, "transaction_timestamp": "2025-05-01T01:00:00"}).encode(), "s", 0, 0, T0)
    for epoch in range(5):
        batch = first_messages(spark.createDataFrame([sale(f"o{epoch}", 0.1), sale(f"p{epoch}", 0.2)], ENVELOPE))
        for _ in range(2):  # as after a stop before the micro-batch was committed
            live(batch, epoch)
    assert rows_of(read_live_sales(spark, f"{base}/live")) == [("A", dt.datetime(2025, 5, 1, 1), 10, 10, 1.5)]
