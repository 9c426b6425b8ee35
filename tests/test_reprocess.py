"""Rebuilding chosen dates, and loading only what is new."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tillflow.operators import clean, star
from tillflow.plans import loads, refresh
from tillflow.plans.reprocess import reprocess_dates
from tillflow.schemas import ENVELOPE, FACT_COLUMNS, SILVER_COLUMNS
from tillflow.session import ensure_utc, run_dir
from tillflow.sources.files import write_partitioned
from tillflow.streaming.ingest import BronzeSink, bronze_rows, read_bronze

T0 = dt.datetime(2025, 6, 1, 12)
NOW = dt.datetime(2025, 7, 1)


def made_message(order: str, day: str | None, offset: int, **fields) -> tuple:
    """A made-up sale; later offsets arrive later."""
    sale = {"order_id": order, "store_id": "S", "product_id": "P", "quantity": 2, "unit_price": 3.5, "transaction_timestamp": day and f"{day}T10:00:00"} | fields
    return b"S", json.dumps(sale).encode(), "sales", 0, offset, T0 + dt.timedelta(minutes=offset)


def rows_of(df, columns) -> list:
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def files_in(path: str) -> dict[str, int]:
    held = [os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in held}


def test_other_dates_stay_untouched(spark):
    ensure_utc(spark)
    rows = [made_message(f"o{i}", day, i) for i, day in enumerate(["2025-06-01", "2025-06-01", "2025-06-02", "2025-06-03", "2025-06-04", None])]
    rows += [made_message("o0", "2025-06-03", 20), made_message("o4", "2025-06-02", 21, quantity=9)]  # later messages move nothing
    bronze = bronze_rows(spark.createDataFrame(rows, ENVELOPE), F.col("kafka_timestamp"))
    base = run_dir(spark, "test_reprocess")
    silver = clean.to_silver(bronze, NOW)
    faulty = silver.withColumn("total_amount", F.lit(0.0))
    # one order stands on a day of the range on which nothing was sold
    faulty = faulty.unionByName(faulty.where("order_id = 'o1'").withColumn("order_id", F.lit("ghost")).withColumn("transaction_date", F.lit(dt.date(2025, 5, 31))))
    write_partitioned(faulty, f"{base}/silver", "transaction_date", ["order_id"])
    write_partitioned(loads.stamped_fact(faulty, NOW), f"{base}/fact", "date_key", ["store_key", "sale_key"])
    before = files_in(base)
    for _ in range(2):
        reprocess_dates(spark, bronze, f"{base}/silver", f"{base}/fact", dt.date(2025, 5, 30), dt.date(2025, 6, 2), NOW)
        total = F.when(F.col("transaction_date").between("2025-05-30", "2025-06-02"), F.col("total_amount")).otherwise(0.0)
        want = silver.withColumn("total_amount", total)
        assert rows_of(spark.read.parquet(f"{base}/silver"), SILVER_COLUMNS) == rows_of(want, SILVER_COLUMNS)
        assert rows_of(spark.read.parquet(f"{base}/fact"), FACT_COLUMNS) == rows_of(star.fact_sales(want), FACT_COLUMNS)
    now = files_in(base)
    kept = [f for f in before if not any(day in f for day in ("2025-05-31", "2025-06-01", "2025-06-02", "20250531", "20250601", "20250602"))]
    assert len(kept) == 6 and all(now[f] == before[f] for f in kept)


def test_only_new_bronze_rows_are_cleaned(spark, monkeypatch):
    ensure_utc(spark)
    wh = refresh.Warehouse(run_dir(spark, "test_loads"))
    cleaned = []
    to_silver = clean.to_silver
    monkeypatch.setattr(clean, "to_silver", lambda rows, at: cleaned.append(rows.count()) or to_silver(rows, at))
    messages = [made_message(f"o{i}", f"2025-06-{i % 28 + 1:02d}", i) for i in range(40)]

    def run(rows):
        BronzeSink(wh.bronze, wh.dead_letter, wh.ingest_report, broker_time=True)(spark.createDataFrame(rows, ENVELOPE), 0)
        return loads.carry_new_sales(spark, wh, NOW)

    assert run(messages) > 0 and cleaned == [40]
    assert run(messages) == 0 and cleaned == [40]
    more = [made_message("o3", "2025-06-30", 50, product_name="other"), made_message("new", "2025-06-30", 51)]
    assert run(messages + more) > 0 and cleaned == [40, 2]
    want = to_silver(read_bronze(spark, wh.bronze), NOW)
    assert rows_of(spark.read.parquet(wh.silver), SILVER_COLUMNS) == rows_of(want, SILVER_COLUMNS)
    assert rows_of(spark.read.parquet(wh.fact_sales), FACT_COLUMNS) == rows_of(star.fact_sales(want), FACT_COLUMNS)
    newest = star.latest_products(loads.newest_sales(spark, wh, "products"), ("order_id",))
    assert rows_of(newest, newest.columns) == rows_of(star.latest_products(want, ("order_id",)), newest.columns)


def test_stopped_load_is_finished(spark, monkeypatch):
    ensure_utc(spark)
    wh = refresh.Warehouse(run_dir(spark, "test_stopped"))
    BronzeSink(wh.bronze, wh.dead_letter, wh.ingest_report, broker_time=True)(spark.createDataFrame([made_message(f"o{i}", "2025-06-01", i) for i in range(9)], ENVELOPE), 0)

    def stop(df, path, *rest):
        if path == wh.fact_sales:
            raise RuntimeError("stopped")
        write_partitioned(df, path, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(loads, "write_partitioned", stop)
        try:
            loads.carry_new_sales(spark, wh, NOW)
        except RuntimeError:
            pass
    assert spark.read.parquet(wh.silver).count() == 9
    loads.carry_new_sales(spark, wh, NOW)
    assert spark.read.parquet(wh.silver).count() == spark.read.parquet(wh.fact_sales).count() == 9


def test_micro_batch_opens_only_overlapping_files(spark):
    ensure_utc(spark)
    base = run_dir(spark, "test_ledger")
    batch = lambda offsets: spark.createDataFrame([made_message(f"o{i}", "2025-06-01", i) for i in offsets], ENVELOPE).coalesce(1)
    sink = lambda: BronzeSink(f"{base}/bronze", f"{base}/dead", f"{base}/report", broker_time=True)
    first = sink()
    first(batch(range(10)), 0)
    first(batch(range(10, 20)), 1)
    again = sink()  # as after a restart
    again(batch(range(15, 30)), 2)
    again(batch(range(20, 30)), 3)
    assert read_bronze(spark, f"{base}/bronze").count() == 30
    ranges = lambda lo, hi: [{"source_topic": "sales", "kafka_partition": 0, "lo": lo, "hi": hi}]
    held = lambda lo, hi: sorted(r[0] for p in again.ledger.overlapping(spark, ranges(lo, hi)) for r in spark.read.parquet(p).select("kafka_offset").collect())
    assert held(3, 4) == list(range(10)) and held(12, 22) == list(range(10, 30)) and held(30, 99) == []
    # a file that isn't needed may even be unreadable: this one is spoilt on purpose
    (path,) = again.ledger.overlapping(spark, ranges(0, 5))
    with open(path.removeprefix("file:").replace("///", "/"), "wb") as f:
        f.write(b"spoilt for the test")
    again(batch(range(25, 40)), 4)
    assert sum(1 for _ in files_in(f"{base}/bronze")) == 4
