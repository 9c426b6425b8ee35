"""Edge cases of the operators on small hand-built rows (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tillflow.functions.keys import row_hash, surrogate_key
from tillflow.operators import anomaly, clean, quality, reports, star
from tillflow.operators.ranking import ntile_of, with_global_position
from tillflow.schemas import BRONZE_COLUMNS, ENVELOPE
from tillflow.sources.raw_load import bulk_load
from tillflow.streaming.ingest import bronze_batch

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def message(value, partition=0, offset=0, ts=T0, key="STR-00001", topic="sales"):
    raw = None if value is None else (value if isinstance(value, str) else json.dumps(value)).encode()
    return (key.encode() if key else None, raw, topic, partition, offset, ts)


def sale(**kw):
    base = {
        "order_id": "0b3c8a4e-1f2d-4c5b-9a6e-7d8f9a0b1c2d",
        "product_id": "SKU-000001",
        "product_name": "Kettle",
        "category": "Home & Garden",
        "quantity": 2,
        "unit_price": 10.0,
        "total_amount": 20.0,
        "store_id": "STR-00001",
        "store_name": "Main St",
        "region": "North",
        "state": "NY",
        "city": "Albany",
        "payment_method": "cash",
        "customer_segment": "regular",
        "transaction_timestamp": "2025-03-01T11:59:00.000001",
        "event_type": "purchase",
    }
    base.update(kw)
    return base


@pytest.fixture()
def bronze_of(spark):
    def build(messages):
        df = spark.createDataFrame(messages, ENVELOPE)
        return bronze_batch(df, F.col("kafka_timestamp"), "t")

    return build


def test_parse_routes_unreadable_messages_to_dead_letter(spark, bronze_of):
    msgs = [
        message(sale(), offset=1),
        message('{"order_id": "x", "quantity": "tw', offset=2),
        message(None, offset=3),
        message({"product_id": "SKU-1"}, offset=4),
        message("{}", offset=5),
        message(sale(order_id="b", quantity="two"), offset=6),
        message(sale(), offset=1),  # an exact redelivered copy
    ]
    bronze, dead = bronze_of(msgs)
    b = {r["kafka_offset"]: r for r in bronze.collect()}
    d = {r["kafka_offset"]: r for r in dead.collect()}
    assert sorted(b) == [1, 6] and sorted(d) == [2, 3, 4, 5]
    assert b[6]["quantity"] is None and b[6]["unit_price"] == 10.0
    assert d[3]["raw_json"] is None and d[2]["raw_json"].startswith('{"order_id"')
    assert all(d[o]["product_id"] is None for o in (2, 3, 5))


def test_escaped_and_raw_utf8_decode_alike(spark, bronze_of):
    raw = '{"order_id": "a", "product_name": "K\\u00f6nig"}'
    bronze, _ = bronze_of([message(raw, offset=1), message('{"order_id": "a", "product_name": "König"}', offset=2)])
    assert {r["product_name"] for r in bronze.collect()} == {"König"}


def test_row_hash_skips_nulls_and_surrogate_key_marks_them(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), (None, None)], "x string, y string")
    rows = df.select(row_hash("x", "y").alias("h"), surrogate_key("x", "y").alias("k")).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[0]["h"] == sha("a") == rows[1]["h"]
    assert rows[2]["h"] == sha("")
    assert rows[0]["k"] == sha("a||__NULL__") and rows[1]["k"] == sha("__NULL__||a")


def _bronze_rows(spark, rows):
    cols = {c: None for c in BRONZE_COLUMNS}
    data = [{**cols, **r} for r in rows]
    schema = (
        "kafka_key string, raw_json string, source_topic string, kafka_partition int, kafka_offset bigint, "
        "kafka_timestamp timestamp, order_id string, product_id string, product_name string, category string, "
        "quantity int, unit_price double, total_amount double, store_id string, store_name string, region string, "
        "state string, city string, payment_method string, customer_segment string, transaction_timestamp string, "
        "event_type string, _is_duplicate string, ingestion_timestamp timestamp, batch_id string, "
        "source_system string, row_hash string"
    )
    return spark.createDataFrame([tuple(d[c] for c in BRONZE_COLUMNS) for d in data], schema)


def test_fill_defaults(spark):
    df = _bronze_rows(
        spark,
        [
            {"kafka_offset": 1, "quantity": 3, "unit_price": 19.99},
            {"kafka_offset": 2, "unit_price": 5.0},
            {"kafka_offset": 3, "quantity": 2, "unit_price": 1.0, "total_amount": 99.0, "product_name": " "},
        ],
    )
    r = {x["kafka_offset"]: x for x in clean.fill_defaults(df).collect()}
    assert r[1]["product_name"] == "Unknown Product" and r[1]["category"] == "Uncategorized"
    assert r[1]["payment_method"] == "unknown" and r[1]["customer_segment"] == "unknown"
    assert r[1]["total_amount"] == pytest.approx(59.97)
    assert r[2]["quantity"] == 1 and r[2]["total_amount"] == 5.0
    assert r[3]["total_amount"] == 99.0 and r[3]["product_name"] == " "


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-01T11:59:00.123456", dt.datetime(2025, 3, 1, 11, 59, 0, 123456)),
        ("2025-03-01 11:59:00", dt.datetime(2025, 3, 1, 11, 59, 0)),
        ("2025-03-01T11:59:00Z", dt.datetime(2025, 3, 1, 11, 59, 0)),
        ("2025-03-01T11:59:00.5Z", dt.datetime(2025, 3, 1, 11, 59, 0, 500000)),
        ("01/03/2025 11:59", None),
        ("2025-03-01T11:59:00.1234567", None),
        ("2025-02-30T11:59:00", None),
        ("2025-03-01", None),
        ("garbage", None),
    ],
)
def test_standardize_event_time(spark, text, expected):
    df = _bronze_rows(spark, [{"transaction_timestamp": text, "category": "HOME & GARDEN", "payment_method": "  Credit_Card "}])
    r = clean.standardize(df).first()
    assert r["transaction_timestamp"] == expected
    assert r["transaction_date"] == (expected.date() if expected else None)
    assert r["category"] == "Home & Garden" and r["payment_method"] == "credit_card"


def test_blank_category_becomes_empty(spark):
    df = _bronze_rows(spark, [{"category": "   "}])
    assert clean.standardize(df).first()["category"] == ""


@pytest.mark.parametrize(
    "lag,late",
    [
        (dt.timedelta(minutes=30), True),
        (dt.timedelta(minutes=2), False),
        (dt.timedelta(seconds=300), False),
        (dt.timedelta(seconds=300, microseconds=900000), False),
        (dt.timedelta(seconds=301), True),
    ],
)
def test_flag_late_boundaries(spark, lag, late):
    ev = dt.datetime(2025, 3, 1, 12, 0, 0)
    df = spark.createDataFrame([(ev, ev + lag)], "transaction_timestamp timestamp, ingestion_timestamp timestamp")
    assert clean.flag_late(df).first()["is_late_arrival"] is late


def test_flag_late_null_time_is_false(spark):
    df = spark.createDataFrame([(None, T0)], "transaction_timestamp timestamp, ingestion_timestamp timestamp")
    assert clean.flag_late(df).first()["is_late_arrival"] is False


def test_dedup_keeps_first_arrival_with_offset_ties(spark):
    df = _bronze_rows(
        spark,
        [
            {"order_id": "a", "ingestion_timestamp": T0, "kafka_partition": 0, "kafka_offset": 1, "quantity": 1},
            {"order_id": "a", "ingestion_timestamp": T0 + dt.timedelta(1), "kafka_partition": 0, "kafka_offset": 0, "quantity": 2},
            {"order_id": "b", "ingestion_timestamp": T0, "kafka_partition": 0, "kafka_offset": 7, "quantity": 3},
            {"order_id": "b", "ingestion_timestamp": T0, "kafka_partition": 0, "kafka_offset": 3, "quantity": 4},
            {"order_id": "", "ingestion_timestamp": T0, "kafka_partition": 1, "kafka_offset": 9, "quantity": 5},
        ],
    )
    out = {r["order_id"]: r["quantity"] for r in clean.dedup_first(df).collect()}
    assert out == {"a": 1, "b": 4, "": 5}
    assert clean.dedup_first(clean.dedup_first(df)).count() == 3


def test_calendar(spark):
    cal = {r["full_date"]: r for r in star.calendar(spark).collect()}
    assert len(cal) == 4018
    sunday = cal[dt.date(2024, 6, 16)]
    assert sunday["day_of_week"] == 1 and sunday["is_weekend"] and sunday["day_name"] == "Sunday"
    assert cal[dt.date(2021, 1, 1)]["week_of_year"] == 53
    assert cal[dt.date(2024, 6, 15)]["date_key"] == 20240615 and cal[dt.date(2024, 6, 15)]["month_name"] == "June"
    short = {r["full_date"]: r for r in star.calendar(spark, short=True).collect()}
    s = short[dt.date(2024, 6, 16)]
    assert s["day_of_week"] == 0 and s["day_name"] == "Sun" and s["month_name"] == "Jun" and s["is_weekend"]
    assert not short[dt.date(2024, 6, 17)]["is_weekend"]


def _latest(spark, rows):
    return spark.createDataFrame(rows, "product_id string, product_name string, category string, current_unit_price double")


def test_scd2_versions_over_three_runs(spark):
    hist = star.empty_history(spark)
    for day, price in ((1, 10.0), (2, 12.0), (3, 10.0)):
        hist = star.scd2_apply(hist, _latest(spark, [("p", "Kettle", "Home", price)]), dt.date(2025, 1, day))
        hist = spark.createDataFrame(hist.collect(), hist.schema)
        assert hist.where("is_current").count() == 1
    rows = sorted(hist.collect(), key=lambda r: r["version"])
    assert [r["version"] for r in rows] == [1, 2, 3]
    assert len({r["product_version_key"] for r in rows}) == 3
    assert rows[0]["effective_to"] == rows[1]["effective_from"] == dt.date(2025, 1, 2)
    assert rows[2]["is_current"] and rows[2]["effective_to"] is None
    assert rows[0]["product_key"] == hashlib.sha256(b"p").hexdigest()
    assert rows[1]["product_version_key"] == hashlib.sha256(b"p||2").hexdigest()


def test_scd2_unchanged_and_absent_products_keep_their_row(spark):
    h1 = star.scd2_apply(star.empty_history(spark), _latest(spark, [("p", "A", None, 1.0), ("q", "B", "C", 2.0)]), dt.date(2025, 1, 1))
    h2 = star.scd2_apply(h1, _latest(spark, [("p", "A", None, 1.0)]), dt.date(2025, 2, 1))
    rows = h2.collect()
    assert len(rows) == 2 and all(r["is_current"] and r["version"] == 1 for r in rows)


def test_fact_date_keys(spark):
    silver = spark.createDataFrame(
        [("o1", dt.date(2024, 6, 15), dt.datetime(2024, 6, 15, 1, 2, 3, 450000)), ("o2", dt.date(2024, 1, 1), None), ("o3", None, None)],
        "order_id string, transaction_date date, transaction_timestamp timestamp",
    )
    for c, t in (("product_id", "string"), ("store_id", "string"), ("quantity", "int"), ("unit_price", "double"),
                 ("total_amount", "double"), ("payment_method", "string"), ("customer_segment", "string")):
        silver = silver.withColumn(c, F.lit(None).cast(t))
    f = {r["order_id"]: r for r in star.fact_sales(silver).collect()}
    assert f["o1"]["date_key"] == 20240615 and f["o2"]["date_key"] == 20240101 and f["o3"]["date_key"] is None
    assert f["o1"]["sale_key"] == hashlib.sha256(b"o1||2024-06-15 01:02:03.45").hexdigest()
    assert f["o2"]["sale_key"] == hashlib.sha256(b"o2||__NULL__").hexdigest()
    assert f["o1"]["store_key"] == hashlib.sha256(b"__NULL__").hexdigest()


def test_category_rank_keeps_ties_at_the_cut(spark):
    rows = [(f"p{i}", f"n{i}", "C", float(100 - i), 1) for i in range(9)] + [("t1", "t1", "C", 50.0, 1), ("t2", "t2", "C", 50.0, 1), ("z", "z", "C", 1.0, 1)]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string, total_revenue double, total_units long")
    out = reports.category_top_products(df).collect()
    assert len(out) == 11 and {r["product_id"] for r in out if r["category_rank"] == 10} == {"t1", "t2"}


def test_mom_growth_skips_missing_month(spark):
    df = spark.createDataFrame([("N", 2025, 1, 100.0), ("N", 2025, 3, 150.0)], "region string, year int, month int, total_revenue double")
    r = {x["month"]: x for x in reports.mom_growth(df).collect()}
    assert r[1]["prev_month"] is None and r[1]["mom_growth_pct"] is None
    assert r[3]["prev_month"] == 100.0 and r[3]["mom_growth_pct"] == 50.0


HISTORY = [40, 60] * 15  # mean 50, population deviation 10


def _counts(spark, last):
    start = dt.date(2025, 1, 1)
    rows = [(start + dt.timedelta(days=i), c) for i, c in enumerate(HISTORY + [last])]
    return spark.createDataFrame(rows, "d date, c long")


@pytest.mark.parametrize(
    "last,z,direction,severity",
    [(85, 3.5, "spike", "CRITICAL"), (75, 2.5, "spike", "WARNING"), (15, -3.5, "drop", "CRITICAL"), (70, None, None, None)],
)
def test_count_anomalies(spark, last, z, direction, severity):
    out = anomaly.count_anomalies(_counts(spark, last)).collect()
    if z is None:
        assert out == []
    else:
        assert len(out) == 1
        r = out[0]
        assert (r["z_score"], r["direction"], r["severity"]) == (z, direction, severity)
        assert r["mean"] == 50 and r["std"] == 10


def test_count_anomalies_constant_history_gives_no_row(spark):
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), 100) for i in range(31)]
    assert anomaly.count_anomalies(spark.createDataFrame(rows, "d date, c long")).count() == 0


def _fact_on_days(spark, counts):
    rows = []
    for i, c in enumerate(counts):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=i)
        key = int(day.strftime("%Y%m%d"))
        rows += [(key, f"o{i}-{j}") for j in range(c)]
    return spark.createDataFrame(rows, "date_key int, order_id string")


def test_daily_count_zscore_sample_deviation(spark):
    out = anomaly.daily_count_zscore(_fact_on_days(spark, HISTORY + [75]), star.calendar(spark)).collect()
    newest = out[0]
    assert newest["txn_count"] == 75 and newest["flag"] == "ANOMALY"
    assert newest["std_30d"] == 10.17 and newest["z_score"] == 2.46
    assert len(out) == len(HISTORY) + 1 - 2


def test_daily_count_zscore_constant_history(spark):
    out = anomaly.daily_count_zscore(_fact_on_days(spark, [5] * 10), star.calendar(spark)).collect()
    assert all(r["flag"] == "NORMAL" and r["z_score"] == 0.0 for r in out)


def test_quality_checks(spark):
    df = spark.createDataFrame(
        [("a", "refund", 1), ("a", "purchase", 2), ("A-1", None, 3), ("", "PURCHASE", None)],
        "id string, event_type string, q int",
    )
    suite = quality.Suite(
        "s",
        [
            quality.Check("row_count_between", low=1, high=3),
            quality.Check("column_exists", "id"),
            quality.Check("column_exists", "missing"),
            quality.Check("not_null", "q"),
            quality.Check("unique", "id"),
            quality.Check("regex", "id", pattern=quality.UUID_PATTERN),
            quality.Check("in_set", "event_type", values=("purchase", "return", None)),
            quality.Check("between", "q", low=1, high=2),
        ],
    )
    r = [(x["check"], x["column"], x["evaluated"], x["failed"], x["success"]) for x in quality.run_suite(suite, df).collect()]
    assert r == [
        ("row_count_between", None, 4, 1, False),
        ("column_exists", "id", 1, 0, True),
        ("column_exists", "missing", 1, 1, False),
        ("not_null", "q", 4, 1, False),
        ("unique", "id", 4, 2, False),
        ("regex", "id", 4, 4, False),
        ("in_set", "event_type", 3, 2, False),
        ("between", "q", 3, 1, False),
    ]


def test_bulk_load_casts(spark):
    cols = ["order_id", "product_id", "product_name", "category", "quantity", "unit_price", "total_amount", "store_id",
            "store_name", "region", "state", "city", "payment_method", "customer_segment", "transaction_timestamp",
            "event_type", "batch_id", "row_hash", "source_file", "file_row"]

    def row(i, q="1", p="2.50", t="2025-01-01 10:00:00", name="  Kettle "):
        return ("o", "p", name, "c", q, p, "2.5", "s", "n", "r", "st", "ci", " Cash", "x", t, "purchase", "b", "h", "f", i)

    data = [
        row(0), row(1, q=" 3"), row(2, q="+5"), row(3, p="1e2"), row(4, q=None, p=None, t=None),
        row(5, q=""), row(6, q="three"), row(7, q="3.0"), row(8, p="19,99"), row(9, p="$19.99"),
        row(10, t="2025-01-01T10:00:00"), row(11, t="2025-13-01 10:00:00"), row(12, t="2025-01-01 10:00:00.123"),
    ]
    landed = spark.createDataFrame(data, ", ".join(f"{c} {'long' if c == 'file_row' else 'string'}" for c in cols))
    loaded, skipped = bulk_load(landed, dt.datetime(2026, 1, 1))
    got = {r["file_row"]: r for r in loaded.collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 12]
    assert sorted(r["file_row"] for r in skipped.collect()) == [5, 6, 7, 8, 9, 10, 11]
    assert got[1]["quantity"] == 3 and got[2]["quantity"] == 5 and got[3]["unit_price"] == 100.0
    assert got[0]["product_name"] == "  Kettle " and got[0]["payment_method"] == " Cash"
    assert got[12]["transaction_timestamp"] == dt.datetime(2025, 1, 1, 10, 0, 0, 123000)
    assert got[4]["quantity"] is None and got[0]["source_system"] == "kafka"


def test_stage_transactions_profile(spark):
    raw = spark.createDataFrame(
        [("o", "p", "s", "  ", None, None, None, None, "  X ", " Credit_Card", None, dt.datetime(2025, 1, 1)),
         ("o2", "p", None, "n", "c", 2, 1.5, None, "s", None, "NEW", None)],
        "order_id string, product_id string, store_id string, product_name string, category string, quantity int, "
        "unit_price double, total_amount double, store_name string, payment_method string, customer_segment string, "
        "transaction_timestamp timestamp",
    )
    for c in ("region", "state", "city", "event_type", "batch_id", "row_hash"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    out = clean.stage_transactions(raw).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["product_name"], r["category"], r["store_name"]) == ("Unknown Product", "Uncategorized", "X")
    assert r["quantity"] == 1 and r["unit_price"] == 0.0 and r["total_amount"] is None
    assert r["payment_method"] == "credit_card" and r["customer_segment"] == "unknown"
    assert r["transaction_date"] == dt.date(2025, 1, 1)


def test_global_rank_matches_a_single_window(spark):
    import random

    rnd = random.Random(7)
    rows = [(f"s{i:03d}", float(rnd.choice([1, 2, 3, 5, 8, 13, 21]))) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, v double")
    got = with_global_position(
        df, [F.col("v").desc(), F.col("id")], rank_keys=[F.col("v").desc()],
        row_number_col="rn", rank_col="rk", at_or_before_col="ge", total_col="n", num_partitions=7,
    ).withColumn("q", ntile_of(F.col("rn"), F.col("n"), 4))
    from pyspark.sql import Window

    w = Window.orderBy(F.col("v").desc(), "id")
    want = df.select(
        "id",
        F.row_number().over(w).alias("rn"),
        F.rank().over(Window.orderBy(F.col("v").desc())).alias("rk"),
        F.ntile(4).over(w).alias("q"),
        F.count(F.lit(1)).over(Window.orderBy(F.col("v").desc())).alias("ge"),
    )
    a = {r["id"]: (r["rn"], r["rk"], r["q"], r["ge"], r["n"]) for r in got.collect()}
    b = {r["id"]: (r["rn"], r["rk"], r["q"], r["ge"], 300) for r in want.collect()}
    assert a == b
