"""Rushes, matched returns, reach and drill-down totals against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillflow.operators import reach, reports, sequences
from tillflow.plans import refresh
from tillflow.plans.layers import Layers
from tillflow.session import ensure_utc, run_dir

SALE = "order_id string, store_id string, product_id string, transaction_timestamp timestamp, transaction_date date, quantity int, unit_price double, total_amount double, event_type string"
T0 = dt.datetime(2025, 3, 1, 22, 40)


def made_sales(spark, n: int = 1500, seed: int = 8):
    rng, rows = random.Random(seed), []
    for i in range(n):
        at = None if i % 50 == 0 else T0 + dt.timedelta(minutes=rng.choice([0, 30, 60, rng.randrange(4000)]) + 5 * rng.randrange(900))
        kind = rng.choice(["purchase", " Purchase", "return", "RETURN ", "exchange", None, "purchase"])
        rows.append((f"o{rng.random()}", rng.choice(["A", "A", "B", None]), rng.choice(["p", "q", None]), at, at and at.date(), rng.randint(-3, 5), 1.5, rng.randint(-99, 999) / 100, kind))
    return spark.createDataFrame(rows, SALE).repartition(4), rows


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("gap", [5, 30])
def test_rushes(spark, gap):
    ensure_utc(spark)
    df, rows = made_sales(spark)
    stores, want = defaultdict(list), []
    for r in rows:
        if r[1] and r[3]:
            stores[r[1]].append(r)
    for store, held in stores.items():
        runs = []
        for r in sorted(held, key=lambda r: r[3]):
            if runs and r[3] - runs[-1][-1][3] < dt.timedelta(minutes=gap):
                runs[-1].append(r)
            else:
                runs.append([r])
        want += [(store, run[0][3], run[-1][3], len(run), sum(r[5] for r in run), round(sum(r[7] for r in run), 2)) for run in runs if len(run) >= 3]
    assert want and rows_of(sequences.store_rushes(df, gap)) == sorted(want, key=str)


def test_a_gap_of_exactly_half_an_hour_ends_a_rush(spark):
    times = [0, 10, 29, 59, 80, 100]
    rows = [(f"o{i}", "A", "p", T0 + dt.timedelta(minutes=m), None, 1, 1.0, 1.0, "purchase") for i, m in enumerate(times)]
    out = sequences.store_rushes(spark.createDataFrame(rows, SALE)).orderBy("started_at").collect()
    assert [(r["started_at"], r["sales"]) for r in out] == [(T0, 3), (T0 + dt.timedelta(minutes=59), 3)]


def test_returns_take_each_purchase_once(spark):
    ensure_utc(spark)
    df, rows = made_sales(spark)
    piles, want = defaultdict(list), {}
    kind = lambda r: (r[8] or "").strip().lower()
    usable = lambda r: r[1] and r[2] and r[3]
    for r in sorted(filter(usable, rows), key=lambda r: (r[3], kind(r) != "return", r[0])):
        if kind(r) == "purchase":
            piles[r[1:3]].append(r[0])
        elif kind(r) == "return":
            want[r[0]] = piles[r[1:3]].pop() if piles[r[1:3]] else None
    want |= {r[0]: None for r in rows if kind(r) == "return" and not usable(r)}
    out = sequences.match_returns(df).collect()
    assert {r["order_id"]: r["purchase_order_id"] for r in out} == want and len(out) == len(want)
    taken = [r["purchase_order_id"] for r in out if r["purchase_order_id"]]
    assert taken and len(taken) == len(set(taken)) and None in want.values()
    assert all(r["purchased_at"] < r["returned_at"] for r in out if r["purchase_order_id"])


def test_reach_is_near_the_exact_counts(spark):
    ensure_utc(spark)
    day = F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 60).cast("int"))
    sales = spark.range(200_000).select(
        F.when(F.col("id") % 100 > 0, F.concat(F.lit("P"), F.pmod(F.xxhash64("id"), F.lit(30_000)))).alias("product_id"),
        F.concat(F.lit("S"), F.col("id") % 70).alias("store_id"), day.alias("transaction_date"))
    path = f"{run_dir(spark, 'test_reach')}/days"
    late = F.col("transaction_date") == "2025-01-20"
    reach.add_sales(spark, sales.where(~late | (F.col("id") % 7 > 0)), path)
    before = {r[0]: r[1] for r in spark.read.parquet(path).select("transaction_date", F.col("_metadata.file_path")).collect()}
    for _ in range(2):
        reach.add_sales(spark, sales.where(late & (F.col("id") % 7 == 0)), path)
    now = {r[0]: r[1] for r in spark.read.parquet(path).select("transaction_date", F.col("_metadata.file_path")).collect()}
    assert {d for d in now if now[d] != before[d]} == {dt.date(2025, 1, 20)}
    ranges = [(dt.date(2025, 1, 1), dt.date(2025, 1, 31)), (dt.date(2025, 1, 20), dt.date(2025, 1, 20)), (dt.date(2025, 1, 20), dt.date(2025, 2, 10)), (dt.date(2026, 1, 1), dt.date(2026, 1, 2))]
    out = reach.range_reach(spark, path, ranges + ranges[:1]).collect()
    assert len(out) == 4
    for r in out:
        exact = sales.where(F.col("transaction_date").between(r["range_start"], r["range_end"])).agg(F.count_distinct("product_id"), F.count_distinct("store_id")).first()
        assert abs(r["products"] - exact[0]) <= max(1, 0.05 * exact[0]) and abs(r["stores"] - exact[1]) <= max(1, 0.05 * exact[1])


def test_every_level_equals_its_own_total(spark, sf_small):
    L = Layers(spark, sf_small)
    out = refresh.revenue_rollup_job(spark, sf_small).cache()
    sold = L.fact.join(L.dim_date, "date_key").join(L.dim_store, "store_key")
    places, times = {"all": [], "region": ["region"], "store": ["region", "store_id"]}, {"all": [], "year": ["year"], "quarter": ["year", "quarter"], "month": ["year", "quarter", "month"]}
    for place, a in places.items():
        for time, b in times.items():
            want = sold.groupBy(*a, *b).agg(F.count_distinct("order_id"), F.sum("quantity"), F.round(F.sum("total_amount"), 2), F.count_distinct("store_id"))
            got = out.where((F.col("place_level") == place) & (F.col("time_level") == time)).select(*a, *b, "total_orders", "total_units", F.round("total_revenue", 2), "active_stores")
            assert rows_of(got) == rows_of(want), (place, time)


def test_days_without_sales_lower_calendar_means(spark):
    daily = spark.createDataFrame([(dt.date(2025, 1, 1), 70.0), (dt.date(2025, 1, 3), 30.0), (dt.date(2025, 1, 9), 14.0), (dt.date(2025, 3, 1), 60.0)], "full_date date, total_revenue double")
    out = [(r["rev_7day_mean"], r["rev_30day_mean"]) for r in reports.revenue_calendar_avg(daily).collect()]
    assert out == [(70.0, 70.0), (pytest.approx(100 / 3), pytest.approx(100 / 3)), (pytest.approx(44 / 7), pytest.approx(114 / 9)), (pytest.approx(60 / 7), 2.0)]
