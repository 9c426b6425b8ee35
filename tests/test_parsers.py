"""Strict text parsers against a brute-force Python version on random text."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tillflow.functions.parse import EXPORT_TIME_PATTERN, parse_utc_time, strict_double, strict_int

ALPHABET = "0123456789+-.eE ,$ax"


def _py_int(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def _py_double(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


def _py_time(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", s):
        return None
    base, _, frac = s.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int((frac + "000000")[:6])) if frac else t


def test_number_parsers_match_python(spark):
    rnd = random.Random(11)
    texts = ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 7))) for _ in range(1500)]
    texts += ["3", " 3", "3.0", "+5", "-0", "1e5", ".5", "5.", "19,99", "$19.99", "", "   ", "2147483648", "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", strict_int("t").alias("i"), strict_double("t").alias("d")).collect()
    for r in rows:
        assert r["i"] == _py_int(r["t"]), r
        want = _py_double(r["t"])
        assert r["d"] == want or (want is not None and r["d"] is not None and abs(r["d"] - want) <= 1e-12 * abs(want)), r


def test_export_time_parser_matches_python(spark):
    rnd = random.Random(5)
    texts = []
    for _ in range(400):
        y, mo, d = rnd.randint(2024, 2026), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, se = rnd.randint(0, 25), rnd.randint(0, 60), rnd.randint(0, 60)
        frac = rnd.choice(["", ".1", ".123", ".123456", ".1234567"])
        sep = rnd.choice([" ", "T", "  "])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:02d}{frac}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_utc_time(F.col("t"), EXPORT_TIME_PATTERN).alias("ts")).collect()
    for r in rows:
        assert r["ts"] == _py_time(r["t"]), r
