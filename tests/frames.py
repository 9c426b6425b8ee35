"""Comparison of query results: same rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_canon(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, columns: list[str] | None = None, rel=1e-9, abs_tol=1e-6, ordered=False):
    """Assert both frames hold the same multiset of rows over ``columns``."""
    columns = columns or list(ref_pdf.columns)
    a, b = rows_of(spark_pdf, columns), rows_of(ref_pdf, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None or u is v, f"row {i} column {c}: {u!r} vs {v!r}"
                if u is not None:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), f"row {i} column {c}: {u!r} vs {v!r}\n{x}\n{y}"
            elif isinstance(u, dt.datetime) and isinstance(v, dt.date) and not isinstance(v, dt.datetime):
                assert u.date() == v, f"row {i} column {c}: {u!r} vs {v!r}"
            elif isinstance(v, dt.datetime) and isinstance(u, dt.date) and not isinstance(u, dt.datetime):
                assert v.date() == u, f"row {i} column {c}: {u!r} vs {v!r}"
            else:
                assert u == v, f"row {i} column {c}: {u!r} vs {v!r}\n{x}\n{y}"
