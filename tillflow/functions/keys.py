"""Hash keys: the Bronze row hash and the dimensional surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between hashed parts, and the text that stands for a NULL part.
KEY_SEPARATOR = "||"
NULL_MARKER = "__NULL__"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c) -> Column:
    """A value as hashing text.

    Timestamps print as ``yyyy-MM-dd HH:mm:ss`` plus the fraction without
    trailing zeros (Spark's own timestamp text, in the session's UTC zone).
    """
    return _as_col(c).cast("string")


def row_hash(*cols) -> Column:
    """SHA-256 hex of the parts joined by '||', NULL parts skipped."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *[key_text(c) for c in cols]), 256)


def record_hash() -> Column:
    """The Bronze row hash: order, product and store id and the raw event time text."""
    return row_hash("order_id", "product_id", "store_id", "transaction_timestamp")


def surrogate_key(*cols) -> Column:
    """SHA-256 hex of the parts joined by '||', a NULL part written '__NULL__'.

    Unlike :func:`row_hash`, (a, NULL) and (NULL, a) give different keys.
    """
    parts = [F.coalesce(key_text(c), F.lit(NULL_MARKER)) for c in cols]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def date_key(date_col) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    d = _as_col(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
