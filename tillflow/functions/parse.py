"""Strict parsing of text fields into typed values, without raising.

Each parser accepts one declared grammar and gives NULL for any other text,
so a bad value never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time: date, 'T' or a space, time, optional fraction of up to 6 digits, optional 'Z'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

# Staged export time: date, a space, time, optional fraction.
EXPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# Integer text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+\z"

# Decimal notation: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Read timestamp text as UTC; text outside ``pattern`` (or an invalid date) gives NULL.

    A trailing 'Z' is added before the cast, so the result is UTC whatever the
    session zone is.
    """
    t = _as_col(text)
    utc_text = F.concat(F.regexp_replace(t, "Z$", ""), F.lit("Z"))
    return F.when(t.rlike(pattern), utc_text.try_cast("timestamp"))


def utc_date(text, parsed: Column) -> Column:
    """Calendar date of a parsed UTC time, read from its text (zone independent)."""
    return F.when(parsed.isNotNull(), F.substring(_as_col(text), 1, 10).try_cast("date"))


def strict_int(text) -> Column:
    """Integer text (surrounding spaces allowed) to int; other text or overflow gives NULL."""
    t = F.trim(_as_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_double(text) -> Column:
    """Decimal notation (surrounding spaces allowed) to double; other text gives NULL."""
    t = F.trim(_as_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
