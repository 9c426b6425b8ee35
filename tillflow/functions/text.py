"""Text tidying helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_words(c) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest ('HOME & GARDEN' -> 'Home & Garden')."""
    return F.initcap(F.trim(_as_col(c)))


def lower_trim(c) -> Column:
    """Trim spaces and lower-case."""
    return F.lower(F.trim(_as_col(c)))


def blank_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_as_col(c)), F.lit(""))
