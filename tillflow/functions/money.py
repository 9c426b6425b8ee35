"""Money aggregates.

Amounts are doubles holding cents.  They are summed as decimals, so equal totals
compare equal whatever the order of their rows, and given back as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Sum of an amount column, NULLs skipped; NULL when no value is present."""
    return F.sum(_as_col(c).try_cast("decimal(20,4)")).cast("double")


def money_avg(c) -> Column:
    """Mean amount per row with a value, NULLs skipped."""
    return F.try_divide(money_sum(c), F.count(_as_col(c)))
