"""Declarative data-quality checks.

A suite is a list of check specs.  Running it gives report rows
``(suite, check, column, evaluated, failed, success)``.  All row-level checks
of one table are answered by a single aggregate pass; uniqueness needs one
grouping per column and references one anti join per key.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-case UUID: 8-4-4-4-12 hex groups.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

REPORT_COLUMNS = ["suite", "check", "column", "evaluated", "failed", "success"]


@dataclass(frozen=True)
class Check:
    """One check: ``kind`` is row_count_between, column_exists, not_null, unique,
    regex, in_set, between or relationships."""

    kind: str
    column: str | None = None
    low: float | None = None
    high: float | None = None
    values: tuple = ()
    pattern: str | None = None
    reference: str | None = None
    reference_column: str | None = None


@dataclass
class Suite:
    name: str
    checks: list[Check] = field(default_factory=list)


def _row(suite: str, check: str, column: str | None, evaluated: Column, failed: Column) -> Column:
    return F.struct(
        F.lit(suite).alias("suite"),
        F.lit(check).alias("check"),
        F.lit(column).cast("string").alias("column"),
        evaluated.cast("long").alias("evaluated"),
        failed.cast("long").alias("failed"),
    )


def _row_level(suite: str, c: Check, columns: set[str]) -> Column | None:
    """Aggregate expression of a row-level check, or None when it needs a shuffle."""
    if c.kind == "row_count_between":
        n = F.count(F.lit(1))
        return _row(suite, c.kind, None, n, F.when(n.between(c.low, c.high), 0).otherwise(1))
    if c.kind == "column_exists":
        return _row(suite, c.kind, c.column, F.lit(1), F.lit(0 if c.column in columns else 1))
    col = F.col(c.column)
    present = F.count(col)
    if c.kind == "not_null":
        return _row(suite, c.kind, c.column, F.count(F.lit(1)), F.count_if(col.isNull()))
    if c.kind == "regex":
        return _row(suite, c.kind, c.column, present, F.count_if(col.isNotNull() & ~col.rlike(c.pattern)))
    if c.kind == "in_set":
        allowed = [v for v in c.values if v is not None]
        return _row(suite, c.kind, c.column, present, F.count_if(col.isNotNull() & ~col.isin(allowed)))
    if c.kind == "between":
        return _row(suite, c.kind, c.column, present, F.count_if(col.isNotNull() & ~col.between(c.low, c.high)))
    return None


def _unique(suite: str, df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values, and rows whose value occurs more than once (whole groups)."""
    groups = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("evaluated"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failed"),
    )
    return agg.select(_row(suite, "unique", column, F.col("evaluated"), F.col("failed")).alias("r")).select("r.*")


def _relationship(suite: str, df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
    """Rows with a non-NULL key, and those whose key is missing from the reference."""
    keys = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    ref_keys = ref.select(F.col(ref_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    flagged = keys.join(ref_keys.withColumn("_hit", F.lit(True)), "_k", "left")
    agg = flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("evaluated"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("failed"),
    )
    return agg.select(_row(suite, "relationships", column, F.col("evaluated"), F.col("failed")).alias("r")).select("r.*")


def run_suite(suite: Suite, df: DataFrame, references: dict[str, DataFrame] | None = None) -> DataFrame:
    """Report rows of every check of ``suite`` over ``df``, in declaration order."""
    references = references or {}
    columns = set(df.columns)
    row_level = [(i, _row_level(suite.name, c, columns)) for i, c in enumerate(suite.checks)]
    parts = []
    exprs = [(i, e) for i, e in row_level if e is not None]
    if exprs:
        one = df.agg(*[e.alias(f"_c{i}") for i, e in exprs])
        stacked = one.select(F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), F.col(f"_c{i}").alias("r")) for i, _ in exprs])).alias("x"))
        parts.append(stacked.select("x._i", "x.r.*"))
    for i, c in enumerate(suite.checks):
        if c.kind == "unique":
            parts.append(_unique(suite.name, df, c.column).select(F.lit(i).alias("_i"), "*"))
        elif c.kind == "relationships":
            ref = references[c.reference]
            parts.append(
                _relationship(suite.name, df, c.column, ref, c.reference_column or c.column).select(F.lit(i).alias("_i"), "*")
            )
    report = functools.reduce(DataFrame.unionByName, parts)
    return report.withColumn("success", F.col("failed") == 0).orderBy("_i").drop("_i").select(*REPORT_COLUMNS)


def failing_rows(df: DataFrame, predicate: Column, columns: list[str]) -> DataFrame:
    """A custom-rule check: the rows matching ``predicate``; the check passes when empty."""
    return df.where(predicate).select(*columns)


def non_negative(fact: DataFrame, column: str = "total_amount", key: str = "sale_key") -> DataFrame:
    """Rows with a negative amount (zero and NULL pass)."""
    return failing_rows(fact, F.col(column) < 0, [key, column])


# ------------------------------------------------------------------ layer suites

EVENT_TYPES = ("purchase", "return", "exchange", None)
PAYMENT_METHODS = ("credit_card", "debit_card", "cash", "mobile_pay", "unknown")


def bronze_suite() -> Suite:
    return Suite(
        "bronze",
        [
            Check("row_count_between", low=1, high=10_000_000),
            Check("column_exists", "order_id"),
            Check("column_exists", "ingestion_timestamp"),
            Check("not_null", "order_id"),
            Check("regex", "order_id", pattern=UUID_PATTERN),
            Check("in_set", "event_type", values=EVENT_TYPES),
        ],
    )


def silver_suite() -> Suite:
    return Suite(
        "silver",
        [
            Check("row_count_between", low=1, high=10_000_000),
            Check("unique", "order_id"),
            Check("not_null", "order_id"),
            Check("not_null", "product_id"),
            Check("between", "quantity", low=1, high=10_000),
            Check("between", "unit_price", low=0, high=100_000),
            Check("in_set", "payment_method", values=PAYMENT_METHODS),
        ],
    )


def gold_suite() -> Suite:
    return Suite(
        "gold",
        [
            Check("row_count_between", low=1, high=50_000_000),
            Check("unique", "sale_key"),
            Check("not_null", "product_key"),
            Check("not_null", "store_key"),
            Check("not_null", "date_key"),
            Check("between", "date_key", low=20200101, high=20301231),
            Check("between", "total_amount", low=0, high=1_000_000),
            Check("relationships", "product_key", reference="dim_product", reference_column="product_key"),
            Check("relationships", "store_key", reference="dim_store", reference_column="store_key"),
            Check("relationships", "date_key", reference="dim_date", reference_column="date_key"),
        ],
    )


def validate_layers(
    bronze: DataFrame,
    silver: DataFrame,
    fact: DataFrame,
    dim_product_current: DataFrame,
    dim_store: DataFrame,
    dim_date: DataFrame,
    run_name: str,
) -> DataFrame:
    """The Bronze, Silver and Gold suites together, tagged with ``run_name``."""
    refs = {"dim_product": dim_product_current, "dim_store": dim_store, "dim_date": dim_date}
    parts = [
        run_suite(bronze_suite(), bronze),
        run_suite(silver_suite(), silver),
        run_suite(gold_suite(), fact, refs),
    ]
    return functools.reduce(DataFrame.unionByName, parts).withColumn("run_name", F.lit(run_name))

