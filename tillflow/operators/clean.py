"""Cleaning profiles.

Two profiles exist.  The Silver profile (:func:`to_silver`) deduplicates Bronze
on ``order_id``, fills defaults, standardises text and time and flags late
arrivals.  The staging profile (:func:`stage_transactions`) cleans typed raw
rows from bulk loads without deduplicating them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.keys import record_hash
from tillflow.functions.parse import parse_utc_time, utc_date
from tillflow.functions.text import blank_to_null, lower_trim, title_words
from tillflow.schemas import SILVER_COLUMNS, STAGED_COLUMNS

# Silver defaults for missing values.
DEFAULT_PRODUCT_NAME = "Unknown Product"
DEFAULT_CATEGORY = "Uncategorized"
DEFAULT_CODE = "unknown"
DEFAULT_QUANTITY = 1
DEFAULT_UNIT_PRICE = 0.0
DEFAULT_STORE_NAME = "Unknown Store"

# A sale is late when it reached ingestion more than this many seconds after its event time.
LATE_AFTER_SECONDS = 300


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    Planned as ``row_number() == 1``: Spark adds a partial group limit before
    the shuffle, so even a hot key leaves each map task as a single row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_first(bronze: DataFrame) -> DataFrame:
    """The earliest-ingested row of each ``order_id``; ties by partition, then offset."""
    return first_per_key(
        bronze,
        ["order_id"],
        [
            F.col("ingestion_timestamp").asc_nulls_last(),
            F.col("kafka_partition").asc_nulls_last(),
            F.col("kafka_offset").asc_nulls_last(),
            F.col("source_topic").asc_nulls_last(),
        ],
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill missing values with the Silver defaults and derive a missing total.

    A missing total becomes filled quantity times filled price, unrounded; a
    present total is kept even when it disagrees.  Blank text is not missing.
    """
    qty = F.coalesce(F.col("quantity"), F.lit(DEFAULT_QUANTITY).cast("int"))
    price = F.coalesce(F.col("unit_price"), F.lit(DEFAULT_UNIT_PRICE).cast("double"))
    return df.withColumns(
        {
            "product_name": F.coalesce(F.col("product_name"), F.lit(DEFAULT_PRODUCT_NAME)),
            "category": F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)),
            "payment_method": F.coalesce(F.col("payment_method"), F.lit(DEFAULT_CODE)),
            "customer_segment": F.coalesce(F.col("customer_segment"), F.lit(DEFAULT_CODE)),
            "quantity": qty,
            "unit_price": price,
            "total_amount": F.coalesce(F.col("total_amount"), qty * price),
        }
    )


def standardize(df: DataFrame) -> DataFrame:
    """Parse event time as UTC (other text gives NULL), derive its date,
    title-case the category and lower-case the payment method."""
    ts = parse_utc_time(F.col("transaction_timestamp"))
    return df.withColumns(
        {
            "transaction_date": utc_date(F.col("transaction_timestamp"), ts),
            "transaction_timestamp": ts,
            "category": title_words("category"),
            "payment_method": lower_trim("payment_method"),
        }
    )


def late_flag(ingested, event, limit_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Whole seconds of ingestion minus whole seconds of event time above the limit; NULL is false."""
    lag = F.unix_seconds(ingested) - F.unix_seconds(event)
    return F.coalesce(lag > F.lit(limit_seconds), F.lit(False))


def flag_late(df: DataFrame, limit_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Add ``is_late_arrival``; late rows are kept."""
    return df.withColumn(
        "is_late_arrival",
        late_flag(F.col("ingestion_timestamp"), F.col("transaction_timestamp"), limit_seconds),
    )


def to_silver(bronze: DataFrame, processed_at=None) -> DataFrame:
    """Bronze to Silver: dedup, defaults, standardisation and the late flag.

    ``processed_at`` stamps ``processed_timestamp`` (default: the query's
    current time).  Exact redelivered copies need no prior removal: they tie
    on every ordering column and collapse in the dedup.  The row hash is derived
    again after it, so its 64 characters, which don't compress, aren't shuffled.
    """
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    first = dedup_first(bronze).withColumn("row_hash", record_hash())
    out = flag_late(standardize(fill_defaults(first)))
    return out.withColumn("processed_timestamp", stamp).select(*SILVER_COLUMNS)


def require_keys(df: DataFrame, keys=("order_id", "product_id", "store_id")) -> DataFrame:
    """Drop rows lacking any key; empty text counts as present."""
    return df.dropna(how="any", subset=list(keys))


def stage_transactions(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Staging profile over typed raw rows: no dedup, keyless rows dropped.

    Names trimmed with blank meaning missing; codes lower-cased; a missing
    total is raw quantity times raw price (NULL when either is missing).
    ``keep_lineage`` keeps ``source_file`` and ``file_row`` for arrival order.
    """
    staged = require_keys(raw).withColumns(
        {
            "product_name": F.coalesce(blank_to_null("product_name"), F.lit(DEFAULT_PRODUCT_NAME)),
            "category": F.coalesce(blank_to_null("category"), F.lit(DEFAULT_CATEGORY)),
            "store_name": F.coalesce(blank_to_null("store_name"), F.lit(DEFAULT_STORE_NAME)),
            "quantity": F.coalesce(F.col("quantity"), F.lit(DEFAULT_QUANTITY).cast("int")),
            "unit_price": F.coalesce(F.col("unit_price"), F.lit(DEFAULT_UNIT_PRICE).cast("double")),
            "total_amount": F.coalesce(F.col("total_amount"), F.col("quantity") * F.col("unit_price")),
            "payment_method": lower_trim(F.coalesce(F.col("payment_method"), F.lit(DEFAULT_CODE))),
            "customer_segment": lower_trim(F.coalesce(F.col("customer_segment"), F.lit(DEFAULT_CODE))),
            "transaction_date": F.to_date("transaction_timestamp"),
        }
    )
    cols = STAGED_COLUMNS + (["source_file", "file_row"] if keep_lineage else [])
    return staged.select(*cols)


def dedup_staged(staged_with_lineage: DataFrame) -> DataFrame:
    """First arrival per ``order_id``: smallest source file, then smallest file row."""
    return first_per_key(
        staged_with_lineage,
        ["order_id"],
        [F.col("source_file").asc_nulls_last(), F.col("file_row").asc_nulls_last()],
    )
