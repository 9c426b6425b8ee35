"""Schemas and column orders of the pipeline's layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of one delivered stream message (the shape of a Kafka record).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The 17 payload fields of a sale event, parsed by exact name.
SALE_EVENT = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("transaction_timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("_is_duplicate", T.StringType()),
    ]
)

SALE_FIELDS = [f.name for f in SALE_EVENT.fields]

# The 16 sale fields written back into replayed messages (no resend marker).
MESSAGE_FIELDS = SALE_FIELDS[:-1]

ENVELOPE_COLUMNS = [
    "kafka_key",
    "raw_json",
    "source_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
]

LINEAGE_COLUMNS = ["ingestion_timestamp", "batch_id", "source_system", "row_hash"]

# Bronze and dead letter: envelope, payload, lineage (27 columns).
BRONZE_COLUMNS = ENVELOPE_COLUMNS + SALE_FIELDS + LINEAGE_COLUMNS

# Identity of one delivered record.
RECORD_KEY = ["source_topic", "kafka_partition", "kafka_offset"]

SILVER_COLUMNS = [
    "order_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "store_id",
    "store_name",
    "region",
    "state",
    "city",
    "payment_method",
    "customer_segment",
    "transaction_timestamp",
    "transaction_date",
    "event_type",
    "ingestion_timestamp",
    "batch_id",
    "row_hash",
    "is_late_arrival",
    "processed_timestamp",
]

FACT_COLUMNS = [
    "sale_key",
    "order_id",
    "product_key",
    "store_key",
    "date_key",
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "customer_segment",
    "transaction_timestamp",
]

DIM_STORE_COLUMNS = ["store_key", "store_id", "store_name", "region", "state", "city"]

DIM_PRODUCT_COLUMNS = [
    "product_key",
    "product_version_key",
    "product_id",
    "version",
    "product_name",
    "category",
    "current_unit_price",
    "effective_from",
    "effective_to",
    "is_current",
]

DIM_PRODUCT_SNAPSHOT_COLUMNS = [
    "product_key",
    "product_id",
    "product_name",
    "category",
    "current_unit_price",
    "effective_from",
    "effective_to",
    "is_current",
]

DIM_DATE_COLUMNS = [
    "date_key",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "week_of_year",
    "day_of_month",
    "day_of_week",
    "day_name",
    "is_weekend",
]

# Staged export rows: every sale column as text, plus file lineage.
LANDED_TEXT_COLUMNS = [
    "order_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "store_id",
    "store_name",
    "region",
    "state",
    "city",
    "payment_method",
    "customer_segment",
    "transaction_timestamp",
    "event_type",
    "batch_id",
    "row_hash",
]

LANDED_SALE = T.StructType(
    [T.StructField(c, T.StringType()) for c in LANDED_TEXT_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("file_row", T.LongType())]
)

RAW_COLUMNS = [
    "order_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "store_id",
    "store_name",
    "region",
    "state",
    "city",
    "payment_method",
    "customer_segment",
    "transaction_timestamp",
    "event_type",
    "ingestion_timestamp",
    "batch_id",
    "source_system",
    "row_hash",
    "_loaded_at",
]

STAGED_COLUMNS = [
    "order_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "store_id",
    "store_name",
    "region",
    "state",
    "city",
    "payment_method",
    "customer_segment",
    "transaction_timestamp",
    "transaction_date",
    "event_type",
    "batch_id",
    "row_hash",
]

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

STORE_DIRECTORY = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

QUALITY_REPORT = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("success", T.BooleanType()),
    ]
)
