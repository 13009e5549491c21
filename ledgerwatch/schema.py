"""Schemas of the records ledgerwatch reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven members of a transaction message body, in wire order. Every
# member is nullable and the schema is fixed: unknown members are ignored.
WIRE_FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "channel",
    "merchant",
    "location",
    "timestamp",
)

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Decoded transaction columns after the event time replaces the raw text.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "channel",
    "merchant",
    "location",
    "event_time",
)

# Topic records as landed from the broker (one row per message).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

# Rows of the raw lake zone as older runs archived them: event time as text.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)
ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE_SCHEMA.fields)

SCORED_COLUMNS = ("msg_id",) + TRANSACTION_COLUMNS + ("risk_score", "is_fraud")

# Warehouse table shape: channel travels as transaction_type, location is dropped.
# Columns of the warehouse table, in order, with their types.
WAREHOUSE_TYPES = {
    "transaction_id": "string",
    "account_id": "string",
    "amount": "double",
    "transaction_type": "string",
    "merchant": "string",
    "event_time": "timestamp",
    "risk_score": "bigint",
    "is_fraud": "boolean",
}
WAREHOUSE_COLUMNS = tuple(WAREHOUSE_TYPES)

# The typed operational table, which has no message id.
OPERATIONAL_TABLE_COLUMNS = ("transaction_id", "account_id", "amount", "risk_score", "is_fraud", "timestamp")
