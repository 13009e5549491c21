"""Incremental loads from the processed lake zone into the warehouse.

The processed zone is read as a file stream: its checkpoint remembers which
files earlier runs loaded, and the zone's own commit log means only fully
written files are seen. With the ``availableNow`` trigger a run loads every
file not loaded before and then stops, so the load can be scheduled like a
batch job; a run with nothing new adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators import shapes
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.exactly_once import BatchKeyedAppend, stream_identity
from ledgerwatch.streaming.job import apply_trigger

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def load_processed_zone(
    spark: SparkSession,
    processed_path: str,
    warehouse: Endpoint,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Start one incremental load; returns the (finishing) streaming query."""
    reader = spark.readStream.schema(PROCESSED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(processed_path)
    sink = BatchKeyedAppend(warehouse, stream_identity("lake_to_warehouse", checkpoint))

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write(shapes.warehouse_conform(batch), batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()
