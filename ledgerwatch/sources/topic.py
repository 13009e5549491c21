"""The transaction topic as a batch table or a stream.

In production the topic is a Kafka topic, read from the earliest retained
offset of every partition with ``failOnDataLoss=false`` so expired or
missing offsets are skipped instead of failing the query. Records are
renamed to the landed-record shape (msg_partition, msg_offset, msg_key,
value, msg_time) and given a ``msg_id`` derived from partition and offset.

Landed topic records (a Parquet folder or glob of files such as
``txn_messages``) can be streamed the same way through the file source; the
file source logs which files each micro-batch read in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.schema import TOPIC_RECORD_SCHEMA

# msg_id for broker records: partition in the high bits, offset in the low 40.
_OFFSET_BITS = 40


def kafka_msg_id(partition: Column, offset: Column) -> Column:
    return F.shiftleft(partition.cast("long"), _OFFSET_BITS) + offset


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source rows -> landed-record columns."""
    return df.select(
        kafka_msg_id(F.col("partition"), F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("msg_time"),
    )


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``format="kafka"`` reads a broker topic; ``servers`` and ``topic`` are
    required and ``max_per_trigger`` maps to ``maxOffsetsPerTrigger``. Any
    file format (``parquet`` by default) reads landed records from ``path``;
    ``max_per_trigger`` then maps to ``maxFilesPerTrigger``.

    ``min_partitions`` makes a Kafka source split large offset ranges into at
    least that many tasks. File sources are split by size; bodies are never
    shuffled before they are decoded.
    """

    format: str = "parquet"
    path: str | None = None
    servers: str | None = None
    topic: str | None = None
    max_per_trigger: int | None = None
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def _kafka_options(self) -> dict[str, str]:
        if not self.servers or not self.topic:
            raise ValueError("a kafka topic source needs servers and topic")
        opts = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        opts.update(self.options)
        return opts

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.format == "kafka":
            opts = self._kafka_options()
            if self.max_per_trigger:
                opts["maxOffsetsPerTrigger"] = str(self.max_per_trigger)
            if self.min_partitions:
                opts["minPartitions"] = str(self.min_partitions)
            return from_kafka_records(spark.readStream.format("kafka").options(**opts).load())
        if not self.path:
            raise ValueError("a file topic source needs a path")
        reader = spark.readStream.format(self.format).schema(TOPIC_RECORD_SCHEMA)
        if self.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_per_trigger))
        return reader.options(**self.options).load(self.path)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        if self.format == "kafka":
            opts = self._kafka_options()
            return from_kafka_records(spark.read.format("kafka").options(**opts).load())
        if not self.path:
            raise ValueError("a file topic source needs a path")
        return (
            spark.read.format(self.format)
            .schema(TOPIC_RECORD_SCHEMA)
            .options(**self.options)
            .load(self.path)
        )


def landed_topic(folder: str, name: str = "txn_messages", **kwargs) -> TopicSource:
    """Topic source over a landed table ``<folder>/<name>.parquet``.

    The file stream source needs a directory or a glob, so the single file is
    addressed through a one-character class that matches only itself.
    """
    base = folder.rstrip("/")
    return TopicSource(format="parquet", path=f"{base}/{name}.parque[t]", **kwargs)
