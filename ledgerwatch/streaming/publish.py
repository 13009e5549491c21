"""Publishing transactions to a topic as unkeyed UTF-8 JSON messages."""

from __future__ import annotations

from dataclasses import dataclass, field
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.operators.archive import encode_archive


def messages(archive: DataFrame) -> DataFrame:
    """(msg_key, value): a null key and the UTF-8 bytes of each JSON body.
    Spark strings are UTF-8 already, so the cast to binary is the encoding."""
    return encode_archive(archive).select(
        F.lit(None).cast("binary").alias("msg_key"), F.col("body").cast("binary").alias("value")
    )


@dataclass(frozen=True)
class TopicSink:
    """A broker topic (``format="kafka"``, with ``servers``) or, for landing
    and tests, a folder of files holding the same (key, value) records."""

    topic: str
    format: str = "kafka"
    servers: str | None = None
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, checkpoint: str | None = None) -> StreamingQuery | None:
        """Write (msg_key, value) records. A streaming DataFrame is published
        by a streaming query that needs ``checkpoint`` and is returned."""
        if records.isStreaming:
            return self._publish_stream(records, checkpoint)
        if self.format == "kafka":
            if not self.servers:
                raise ValueError("a kafka topic sink needs servers")
            out = records.select(F.col("msg_key").alias("key"), "value")
            (
                out.write.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", self.topic)
                .options(**self.options)
                .save()
            )
            return
        if not self.path:
            raise ValueError("a file topic sink needs a path")
        records.withColumn("topic", F.lit(self.topic)).write.format(self.format).options(
            **self.options
        ).mode("append").save(self.path)

    def _publish_stream(self, records: DataFrame, checkpoint: str | None) -> StreamingQuery:
        from ledgerwatch.streaming.job import apply_trigger

        if not checkpoint:
            raise ValueError("publishing a stream needs a checkpoint")
        if self.format == "kafka":
            if not self.servers:
                raise ValueError("a kafka topic sink needs servers")
            writer = (
                records.select(F.col("msg_key").alias("key"), "value")
                .writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", self.topic)
            )
        else:
            if not self.path:
                raise ValueError("a file topic sink needs a path")
            writer = records.withColumn("topic", F.lit(self.topic)).writeStream.format(self.format).option("path", self.path)
        writer = writer.options(**self.options).option("checkpointLocation", checkpoint)
        return apply_trigger(writer, None).start()
