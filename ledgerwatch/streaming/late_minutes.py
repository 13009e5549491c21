"""Per-minute counts that close in time and are right in the end.

A minute closes once a transaction arrives that happened at least ``delay`` after
its end; its count is then appended and never changed. Transactions that arrive
for a closed minute go to an output of their own, and readers add them to the
count. From batch to batch, only the minutes still open are remembered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.rules import STANDARD, RuleSet
from ledgerwatch.operators import transactions as tx
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.exactly_once import BatchKeyedAppend, stream_identity
from ledgerwatch.streaming.job import apply_trigger
from ledgerwatch.streaming.memory import BatchMemory

DELAY = "10 minutes"
COUNTS = "minute timestamp, txn_count bigint"


def _closes(delay: str):
    """The time of an event that closes ``minute``."""
    return F.col("minute") + F.expr("INTERVAL 1 minute") + F.expr(f"INTERVAL {delay}")


def _newest(rows: DataFrame, column: str) -> Column:
    """The latest time in a column, as a constant that no time zone can shift."""
    return F.timestamp_micros(F.lit(rows.agg(F.max(F.unix_micros(column))).first()[0]).cast("long"))


@dataclass
class MinuteCounts:
    """Appends the minutes that each batch closes to ``closed``, and rows that come too late to ``late``."""

    closed: BatchKeyedAppend
    late: BatchKeyedAppend
    memory: BatchMemory
    delay: str = DELAY

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        before = self.memory.before(spark, batch_id).distinct().persist()
        events = events.withColumn("minute", F.date_trunc("minute", "event_time")).persist()
        try:
            newest_before = _newest(before, "newest")
            newest = F.greatest(newest_before, _newest(events, "event_time"))
            too_late = F.coalesce(_closes(self.delay) <= newest_before, F.lit(False))
            self.late.write(events.where(too_late).select("msg_id", "event_time", "minute"), batch_id)
            counts = events.where(~too_late).groupBy("minute").agg(F.count("*").alias("txn_count"))
            still_open = before.where(F.col("minute").isNotNull()).select("minute", "txn_count")
            counts = still_open.union(counts).groupBy("minute").agg(F.sum("txn_count").alias("txn_count"))
            closing = F.coalesce(_closes(self.delay) <= newest, F.lit(False))
            self.closed.write(counts.where(closing), batch_id)
            mark = spark.range(1).select(F.lit(None).cast("timestamp").alias("minute"), F.lit(0).cast("long").alias("txn_count"))
            self.memory.keep(counts.where(~closing).union(mark).withColumn("newest", newest), batch_id)
        finally:
            events.unpersist()
            before.unpersist()


def minute_counts_query(
    records: DataFrame, closed: Endpoint, late: Endpoint, checkpoint: str, delay: str = DELAY, rules: RuleSet | str = STANDARD, trigger: str | None = None
) -> StreamingQuery:
    """Count valid transactions per minute of their event time."""
    events = tx.scored(tx.decode(records), rules).where(F.col("event_time").isNotNull()).select("msg_id", "event_time")
    identity = stream_identity("minute_counts", checkpoint)
    memory = BatchMemory(f"{checkpoint.rstrip('/')}_open", f"{COUNTS}, newest timestamp")
    counts = MinuteCounts(BatchKeyedAppend(closed, identity, key="minute"), BatchKeyedAppend(late, identity), memory, delay)
    writer = events.writeStream.foreachBatch(counts).option("checkpointLocation", checkpoint).queryName("minute_counts")
    return apply_trigger(writer, trigger).start()


def corrected_counts(spark: SparkSession, closed: Endpoint, late: Endpoint) -> DataFrame:
    """Every closed minute with all its transactions, and how many of them came late."""
    on_time = closed.read(spark).select("minute", "txn_count", F.lit(0).cast("long").alias("late_count"))
    added = late.read(spark).groupBy("minute").agg(F.count("*").alias("txn_count"), F.count("*").alias("late_count"))
    return on_time.union(added).groupBy("minute").agg(F.sum("txn_count").alias("txn_count"), F.sum("late_count").alias("late_count"))
