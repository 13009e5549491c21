"""The transaction monitoring stream: topic -> decode -> validate -> score ->
raw, invalid and processed lake zones, operational database and warehouse.

Every durable output is its own streaming query with its own checkpoint, so
each resumes independently after a stop and none loses or repeats rows: the
Parquet zones use Spark's file sink, whose commit log makes each batch's
files visible exactly once; the database and warehouse use batch-keyed
appends (see ``sinks.exactly_once``). Zones are partitioned by event_date so
readers of a day range prune the others.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.rules import STANDARD, RuleSet
from ledgerwatch.functions.validation import is_surely_valid
from ledgerwatch.operators import shapes
from ledgerwatch.operators import transactions as tx
from ledgerwatch.schema import OPERATIONAL_TABLE_COLUMNS, SCORED_COLUMNS, TRANSACTION_COLUMNS
from ledgerwatch.session import use_utc
from ledgerwatch.sinks.counted import CountedAppend
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.exactly_once import BatchKeyedAppend, stream_identity
from ledgerwatch.sources.topic import TopicSource
from ledgerwatch.streaming.fanout import BatchFanout

log = logging.getLogger(__name__)

RAW_COLUMNS = ("msg_id", *TRANSACTION_COLUMNS, "payload")
INVALID_COLUMNS = ("msg_id", *TRANSACTION_COLUMNS, "payload", "reject_reasons")


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("event_time"))


def raw_rows(records: DataFrame) -> DataFrame:
    """Every decoded record, valid or not, with its body; nothing dropped."""
    return with_event_date(tx.decode(records, with_payload=True).select(*RAW_COLUMNS))


def invalid_rows(records: DataFrame) -> DataFrame:
    """Rejected records. Most bodies are seen to be valid without decoding them."""
    doubtful = records.where(~is_surely_valid(F.col("value")))
    return with_event_date(tx.invalid(tx.decode(doubtful, with_payload=True)).select(*INVALID_COLUMNS))


def processed_rows(records: DataFrame, rules: RuleSet | str = STANDARD) -> DataFrame:
    return with_event_date(tx.scored(tx.decode(records), rules).select(*SCORED_COLUMNS))


def apply_trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def zone_query(
    rows: DataFrame, path: str, checkpoint: str, name: str, trigger: str | None = None
) -> StreamingQuery:
    """Append-only Parquet zone partitioned by event_date."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return apply_trigger(writer, trigger).start()


def operational_table_query(
    records: DataFrame, table: Endpoint, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Scored rows into the typed operational table, which is created if missing."""
    spark = records.sparkSession
    use_utc(spark)
    rows = shapes.operational_typed(tx.scored(tx.decode(records))).select(*OPERATIONAL_TABLE_COLUMNS)
    if table.read_if_exists(spark) is None:
        table.append(spark.createDataFrame([], rows.schema))
    sink = CountedAppend(table, f"{checkpoint.rstrip('/')}_notes")
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName("operational_table")
    return apply_trigger(writer, trigger).start()


@dataclass
class TransactionStreamJob:
    """The whole monitoring job; ``start`` returns the running queries.

    ``lake_root`` holds the raw, invalid and processed zones;
    ``checkpoint_root`` holds one checkpoint folder per query. The trigger is
    ``availableNow`` (process what is there, then stop), ``once`` or a
    processing-time interval such as ``"30 seconds"``.
    """

    source: TopicSource
    lake_root: str
    checkpoint_root: str
    operational: Endpoint | None = None
    warehouse: Endpoint | None = None
    rules: RuleSet | str = STANDARD
    trigger: str | None = None
    preview: bool = False
    name: str = "transactions"
    fanout: BatchFanout | None = field(default=None, init=False)

    def zone(self, name: str) -> str:
        return f"{self.lake_root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{name}"

    def read_zone(self, spark: SparkSession, name: str) -> DataFrame:
        """What a zone holds; no rows, rather than an error, where nothing has reached it."""
        records = self.source.read_stream(spark)
        rows = {"raw": raw_rows, "invalid": invalid_rows}.get(name, lambda r: processed_rows(r, self.rules))(records)
        return spark.read.schema(rows.schema).parquet(self.zone(name))

    def read_delivered(self, spark: SparkSession, target: str) -> DataFrame:
        """What the ``operational`` or ``warehouse`` target holds; no rows where none has been delivered."""
        rows = getattr(self, target).read_if_exists(spark)
        if rows is not None:
            return rows
        scored = tx.scored(tx.decode(self.source.read_stream(spark)), self.rules)
        shape = {"operational": shapes.operational_projection, "warehouse": lambda r: shapes.warehouse_conform(shapes.warehouse_projection(r))}
        return spark.createDataFrame([], shape[target](scored).schema)

    def start(self, spark: SparkSession, outputs=("raw", "invalid", "processed", "fanout")) -> dict[str, StreamingQuery]:
        use_utc(spark)
        queries: dict[str, StreamingQuery] = {}
        if "raw" in outputs:
            queries["raw"] = zone_query(
                raw_rows(self.source.read_stream(spark)), self.zone("raw"), self.checkpoint("raw"), f"{self.name}_raw", self.trigger
            )
        if "invalid" in outputs:
            queries["invalid"] = zone_query(
                invalid_rows(self.source.read_stream(spark)), self.zone("invalid"), self.checkpoint("invalid"), f"{self.name}_invalid", self.trigger
            )
        if "processed" in outputs:
            queries["processed"] = zone_query(
                processed_rows(self.source.read_stream(spark), self.rules),
                self.zone("processed"),
                self.checkpoint("processed"),
                f"{self.name}_processed",
                self.trigger,
            )
        if "fanout" in outputs and (self.operational or self.warehouse):
            identity = stream_identity(self.name, self.checkpoint("fanout"))
            self.fanout = BatchFanout(
                BatchKeyedAppend(self.operational, identity) if self.operational else None,
                BatchKeyedAppend(self.warehouse, identity) if self.warehouse else None,
                Endpoint.files(self.checkpoint("fanout_batches")),
            )
            scored = tx.scored(tx.decode(self.source.read_stream(spark)), self.rules)
            writer = (
                scored.writeStream.foreachBatch(self.fanout)
                .option("checkpointLocation", self.checkpoint("fanout"))
                .queryName(f"{self.name}_fanout")
            )
            queries["fanout"] = apply_trigger(writer, self.trigger).start()
        if self.preview:
            preview = tx.scored(tx.decode(self.source.read_stream(spark)), self.rules)
            writer = (
                preview.writeStream.format("console")
                .option("numRows", 100)
                .option("truncate", False)
                .queryName(f"{self.name}_preview")
            )
            queries["preview"] = apply_trigger(writer, self.trigger).start()
        return queries

    def run(self, spark: SparkSession, outputs=("raw", "invalid", "processed", "fanout")) -> dict[str, StreamingQuery]:
        """Start all queries and watch over them as one job.

        With the default ``availableNow`` trigger the job ends once all available
        input is processed. With an interval it goes on until one query ends.
        Whenever a query fails, the others are stopped and its error is raised."""
        queries = self.start(spark, outputs)
        for output, query in queries.items():
            log.info("%s: query %s, run %s", output, query.name, query.runId)
        await_all(queries.values(), endless=self.trigger not in (None, "availableNow", "once"))
        return queries


def stop_all(queries) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def await_all(queries, seconds: float = 0.5, endless: bool = False) -> None:
    """Wait until every query has ended; when one fails, stop the others and raise its error.

    ``endless`` queries aren't meant to end: as soon as any does, with or without
    an error, the others are stopped. Interrupting the wait stops all.
    """
    queries = list(queries)
    running = list(queries)
    try:
        while running:
            ended = [q for q in running if q.awaitTermination(seconds / len(running))]
            if ended and endless:
                break
            running = [q for q in running if q not in ended]
    finally:
        stop_all(queries)
