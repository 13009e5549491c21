"""Removal of producer resends while the transaction stream runs.

A producer that gets no answer sends the same body again. A transaction is
dropped when an equal body was kept at most ``span`` before it. Dropped rows
don't extend the span, so a body that comes every ten minutes is kept every
twenty.

Equal bodies decode to equal transactions. Each batch therefore groups its rows
by the digest of the body, keeps one copy of the decoded fields and a list of the
times at which it was sent, and picks the times to keep from that list. From
batch to batch, only bodies kept within the last span are remembered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.rules import STANDARD, RuleSet
from ledgerwatch.operators import transactions as tx
from ledgerwatch.schema import SCORED_COLUMNS
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.exactly_once import BatchKeyedAppend, stream_identity
from ledgerwatch.streaming.job import apply_trigger
from ledgerwatch.streaming.memory import BatchMemory

SPAN = "15 minutes"


def without_resends(scored: DataFrame, kept_before: DataFrame, span: str = SPAN) -> DataFrame:
    """The rows of ``scored`` that aren't resends, in order of msg_time, then msg_id.

    ``scored`` has msg_id, msg_time and the digest ``body``; ``kept_before`` has
    ``body`` and ``kept_at``, when that body was last kept. A row without a
    msg_time can't be compared and stays.
    """
    fields = [c for c in scored.columns if c not in ("msg_id", "msg_time", "body")]
    bodies = scored.groupBy("body").agg(
        F.first(F.struct(*fields)).alias("fields"), F.array_sort(F.collect_list(F.struct("msg_time", "msg_id"))).alias("sent")
    )
    known = kept_before.groupBy("body").agg(F.max("kept_at").alias("kept_at"))
    none = F.array().cast("array<struct<msg_time:timestamp,msg_id:bigint>>")

    def pick(so_far, row):
        apart = row.msg_time > so_far.kept_at + F.expr(f"INTERVAL {span}")
        picked = F.struct(F.coalesce(row.msg_time, so_far.kept_at).alias("kept_at"), F.array_append(so_far.rows, row).alias("rows"))
        return F.when(F.coalesce(apart, F.lit(True)), picked).otherwise(so_far)

    start = F.struct(F.col("kept_at"), none.alias("rows"))
    picked = F.aggregate("sent", start, pick, lambda so_far: so_far.rows)
    return bodies.join(known, "body", "left").select("body", "fields", F.inline(picked)).select("msg_id", "msg_time", "body", "fields.*")


@dataclass
class ResendRemoval:
    """Appends each batch without its resends to ``target``."""

    target: BatchKeyedAppend
    memory: BatchMemory
    span: str = SPAN

    def __call__(self, scored: DataFrame, batch_id: int) -> None:
        before = self.memory.before(scored.sparkSession, batch_id)
        kept = without_resends(scored, before, self.span).persist()
        try:
            self.target.write(kept.select("msg_time", *SCORED_COLUMNS), batch_id)
            times = before.union(kept.select("body", "msg_time"))
            newest = times.agg(F.max("kept_at").alias("newest"))
            recent = times.join(F.broadcast(newest), F.col("kept_at") >= F.col("newest") - F.expr(f"INTERVAL {self.span}"))
            self.memory.keep(recent.groupBy("body").agg(F.max("kept_at").alias("kept_at")), batch_id)
        finally:
            kept.unpersist()


def resend_removal_query(
    records: DataFrame, target: Endpoint, checkpoint: str, span: str = SPAN, rules: RuleSet | str = STANDARD, trigger: str | None = None
) -> StreamingQuery:
    """Scored transactions without resends, each appended to ``target`` once.

    Records are expected in order of msg_time from batch to batch, as a broker
    delivers them.
    """
    scored = tx.scored(tx.decode(records, keep=("msg_id", "msg_time", "value")), rules)
    scored = scored.withColumn("body", F.unhex(F.sha2("value", 256))).drop("value")
    memory = BatchMemory(f"{checkpoint.rstrip('/')}_recent", "body binary, kept_at timestamp")
    removal = ResendRemoval(BatchKeyedAppend(target, stream_identity("without_resends", checkpoint)), memory, span)
    writer = scored.writeStream.foreachBatch(removal).option("checkpointLocation", checkpoint).queryName("without_resends")
    return apply_trigger(writer, trigger).start()
