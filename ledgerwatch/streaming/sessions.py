"""Sessions of account activity, kept current while transactions arrive.

A session is a run of an account's transactions in which neighbours are less
than ``gap`` apart. Transactions of one account in the same slot of that length
always belong together. Each batch is therefore summed per account and slot, with
partial sums before the shuffle, and the sums are appended. Reading adds up the
sums of each slot and joins neighbouring slots to sessions. So late transactions
are never lost: they may lengthen a session or join two. A busy account costs no
more than one row per slot and batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.rules import STANDARD, RuleSet
from ledgerwatch.operators import transactions as tx
from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.exactly_once import BatchKeyedAppend, stream_identity
from ledgerwatch.streaming.job import apply_trigger

GAP = dt.timedelta(minutes=30)


def slot_sums(scored: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per account and slot; rows without account or event time belong to no session."""
    slot = F.floor(F.unix_seconds("event_time") / int(gap.total_seconds()))
    rows = scored.where(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(F.struct("account_id", slot.alias("number")).alias("slot")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.collect_set("location").alias("locations"),
        F.count_if("is_fraud").alias("fraud_alerts"),
    )


def _added_up(first: str, last: str) -> list:
    return [
        F.min("first").alias(first),
        F.max("last").alias(last),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
        F.array_distinct(F.flatten(F.collect_list("locations"))).alias("locations"),
        F.sum("fraud_alerts").alias("fraud_alerts"),
    ]


def sessions(sums: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions that the slot sums of all batches make up; ``gap`` is that of the sums."""
    slots = sums.groupBy("slot").agg(*_added_up("first", "last")).withColumn("account_id", F.col("slot.account_id"))
    in_time = Window.partitionBy("account_id").orderBy("first")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_time))
    begins = F.coalesce(pause >= int(gap.total_seconds()), F.lit(True)).cast("long")
    numbered = slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_time))
    joined = numbered.groupBy("account_id", "session").agg(*_added_up("session_start", "session_end"))
    return joined.select(
        "account_id", "session_start", "session_end", "txn_count", "total_amount",
        F.size("locations").cast("long").alias("location_count"), "fraud_alerts",
    )


@dataclass
class SlotSums:
    """Appends the sums of each batch to ``target``."""

    target: BatchKeyedAppend
    gap: dt.timedelta = GAP

    def __call__(self, scored: DataFrame, batch_id: int) -> None:
        self.target.write(slot_sums(scored, self.gap), batch_id)


def session_query(
    records: DataFrame, sums: Endpoint, checkpoint: str, gap: dt.timedelta = GAP, rules: RuleSet | str = STANDARD, trigger: str | None = None
) -> StreamingQuery:
    """Keep the table that :func:`sessions` reads up to date."""
    scored = tx.scored(tx.decode(records), rules)
    target = BatchKeyedAppend(sums, stream_identity("account_sessions", checkpoint), key="slot")
    writer = scored.writeStream.foreachBatch(SlotSums(target, gap)).option("checkpointLocation", checkpoint).queryName("account_sessions")
    return apply_trigger(writer, trigger).start()


ACCOUNT_SESSIONS_SQL = TRANSACTIONS_SQL_CTE + """
, marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time, msg_id) >= INTERVAL 30 MINUTE, true) AS begins
  FROM scored WHERE account_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY account_id ORDER BY event_time, msg_id ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT account_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS txn_count, sum(amount) AS total_amount,
       count(DISTINCT location) AS location_count, count(*) FILTER (WHERE is_fraud) AS fraud_alerts
FROM numbered GROUP BY account_id, session
"""
