"""Working with the raw lake zone: replay, re-encoding and compaction layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import codec
from ledgerwatch.functions.rules import STANDARD, RuleSet
from ledgerwatch.operators import transactions as tx
from ledgerwatch.schema import ARCHIVE_COLUMNS, TRANSACTION_COLUMNS


def archive_as_decoded(archive: DataFrame) -> DataFrame:
    """Archive rows with ``event_time`` parsed from its yyyy-MM-dd HH:mm:ss
    text (null when null or of another form); repeats stay repeated."""
    return archive.withColumn("event_time", codec.archive_event_time(F.col("event_time"))).select(
        *TRANSACTION_COLUMNS
    )


def replay(archive: DataFrame, rules: RuleSet | str = STANDARD) -> tuple[DataFrame, DataFrame]:
    """(scored, invalid) from archived rows under a chosen rule set."""
    decoded = archive_as_decoded(archive)
    return tx.scored(decoded, rules), tx.invalid(decoded)


def transaction_history(archive: DataFrame, decoded: DataFrame) -> DataFrame:
    """Valid transactions of the archive and the topic, each once.

    Rows that agree in all transaction columns are one transaction, nulls
    included. ``archive_copies`` and ``topic_copies`` count the rows behind it.
    """
    copies = {"archive_copies": archive_as_decoded(archive), "topic_copies": decoded}
    rows = [
        tx.valid(table).select(*TRANSACTION_COLUMNS, *[F.lit(int(c == name)).alias(c) for c in copies])
        for name, table in copies.items()
    ]
    once = rows[0].union(rows[1]).groupBy(*TRANSACTION_COLUMNS).agg(*[F.sum(c).alias(c) for c in copies])
    return tx.score(once).select(*TRANSACTION_COLUMNS, "risk_score", "is_fraud", *copies)


def encode_archive(archive: DataFrame) -> DataFrame:
    """One JSON body per archive row, members in archive order, nulls kept."""
    return archive.select(codec.encode_archive_row(*ARCHIVE_COLUMNS).alias("body"))


def with_event_date_from_text(archive: DataFrame) -> DataFrame:
    """Archive rows plus ``event_date`` from the event time text."""
    return archive.withColumn(
        "event_date", F.to_date(codec.archive_event_time(F.col("event_time")))
    )


# Reference SQL (DuckDB) over raw_archive: replay under the standard rules,
# and the compacted zone with its event dates.
_ARCHIVE_TIME = r"""CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END"""

RAW_REPLAY_SQL = r"""
WITH a AS (
  SELECT transaction_id, account_id, amount, channel, merchant, location, """ + _ARCHIVE_TIME + r""" AS event_time
  FROM raw_archive
)
SELECT transaction_id, account_id, amount, channel, merchant, location, event_time,
       CAST(CASE WHEN amount > 8000 THEN 95 WHEN amount > 5000 THEN 70 WHEN amount > 3000 THEN 40 ELSE 10 END AS INTEGER) AS risk_score,
       amount > 8000 AS is_fraud
FROM a
WHERE transaction_id IS NOT NULL AND merchant IS NOT NULL AND amount IS NOT NULL
  AND amount > 0 AND amount < 1000000 AND NOT isnan(amount)
"""

RAW_ZONE_COMPACTION_SQL = r"""
SELECT transaction_id, account_id, amount, channel, merchant, location, event_time,
       CAST(""" + _ARCHIVE_TIME + r""" AS DATE) AS event_date
FROM raw_archive
"""

TRANSACTION_HISTORY_SQL = tx.TRANSACTIONS_SQL_CTE + r"""
, archived AS (
  SELECT transaction_id, account_id, amount, channel, merchant, location, """ + _ARCHIVE_TIME + r""" AS event_time
  FROM raw_archive
), copies AS (
  SELECT *, 1 AS archived, 0 AS received FROM archived
  WHERE transaction_id IS NOT NULL AND merchant IS NOT NULL AND amount > 0 AND amount < 1000000 AND NOT isnan(amount)
  UNION ALL
  SELECT transaction_id, account_id, amount, channel, merchant, location, event_time, 0, 1 FROM valid
)
SELECT transaction_id, account_id, amount, channel, merchant, location, event_time,
       CAST(CASE WHEN amount > 8000 THEN 95 WHEN amount > 5000 THEN 70 WHEN amount > 3000 THEN 40 ELSE 10 END AS INTEGER) AS risk_score,
       amount > 8000 AS is_fraud, CAST(sum(archived) AS BIGINT), CAST(sum(received) AS BIGINT)
FROM copies GROUP BY ALL
"""
