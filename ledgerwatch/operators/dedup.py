"""Duplicates: producer resends, shared transaction ids and archive repeats.

Message bodies are compared through their SHA-256 digest, so no body is
shuffled, however long it is; the decoded columns are. Keeping the first copy of each
body is an aggregate (``min`` of a struct led by ``msg_id``), which combines
partially on the map side, so a body resent millions of times never lands
in one task as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import ARCHIVE_COLUMNS, TRANSACTION_COLUMNS


def body_digest(value_col: str = "value"):
    return F.sha2(F.col(value_col), 256)


def message_dedup(valid_with_body: DataFrame) -> DataFrame:
    """One valid row per distinct body: the copy with the smallest msg_id.

    Input needs ``msg_id``, the transaction columns and ``value``."""
    cols = ["msg_id", *TRANSACTION_COLUMNS]
    first = valid_with_body.groupBy(body_digest().alias("_body")).agg(
        F.min(F.struct(*cols)).alias("_first")
    )
    return first.select("_first.*")


def duplicate_transaction_ids(valid_with_body: DataFrame) -> DataFrame:
    """Ids on two or more valid rows, with the number of distinct bodies."""
    return (
        valid_with_body.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(body_digest()).alias("distinct_bodies"),
            F.min("msg_time").alias("first_msg_time"),
            F.max("msg_time").alias("last_msg_time"),
        )
        .where(F.col("copies") >= 2)
    )


def archive_row_counts(archive: DataFrame) -> DataFrame:
    """Distinct archive rows with how often each occurs (null equals null,
    NaN equals NaN)."""
    return archive.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Reference SQL: distinct archive rows with their repeat counts.
ARCHIVE_ROW_COUNTS_SQL = """
SELECT transaction_id, account_id, amount, channel, merchant, location, event_time,
       count(*) AS copies
FROM raw_archive
GROUP BY transaction_id, account_id, amount, channel, merchant, location, event_time
"""


# Reference SQL over the valid rows of ``transactions.TRANSACTIONS_SQL_CTE``:
# ids on two or more valid rows, and the first valid copy of each body.
def _valid_sql(select: str) -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    return TRANSACTIONS_SQL_CTE + select


DUPLICATE_TRANSACTION_IDS_SQL = _valid_sql("""
SELECT transaction_id, count(*) AS copies, count(DISTINCT value) AS distinct_bodies,
       min(timezone('UTC', msg_time)) AS first_msg_time, max(timezone('UTC', msg_time)) AS last_msg_time
FROM valid GROUP BY 1 HAVING count(*) >= 2
""")

MESSAGE_DEDUP_SQL = _valid_sql("""
SELECT msg_id, transaction_id, account_id, amount, channel, merchant, location, event_time
FROM valid QUALIFY row_number() OVER (PARTITION BY value ORDER BY msg_id) = 1
""")
