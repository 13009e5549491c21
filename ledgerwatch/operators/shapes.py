"""Row shapes for the operational database and the warehouse.

All conversions are built-in casts evaluated on the executors; nothing is
collected to the driver and nulls stay null (never the text "None").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import codec
from ledgerwatch.schema import WAREHOUSE_TYPES


def operational_projection(scored: DataFrame) -> DataFrame:
    """All nine columns for the operational table: account as a 32-bit
    integer (null unless a whole number in range) and event time as
    ``yyyy-MM-dd HH:mm:ss`` text."""
    return scored.withColumns(
        {
            "account_id": codec.whole_number(F.col("account_id"), "int"),
            "event_time": codec.archive_time_text(F.col("event_time")),
        }
    )


def operational_narrow_projection(scored: DataFrame) -> DataFrame:
    """id, account, amount, score, flag and the event timestamp, uncast."""
    keep = [c for c in ("msg_id", "batch_id") if c in scored.columns]
    return scored.select(
        *keep,
        "transaction_id",
        "account_id",
        "amount",
        "risk_score",
        "is_fraud",
        F.col("event_time").alias("timestamp"),
    )


def operational_typed(scored: DataFrame) -> DataFrame:
    """The six typed columns of the operational table: account as bigint,
    amount as decimal(12,2) rounded half away from zero from the shortest
    decimal form of the double."""
    narrow = operational_narrow_projection(scored)
    return narrow.withColumns(
        {
            "account_id": codec.whole_number(F.col("account_id"), "bigint"),
            "amount": F.col("amount").try_cast("decimal(12,2)"),
        }
    )


def warehouse_projection(scored: DataFrame) -> DataFrame:
    """Account stays text (ACC-01234 and 3000000000 survive); event time
    stays a UTC timestamp."""
    return scored.withColumn("account_id", F.col("account_id").cast("string"))


def warehouse_conform(rows: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """The warehouse table's columns and types, after those of ``keep`` that
    there are. Its ``transaction_type`` is the channel; nulls are kept."""
    named = rows if "transaction_type" in rows.columns else rows.withColumnRenamed("channel", "transaction_type")
    key = [c for c in keep if c in rows.columns]
    return named.select(*key, *[F.col(name).cast(kind) for name, kind in WAREHOUSE_TYPES.items()])


# Reference SQL (DuckDB) for the shapes above, over the scored rows stated in
# ``transactions.TRANSACTIONS_SQL_CTE``.
def _scored_sql(select: str) -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    return TRANSACTIONS_SQL_CTE + select


OPERATIONAL_PROJECTION_SQL = _scored_sql(r"""
SELECT msg_id, transaction_id,
       CASE WHEN regexp_full_match(trim(account_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(account_id) AS INTEGER) END AS account_id,
       amount, channel, merchant, location, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time,
       risk_score, is_fraud
FROM scored
""")

OPERATIONAL_NARROW_SQL = _scored_sql("""
SELECT msg_id, transaction_id, account_id, amount, risk_score, is_fraud, event_time AS timestamp FROM scored
""")

WAREHOUSE_PROJECTION_SQL = _scored_sql("""
SELECT msg_id, transaction_id, account_id, amount, channel, merchant, location, event_time, risk_score, is_fraud
FROM scored
""")

WAREHOUSE_CONFORM_SQL = _scored_sql("""
SELECT msg_id, transaction_id, account_id, amount, channel AS transaction_type, merchant, event_time,
       CAST(risk_score AS BIGINT) AS risk_score, is_fraud
FROM scored
""")

PROCESSED_ZONE_SQL = _scored_sql("""
SELECT msg_id, transaction_id, account_id, amount, channel, merchant, location, event_time, risk_score, is_fraud,
       CAST(event_time AS DATE) AS event_date
FROM scored
""")
