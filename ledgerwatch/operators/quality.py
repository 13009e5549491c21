"""Data-quality checks: validation failures and nulls in unchecked columns.

All nine checks are counted in one aggregate pass and then unpivoted, so
the input is read once however many checks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.validation import reject_checks

NULL_CHECKS = ("account_id", "channel", "location", "event_time")


def data_quality_report(decoded: DataFrame) -> DataFrame:
    """(check_name, failed_rows, total_rows): one row per check, zeros kept.

    ``decoded`` must have the transaction columns; ``event_time`` may be a
    timestamp or text (null means the time did not parse)."""
    checks = [(name, cond) for name, cond in reject_checks()]
    checks += [(f"null_{c}", F.col(c).isNull()) for c in NULL_CHECKS]
    counts = decoded.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in checks],
    )
    names = [name for name, _ in checks]
    long = counts.unpivot("total_rows", names, "check_name", "failed_rows")
    return long.select("check_name", F.col("failed_rows").cast("long"), "total_rows")


# Reference SQL: the nine validation and null checks over the raw archive.
ARCHIVE_QUALITY_SQL = """
WITH t AS (SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE transaction_id IS NULL) AS missing_transaction_id,
    count(*) FILTER (WHERE amount IS NULL) AS missing_amount,
    count(*) FILTER (WHERE amount <= 0) AS non_positive_amount,
    count(*) FILTER (WHERE amount >= 1000000 OR isnan(amount)) AS amount_too_large,
    count(*) FILTER (WHERE merchant IS NULL) AS missing_merchant,
    count(*) FILTER (WHERE account_id IS NULL) AS null_account_id,
    count(*) FILTER (WHERE channel IS NULL) AS null_channel,
    count(*) FILTER (WHERE location IS NULL) AS null_location,
    count(*) FILTER (WHERE event_time IS NULL) AS null_event_time
  FROM raw_archive)
SELECT 'missing_transaction_id' AS check_name, missing_transaction_id AS failed_rows, total_rows FROM t
UNION ALL SELECT 'missing_amount', missing_amount, total_rows FROM t
UNION ALL SELECT 'non_positive_amount', non_positive_amount, total_rows FROM t
UNION ALL SELECT 'amount_too_large', amount_too_large, total_rows FROM t
UNION ALL SELECT 'missing_merchant', missing_merchant, total_rows FROM t
UNION ALL SELECT 'null_account_id', null_account_id, total_rows FROM t
UNION ALL SELECT 'null_channel', null_channel, total_rows FROM t
UNION ALL SELECT 'null_location', null_location, total_rows FROM t
UNION ALL SELECT 'null_event_time', null_event_time, total_rows FROM t
"""


# Reference SQL: the same nine checks over all decoded topic records.
def _decoded_quality_sql() -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    return TRANSACTIONS_SQL_CTE + ARCHIVE_QUALITY_SQL.replace("FROM raw_archive)", "FROM decoded)").replace(
        "WITH t AS (", ", t AS ("
    )


DATA_QUALITY_SQL = _decoded_quality_sql()
