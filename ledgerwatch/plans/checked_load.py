"""Loading whole days into the warehouse, only if they pass a quality check.

A day is the UTC date on which messages arrived. Days with too many invalid
messages are held back, and come in later if a run allows more. Loaded days are
never touched again, and readers see a day whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.validation import is_valid
from ledgerwatch.operators import shapes
from ledgerwatch.operators import transactions as tx
from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE
from ledgerwatch.session import use_utc, work_dir
from ledgerwatch.sinks.published import DATE_COL, PublishedTable
from ledgerwatch.sources.tables import topic_records

MAX_INVALID_SHARE = 0.04


def day_checks(decoded: DataFrame, max_invalid_share: float = MAX_INVALID_SHARE) -> DataFrame:
    """How many messages of each day are invalid, and whether the day passes."""
    counts = decoded.groupBy(F.to_date("msg_time").alias("day")).agg(
        F.count("*").alias("total_count"), F.count_if(~is_valid()).alias("invalid_count")
    )
    return counts.withColumn("passed", F.col("invalid_count") / F.col("total_count") <= max_invalid_share)


def _loaded(spark: SparkSession, warehouse: PublishedTable) -> DataFrame:
    """(day, loaded_count) for each day that the warehouse holds."""
    rows = warehouse.read(spark)
    if rows is None:
        return spark.createDataFrame([], "day date, loaded_count bigint")
    return rows.groupBy(F.col(DATE_COL).alias("day")).agg(F.count("*").alias("loaded_count"))


def load_checked_days(spark: SparkSession, records: DataFrame, warehouse: PublishedTable, max_invalid_share: float = MAX_INVALID_SHARE) -> DataFrame:
    """Load the days that pass and aren't loaded yet; returns the check report.

    loaded_count is what the warehouse holds of a day afterwards, so a day that an
    earlier run let in keeps its count also where this run's limit is lower.
    """
    decoded = tx.decode(records, keep=("msg_id", "msg_time"))
    checks = day_checks(decoded, max_invalid_share)
    due = [row.day for row in checks.where("passed").join(_loaded(spark, warehouse), "day", "left_anti").collect()]
    if due:
        rows = tx.scored(decoded).withColumn(DATE_COL, F.to_date("msg_time")).where(F.col(DATE_COL).isin(due))
        warehouse.replace_days(spark, shapes.warehouse_conform(rows, keep=("msg_id", DATE_COL)), due)
    held = F.coalesce("loaded_count", F.lit(0)).alias("loaded_count")
    return checks.join(_loaded(spark, warehouse), "day", "left").select(*checks.columns, held)


def checked_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a new warehouse table with the days of the topic that pass the check."""
    use_utc(spark)
    return load_checked_days(spark, topic_records(spark, folder), PublishedTable(work_dir(spark, "checked_warehouse")))


CHECKED_LOAD_SQL = TRANSACTIONS_SQL_CTE + """
, days AS (
  SELECT CAST(timezone('UTC', msg_time) AS DATE) AS day, count(*) AS total_count,
         count(*) FILTER (WHERE msg_id NOT IN (SELECT msg_id FROM valid)) AS invalid_count
  FROM decoded GROUP BY 1
)
SELECT day, total_count, invalid_count, invalid_count / total_count <= 0.04 AS passed,
       CASE WHEN invalid_count / total_count <= 0.04 THEN total_count - invalid_count ELSE 0 END AS loaded_count
FROM days
"""
