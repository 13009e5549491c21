"""Checks that each sink holds every expected row exactly once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sink_consistency(expected: DataFrame, sinks: Mapping[str, DataFrame], key: str = "msg_id") -> DataFrame:
    """(sink, rows, expected, missing, duplicated, unexpected) per sink.

    All sinks are checked in one pass: their keys are counted per (sink, key)
    and full-outer-joined with the expected keys repeated once per sink name.
    """
    names = list(sinks)
    present = None
    for name, df in sinks.items():
        part = df.select(F.lit(name).alias("sink"), F.col(key))
        present = part if present is None else present.unionByName(part)
    counted = present.groupBy("sink", key).agg(F.count(F.lit(1)).alias("_copies"))
    wanted = expected.select(key).distinct().select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("sink"), key
    ).withColumn("_expected", F.lit(True))
    both = counted.join(wanted, ["sink", key], "full_outer")
    exp = F.coalesce(F.col("_expected"), F.lit(False))
    copies = F.coalesce(F.col("_copies"), F.lit(0))
    stats = both.groupBy("sink").agg(
        F.sum(copies).cast("long").alias("rows"),
        F.count_if(exp).alias("expected"),
        F.count_if(exp & (copies == 0)).alias("missing"),
        F.count_if(copies > 1).alias("duplicated"),
        F.count_if(~exp & (copies > 0)).alias("unexpected"),
    )
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("sink"))
    # a sink without rows has its line too, also where none are expected
    stats = expected.sparkSession.createDataFrame([(n,) for n in names], "sink string").join(stats, "sink", "left").fillna(0)
    return stats.orderBy(order).select("sink", "rows", "expected", "missing", "duplicated", "unexpected")


# Reference SQL (DuckDB): what a correct run of the monitoring job reports,
# every sink holding each scored row exactly once.
def _audit_sql() -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    return TRANSACTIONS_SQL_CTE + """
, n AS (SELECT count(*) AS expected FROM scored)
SELECT sink, expected AS rows, expected, 0 AS missing, 0 AS duplicated, 0 AS unexpected
FROM n CROSS JOIN (VALUES ('processed_zone'), ('operational'), ('warehouse')) s(sink)
"""


SINK_AUDIT_SQL = _audit_sql()
