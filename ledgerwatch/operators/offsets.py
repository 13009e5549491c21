"""Missing offset ranges per topic partition.

A window ordered by offset over a whole topic partition would put every
record of that partition in one task. Offsets are instead cut into fixed
buckets of ``bucket_size`` consecutive offsets: gaps inside a bucket come
from a window over that bucket only (at most ``bucket_size`` rows per task),
and gaps between buckets from each bucket's smallest and largest offset,
a table with one row per bucket. Each of the two steps scans the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SIZE = 1 << 20


def offset_gaps(records: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """(msg_partition, first_missing, last_missing, missing_count) for each
    maximal run of absent offsets between a partition's smallest and largest
    present offset. Repeated offsets are harmless."""
    offsets = records.select(
        "msg_partition",
        "msg_offset",
        F.floor(F.col("msg_offset") / F.lit(bucket_size)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("msg_partition", "_bucket").orderBy("msg_offset")
    inside = (
        offsets.withColumn("_prev", F.lag("msg_offset").over(in_bucket))
        .where(F.col("msg_offset") - F.col("_prev") > 1)
        .select("msg_partition", (F.col("_prev") + 1).alias("first_missing"), (F.col("msg_offset") - 1).alias("last_missing"))
    )
    buckets = offsets.groupBy("msg_partition", "_bucket").agg(
        F.min("msg_offset").alias("_lo"), F.max("msg_offset").alias("_hi")
    )
    # One row per non-empty bucket, so this window is small by construction.
    across = (
        buckets.withColumn("_prev_hi", F.lag("_hi").over(Window.partitionBy("msg_partition").orderBy("_bucket")))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select("msg_partition", (F.col("_prev_hi") + 1).alias("first_missing"), (F.col("_lo") - 1).alias("last_missing"))
    )
    return inside.unionByName(across).withColumn(
        "missing_count", F.col("last_missing") - F.col("first_missing") + 1
    )


# Reference SQL: gaps between consecutive present offsets of each partition.
OFFSET_GAPS_SQL = """
SELECT msg_partition, msg_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - msg_offset - 1 AS missing_count
FROM (SELECT msg_partition, msg_offset,
             lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS next_offset
      FROM (SELECT DISTINCT msg_partition, msg_offset FROM txn_messages) p) s
WHERE next_offset - msg_offset > 1
"""
