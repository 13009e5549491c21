"""Distributed ranking and exact order statistics.

A window function without ``partitionBy`` (or partitioned by a hot key)
sorts every row in one task. These operators instead range-partition the
rows by the full sort key, so one hot group is split across many tasks,
number rows within each sorted partition, and add the row counts of all
earlier partitions, which form a table with one row per partition.

The sorted, locally numbered rows are written once to the shared checkpoint
folder: every later step reads that copy, so the input is computed once and
the numbering cannot change if a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order for the
    numbering to be repeatable) without collecting them in one task."""
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    checkpoint_root(df.sparkSession)
    local = sorted_rows.withColumn(
        "_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    ).checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window is small by construction.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"),
    )
    ranked = local.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_before") + F.col("_local") + F.lit(1)).cast("long")
    )
    return ranked.drop("_part", "_mono", "_local", "_before")


def exact_median_by(df: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``key`` (the mean of the middle two when
    a group has an even count), for groups of any size.

    Rows are ranked globally by (key, value); each group's first rank and
    count give the ranks of its middle rows, which are picked by a filter.
    """
    rows = df.where(F.col(value).isNotNull()).select(key, value)
    ranked = global_rank(rows, [F.col(key).asc_nulls_first(), F.col(value).asc()], "_r")
    bounds = ranked.groupBy(key).agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    mids = bounds.select(
        F.col(key).alias("_key"),
        (F.col("_first") + F.floor((F.col("_cnt") - 1) / 2)).cast("long").alias("_lo"),
        (F.col("_first") + F.floor(F.col("_cnt") / 2)).cast("long").alias("_hi"),
    )
    # Null-safe, so a null key is a group of its own. One row per group.
    picked = ranked.join(mids, ranked[key].eqNullSafe(mids["_key"])).where(
        (F.col("_r") == F.col("_lo")) | (F.col("_r") == F.col("_hi"))
    )
    return picked.groupBy(key).agg(F.avg(value).alias(out))
