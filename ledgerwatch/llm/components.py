"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import cut_lineage


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the smallest node of each neighbourhood.

    ``edges`` has rows (u, v) with u > v. With ``larger_only`` every node passes
    its smallest neighbour to its larger neighbours, otherwise to its smaller ones.
    """
    if larger_only:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w"))
        moved = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("w").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("w"))
        joined = edges.join(least, "u")
        moved = joined.where("v > w").select(F.col("v").alias("u"), F.col("w").alias("v")).union(least.select("u", F.col("w").alias("v")))
    return moved.distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    ``edges`` has two integer columns. Alternates between linking larger and
    smaller neighbours to the smallest node near them, which ends in one star a
    component after a number of turns that grows with the logarithm of its size.
    """
    a, b = edges.columns
    now = cut_lineage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    state = None
    while True:
        now = cut_lineage(_towards_smallest(_towards_smallest(now, True), False))
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
