"""Plan and skew properties that matter at cluster scale."""

import contextlib
import datetime as dt
import io
import random
import statistics

from pyspark.sql import functions as F

from ledgerwatch.operators.ranking import exact_median_by, global_rank
from ledgerwatch.plans import streams


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_day_reads_of_a_zone_prune_other_days(spark, data_dir):
    job = streams.run_full_job(spark, f"{data_dir}/sf0.001", "pruning")
    day = spark.read.parquet(job.zone("processed")).where(F.col("event_date") == F.lit(dt.date(2026, 3, 10)))
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert day.count() > 0


def test_hot_key_is_ranked_across_many_tasks(spark):
    rnd = random.Random(5)
    # Made-up skew: one key holds a third of all rows.
    rows = [("hot" if i % 3 == 0 else f"k{i % 97}", rnd.random()) for i in range(30000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(8)
    # Small inputs are coalesced into one partition; large ones are not.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        ranked = global_rank(df, [F.col("k"), F.col("v")], "r").withColumn("task", F.spark_partition_id())
        hot_tasks = ranked.where(F.col("k") == "hot").select("task").distinct().count()
    finally:
        spark.conf.set(key, before)
    assert hot_tasks > 1
    hot = ranked.where(F.col("k") == "hot").orderBy("r").select("v").collect()
    assert [r.v for r in hot] == sorted(v for k, v in rows if k == "hot")
    medians = {r.k: r.median for r in exact_median_by(df, "k", "v").collect()}
    assert medians["hot"] == statistics.median(v for k, v in rows if k == "hot")


def test_hot_account_aggregates_combine_before_the_shuffle(spark, data_dir):
    from ledgerwatch.plans import batch

    plan = _plan(batch.top_accounts(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan
