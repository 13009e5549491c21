"""Lake maintenance, replay and table-writing jobs: ``job(spark, folder)``.

Jobs that write create their outputs in a new folder under the shared
checkpoint folder and return what they wrote, read back through Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import STANDARD, RuleSet
from ledgerwatch.operators import archive as arc
from ledgerwatch.operators import shapes
from ledgerwatch.operators.analytics import AnalyticsTables
from ledgerwatch.operators.audit import sink_consistency
from ledgerwatch.operators.summaries import activity_by_period, daily_summaries
from ledgerwatch.plans import batch
from ledgerwatch.plans.streams import run_full_job
from ledgerwatch.streaming.job import TransactionStreamJob
from ledgerwatch.schema import ARCHIVE_COLUMNS, OPERATIONAL_TABLE_COLUMNS, TRANSACTION_COLUMNS
from ledgerwatch.session import use_utc, work_dir
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.published import PublishedTable
from ledgerwatch.sources.topic import landed_topic
from ledgerwatch.streaming.publish import TopicSink, messages

REPLAY_COLUMNS = (*TRANSACTION_COLUMNS, "risk_score", "is_fraud")


def replay_to_zones(
    archive: DataFrame, lake_root: str, rules: RuleSet | str = STANDARD
) -> tuple[str, str]:
    """Rescore archived rows and append them to the processed and invalid
    zones under ``lake_root`` (partitioned by event_date). The raw zone is
    only read. Returns the two zone paths."""
    scored, invalid = arc.replay(archive, rules)
    processed_path = f"{lake_root.rstrip('/')}/processed"
    invalid_path = f"{lake_root.rstrip('/')}/invalid"
    for rows, path in ((scored, processed_path), (invalid, invalid_path)):
        rows.withColumn("event_date", F.to_date("event_time")).write.mode("append").partitionBy(
            "event_date"
        ).parquet(path)
    return processed_path, invalid_path


def raw_replay(spark: SparkSession, folder: str, rule_set: str = "standard") -> DataFrame:
    archive = batch.archive_rows(spark, folder)
    processed, _ = replay_to_zones(archive, work_dir(spark, "raw_replay"), rule_set)
    return spark.read.parquet(processed).select(*REPLAY_COLUMNS)


def raw_zone_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive as a date-partitioned table, published atomically."""
    archive = batch.archive_rows(spark, folder)
    table = PublishedTable(work_dir(spark, "raw_zone_compaction"))
    table.replace_days(spark, arc.with_event_date_from_text(archive))
    return table.read(spark).select(*ARCHIVE_COLUMNS, "event_date")


def transaction_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history of archive and topic; a rerun publishes the same rows again."""
    history = arc.transaction_history(batch.archive_rows(spark, folder), batch.decoded(spark, folder))
    table = PublishedTable(work_dir(spark, "transaction_history"))
    table.replace_days(spark, history.withColumn("event_date", F.to_date("event_time")))
    published = table.read(spark)
    return history.limit(0) if published is None else published.select(*history.columns)


def analytics_tables_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the linked dashboard tables; returns transactions with the names that they refer to."""
    tables = AnalyticsTables(work_dir(spark, "analytics_tables"))
    tables.build(batch.scored_rows(spark, folder))
    return tables.resolved(spark)


def refresh_summaries(spark: SparkSession, table: PublishedTable, scored: DataFrame) -> int:
    """Replace the summaries of the days in ``scored``, which holds all rows of
    these days; other days keep theirs."""
    summaries = daily_summaries(scored).persist()
    try:
        return table.replace_days(spark, summaries, [r["event_date"] for r in summaries.select("event_date").collect()])
    finally:
        summaries.unpersist()


def period_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily summaries, then answer for each month and week from them alone."""
    use_utc(spark)
    table = PublishedTable(work_dir(spark, "daily_summaries"))
    scored = batch.scored_rows(spark, folder)
    refresh_summaries(spark, table, scored)
    stored = table.read(spark)
    return activity_by_period(daily_summaries(scored).limit(0) if stored is None else stored)


def restate_warehouse_days(
    spark: SparkSession,
    warehouse: PublishedTable,
    archive: DataFrame,
    start: dt.date,
    end: dt.date,
    rules: RuleSet | str = STANDARD,
) -> int:
    """Replace the warehouse days ``start..end`` (inclusive) with archive rows
    rescored under ``rules``; other days are untouched. Idempotent: a rerun
    publishes the same rows for the same days."""
    scored, _ = arc.replay(archive, rules)
    rows = shapes.warehouse_conform(scored).withColumn("event_date", F.to_date("event_time"))
    inside = rows.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return warehouse.replace_days(spark, inside, days)


def operational_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append the typed operational rows to a new table (created if missing)."""
    table = Endpoint.files(work_dir(spark, "operational_table"))
    table.append(shapes.operational_typed(batch.scored_rows(spark, folder)).drop("msg_id"))
    return table.read(spark).select(*OPERATIONAL_TABLE_COLUMNS)


def stream_publish(spark: SparkSession, folder: str, topic: str = "bank_transactions") -> DataFrame:
    """Publish every archive row as a record; a file topic stands in for the
    broker here (``TopicSink(format="kafka", servers=...)`` in production)."""
    sink = TopicSink(topic, format="parquet", path=work_dir(spark, "stream_publish"))
    sink.publish(messages(batch.archive_rows(spark, folder)))
    return spark.read.parquet(sink.path).select("msg_key", "value")


def sink_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full job, then check every sink against the scored rows."""
    job = run_full_job(spark, folder, "sink_consistency_audit")
    expected = batch.scored_rows(spark, folder).select("msg_id")
    return sink_consistency(
        expected,
        {
            "processed_zone": job.read_zone(spark, "processed").select("msg_id"),
            "operational": job.read_delivered(spark, "operational").select("msg_id"),
            "warehouse": job.read_delivered(spark, "warehouse").select("msg_id"),
        },
    )


def daily_refresh(
    spark: SparkSession,
    lake_root: str,
    warehouse: Endpoint,
    load_checkpoint: str,
    reports_root: str,
    day: dt.date,
) -> DataFrame:
    """The scheduled daily batch: load new processed files into the
    warehouse, then rebuild one day's dashboard reports.

    The day's rows are read from the event_date partitions of the raw and
    processed zones (partition pruning skips every other day), and each
    report replaces only that day's partition of its table, so reruns are
    idempotent. Returns (day, report, rows) for the refreshed reports.
    """
    from ledgerwatch.operators import reports
    from ledgerwatch.streaming.job import await_all
    from ledgerwatch.streaming.loader import load_processed_zone

    await_all([load_processed_zone(spark, f"{lake_root}/processed", warehouse, load_checkpoint)])
    on_day = F.col("event_date") == F.lit(day)
    processed = spark.read.parquet(f"{lake_root}/processed").where(on_day)
    raw = spark.read.parquet(f"{lake_root}/raw").where(on_day)
    built = {
        "daily_kpis": reports.daily_kpis(raw, day),
        "transactions_per_minute": reports.transactions_per_minute(processed),
        "volume_by_region": reports.volume_by_region(processed),
        "top_merchants": reports.top_merchants(processed),
        "merchant_daily_volume": reports.merchant_daily_volume(processed).drop("day"),
        "fraud_rate_by_channel": reports.fraud_rate_by(processed, "channel"),
    }
    summary = None
    for name, rows in built.items():
        path = f"{reports_root.rstrip('/')}/{name}"
        out = rows.drop("day").withColumn("day", F.lit(day))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        counted = (
            spark.read.parquet(path)
            .where(F.col("day") == F.lit(day))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(day).alias("day"), F.lit(name).alias("report"), "rows")
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


def daily_batch_refresh(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 3, 10)) -> DataFrame:
    """Stream what has landed into the lake zones, then run the daily
    refresh, whose incremental load is the warehouse's only writer."""
    use_utc(spark)
    root = work_dir(spark, "daily_batch_refresh")
    job = TransactionStreamJob(landed_topic(folder), f"{root}/lake", f"{root}/checkpoints")
    job.run(spark, outputs=("raw", "invalid", "processed"))
    warehouse = Endpoint.files(f"{root}/warehouse")
    return daily_refresh(spark, job.lake_root, warehouse, job.checkpoint("daily_load"), f"{root}/reports", day)
