"""Streaming jobs over a folder of landed tables: ``job(spark, folder)``.

Each job streams the landed topic records (``txn_messages``) through the
file source with the ``availableNow`` trigger, so it processes everything
landed so far and stops, writes its outputs and checkpoints into a new
folder under the shared checkpoint folder, and returns what its sink holds
at the end, read back through Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import STANDARD
from ledgerwatch.operators import transactions as tx
from ledgerwatch.schema import SCORED_COLUMNS, WAREHOUSE_COLUMNS
from ledgerwatch.session import use_utc, work_dir
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sources.tables import case_outcomes
from ledgerwatch.sources.topic import TopicSource, landed_topic
from ledgerwatch.streaming import reports as sr
from ledgerwatch.streaming.fanout import latest_batch_counts
from ledgerwatch.streaming.job import TransactionStreamJob, await_all, operational_table_query
from ledgerwatch.streaming.late_minutes import corrected_counts, minute_counts_query
from ledgerwatch.streaming.loader import load_processed_zone
from ledgerwatch.streaming.overdue import overdue_alerts
from ledgerwatch.streaming.resends import resend_removal_query
from ledgerwatch.streaming.sessions import session_query, sessions

RAW_ZONE_COLUMNS = ("msg_id", "transaction_id", "account_id", "amount", "channel", "merchant", "location", "event_time", "payload", "event_date")
INVALID_ZONE_COLUMNS = RAW_ZONE_COLUMNS[:-1] + ("reject_reasons", "event_date")
PROCESSED_ZONE_COLUMNS = (*SCORED_COLUMNS, "event_date")
OPERATIONAL_COLUMNS = SCORED_COLUMNS
WAREHOUSE_TABLE_COLUMNS = ("msg_id", *WAREHOUSE_COLUMNS)


def _setup(spark: SparkSession, folder: str, name: str) -> tuple[TopicSource, str]:
    use_utc(spark)
    return landed_topic(folder), work_dir(spark, name)


def _job(source: TopicSource, root: str, **kwargs) -> TransactionStreamJob:
    return TransactionStreamJob(source, f"{root}/lake", f"{root}/checkpoints", **kwargs)


def _endpoints(root: str) -> tuple[Endpoint, Endpoint]:
    return Endpoint.files(f"{root}/operational"), Endpoint.files(f"{root}/warehouse")


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record once, unparsed; read positions in the checkpoint."""
    source, root = _setup(spark, folder, "stream_source")
    q = sr.append_query(source.read_stream(spark), f"{root}/records", f"{root}/checkpoints/records")
    await_all([q])
    return spark.read.parquet(f"{root}/records").select(
        "msg_id", "msg_partition", "msg_offset", "msg_key", "value", "msg_time"
    )


def _zone(spark: SparkSession, folder: str, zone: str, columns) -> DataFrame:
    source, root = _setup(spark, folder, f"{zone}_zone_stream")
    job = _job(source, root)
    job.run(spark, outputs=(zone,))
    return job.read_zone(spark, zone).select(*columns)


def raw_zone_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _zone(spark, folder, "raw", RAW_ZONE_COLUMNS)


def invalid_zone_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _zone(spark, folder, "invalid", INVALID_ZONE_COLUMNS)


def processed_zone_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _zone(spark, folder, "processed", PROCESSED_ZONE_COLUMNS)


def run_full_job(spark: SparkSession, folder: str, name: str = "transaction_stream_job") -> TransactionStreamJob:
    source, root = _setup(spark, folder, name)
    operational, warehouse = _endpoints(root)
    job = _job(source, root, operational=operational, warehouse=warehouse)
    job.run(spark)
    return job


def transaction_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns the processed zone (side outputs are in the
    job's lake and endpoints)."""
    job = run_full_job(spark, folder)
    return job.read_zone(spark, "processed").select(*PROCESSED_ZONE_COLUMNS)


def _fanout_only(spark: SparkSession, folder: str, name: str, operational: bool, warehouse: bool) -> TransactionStreamJob:
    source, root = _setup(spark, folder, name)
    op, wh = _endpoints(root)
    job = _job(source, root, operational=op if operational else None, warehouse=wh if warehouse else None)
    job.run(spark, outputs=("fanout",))
    return job


def batch_fanout_sink(spark: SparkSession, folder: str) -> DataFrame:
    job = _fanout_only(spark, folder, "batch_fanout_sink", True, True)
    return job.read_delivered(spark, "warehouse").select(*WAREHOUSE_TABLE_COLUMNS)


def jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """The operational append; a Parquet endpoint stands in for the JDBC
    table here (``Endpoint.jdbc`` selects the database in production)."""
    job = _fanout_only(spark, folder, "jdbc_append", True, False)
    return job.read_delivered(spark, "operational").select(*OPERATIONAL_COLUMNS)


def operational_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows in the typed table, which has neither message ids nor batch columns."""
    source, root = _setup(spark, folder, "operational_table_stream")
    table = Endpoint.files(f"{root}/operational")
    await_all([operational_table_query(source.read_stream(spark), table, f"{root}/checkpoints/operational")])
    return table.read(spark)


def warehouse_append(spark: SparkSession, folder: str) -> DataFrame:
    job = _fanout_only(spark, folder, "warehouse_append", False, True)
    return job.read_delivered(spark, "warehouse").select(*WAREHOUSE_TABLE_COLUMNS)


def batch_row_count(spark: SparkSession, folder: str) -> DataFrame:
    job = _fanout_only(spark, folder, "batch_row_count", True, True)
    return latest_batch_counts(spark.read.parquet(job.checkpoint("fanout_batches")))


def fraud_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    source, root = _setup(spark, folder, "fraud_alert_stream")
    q = sr.append_query(sr.fraud_alerts(source.read_stream(spark)), f"{root}/alerts", f"{root}/checkpoints/alerts")
    await_all([q])
    return spark.read.parquet(f"{root}/alerts")


def _minute_stream(spark: SparkSession, folder: str, name: str, flagged_only: bool) -> DataFrame:
    source, root = _setup(spark, folder, name)
    scored = tx.scored(tx.decode(source.read_stream(spark)), STANDARD)
    if flagged_only:
        counts = sr.minute_counts(scored, "fraud_alerts", count=F.count_if("is_fraud"))
        counts = counts.where(F.col("fraud_alerts") > 0)
    else:
        counts = sr.minute_counts(scored, "txn_count")
    q = sr.append_query(counts, f"{root}/minutes", f"{root}/checkpoints/minutes")
    await_all([q])
    return spark.read.parquet(f"{root}/minutes")


def transactions_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _minute_stream(spark, folder, "transactions_per_minute_stream", False)


def fraud_alerts_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _minute_stream(spark, folder, "fraud_alerts_per_minute_stream", True)


def _running(spark: SparkSession, folder: str, name: str, build, keys) -> DataFrame:
    source, root = _setup(spark, folder, name)
    q = sr.changelog_query(build(source.read_stream(spark)), f"{root}/changelog", f"{root}/checkpoints/totals")
    await_all([q])
    return sr.latest_totals(spark, f"{root}/changelog", keys)


def merchant_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _running(
        spark, folder, "merchant_volume_stream",
        lambda recs: sr.merchant_totals(tx.scored(tx.decode(recs), STANDARD)),
        ["merchant"],
    ).select("merchant", "txn_count", "total_amount", "fraud_alerts")


def daily_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _running(
        spark, folder, "daily_counts_stream", lambda recs: sr.daily_counts(tx.decode(recs)), ["day"]
    ).select("day", "valid_count", "fraud_alerts", "invalid_count")


def invalid_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    totals = _running(
        spark, folder, "invalid_rate_stream",
        lambda recs: sr.hourly_invalid_counts(tx.decode(recs, keep=("msg_id", "msg_time"))),
        ["hour"],
    )
    return sr.with_rate(totals, "invalid_count", "total_count", "invalid_rate").select(
        "hour", "total_count", "invalid_count", "invalid_rate"
    )


def lake_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the processed zone, then load it incrementally twice: the second
    run finds nothing new and adds nothing."""
    source, root = _setup(spark, folder, "lake_to_warehouse")
    job = _job(source, root, warehouse=Endpoint.files(f"{root}/warehouse"))
    job.run(spark, outputs=("processed",))
    for _ in range(2):
        await_all([load_processed_zone(spark, job.zone("processed"), job.warehouse, f"{root}/checkpoints/load")])
    return job.read_delivered(spark, "warehouse").select(*WAREHOUSE_TABLE_COLUMNS)


def resend_removal_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scored transactions without the copies that a producer sent again within 15 minutes."""
    source, root = _setup(spark, folder, "resend_removal_stream")
    kept = Endpoint.files(f"{root}/kept")
    await_all([resend_removal_query(source.read_stream(spark), kept, f"{root}/checkpoints/kept")])
    return kept.read(spark).select(*SCORED_COLUMNS)


def late_minute_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per closed minute, those that arrived after closing included."""
    source, root = _setup(spark, folder, "late_minute_corrections")
    closed, late = Endpoint.files(f"{root}/closed"), Endpoint.files(f"{root}/late")
    await_all([minute_counts_query(source.read_stream(spark), closed, late, f"{root}/checkpoints/minutes")])
    return corrected_counts(spark, closed, late)


def overdue_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud alerts for which nobody opened an investigation within 24 hours."""
    source, root = _setup(spark, folder, "overdue_alerts_stream")
    schema = case_outcomes(spark, folder).schema
    opened = spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/case_outcomes.parque[t]")
    alerts = overdue_alerts(source.read_stream(spark), opened)
    await_all([sr.append_query(alerts, f"{root}/overdue", f"{root}/checkpoints/overdue")])
    return spark.read.schema(alerts.schema).parquet(f"{root}/overdue")


def account_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of transactions of one account that are less than 30 minutes apart."""
    source, root = _setup(spark, folder, "account_sessions_stream")
    sums = Endpoint.files(f"{root}/sums")
    await_all([session_query(source.read_stream(spark), sums, f"{root}/checkpoints/sums")])
    return sessions(sums.read(spark))
