"""Streamed outputs equal their batch counterparts over whole tables."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerwatch.sources.topic import landed_topic
from ledgerwatch.plans import batch, lake, streams
from ledgerwatch.schema import ARCHIVE_SCHEMA


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _ids(df):
    return sorted(r.msg_id for r in df.select("msg_id").collect())


def _rows(df, cols):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else (round(v, 6) if isinstance(v, float) else v)

    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_zones_hold_every_row_once(spark, folder):
    assert _ids(streams.stream_source(spark, folder)) == _ids(batch.records(spark, folder))
    assert _ids(streams.raw_zone_stream(spark, folder)) == _ids(batch.records(spark, folder))
    assert _ids(streams.invalid_zone_stream(spark, folder)) == _ids(batch.invalid_transactions(spark, folder))
    processed = streams.processed_zone_stream(spark, folder)
    assert _ids(processed) == _ids(batch.scored_transactions(spark, folder))
    assert processed.where(~F.col("event_date").eqNullSafe(F.to_date("event_time"))).count() == 0


def test_sinks_hold_their_shapes_once(spark, folder):
    wh = streams.warehouse_append(spark, folder)
    want = batch.warehouse_conform(spark, folder)
    assert _rows(wh, want.columns) == _rows(want, want.columns)
    op = streams.jdbc_append(spark, folder)
    want = batch.operational_projection(spark, folder)
    assert _rows(op, want.columns) == _rows(want, want.columns)
    counts = streams.batch_row_count(spark, folder).collect()
    assert sum(r.row_count for r in counts) == batch.scored_rows(spark, folder).count()
    assert len({r.batch_id for r in counts}) == len(counts)


def test_running_totals_equal_batch_aggregates(spark, folder):
    scored = batch.scored_rows(spark, folder)
    merchants = streams.merchant_volume_stream(spark, folder)
    want = scored.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"), F.count_if("is_fraud").alias("fraud_alerts")
    )
    assert _rows(merchants, want.columns) == _rows(want, want.columns)
    daily = streams.daily_counts_stream(spark, folder)
    kpis = {r.day: r for r in daily.collect()}
    decoded = batch.decoded(spark, folder).where(F.col("event_time").isNotNull())
    assert sum(r.valid_count + r.invalid_count for r in kpis.values()) == decoded.count()
    hourly = streams.invalid_rate_stream(spark, folder)
    assert hourly.agg(F.sum("total_count")).first()[0] == batch.records(spark, folder).count()
    assert hourly.agg(F.sum("invalid_count")).first()[0] == batch.invalid_transactions(spark, folder).count()


def test_alert_feed_and_minute_counts(spark, folder):
    flagged = batch.scored_rows(spark, folder).where("is_fraud")
    assert _ids(streams.fraud_alert_stream(spark, folder)) == _ids(flagged)
    minutes = {r.minute: r.txn_count for r in streams.transactions_per_minute_stream(spark, folder).collect()}
    all_minutes = {r.minute: r.txn_count for r in batch.transactions_per_minute(spark, folder).collect()}
    assert len(minutes) == len(set(minutes))
    assert all(minutes[m] <= all_minutes[m] for m in minutes)


def test_lake_to_warehouse_and_audit(spark, folder):
    loaded = streams.lake_to_warehouse(spark, folder)
    want = batch.warehouse_conform(spark, folder)
    assert _rows(loaded, want.columns) == _rows(want, want.columns)
    audit = {r.sink: r for r in lake.sink_consistency_audit(spark, folder).collect()}
    assert set(audit) == {"processed_zone", "operational", "warehouse"}
    for r in audit.values():
        assert r.rows == r.expected and r.missing == r.duplicated == r.unexpected == 0


def test_publish_round_trips_the_archive(spark, folder):
    published = lake.stream_publish(spark, folder)
    assert published.where(F.col("msg_key").isNotNull()).count() == 0
    back = published.select(F.from_json(F.col("value").cast("string"), ARCHIVE_SCHEMA).alias("r")).select("r.*")
    archive = batch.archive_rows(spark, folder)
    assert _rows(back, archive.columns) == _rows(archive, archive.columns)


def test_tier_table_scoring_equals_named_rule_sets(spark, folder):
    by_table = batch.rule_table_scoring(spark, folder)
    for name in ("standard", "high_value"):
        got = by_table.where(F.col("rule_set") == name).drop("rule_set")
        want = batch.scored_transactions(spark, folder, name).select("msg_id", "risk_score", "is_fraud")
        assert _rows(got, want.columns) == _rows(want, want.columns)


def test_operational_table_write_types(spark, folder):
    table = lake.operational_table_write(spark, folder)
    assert dict(table.dtypes)["amount"] == "decimal(12,2)" and dict(table.dtypes)["account_id"] == "bigint"
    assert table.count() == batch.scored_rows(spark, folder).count()


def test_daily_refresh_is_idempotent(spark, folder, scratch):
    import datetime as dt

    from ledgerwatch.sinks.endpoint import Endpoint
    from ledgerwatch.streaming.job import TransactionStreamJob

    job = TransactionStreamJob(landed_topic(folder), f"{scratch}/lake", f"{scratch}/ck")
    job.run(spark, outputs=("raw", "invalid", "processed"))
    warehouse = Endpoint.files(f"{scratch}/warehouse")
    day = dt.date(2026, 3, 10)

    def refresh():
        summary = lake.daily_refresh(spark, job.lake_root, warehouse, job.checkpoint("load"), f"{scratch}/reports", day)
        return sorted(tuple(r) for r in summary.collect())

    first = refresh()
    kpis = spark.read.parquet(f"{scratch}/reports/daily_kpis").collect()
    assert refresh() == first
    assert spark.read.parquet(f"{scratch}/reports/daily_kpis").collect() == kpis
    assert warehouse.read(spark).count() == batch.scored_rows(spark, folder).count()
    assert len(kpis) == 1 and kpis[0].txn_count == batch.daily_kpis(spark, folder, day).first().txn_count
