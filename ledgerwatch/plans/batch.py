"""Batch jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each job reads ``<folder>/<table>.parquet`` (only the columns it needs),
runs the operators and returns a lazy DataFrame; nothing is collected.
Jobs pin the session time zone to UTC because every day, hour and minute
they report is a UTC one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.rules import HIGH_VALUE, STANDARD, RuleSet
from ledgerwatch.operators import archive as arc
from ledgerwatch.operators import cases as cs
from ledgerwatch.operators import dedup, movements, offsets, quality, reports, shapes, text, tiers
from ledgerwatch.operators import transactions as tx
from ledgerwatch.schema import SCORED_COLUMNS, TRANSACTION_COLUMNS, WIRE_FIELDS
from ledgerwatch.session import use_utc
from ledgerwatch.sources import tables

VALID_COLUMNS = ("msg_id", *TRANSACTION_COLUMNS)


def records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.topic_records(spark, folder)


def decoded(spark: SparkSession, folder: str, keep=("msg_id",), with_payload=False) -> DataFrame:
    return tx.decode(records(spark, folder), keep=keep, with_payload=with_payload)


def valid_rows(spark: SparkSession, folder: str, keep=("msg_id",)) -> DataFrame:
    return tx.valid(decoded(spark, folder, keep=keep))


def scored_rows(spark: SparkSession, folder: str, rules: RuleSet | str = STANDARD, keep=("msg_id",)) -> DataFrame:
    return tx.scored(decoded(spark, folder, keep=keep), rules)


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_archive(spark, folder)


def case_rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.case_outcomes(spark, folder)


# Decoding and validation ---------------------------------------------------


def payload_to_string(spark: SparkSession, folder: str) -> DataFrame:
    return tx.payloads(records(spark, folder))


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    return tx.decode_wire(records(spark, folder)).select("msg_id", *WIRE_FIELDS)


def event_time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder).select("msg_id", "event_time")


def valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return valid_rows(spark, folder).select(*VALID_COLUMNS)


def invalid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    bad = tx.invalid(decoded(spark, folder, with_payload=True))
    return bad.select(*VALID_COLUMNS, "payload", "reject_reasons")


def scored_transactions(spark: SparkSession, folder: str, rule_set: str = "standard") -> DataFrame:
    return scored_rows(spark, folder, rule_set).select(*SCORED_COLUMNS)


def risk_score_standard(spark: SparkSession, folder: str) -> DataFrame:
    return scored_rows(spark, folder, STANDARD).select("msg_id", "amount", "risk_score")


def fraud_flag_standard(spark: SparkSession, folder: str) -> DataFrame:
    return scored_rows(spark, folder, STANDARD).select("msg_id", "amount", "is_fraud")


def risk_score_high_value(spark: SparkSession, folder: str) -> DataFrame:
    return scored_rows(spark, folder, HIGH_VALUE).select("msg_id", "amount", "risk_score")


def fraud_flag_high_value(spark: SparkSession, folder: str) -> DataFrame:
    return scored_rows(spark, folder, HIGH_VALUE).select("msg_id", "amount", "is_fraud")


def rule_table_scoring(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    rule_sets = tiers.load_rule_sets(tables.risk_tiers(spark, folder))
    return tiers.score_all(valid_rows(spark, folder), rule_sets)


def rule_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_set_comparison(valid_rows(spark, folder), STANDARD, HIGH_VALUE)


# Sink shapes ---------------------------------------------------------------


def operational_projection(spark: SparkSession, folder: str) -> DataFrame:
    return shapes.operational_projection(scored_rows(spark, folder)).select(*SCORED_COLUMNS)


def operational_narrow_projection(spark: SparkSession, folder: str) -> DataFrame:
    return shapes.operational_narrow_projection(scored_rows(spark, folder))


def warehouse_projection(spark: SparkSession, folder: str) -> DataFrame:
    return shapes.warehouse_projection(scored_rows(spark, folder)).select(*SCORED_COLUMNS)


def warehouse_conform(spark: SparkSession, folder: str) -> DataFrame:
    return shapes.warehouse_conform(shapes.warehouse_projection(scored_rows(spark, folder)))


# Reports -------------------------------------------------------------------


def transactions_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transactions_per_minute(scored_rows(spark, folder))


def fraud_alert_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_alert_count(scored_rows(spark, folder))


def failed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failed_transactions(tx.invalid(decoded(spark, folder)))


def volume_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.volume_by_region(scored_rows(spark, folder))


def top_merchants(spark: SparkSession, folder: str, k: int = 5, by: str = "total_amount") -> DataFrame:
    return reports.top_merchants(scored_rows(spark, folder), k=k, by=by)


def top_accounts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_accounts(scored_rows(spark, folder), k=k)


def daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trends(scored_rows(spark, folder))


def daily_kpis(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 3, 10)) -> DataFrame:
    return reports.daily_kpis(decoded(spark, folder), day)


def fraud_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_trends(scored_rows(spark, folder))


def account_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_behavior(scored_rows(spark, folder))


def compliance_report(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return reports.compliance_report(scored_rows(spark, folder), start, end)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(decoded(spark, folder))


def channel_hourly_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_hourly_mix(scored_rows(spark, folder))


def merchant_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merchant_daily_volume(scored_rows(spark, folder))


def fraud_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_rate_by(scored_rows(spark, folder), "channel")


def fraud_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_rate_by(scored_rows(spark, folder), "merchant")


def fraud_rate_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_rate_by_location_daily(scored_rows(spark, folder))


def account_spend_anomaly(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    return reports.account_spend_anomaly(scored_rows(spark, folder), factor=factor)


def risk_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_score_distribution(scored_rows(spark, folder))


def account_velocity_windows(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    return reports.account_velocity_windows(scored_rows(spark, folder), min_count=min_count)


def amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.amount_quantiles(valid_rows(spark, folder))


def distinct_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_accounts_daily(valid_rows(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: int = 300) -> DataFrame:
    return reports.late_arrivals(valid_rows(spark, folder, keep=("msg_id", "msg_time")), threshold_seconds)


def event_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_lag_quantiles(valid_rows(spark, folder, keep=("msg_id", "msg_time")))


def reject_reason_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reject_reason_trends(tx.invalid(decoded(spark, folder, keep=("msg_id", "msg_time"))))


def console_preview(spark: SparkSession, folder: str, rows: int = 100) -> DataFrame:
    return reports.console_preview(scored_rows(spark, folder).select(*SCORED_COLUMNS), rows)


# Duplicates, drift and topic health ----------------------------------------


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.duplicate_transaction_ids(valid_rows(spark, folder, keep=("msg_id", "msg_time", "value")))


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.message_dedup(valid_rows(spark, folder, keep=("msg_id", "value")))


def unknown_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    return text.unknown_payload_keys(records(spark, folder))


def merchant_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    return text.merchant_text_variants(valid_rows(spark, folder))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.offset_gaps(records(spark, folder))


# Raw archive ---------------------------------------------------------------


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    return arc.encode_archive(archive_rows(spark, folder))


def raw_archive_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.archive_row_counts(archive_rows(spark, folder))


def archive_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(archive_rows(spark, folder))


# Investigation cases -------------------------------------------------------


def compliance_case_queue(spark: SparkSession, folder: str) -> DataFrame:
    return cs.compliance_case_queue(scored_rows(spark, folder), case_rows(spark, folder))


def merchant_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return cs.merchant_risk_ranking(scored_rows(spark, folder), case_rows(spark, folder))


def channel_risk_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return cs.channel_risk_by_hour(scored_rows(spark, folder), case_rows(spark, folder))


def case_resolution_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cs.case_resolution_stats(case_rows(spark, folder))


def rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return cs.rule_backtest(valid_rows(spark, folder), case_rows(spark, folder))


def alert_precision_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return cs.alert_precision_by_day(scored_rows(spark, folder), case_rows(spark, folder))


def account_case_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return cs.account_case_exposure(scored_rows(spark, folder), case_rows(spark, folder))


def case_context_report(spark: SparkSession, folder: str) -> DataFrame:
    return movements.case_context_report(scored_rows(spark, folder), case_rows(spark, folder))


def compromise_point_report(spark: SparkSession, folder: str) -> DataFrame:
    return movements.compromise_points(scored_rows(spark, folder), case_rows(spark, folder))


def location_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return movements.location_velocity(scored_rows(spark, folder))


# Learned fraud probability -------------------------------------------------


def fraud_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train on resolved cases, save the model under the shared checkpoint
    folder, and return its held-out evaluation and coefficients."""
    from ledgerwatch.operators import model
    from ledgerwatch.session import work_dir

    fitted, metrics = model.train_and_evaluate(valid_rows(spark, folder), case_rows(spark, folder))
    fitted.write().save(work_dir(spark, "fraud_model"))
    return metrics


def case_backlog_by_age(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)
) -> DataFrame:
    return cs.case_backlog_by_age(case_rows(spark, folder), as_of)


def model_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily deciles of the learned fraud probability, to watch for drift."""
    from ledgerwatch.operators import model

    valid = valid_rows(spark, folder)
    fitted = model.train(valid, case_rows(spark, folder))
    return model.score_drift(model.score(fitted, valid, keep=("msg_id", "event_time")))


def fraud_model_score(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerwatch.operators import model

    valid = valid_rows(spark, folder)
    return model.score(model.train(valid, case_rows(spark, folder)), valid)
