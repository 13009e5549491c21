"""Each query against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from ledgerwatch.operators import  cases, dedup, movements, offsets, quality, reports, shapes, text, tiers, transactions
from ledgerwatch.plans import batch, lake, streams

REFERENCE = {
    "raw_archive_dedup": dedup.ARCHIVE_ROW_COUNTS_SQL,
    "archive_quality_report": quality.ARCHIVE_QUALITY_SQL,
    "offset_gap_report": offsets.OFFSET_GAPS_SQL,
    "case_resolution_stats": cases.CASE_RESOLUTION_SQL,
    "json_decode": transactions.JSON_DECODE_SQL,
    "event_time_normalize": transactions.EVENT_TIME_SQL,
    "valid_transactions": transactions.VALID_TRANSACTIONS_SQL,
    "scored_transactions": transactions.SCORED_TRANSACTIONS_SQL,
    "transactions_per_minute": reports.TRANSACTIONS_PER_MINUTE_SQL,
    "fraud_alert_count": reports.FRAUD_ALERT_COUNT_SQL,
    "failed_transactions": reports.FAILED_TRANSACTIONS_SQL,
    "volume_by_region": reports.VOLUME_BY_REGION_SQL,
    "top_merchants": reports.TOP_MERCHANTS_SQL,
    "top_accounts": reports.TOP_ACCOUNTS_SQL,
    "daily_trends": reports.DAILY_TRENDS_SQL,
    "fraud_trends": reports.FRAUD_TRENDS_SQL,
    "daily_kpis": reports.DAILY_KPIS_SQL,
    "account_behavior": reports.ACCOUNT_BEHAVIOR_SQL,
    "channel_hourly_mix": reports.CHANNEL_HOURLY_MIX_SQL,
    "merchant_daily_volume": reports.MERCHANT_DAILY_VOLUME_SQL,
    "fraud_rate_by_channel": reports.FRAUD_RATE_BY_CHANNEL_SQL,
    "fraud_rate_by_merchant": reports.FRAUD_RATE_BY_MERCHANT_SQL,
    "fraud_rate_by_location": reports.FRAUD_RATE_BY_LOCATION_SQL,
    "risk_score_distribution": reports.RISK_SCORE_DISTRIBUTION_SQL,
    "account_velocity_windows": reports.ACCOUNT_VELOCITY_WINDOWS_SQL,
    "late_arrivals": reports.LATE_ARRIVALS_SQL,
    "reject_reason_trends": reports.REJECT_REASON_TRENDS_SQL,
    "rule_set_comparison": reports.RULE_SET_COMPARISON_SQL,
    "compliance_report": reports.COMPLIANCE_REPORT_SQL,
    "console_preview": reports.CONSOLE_PREVIEW_SQL,
    "data_quality_report": quality.DATA_QUALITY_SQL,
    "duplicate_transaction_ids": dedup.DUPLICATE_TRANSACTION_IDS_SQL,
    "message_dedup": dedup.MESSAGE_DEDUP_SQL,
    "compliance_case_queue": cases.COMPLIANCE_CASE_QUEUE_SQL,
    "rule_backtest": cases.RULE_BACKTEST_SQL,
    "account_case_exposure": cases.ACCOUNT_CASE_EXPOSURE_SQL,
    "merchant_text_variants": text.MERCHANT_TEXT_VARIANTS_SQL,
    "risk_score_standard": transactions.RISK_SCORE_STANDARD_SQL,
    "fraud_flag_standard": transactions.FRAUD_FLAG_STANDARD_SQL,
    "risk_score_high_value": transactions.RISK_SCORE_HIGH_VALUE_SQL,
    "fraud_flag_high_value": transactions.FRAUD_FLAG_HIGH_VALUE_SQL,
    "rule_table_scoring": tiers.RULE_TABLE_SCORING_SQL,
    "operational_projection": shapes.OPERATIONAL_PROJECTION_SQL,
    "operational_narrow_projection": shapes.OPERATIONAL_NARROW_SQL,
    "warehouse_projection": shapes.WAREHOUSE_PROJECTION_SQL,
    "warehouse_conform": shapes.WAREHOUSE_CONFORM_SQL,
    "unknown_payload_keys": text.UNKNOWN_PAYLOAD_KEYS_SQL,
    "case_backlog_by_age": cases.CASE_BACKLOG_SQL,
    "account_spend_anomaly": reports.ACCOUNT_SPEND_ANOMALY_SQL,
    "merchant_risk_ranking": cases.MERCHANT_RISK_RANKING_SQL,
    "channel_risk_by_hour": cases.CHANNEL_RISK_BY_HOUR_SQL,
    "alert_precision_by_day": cases.ALERT_PRECISION_BY_DAY_SQL,
    "location_velocity": movements.LOCATION_VELOCITY_SQL,
    "case_context_report": movements.CASE_CONTEXT_SQL,
    "compromise_point_report": movements.COMPROMISE_POINTS_SQL,
}


def _key(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return float(a) == pytest.approx(float(b))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9, abs=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _check(spark, data_dir, folder, sql, job):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in ("txn_messages", "raw_archive", "case_outcomes", "risk_tiers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = job(spark, path).collect()
    assert len(got) == len(want)

    def order(rows):
        return sorted(rows, key=lambda r: repr(tuple(_key(v) for v in r)))

    for g, w in zip(order(got), order(want)):
        assert len(g) == len(w)
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    _check(spark, data_dir, folder, REFERENCE[name], getattr(batch, name))
