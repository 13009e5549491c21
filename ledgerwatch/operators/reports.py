"""Dashboard and monitoring reports over decoded, valid, invalid and scored rows.

Every report is a grouped aggregate, so Spark combines partial aggregates
on the map side before the shuffle: a hot account or merchant costs one
partial row per task, not one shuffled row per transaction. Texts are
grouped exactly as received (case, white space and accents matter) and a
null key is a group of its own. Time keys are UTC (see ``session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import validation
from ledgerwatch.functions.rules import STANDARD, RuleSet
from ledgerwatch.operators import transactions as tx
from ledgerwatch.operators.ranking import global_rank

def _count() -> Column:
    return F.count(F.lit(1))


def _alerts() -> Column:
    return F.count_if(F.col("is_fraud"))


def _rate(num: str, den: str) -> Column:
    return (F.col(num) / F.col(den)).cast("double")


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("event_time").isNotNull())


def transactions_per_minute(scored: DataFrame) -> DataFrame:
    return (
        _timed(scored)
        .groupBy(F.date_trunc("minute", "event_time").alias("minute"))
        .agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def fraud_alert_count(scored: DataFrame) -> DataFrame:
    """One row: all scored rows and the flagged ones (null times included)."""
    return scored.agg(_count().alias("txn_count"), _alerts().alias("fraud_alerts"))


def failed_transactions(invalid: DataFrame) -> DataFrame:
    """Invalid rows by their first reject reason; counts sum to the invalid total."""
    return invalid.groupBy(F.col("reject_reasons")[0].alias("reason")).agg(
        _count().alias("txn_count")
    )


def volume_by_region(scored: DataFrame) -> DataFrame:
    return scored.groupBy("location").agg(
        _count().alias("txn_count"), F.sum("amount").alias("total_amount")
    )


def _top_k(groups: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The ``k`` groups with the largest ``by``, ties by ``key`` ascending.

    ``orderBy(...).limit(k)`` plans a per-partition top-k followed by a merge
    of k rows per partition, so no task sorts the whole input; the rank is
    then numbered over those k rows only.
    """
    top = groups.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(by).desc(), F.col(key).asc()))
    )


def top_merchants(scored: DataFrame, k: int = 5, by: str = "total_amount") -> DataFrame:
    if by not in ("total_amount", "txn_count"):
        raise ValueError("by must be total_amount or txn_count")
    groups = scored.groupBy("merchant").agg(
        _count().alias("txn_count"), F.sum("amount").alias("total_amount")
    )
    return _top_k(groups, by, "merchant", k).select(
        "rank", "merchant", "txn_count", "total_amount"
    )


def top_accounts(scored: DataFrame, k: int = 10) -> DataFrame:
    groups = (
        scored.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"), _alerts().alias("fraud_alerts"))
    )
    return _top_k(groups, "txn_count", "account_id", k).select(
        "rank", "account_id", "txn_count", "total_amount", "fraud_alerts"
    )


def daily_trends(scored: DataFrame) -> DataFrame:
    return (
        _timed(scored)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def fraud_trends(scored: DataFrame) -> DataFrame:
    return (
        _timed(scored)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(_count().alias("txn_count"), _alerts().alias("fraud_alerts"))
        .withColumn("fraud_rate", _rate("fraud_alerts", "txn_count"))
    )


def daily_kpis(decoded: DataFrame, day: dt.date, rules: RuleSet = STANDARD) -> DataFrame:
    """The 'today' tiles for one UTC day over rows before validation:
    all rows with an event time that day, flagged valid rows, invalid rows."""
    ok = validation.is_valid()
    on_day = decoded.where(F.to_date("event_time") == F.lit(day))
    return on_day.agg(
        _count().alias("txn_count"),
        F.count_if(ok & rules.is_fraud(F.col("amount"))).alias("fraud_alerts"),
        F.count_if(~ok).alias("failed_count"),
    ).select(F.lit(day).alias("day"), "txn_count", "fraud_alerts", "failed_count")


def account_behavior(scored: DataFrame) -> DataFrame:
    return scored.groupBy("account_id").agg(
        _count().alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("merchant").alias("merchant_count"),
        _alerts().alias("fraud_alerts"),
    )


def channel_hourly_mix(scored: DataFrame) -> DataFrame:
    return (
        _timed(scored)
        .groupBy(F.date_trunc("hour", "event_time").alias("hour"), "channel")
        .agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def merchant_daily_volume(scored: DataFrame) -> DataFrame:
    return (
        _timed(scored)
        .groupBy(F.to_date("event_time").alias("day"), "merchant")
        .agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"), _alerts().alias("fraud_alerts"))
    )


def fraud_rate_by(scored: DataFrame, key: str) -> DataFrame:
    return (
        scored.groupBy(key)
        .agg(_count().alias("txn_count"), _alerts().alias("fraud_alerts"))
        .withColumn("fraud_rate", _rate("fraud_alerts", "txn_count"))
    )


def fraud_rate_by_location_daily(scored: DataFrame) -> DataFrame:
    """Per event day and location text (exact; null is its own group): rows,
    flagged rows and their share."""
    return (
        _timed(scored)
        .groupBy(F.to_date("event_time").alias("day"), "location")
        .agg(_count().alias("txn_count"), _alerts().alias("fraud_alerts"))
        .withColumn("fraud_rate", _rate("fraud_alerts", "txn_count"))
    )


def risk_score_distribution(scored: DataFrame) -> DataFrame:
    return (
        _timed(scored)
        .groupBy(F.to_date("event_time").alias("day"), "risk_score")
        .agg(_count().alias("txn_count"))
    )


def account_velocity_windows(scored: DataFrame, min_count: int = 5, width: str = "10 minutes") -> DataFrame:
    """Tumbling windows (aligned to the epoch, so to the hour) per account
    holding at least ``min_count`` rows."""
    rows = scored.where(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
    return (
        rows.groupBy("account_id", F.window("event_time", width).alias("w"))
        .agg(_count().alias("txn_count"), F.sum("amount").alias("total_amount"), _alerts().alias("fraud_alerts"))
        .where(F.col("txn_count") >= min_count)
        .select(
            "account_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "txn_count",
            "total_amount",
            "fraud_alerts",
        )
    )


def amount_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-merchant amount percentiles from a bounded-memory sketch; the rank
    error is at most 1/accuracy of the merchant's rows."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy("merchant")
        .agg(_count().alias("n"), q.alias("q"))
        .select("merchant", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def distinct_accounts_daily(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct account texts per event day."""
    rows = valid.where(F.col("event_time").isNotNull() & F.col("account_id").isNotNull())
    return rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("account_id", rsd).alias("distinct_accounts")
    )


def _lag_micros() -> Column:
    return F.unix_micros(F.col("msg_time")) - F.unix_micros(F.col("event_time"))


def late_arrivals(valid: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Valid rows whose broker time is more than the threshold after the event."""
    lag = _lag_micros()
    return (
        _timed(valid)
        .where(lag > F.lit(threshold_seconds * 1_000_000))
        .select(
            "msg_id",
            "transaction_id",
            "event_time",
            "msg_time",
            F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        )
    )


def event_lag_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of arrival lag (seconds) per broker day."""
    lag = (_lag_micros() / F.lit(1_000_000.0)).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        _timed(valid)
        .select(F.to_date("msg_time").alias("day"), lag)
        .groupBy("day")
        .agg(_count().alias("n"), q.alias("q"))
        .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def reject_reason_trends(invalid: DataFrame) -> DataFrame:
    """Each invalid row counts once under every reason, by broker day."""
    return (
        invalid.select(F.to_date("msg_time").alias("day"), F.explode("reject_reasons").alias("reason"))
        .groupBy("day", "reason")
        .agg(_count().alias("txn_count"))
    )


def compliance_report(scored: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Flagged rows with event time in [start, end), largest amount first.

    The numbering is distributed (see ``ranking.global_rank``): the list is
    unbounded, so it is never gathered into one task.
    """
    rows = scored.where(
        F.col("is_fraud") & (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    )
    ranked = global_rank(
        rows, [F.col("amount").desc(), F.col("transaction_id").asc(), F.col("msg_id").asc()]
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "msg_id",
        "transaction_id",
        "account_id",
        "amount",
        "channel",
        "merchant",
        "location",
        "event_time",
        "risk_score",
    )


def console_preview(scored: DataFrame, rows: int = 100) -> DataFrame:
    """The first ``rows`` scored rows by (transaction_id, msg_id), numbered."""
    cols = scored.columns
    top = scored.orderBy("transaction_id", "msg_id").limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy("transaction_id", "msg_id")).cast("int").alias("rank"), *cols
    )


def rule_set_comparison(valid: DataFrame, left: RuleSet, right: RuleSet) -> DataFrame:
    amount = F.col("amount")
    return (
        valid.select(
            left.risk_score(amount).alias("standard_score"),
            right.risk_score(amount).alias("high_value_score"),
            left.is_fraud(amount).alias("_lf"),
            right.is_fraud(amount).alias("_rf"),
        )
        .groupBy("standard_score", "high_value_score")
        .agg(
            _count().alias("txn_count"),
            F.count_if("_lf").alias("standard_flagged"),
            F.count_if("_rf").alias("high_value_flagged"),
        )
    )


# Reference SQL (DuckDB) for the reports above, over the scored, decoded and
# invalid rows stated in ``transactions.TRANSACTIONS_SQL_CTE``. Times are UTC
# wall-clock times; money sums are plain double sums.
_CTE = tx.TRANSACTIONS_SQL_CTE

TRANSACTIONS_PER_MINUTE_SQL = _CTE + """
SELECT date_trunc('minute', event_time) AS minute, count(*) AS txn_count, sum(amount) AS total_amount
FROM scored WHERE event_time IS NOT NULL GROUP BY 1
"""

FRAUD_ALERT_COUNT_SQL = _CTE + """
SELECT count(*) AS txn_count, count(*) FILTER (WHERE is_fraud) AS fraud_alerts FROM scored
"""

FAILED_TRANSACTIONS_SQL = _CTE + """
SELECT reject_reasons[1] AS reason, count(*) AS txn_count FROM invalid GROUP BY 1
"""

VOLUME_BY_REGION_SQL = _CTE + """
SELECT location, count(*) AS txn_count, sum(amount) AS total_amount FROM scored GROUP BY 1
"""

TOP_MERCHANTS_SQL = _CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant) AS INTEGER) AS rank,
       merchant, txn_count, total_amount
FROM (SELECT merchant, count(*) AS txn_count, sum(amount) AS total_amount FROM scored GROUP BY 1) g
QUALIFY rank <= 5
"""

TOP_ACCOUNTS_SQL = _CTE + """
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, account_id) AS INTEGER) AS rank,
       account_id, txn_count, total_amount, fraud_alerts
FROM (SELECT account_id, count(*) AS txn_count, sum(amount) AS total_amount,
             count(*) FILTER (WHERE is_fraud) AS fraud_alerts
      FROM scored WHERE account_id IS NOT NULL GROUP BY 1) g
QUALIFY rank <= 10
"""

DAILY_TRENDS_SQL = _CTE + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS txn_count, sum(amount) AS total_amount
FROM scored WHERE event_time IS NOT NULL GROUP BY 1
"""

FRAUD_TRENDS_SQL = _CTE + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS txn_count,
       count(*) FILTER (WHERE is_fraud) AS fraud_alerts,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM scored WHERE event_time IS NOT NULL GROUP BY 1
"""

DAILY_KPIS_SQL = _CTE + """
SELECT DATE '2026-03-10' AS day, count(*) AS txn_count,
       count(*) FILTER (WHERE msg_id IN (SELECT msg_id FROM scored WHERE is_fraud)) AS fraud_alerts,
       count(*) FILTER (WHERE msg_id IN (SELECT msg_id FROM invalid)) AS failed_count
FROM decoded WHERE CAST(event_time AS DATE) = DATE '2026-03-10'
"""

ACCOUNT_BEHAVIOR_SQL = _CTE + """
SELECT account_id, count(*) AS txn_count, sum(amount) AS total_amount, max(amount) AS max_amount,
       count(DISTINCT merchant) AS merchant_count, count(*) FILTER (WHERE is_fraud) AS fraud_alerts
FROM scored GROUP BY 1
"""

CHANNEL_HOURLY_MIX_SQL = _CTE + """
SELECT date_trunc('hour', event_time) AS hour, channel, count(*) AS txn_count, sum(amount) AS total_amount
FROM scored WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

MERCHANT_DAILY_VOLUME_SQL = _CTE + """
SELECT CAST(event_time AS DATE) AS day, merchant, count(*) AS txn_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS fraud_alerts
FROM scored WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

FRAUD_RATE_BY_CHANNEL_SQL = _CTE + """
SELECT channel, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud) AS fraud_alerts,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM scored GROUP BY 1
"""

FRAUD_RATE_BY_MERCHANT_SQL = _CTE + """
SELECT merchant, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud) AS fraud_alerts,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM scored GROUP BY 1
"""

FRAUD_RATE_BY_LOCATION_SQL = _CTE + """
SELECT CAST(event_time AS DATE) AS day, location, count(*) AS txn_count,
       count(*) FILTER (WHERE is_fraud) AS fraud_alerts,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM scored WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

RISK_SCORE_DISTRIBUTION_SQL = _CTE + """
SELECT CAST(event_time AS DATE) AS day, risk_score, count(*) AS txn_count
FROM scored WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

ACCOUNT_VELOCITY_WINDOWS_SQL = _CTE + """
SELECT account_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS txn_count, sum(amount) AS total_amount, count(*) FILTER (WHERE is_fraud) AS fraud_alerts
FROM (SELECT *, date_trunc('hour', event_time) + to_minutes(CAST(10 * (minute(event_time) // 10) AS BIGINT)) AS window_start
      FROM scored WHERE account_id IS NOT NULL AND event_time IS NOT NULL) s
GROUP BY 1, 2 HAVING count(*) >= 5
"""

LATE_ARRIVALS_SQL = _CTE + """
SELECT msg_id, transaction_id, event_time, timezone('UTC', msg_time) AS msg_time,
       (epoch_us(timezone('UTC', msg_time)) - epoch_us(event_time)) // 1000000 AS lag_seconds
FROM valid
WHERE event_time IS NOT NULL AND epoch_us(timezone('UTC', msg_time)) - epoch_us(event_time) > 300000000
"""

REJECT_REASON_TRENDS_SQL = _CTE + """
SELECT CAST(timezone('UTC', msg_time) AS DATE) AS day, reason, count(*) AS txn_count
FROM (SELECT msg_time, unnest(reject_reasons) AS reason FROM invalid) r GROUP BY 1, 2
"""

RULE_SET_COMPARISON_SQL = _CTE + """
SELECT risk_score AS standard_score,
       CAST(CASE WHEN amount > 100000 THEN 95 WHEN amount > 50000 THEN 70 WHEN amount > 20000 THEN 40 ELSE 10 END AS INTEGER) AS high_value_score,
       count(*) AS txn_count, count(*) FILTER (WHERE is_fraud) AS standard_flagged,
       count(*) FILTER (WHERE amount > 50000) AS high_value_flagged
FROM scored GROUP BY 1, 2
"""

COMPLIANCE_REPORT_SQL = _CTE + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, transaction_id, msg_id) AS INTEGER) AS rank,
       msg_id, transaction_id, account_id, amount, channel, merchant, location, event_time, risk_score
FROM scored
WHERE is_fraud AND event_time >= TIMESTAMP '2026-03-08 00:00:00' AND event_time < TIMESTAMP '2026-03-15 00:00:00'
"""

CONSOLE_PREVIEW_SQL = _CTE + """
SELECT CAST(row_number() OVER (ORDER BY transaction_id, msg_id) AS INTEGER) AS rank,
       msg_id, transaction_id, account_id, amount, channel, merchant, location, event_time, risk_score, is_fraud
FROM scored QUALIFY rank <= 100
"""


def account_spend_anomaly(scored: DataFrame, factor: float = 3.0, days: int = 30) -> DataFrame:
    """Rows whose amount exceeds ``factor`` times the account's mean amount
    over the ``days`` UTC days before the row's day.

    A window over each account's transactions would put a hot account in one
    task. Instead rows are first summed per (account, day); the trailing
    window runs over those daily rows (at most one per account and day), and
    the baseline is joined back on (account, day).
    """
    rows = scored.where(F.col("account_id").isNotNull() & F.col("event_time").isNotNull()).withColumn(
        "_day", F.unix_date(F.to_date("event_time"))
    )
    daily = rows.groupBy("account_id", "_day").agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    trailing = Window.partitionBy("account_id").orderBy("_day").rangeBetween(-days, -1)
    baseline = daily.select(
        "account_id",
        "_day",
        F.sum("_sum").over(trailing).alias("_base_sum"),
        F.sum("_n").over(trailing).alias("baseline_count"),
    ).where(F.col("baseline_count") > 0)
    joined = rows.join(baseline, ["account_id", "_day"])
    mean = F.col("_base_sum") / F.col("baseline_count")
    return joined.where(F.col("amount") > F.lit(factor) * mean).select(
        "msg_id",
        "account_id",
        "event_time",
        "amount",
        mean.alias("baseline_mean"),
        F.col("baseline_count").cast("long").alias("baseline_count"),
        (F.col("amount") / mean).alias("ratio"),
    )

ACCOUNT_SPEND_ANOMALY_SQL = _CTE + """
, rows AS (SELECT *, CAST(event_time AS DATE) AS d FROM scored WHERE account_id IS NOT NULL AND event_time IS NOT NULL)
, daily AS (SELECT account_id, d, sum(amount) AS s, count(*) AS n FROM rows GROUP BY 1, 2)
, base AS (
  SELECT account_id, d,
         sum(s) OVER w AS base_sum, sum(n) OVER w AS base_n
  FROM daily
  WINDOW w AS (PARTITION BY account_id ORDER BY d RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT r.msg_id, r.account_id, r.event_time, r.amount, b.base_sum / b.base_n AS baseline_mean,
       CAST(b.base_n AS BIGINT) AS baseline_count, r.amount / (b.base_sum / b.base_n) AS ratio
FROM rows r JOIN base b USING (account_id, d)
WHERE b.base_n > 0 AND r.amount > 3.0 * (b.base_sum / b.base_n)
"""
