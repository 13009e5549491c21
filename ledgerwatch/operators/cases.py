"""Fraud-investigation cases joined to transactions.

Analysts type transaction ids by hand, so ids are matched after removing
surrounding white space and lower-casing; an empty id never matches. A
transaction's label comes from its latest case (by opened_at, ties by the
larger case_id); a reopened case may reverse an earlier outcome.

The case table grows with the topic, so joins to it are plain equi-joins
that Spark plans as shuffle joins, or converts to broadcast joins at run
time when adaptive execution measures a side below the broadcast limit.
Rows without a usable id are filtered out before the join, so neither
null nor empty ids form a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.codec import normalized_id, normalized_outcome
from ledgerwatch.functions.rules import HIGH_VALUE, STANDARD
from ledgerwatch.operators.ranking import exact_median_by, global_rank

def latest_cases(cases: DataFrame) -> DataFrame:
    """One row per matchable id: its latest case's outcome, times and id."""
    keyed = cases.select(
        normalized_id(F.col("transaction_id")).alias("match_id"),
        F.struct(
            F.col("opened_at"),
            F.col("case_id"),
            normalized_outcome(F.col("outcome")).alias("outcome"),
            F.col("closed_at"),
        ).alias("c"),
    ).where(F.col("match_id").isNotNull())
    return keyed.groupBy("match_id").agg(F.max("c").alias("c")).select(
        "match_id",
        F.col("c.case_id").alias("case_id"),
        F.col("c.outcome").alias("outcome"),
        F.col("c.opened_at").alias("opened_at"),
        F.col("c.closed_at").alias("closed_at"),
    )


def labels(cases: DataFrame) -> DataFrame:
    """(match_id, label): 1 for confirmed fraud, 0 for legitimate; open or
    inconclusive latest cases give no label."""
    latest = latest_cases(cases)
    return latest.where(F.col("outcome").isin("confirmed_fraud", "legitimate")).select(
        "match_id", (F.col("outcome") == "confirmed_fraud").cast("int").alias("label")
    )


def _spread_key(rows: DataFrame, own: str = "msg_id") -> DataFrame:
    """Join key that keeps rows without a usable id spread out: they take
    their own id (column ``own``) with ``_real`` false, which no case can match, instead
    of all sharing a null key in one partition."""
    match_id = normalized_id(F.col("transaction_id"))
    return rows.withColumns(
        {
            "_key": F.coalesce(match_id, F.col(own).cast("string")),
            "_real": match_id.isNotNull(),
        }
    )


def _case_keys(case_rows: DataFrame) -> DataFrame:
    return case_rows.withColumnRenamed("match_id", "_key").withColumn("_real", F.lit(True))


def _with_match_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("match_id", normalized_id(F.col("transaction_id"))).where(
        F.col("match_id").isNotNull()
    )


def covered_rows(rows: DataFrame, cases: DataFrame) -> DataFrame:
    """Rows whose latest case is resolved, with its ``label``."""
    return _with_match_id(rows).join(labels(cases), "match_id").drop("match_id")


def first_covered_row(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Every case with the transaction that it covers, the one with the
    smallest msg_id of several; nulls where there is none."""
    columns = ["msg_id", "account_id", "amount", "event_time", "risk_score"]
    first = _with_match_id(scored).groupBy("match_id").agg(F.min(F.struct(*columns)).alias("row"))
    keyed = _spread_key(cases.select("case_id", "transaction_id"), own="case_id")
    return keyed.join(_case_keys(first), ["_key", "_real"], "left").select("case_id", *[f"row.{c}" for c in columns])


def compliance_case_queue(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Flagged rows that no case (open or closed) covers yet."""
    flagged = _spread_key(scored.where(F.col("is_fraud")))
    covered = _case_keys(
        cases.select(normalized_id(F.col("transaction_id")).alias("match_id")).where(F.col("match_id").isNotNull())
    )
    # Rows without a usable id never match, so they stay queued.
    queued = flagged.join(covered, ["_key", "_real"], "left_anti")
    return queued.select("msg_id", "transaction_id", "account_id", "amount", "event_time", "risk_score")


def rule_backtest(valid: DataFrame, cases: DataFrame, rule_sets=(STANDARD, HIGH_VALUE)) -> DataFrame:
    """Confusion counts, precision and recall of each rule set's flag against
    labeled outcomes, all rule sets in one pass over the labeled rows."""
    labeled = _with_match_id(valid.select("transaction_id", "amount")).join(labels(cases), "match_id")
    amount = F.col("amount")
    flags = labeled.select("label", *[rs.is_fraud(amount).alias(f"f_{i}") for i, rs in enumerate(rule_sets)])
    pos = F.col("label") == 1
    aggs = []
    for i, _ in enumerate(rule_sets):
        f = F.col(f"f_{i}")
        aggs += [
            F.count_if(f & pos).alias(f"tp_{i}"),
            F.count_if(f & ~pos).alias(f"fp_{i}"),
            F.count_if(~f & pos).alias(f"fn_{i}"),
            F.count_if(~f & ~pos).alias(f"tn_{i}"),
        ]
    counts = flags.agg(*aggs)
    per_set = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rs.name).alias("rule_set"),
                    F.col(f"tp_{i}").alias("tp"),
                    F.col(f"fp_{i}").alias("fp"),
                    F.col(f"fn_{i}").alias("fn"),
                    F.col(f"tn_{i}").alias("tn"),
                )
                for i, rs in enumerate(rule_sets)
            ]
        )
    ).alias("s")
    rows = counts.select(per_set).select("s.*")
    return rows.withColumns(
        {
            "precision": F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))),
            "recall": F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))),
        }
    )


def alert_precision_by_day(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Per event day (rows with an event time and a label, as in the rule
    backtest): the standard flag's confusion counts, precision and recall."""
    rows = _with_match_id(scored.where(F.col("event_time").isNotNull()).select("transaction_id", "event_time", "is_fraud"))
    labeled = rows.join(labels(cases), "match_id")
    flag, pos = F.col("is_fraud"), F.col("label") == 1
    counts = labeled.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_if(flag & pos).alias("tp"),
        F.count_if(flag & ~pos).alias("fp"),
        F.count_if(~flag & pos).alias("fn"),
        F.count_if(~flag & ~pos).alias("tn"),
    )
    return counts.withColumns(
        {
            "precision": F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))),
            "recall": F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))),
        }
    )


def account_case_exposure(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Per account: rows covered by a case, confirmed as fraud, still open,
    and the confirmed amount."""
    rows = _with_match_id(scored.where(F.col("account_id").isNotNull()).select("account_id", "transaction_id", "amount"))
    covered = rows.join(latest_cases(cases).select("match_id", "outcome", "closed_at"), "match_id")
    confirmed = F.col("outcome") == "confirmed_fraud"
    return covered.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("covered_txns"),
        F.count_if(confirmed).alias("confirmed_txns"),
        F.sum(F.when(confirmed, F.col("amount"))).alias("confirmed_amount"),
        F.count_if(F.col("closed_at").isNull()).alias("open_txns"),
    )


def merchant_risk_ranking(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Merchants ranked by the share of confirmed fraud among their resolved
    investigated rows (latest case confirmed_fraud or legitimate), highest
    first, then more confirmed rows, then merchant text. Merchants without
    resolved rows are not ranked."""
    rows = _with_match_id(scored.select("merchant", "transaction_id"))
    covered = rows.join(latest_cases(cases).select("match_id", "outcome"), "match_id")
    confirmed = F.col("outcome") == "confirmed_fraud"
    per_merchant = (
        covered.groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("investigated"),
            F.count_if(confirmed).alias("confirmed"),
            F.count_if(F.col("outcome") == "legitimate").alias("legitimate"),
        )
        .where(F.col("confirmed") + F.col("legitimate") > 0)
        .withColumn("confirmed_share", F.col("confirmed") / (F.col("confirmed") + F.col("legitimate")))
    )
    order = [F.col("confirmed_share").desc(), F.col("confirmed").desc(), F.col("merchant").asc()]
    return global_rank(per_merchant, order).select(
        F.col("rank").cast("int").alias("rank"),
        "merchant",
        "investigated",
        "confirmed",
        "legitimate",
        "confirmed_share",
    )


def channel_risk_by_hour(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Per channel text and UTC hour of day (rows with an event time): rows,
    flagged rows and their share, and among rows whose latest case is
    resolved, the confirmed-fraud count and share (null when none)."""
    rows = _spread_key(
        scored.where(F.col("event_time").isNotNull()).select(
            "msg_id", "transaction_id", "channel", F.hour("event_time").alias("hour_of_day"), "is_fraud"
        )
    )
    outcomes = _case_keys(latest_cases(cases).select("match_id", "outcome"))
    with_outcome = rows.join(outcomes, ["_key", "_real"], "left")
    confirmed = F.col("outcome") == "confirmed_fraud"
    resolved = F.col("outcome").isin("confirmed_fraud", "legitimate")
    return (
        with_outcome.groupBy("channel", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if("is_fraud").alias("fraud_alerts"),
            F.count_if(resolved).alias("resolved"),
            F.count_if(confirmed).alias("confirmed"),
        )
        .withColumns(
            {
                "fraud_rate": F.col("fraud_alerts") / F.col("txn_count"),
                "confirmed_share": F.when(F.col("resolved") > 0, F.col("confirmed") / F.col("resolved")),
            }
        )
        .select("channel", "hour_of_day", "txn_count", "fraud_alerts", "fraud_rate", "resolved", "confirmed", "confirmed_share")
    )


def case_resolution_stats(cases: DataFrame) -> DataFrame:
    """Daily workload by opening day, with the exact median hours to close."""
    outcome = normalized_outcome(F.col("outcome"))
    day = F.to_date("opened_at").alias("day")
    daily = cases.groupBy(day).agg(
        F.count(F.lit(1)).alias("cases_opened"),
        F.count("closed_at").alias("cases_closed"),
        F.count_if(outcome == "confirmed_fraud").alias("confirmed"),
        F.count_if(outcome == "legitimate").alias("legitimate"),
        F.count_if(outcome == "inconclusive").alias("inconclusive"),
        F.count_if(F.col("closed_at").isNull()).alias("open_cases"),
    )
    hours = cases.where(F.col("closed_at").isNotNull()).select(
        F.to_date("opened_at").alias("day"),
        ((F.unix_micros("closed_at") - F.unix_micros("opened_at")) / F.lit(3_600_000_000.0)).alias("hours"),
    )
    medians = exact_median_by(hours, "day", "hours", "median_hours_to_close")
    return daily.join(medians, "day", "left")



# Reference SQL: daily case workload by UTC opening day, exact median hours.
CASE_RESOLUTION_SQL = """
SELECT CAST(timezone('UTC', opened_at) AS DATE) AS day,
       count(*) AS cases_opened,
       count(closed_at) AS cases_closed,
       count(*) FILTER (WHERE lower(trim(outcome)) = 'confirmed_fraud') AS confirmed,
       count(*) FILTER (WHERE lower(trim(outcome)) = 'legitimate') AS legitimate,
       count(*) FILTER (WHERE lower(trim(outcome)) = 'inconclusive') AS inconclusive,
       count(*) FILTER (WHERE closed_at IS NULL) AS open_cases,
       median(epoch(closed_at) - epoch(opened_at)) / 3600.0 AS median_hours_to_close
FROM case_outcomes
GROUP BY 1
"""


def case_backlog_by_age(cases: DataFrame, as_of) -> DataFrame:
    """Cases open at ``as_of`` (opened at or before it, not closed by then),
    counted by age in whole days, with the oldest opening time per age."""
    open_then = cases.where(
        (F.col("opened_at") <= F.lit(as_of))
        & (F.col("closed_at").isNull() | (F.col("closed_at") > F.lit(as_of)))
    )
    age = F.floor(
        (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("opened_at")) / F.lit(86_400_000_000)
    ).cast("long")
    return open_then.groupBy(age.alias("age_days")).agg(
        F.count(F.lit(1)).alias("open_cases"), F.min("opened_at").alias("oldest_opened_at")
    )


# Reference SQL over scored rows (``transactions.TRANSACTIONS_SQL_CTE``) and
# case_outcomes: ids matched trimmed and lower-cased, latest case per id.
def cases_sql(select: str) -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    return TRANSACTIONS_SQL_CTE + r""", case_ids AS (
  SELECT nullif(lower(regexp_replace(transaction_id, '^\s+|\s+$', '', 'g')), '') AS match_id, *
  FROM case_outcomes
), latest AS (
  SELECT match_id, lower(trim(outcome)) AS outcome, closed_at
  FROM case_ids WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY opened_at DESC, case_id DESC) = 1
), scored_ids AS (
  SELECT nullif(lower(regexp_replace(transaction_id, '^\s+|\s+$', '', 'g')), '') AS match_id, * FROM scored
)
""" + select


COMPLIANCE_CASE_QUEUE_SQL = cases_sql("""
SELECT msg_id, transaction_id, account_id, amount, event_time, risk_score
FROM scored_ids s
WHERE is_fraud AND (match_id IS NULL OR match_id NOT IN (SELECT match_id FROM latest))
""")

RULE_BACKTEST_SQL = cases_sql("""
, labeled AS (
  SELECT s.amount, l.outcome = 'confirmed_fraud' AS positive
  FROM scored_ids s JOIN latest l USING (match_id)
  WHERE l.outcome IN ('confirmed_fraud', 'legitimate')
), flags AS (
  SELECT 'standard' AS rule_set, amount > 8000 AS flag, positive FROM labeled
  UNION ALL SELECT 'high_value', amount > 50000, positive FROM labeled
), counts AS (
  SELECT rule_set, count(*) FILTER (WHERE flag AND positive) AS tp, count(*) FILTER (WHERE flag AND NOT positive) AS fp,
         count(*) FILTER (WHERE NOT flag AND positive) AS fn, count(*) FILTER (WHERE NOT flag AND NOT positive) AS tn
  FROM flags GROUP BY 1
)
SELECT rule_set, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM counts
""")

ACCOUNT_CASE_EXPOSURE_SQL = cases_sql("""
SELECT s.account_id, count(*) AS covered_txns,
       count(*) FILTER (WHERE l.outcome = 'confirmed_fraud') AS confirmed_txns,
       sum(s.amount) FILTER (WHERE l.outcome = 'confirmed_fraud') AS confirmed_amount,
       count(*) FILTER (WHERE l.closed_at IS NULL) AS open_txns
FROM scored_ids s JOIN latest l USING (match_id)
WHERE s.account_id IS NOT NULL
GROUP BY 1
""")

CASE_BACKLOG_SQL = """
SELECT CAST(floor((epoch_us(TIMESTAMPTZ '2026-03-31 00:00:00+00') - epoch_us(opened_at)) / 86400000000) AS BIGINT) AS age_days,
       count(*) AS open_cases, min(timezone('UTC', opened_at)) AS oldest_opened_at
FROM case_outcomes
WHERE opened_at <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
  AND (closed_at IS NULL OR closed_at > TIMESTAMPTZ '2026-03-31 00:00:00+00')
GROUP BY 1
"""

MERCHANT_RISK_RANKING_SQL = cases_sql("""
, per_merchant AS (
  SELECT s.merchant, count(*) AS investigated,
         count(*) FILTER (WHERE l.outcome = 'confirmed_fraud') AS confirmed,
         count(*) FILTER (WHERE l.outcome = 'legitimate') AS legitimate
  FROM scored_ids s JOIN latest l USING (match_id)
  GROUP BY 1
  HAVING count(*) FILTER (WHERE l.outcome IN ('confirmed_fraud', 'legitimate')) > 0
)
SELECT CAST(row_number() OVER (ORDER BY confirmed / (confirmed + legitimate) DESC, confirmed DESC, merchant) AS INTEGER) AS rank,
       merchant, investigated, confirmed, legitimate, confirmed / (confirmed + legitimate) AS confirmed_share
FROM per_merchant
""")

CHANNEL_RISK_BY_HOUR_SQL = cases_sql("""
SELECT s.channel, CAST(hour(s.event_time) AS INTEGER) AS hour_of_day, count(*) AS txn_count,
       count(*) FILTER (WHERE s.is_fraud) AS fraud_alerts,
       count(*) FILTER (WHERE s.is_fraud) / count(*) AS fraud_rate,
       count(*) FILTER (WHERE l.outcome IN ('confirmed_fraud', 'legitimate')) AS resolved,
       count(*) FILTER (WHERE l.outcome = 'confirmed_fraud') AS confirmed,
       CASE WHEN count(*) FILTER (WHERE l.outcome IN ('confirmed_fraud', 'legitimate')) > 0
            THEN count(*) FILTER (WHERE l.outcome = 'confirmed_fraud')
                 / count(*) FILTER (WHERE l.outcome IN ('confirmed_fraud', 'legitimate')) END AS confirmed_share
FROM scored_ids s LEFT JOIN latest l ON s.match_id = l.match_id
WHERE s.event_time IS NOT NULL
GROUP BY 1, 2
""")

ALERT_PRECISION_BY_DAY_SQL = cases_sql("""
, labeled AS (
  SELECT CAST(s.event_time AS DATE) AS day, s.is_fraud AS flag, l.outcome = 'confirmed_fraud' AS positive
  FROM scored_ids s JOIN latest l USING (match_id)
  WHERE s.event_time IS NOT NULL AND l.outcome IN ('confirmed_fraud', 'legitimate')
), counts AS (
  SELECT day, count(*) FILTER (WHERE flag AND positive) AS tp, count(*) FILTER (WHERE flag AND NOT positive) AS fp,
         count(*) FILTER (WHERE NOT flag AND positive) AS fn, count(*) FILTER (WHERE NOT flag AND NOT positive) AS tn
  FROM labeled GROUP BY 1
)
SELECT day, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM counts
""")
