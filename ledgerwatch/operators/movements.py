"""What accounts did around a transaction: places, earlier payments, first frauds.

One busy account may hold a large share of all rows, so no function here puts
all rows of an account into one group. Rows are grouped by account and a slot
of time, or reduced to totals per slot before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.codec import normalized_id
from ledgerwatch.operators.cases import cases_sql, covered_rows, first_covered_row
from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

HOUR = 3600


def _slot(seconds: Column, length: int) -> Column:
    return F.floor(seconds / F.lit(length)).cast("long")


def location_velocity(scored: DataFrame, span_seconds: int = 600) -> DataFrame:
    """Rows whose account was in another location at most ``span_seconds`` earlier.

    Each comes with the latest such earlier row, by event time, then msg_id.
    Locations that differ only in case or surrounding white space are the same;
    rows without an account, event time or location are left out.
    """
    place = normalized_id(F.col("location"))
    columns = ["msg_id", "transaction_id", "account_id", "location", "event_time"]
    seen = scored.select(*columns, place.alias("place")).dropna(subset=["account_id", "event_time", "place"])
    # The rows of a slot's predecessor are all that can lie within the span.
    own = _slot(F.unix_seconds("event_time"), span_seconds)
    slots = seen.withColumn("own", own).withColumn("slot", F.explode(F.array("own", F.col("own") + 1)))
    order = Window.partitionBy("account_id", "slot").orderBy("event_time", "msg_id")
    before = slots.withColumn("before", F.lag(F.struct("msg_id", "location", "event_time", "place")).over(order))
    # The last change of place was left by the latest row in another place.
    change = F.when(F.col("before.place") != F.col("place"), F.col("before"))
    previous = before.withColumn("previous", F.last(change, ignorenulls=True).over(order))
    apart = F.unix_seconds("event_time") - F.unix_seconds("previous.event_time")
    return previous.where((F.col("slot") == F.col("own")) & (apart <= span_seconds)).select(
        *columns,
        F.col("previous.msg_id").alias("previous_msg_id"),
        F.col("previous.location").alias("previous_location"),
        F.col("previous.event_time").alias("previous_event_time"),
        apart.alias("seconds_apart"),
    )


def _hourly_activity(scored: DataFrame) -> DataFrame:
    """Totals per account and hour, and within it per second (3,600 at most)."""
    totals = [F.sum(c).alias(c) for c in ("txns", "amount", "alerts")]
    seconds = (
        scored.dropna(subset=["account_id", "event_time"])
        .groupBy("account_id", F.unix_seconds("event_time").alias("second"))
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("amount"), F.count_if("is_fraud").alias("alerts"))
    )
    return seconds.groupBy("account_id", _slot(F.col("second"), HOUR).alias("hour")).agg(
        *totals, F.collect_list(F.struct("second", "txns", "amount", "alerts")).alias("seconds")
    )


def case_context_report(scored: DataFrame, cases: DataFrame, lookback_seconds: int = 86_400) -> DataFrame:
    """Each case with its transaction and the account's activity before it.

    The activity is that of the ``lookback_seconds`` before the transaction's
    event time, which itself is left out. It is null where the case has no
    transaction, or one without an account or event time.
    """
    covered = first_covered_row(scored, cases)
    until = F.unix_seconds("event_time")
    asked = covered.dropna(subset=["account_id", "event_time"]).select(
        "case_id", "account_id", until.alias("until"), (until - lookback_seconds).alias("since")
    )
    hours = F.sequence(_slot(F.col("since"), HOUR), _slot(F.col("until") - 1, HOUR))
    parts = asked.withColumn("hour", F.explode(hours)).join(_hourly_activity(scored), ["account_id", "hour"])
    whole = (F.col("hour") * HOUR >= F.col("since")) & ((F.col("hour") + 1) * HOUR <= F.col("until"))
    inside = F.filter("seconds", lambda s: (s["second"] >= F.col("since")) & (s["second"] < F.col("until")))

    def total(name: str, zero: Column) -> Column:
        within = F.aggregate(inside, zero, lambda sum_, s: sum_ + s[name])
        return F.sum(F.when(whole, F.col(name)).otherwise(within))

    prior = parts.groupBy("case_id").agg(
        total("txns", F.lit(0).cast("long")).alias("prior_txn_count"),
        total("amount", F.lit(0.0)).alias("prior_amount"),
        total("alerts", F.lit(0).cast("long")).alias("prior_alerts"),
    )
    known = F.col("account_id").isNotNull() & F.col("event_time").isNotNull()
    return covered.join(prior, "case_id", "left").select(
        *covered.columns,
        *[F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("prior_txn_count", "prior_amount", "prior_alerts")],
    )


def compromise_points(scored: DataFrame, cases: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Places where accounts paid in the days before their first confirmed fraud.

    A place is a pair of merchant and location text. ``lookback_days`` is at
    least one: a day's first and last payment then tell whether any of that day
    lies within the lookback.
    """
    rows = scored.dropna(subset=["account_id", "event_time"])
    confirmed = covered_rows(rows.select("transaction_id", "account_id", "event_time"), cases).where("label = 1")
    frauds = confirmed.groupBy("account_id").agg(F.min("event_time").alias("fraud"))
    days = rows.groupBy("merchant", "location", "account_id", F.to_date("event_time").alias("day")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    since = F.col("fraud") - F.make_dt_interval(F.lit(lookback_days))
    shortly_before = (F.col("first") < F.col("fraud")) & (F.col("last") >= since)
    visits = (
        days.join(frauds, "account_id", "left")
        .groupBy("merchant", "location", "account_id")
        .agg(F.max(F.coalesce(shortly_before, F.lit(False))).alias("victim"))
    )
    places = visits.groupBy("merchant", "location").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("victim").alias("victims")
    )
    return places.where("victims > 0").withColumn("victim_share", F.col("victims") / F.col("accounts"))


# Reference SQL over scored rows and case_outcomes.
LOCATION_VELOCITY_SQL = TRANSACTIONS_SQL_CTE + r"""
, seen AS (
  SELECT *, lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS place
  FROM scored WHERE account_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT r.msg_id, r.transaction_id, r.account_id, r.location, r.event_time,
       p.msg_id AS previous_msg_id, p.location AS previous_location, p.event_time AS previous_event_time,
       CAST(epoch(r.event_time) - epoch(p.event_time) AS BIGINT) AS seconds_apart
FROM seen r JOIN seen p ON r.account_id = p.account_id AND r.place <> p.place
 AND (p.event_time, p.msg_id) < (r.event_time, r.msg_id) AND p.event_time >= r.event_time - INTERVAL 10 MINUTE
WHERE r.place <> '' AND p.place <> ''
QUALIFY row_number() OVER (PARTITION BY r.msg_id ORDER BY p.event_time DESC, p.msg_id DESC) = 1
"""

CASE_CONTEXT_SQL = cases_sql("""
, covered AS (
  SELECT c.case_id, s.msg_id, s.account_id, s.amount, s.event_time, s.risk_score
  FROM case_ids c LEFT JOIN scored_ids s ON c.match_id = s.match_id
  QUALIFY row_number() OVER (PARTITION BY c.case_id ORDER BY s.msg_id) = 1
)
SELECT c.case_id, any_value(c.msg_id), any_value(c.account_id), any_value(c.amount), any_value(c.event_time),
       any_value(c.risk_score),
       CASE WHEN any_value(c.account_id) IS NOT NULL AND any_value(c.event_time) IS NOT NULL THEN count(p.msg_id) END,
       CASE WHEN any_value(c.account_id) IS NOT NULL AND any_value(c.event_time) IS NOT NULL
            THEN coalesce(sum(p.amount), 0) END,
       CASE WHEN any_value(c.account_id) IS NOT NULL AND any_value(c.event_time) IS NOT NULL
            THEN count(p.msg_id) FILTER (WHERE p.is_fraud) END
FROM covered c LEFT JOIN scored p ON p.account_id = c.account_id
 AND p.event_time >= c.event_time - INTERVAL 24 HOUR AND p.event_time < c.event_time
GROUP BY 1
""")

COMPROMISE_POINTS_SQL = cases_sql("""
, frauds AS (
  SELECT s.account_id, min(s.event_time) AS fraud
  FROM scored_ids s JOIN latest l USING (match_id)
  WHERE l.outcome = 'confirmed_fraud' AND s.account_id IS NOT NULL
  GROUP BY 1
)
SELECT merchant, location, count(DISTINCT s.account_id) AS accounts,
       count(DISTINCT s.account_id) FILTER (WHERE event_time >= fraud - INTERVAL 14 DAY AND event_time < fraud) AS victims,
       victims / accounts AS victim_share
FROM scored s LEFT JOIN frauds f USING (account_id)
WHERE s.account_id IS NOT NULL AND s.event_time IS NOT NULL
GROUP BY 1, 2
HAVING victims > 0
""")
