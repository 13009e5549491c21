"""Scoring under rule sets held in a tier table.

The tier table is configuration (a handful of rows per rule set), so it is
read once on the driver, checked against a size bound, and compiled into
Column expressions. Each transaction then gets one output row per rule set
from a generator, with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.rules import RuleSet, rule_sets_from_rows

# A tier table beyond this many rows is not configuration.
MAX_TIER_ROWS = 10_000


def load_rule_sets(tiers: DataFrame) -> list[RuleSet]:
    rows = (
        tiers.select("rule_set", "tier_rank", "amount_above", "risk_score", "is_fraud")
        .dropDuplicates(["rule_set", "tier_rank"])
        .limit(MAX_TIER_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_TIER_ROWS:
        raise ValueError(f"tier table has more than {MAX_TIER_ROWS} rows")
    return rule_sets_from_rows(r.asDict() for r in rows)


def score_all(valid: DataFrame, rule_sets: list[RuleSet]) -> DataFrame:
    """(msg_id, rule_set, risk_score, is_fraud) for every valid row and set."""
    amount = F.col("amount")
    per_set = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rs.name).alias("rule_set"),
                    rs.risk_score(amount).alias("risk_score"),
                    rs.is_fraud(amount).alias("is_fraud"),
                )
                for rs in rule_sets
            ]
        ).cast("array<struct<rule_set:string,risk_score:int,is_fraud:boolean>>")
    ).alias("s")
    return valid.select("msg_id", per_set).select("msg_id", "s.*")


# Reference SQL (DuckDB): every valid row against every rule set of the tier
# table; the lowest-ranked matching tier decides.
def _tier_sql() -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    return TRANSACTIONS_SQL_CTE + """
, tiers AS (SELECT DISTINCT rule_set, tier_rank, amount_above, risk_score, is_fraud FROM risk_tiers)
, sets AS (SELECT DISTINCT rule_set FROM tiers)
SELECT v.msg_id, s.rule_set,
       CAST(arg_min(t.risk_score, t.tier_rank) AS INTEGER) AS risk_score,
       coalesce(arg_min(t.is_fraud, t.tier_rank), false) AS is_fraud
FROM valid v CROSS JOIN sets s
LEFT JOIN tiers t ON t.rule_set = s.rule_set AND (t.amount_above IS NULL OR v.amount > t.amount_above)
GROUP BY v.msg_id, s.rule_set
"""


RULE_TABLE_SCORING_SQL = _tier_sql()
