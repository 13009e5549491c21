"""Amount-tier scoring rules compiled to Column expressions.

A rule set is an ordered list of tiers. A transaction takes the score of the
first tier whose bound its amount strictly exceeds, else the default score.
The fraud flag has its own threshold and is never derived from the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    """A tier applies when the amount is strictly above ``amount_above``.

    ``amount_above`` of ``None`` matches every amount (a default tier).
    """

    amount_above: float | None
    risk_score: int
    is_fraud: bool


@dataclass(frozen=True)
class RuleSet:
    name: str
    tiers: tuple[Tier, ...]

    def _matches(self, amount: Column, tier: Tier) -> Column:
        if tier.amount_above is None:
            return F.lit(True)
        return amount > F.lit(float(tier.amount_above))

    def risk_score(self, amount: Column) -> Column:
        """First matching tier's score; null when no tier matches."""
        expr = None
        for tier in self.tiers:
            cond = self._matches(amount, tier)
            value = F.lit(tier.risk_score).cast("int")
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr if expr is not None else F.lit(None).cast("int")

    def is_fraud(self, amount: Column) -> Column:
        """True exactly when the first matching tier flags; never null."""
        expr = None
        for tier in self.tiers:
            cond = self._matches(amount, tier)
            value = F.lit(tier.is_fraud)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        if expr is None:
            return F.lit(False)
        return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def rule_set(name: str, bounds: Sequence[tuple[float | None, int, bool]]) -> RuleSet:
    return RuleSet(name, tuple(Tier(a, s, f) for a, s, f in bounds))


# Standard rules: score 95 above 8000, 70 above 5000, 40 above 3000, else 10;
# flagged as fraud above 8000.
STANDARD = rule_set(
    "standard",
    [(8000.0, 95, True), (5000.0, 70, False), (3000.0, 40, False), (None, 10, False)],
)

# High-value rules: score 95 above 100000, 70 above 50000, 40 above 20000,
# else 10; flagged as fraud above 50000 (scores 70 and 95).
HIGH_VALUE = rule_set(
    "high_value",
    [(100000.0, 95, True), (50000.0, 70, True), (20000.0, 40, False), (None, 10, False)],
)

RULE_SETS = {STANDARD.name: STANDARD, HIGH_VALUE.name: HIGH_VALUE}


def resolve(rules: RuleSet | str) -> RuleSet:
    if isinstance(rules, RuleSet):
        return rules
    try:
        return RULE_SETS[rules]
    except KeyError:
        raise ValueError(f"unknown rule set {rules!r}; known: {sorted(RULE_SETS)}") from None


def rule_sets_from_rows(rows: Iterable) -> list[RuleSet]:
    """Build rule sets from tier-table rows (rule_set, tier_rank, amount_above,
    risk_score, is_fraud). Repeated (rule_set, tier_rank) rows are copies."""
    by_set: dict[str, dict[int, Tier]] = {}
    for r in rows:
        bound = None if r["amount_above"] is None else float(r["amount_above"])
        by_set.setdefault(r["rule_set"], {})[int(r["tier_rank"])] = Tier(
            bound, int(r["risk_score"]), bool(r["is_fraud"])
        )
    return [
        RuleSet(name, tuple(tiers[k] for k in sorted(tiers)))
        for name, tiers in sorted(by_set.items())
    ]
