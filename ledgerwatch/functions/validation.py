"""The three-field transaction validation as Column expressions.

A transaction is valid when its id, merchant and amount are present and
0 < amount < 1,000,000. Only these fields are checked: empty strings pass and
duplicate ids pass. NaN and both infinities fail, because Spark orders NaN
above every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.codec import body_text

AMOUNT_LIMIT = 1_000_000.0

# Reject reasons, in the order they are reported.
REJECT_REASONS = (
    "missing_transaction_id",
    "missing_amount",
    "non_positive_amount",
    "amount_too_large",
    "missing_merchant",
)


def reject_checks() -> list[tuple[str, Column]]:
    """(reason, failing condition) pairs; a null condition means 'passes'."""
    amount = F.col("amount")
    return [
        ("missing_transaction_id", F.col("transaction_id").isNull()),
        ("missing_amount", amount.isNull()),
        ("non_positive_amount", amount <= F.lit(0.0)),
        ("amount_too_large", amount >= F.lit(AMOUNT_LIMIT)),
        ("missing_merchant", F.col("merchant").isNull()),
    ]


def is_valid() -> Column:
    """Never null, so valid and invalid rows are exact complements."""
    amount = F.col("amount")
    return (
        F.col("transaction_id").isNotNull()
        & F.col("merchant").isNotNull()
        & amount.isNotNull()
        & F.coalesce((amount > F.lit(0.0)) & (amount < F.lit(AMOUNT_LIMIT)), F.lit(False))
    )


_TEXT = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_ANY = rf"(?:{_TEXT}|null|0|[1-9][0-9]{{0,17}}+)"
# A body with just the seven members in wire order, in which the three validated
# ones are right. Up to six decimals can't round an amount up to the limit.
SOUND_BODY_PATTERN = (
    r"^\{" + r", *+".join(
        rf'"{name}": *+{value}'
        for name, value in [
            ("transaction_id", _TEXT), ("account_id", _ANY), ("amount", r"[1-9][0-9]{0,5}+(?:\.[0-9]{1,6}+)?+"),
            ("channel", _ANY), ("merchant", _TEXT), ("location", _ANY), ("timestamp", _ANY),
        ]
    ) + r"\}\z"
)


def is_surely_valid(value: Column) -> Column:
    """Whether a message body can be seen to pass without parsing it; never
    null. False says nothing: such bodies have to be decoded and checked."""
    text = body_text(value)
    return F.coalesce(text.rlike(SOUND_BODY_PATTERN) & F.is_valid_utf8(text), F.lit(False))


def reject_reasons() -> Column:
    """array<string> of the failed checks, in report order, each once."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in reject_checks()])
    return F.filter(flagged, lambda x: x.isNotNull())
