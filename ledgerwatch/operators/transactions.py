"""Decode, validate and score topic records.

These operators are plain ``DataFrame -> DataFrame`` functions built from
projections and filters only, so they work unchanged on static tables and
on streaming DataFrames, add no shuffle, and keep the whole chain in one
code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import codec, validation
from ledgerwatch.functions.rules import STANDARD, RuleSet, resolve
from ledgerwatch.schema import TRANSACTION_COLUMNS


def payloads(records: DataFrame) -> DataFrame:
    """(msg_id, payload): bodies as UTF-8 text; key, partition and offset dropped."""
    return records.select("msg_id", codec.payload_text(F.col("value")).alias("payload"))


def decode_wire(records: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """The seven wire fields of each body, one row per record.

    The parse runs once per row: the struct is expanded by a generator, so
    later filters on its fields are not rewritten into repeated parses.
    """
    parsed = codec.decode_body(F.col("value"))
    return records.select(*keep, F.inline(F.array(parsed)))


def decode(
    records: DataFrame,
    keep: Sequence[str] = ("msg_id",),
    with_payload: bool = False,
) -> DataFrame:
    """Decoded transactions: wire fields with ``timestamp`` replaced by
    ``event_time``. ``keep`` lists record columns carried along; the body is
    carried as ``payload`` text when ``with_payload`` is set."""
    extra = [codec.payload_text(F.col("value")).alias("payload")] if with_payload else []
    wide = records.select(*keep, *extra, F.inline(F.array(codec.decode_body(F.col("value")))))
    fields = [c for c in TRANSACTION_COLUMNS if c != "event_time"]
    return wide.select(
        *keep,
        *fields,
        codec.event_time(F.col("timestamp")).alias("event_time"),
        *(["payload"] if with_payload else []),
    )


def valid(decoded: DataFrame) -> DataFrame:
    """Rows passing the three-field validation, values unchanged."""
    return decoded.where(validation.is_valid())


def invalid(decoded: DataFrame) -> DataFrame:
    """The exact complement of :func:`valid`, with the failed checks."""
    return decoded.where(~validation.is_valid()).withColumn(
        "reject_reasons", validation.reject_reasons()
    )


def score(valid_rows: DataFrame, rules: RuleSet | str = STANDARD) -> DataFrame:
    """Attach ``risk_score`` and ``is_fraud`` under one rule set."""
    rs = resolve(rules)
    amount = F.col("amount")
    return valid_rows.withColumns(
        {"risk_score": rs.risk_score(amount), "is_fraud": rs.is_fraud(amount)}
    )


def scored(decoded: DataFrame, rules: RuleSet | str = STANDARD) -> DataFrame:
    """Validate, then score; invalid rows never appear."""
    return score(valid(decoded), rules)


# Reference SQL (DuckDB) stating the decoding, validation and standard scoring
# above as common table expressions over the txn_messages table: wire fields,
# decoded (event_time as UTC wall-clock time), valid, scored and invalid.
TRANSACTIONS_SQL_CTE = r"""
WITH src AS (
  SELECT msg_id, msg_time, value, try(decode(value)) AS body FROM txn_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM src
), wire AS (
  SELECT msg_id, msg_time, value,
    CASE WHEN is_obj AND json_type(body, '$.transaction_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract_string(body, '$.transaction_id') END AS transaction_id,
    CASE WHEN is_obj AND json_type(body, '$.account_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract_string(body, '$.account_id') END AS account_id,
    CASE WHEN is_obj AND json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract_string(body, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN is_obj AND json_type(body, '$.channel') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract_string(body, '$.channel') END AS channel,
    CASE WHEN is_obj AND json_type(body, '$.merchant') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract_string(body, '$.merchant') END AS merchant,
    CASE WHEN is_obj AND json_type(body, '$.location') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract_string(body, '$.location') END AS location,
    CASE WHEN is_obj AND json_type(body, '$.timestamp') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract_string(body, '$.timestamp') END AS timestamp
  FROM obj
), decoded AS (
  SELECT * EXCLUDE (timestamp),
    CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
         THEN date_trunc('second', timezone('UTC', TRY_CAST(
              CASE WHEN length(timestamp) = 10 THEN timestamp || 'T00:00:00' ELSE timestamp END
              || CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' ELSE '+00:00' END
              AS TIMESTAMPTZ))) END AS event_time
  FROM wire
)
, valid AS (
  SELECT * FROM decoded
  WHERE transaction_id IS NOT NULL AND merchant IS NOT NULL AND amount IS NOT NULL
    AND amount > 0 AND amount < 1000000 AND NOT isnan(amount)
), scored AS (
  SELECT *,
    CAST(CASE WHEN amount > 8000 THEN 95 WHEN amount > 5000 THEN 70 WHEN amount > 3000 THEN 40 ELSE 10 END AS INTEGER) AS risk_score,
    amount > 8000 AS is_fraud
  FROM valid
), invalid AS (
  SELECT *,
    list_filter([
      CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
      CASE WHEN amount IS NULL THEN 'missing_amount' END,
      CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
      CASE WHEN amount >= 1000000 OR isnan(amount) THEN 'amount_too_large' END,
      CASE WHEN merchant IS NULL THEN 'missing_merchant' END], lambda x: x IS NOT NULL) AS reject_reasons
  FROM decoded
  WHERE msg_id NOT IN (SELECT msg_id FROM valid)
)
"""

JSON_DECODE_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, transaction_id, account_id, amount, channel, merchant, location, timestamp FROM wire
"""

EVENT_TIME_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, event_time FROM decoded
"""

VALID_TRANSACTIONS_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, transaction_id, account_id, amount, channel, merchant, location, event_time FROM valid
"""

SCORED_TRANSACTIONS_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, transaction_id, account_id, amount, channel, merchant, location, event_time,
       risk_score, is_fraud
FROM scored
"""

RISK_SCORE_STANDARD_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, amount, risk_score FROM scored
"""

FRAUD_FLAG_STANDARD_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, amount, is_fraud FROM scored
"""

RISK_SCORE_HIGH_VALUE_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, amount,
       CAST(CASE WHEN amount > 100000 THEN 95 WHEN amount > 50000 THEN 70 WHEN amount > 20000 THEN 40 ELSE 10 END AS INTEGER) AS risk_score
FROM valid
"""

FRAUD_FLAG_HIGH_VALUE_SQL = TRANSACTIONS_SQL_CTE + """
SELECT msg_id, amount, amount > 50000 AS is_fraud FROM valid
"""

TOPIC_RECORDS_SQL = """
SELECT msg_id, msg_partition, msg_offset, msg_key, value, msg_time FROM txn_messages
"""
