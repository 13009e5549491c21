"""Column expressions that decode and encode message bodies.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.schema import WIRE_SCHEMA

# Accepted event-time text: an ISO-8601 date, optionally followed by 'T' or
# one space and HH:mm:ss with an optional fraction and an optional Z or
# +-HH:mm offset. Anything else (time-only text, epoch numbers, words) is
# rejected before parsing, so the parser never fills in today's date.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Text written by the raw zone: yyyy-MM-dd HH:mm:ss in UTC.
ARCHIVE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def body_text(value: Column) -> Column:
    """Message bytes reinterpreted as a string, without validation."""
    return value.cast("string")


def payload_text(value: Column) -> Column:
    """Message bytes decoded as UTF-8; each maximal invalid byte sequence
    becomes one U+FFFD. Null stays null and empty stays empty."""
    return F.make_valid_utf8(body_text(value))


#: Names a member that no body can hold, since it is drawn anew in each process.
END_MARK = f"end_{uuid.uuid4().hex}"


def parse_single(text: Column, element_type: str, use: Callable[[Column], Column]) -> Column:
    """``use`` of the one JSON value that ``text`` consists of; null where it is
    not one value of that type, a map or a struct with a text member END_MARK.

    The text is parsed once, however often ``use`` names the value: as the first
    element of an array whose second holds the mark. Text after the value gives
    more elements, and text that closes the array keeps the mark out of it."""
    array = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"end"}}]'))
    parsed = F.from_json(array, f"array<{element_type}>", {"allowSingleQuotes": "false"})
    found = F.transform(F.array(parsed), lambda p: _only_value(p, use))
    return F.when(F.is_valid_utf8(text), F.get(found, F.lit(0)))


def _only_value(parsed: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the first element where just the mark follows it."""
    value = F.get(parsed, F.lit(0))
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[END_MARK] == "end") & value.isNotNull(), use(value))


def _number_literal(text: Column, name: str, member: Column) -> Column:
    """A number as the body spells it (12.70 and 1e3 stay so)."""
    spelled = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda s: s.try_cast("double") == member.cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), member.cast("string"))


def _member(text: Column, name: str, data_type: T.DataType, member: Column) -> Column:
    """A member as text or number; null for any other kind of value."""
    kind = F.schema_of_variant(member)
    if isinstance(data_type, T.DoubleType):
        return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), member.cast("double"))
    plain = member.cast("string")
    # zero may be spelled -0
    return F.when((kind == "STRING") | ((kind == "BIGINT") & (plain != "0")), plain).when(
        kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), _number_literal(text, name, member)
    )


# An object in which the amount is a number without a sign, and every other
# member a text, null or a whole number of up to 18 digits. Read by type, such
# members have the same values as read by kind, in a fraction of the time.
PLAIN_BODY_PATTERN = (
    r'^\{(?:\s*+(?:"amount"\s*+:\s*+[0-9][0-9.eE+-]*+'
    r'|(?!"amount")"[^"\\]*+"\s*+:\s*+(?:"(?:[^"\\]++|\\.)*+"|null|(?:0|[1-9][0-9]{0,17}+)(?![0-9.eE])))\s*+[,}])++\s*+\z'
)
#: Names of the two ways to read a body, which no body can hold either.
BY_TYPE, BY_KIND = f"type_{END_MARK}", f"kind_{END_MARK}"


def decode_body(value: Column) -> Column:
    """Parse a body into the fixed seven-field struct.

    Null for every body that is not exactly one JSON object in valid UTF-8.
    Numbers in text fields keep their spelling. A value of the wrong kind (a
    quoted amount; a boolean, object or array as text) gives a null field only.

    Each body is parsed once. The name it is parsed under says whether its
    members are read by type or, where their kinds could matter, as variants.
    """
    text = body_text(value)
    typed = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in WIRE_SCHEMA.fields)
    variants = ",".join(f"{f.name}:variant" for f in WIRE_SCHEMA.fields)
    way = F.when(text.rlike(PLAIN_BODY_PATTERN), BY_TYPE).otherwise(BY_KIND)
    parsed = F.from_json(
        F.concat(F.lit('{"'), way, F.lit('":['), text, F.lit(f',{{"{END_MARK}":"end"}}]}}')),
        f"struct<{BY_TYPE}:array<struct<{typed},{END_MARK}:string>>,{BY_KIND}:array<struct<{variants},{END_MARK}:string>>>",
        {"allowSingleQuotes": "false"},
    )

    def fields(read: Callable[[Column, T.StructField], Column]) -> Callable[[Column], Column]:
        return lambda body: F.struct(*[read(body[f.name], f).alias(f.name) for f in WIRE_SCHEMA.fields])

    found = F.transform(
        F.array(parsed),
        lambda p: F.coalesce(
            _only_value(p[BY_TYPE], fields(lambda member, f: member)),
            _only_value(p[BY_KIND], fields(lambda member, f: _member(text, f.name, f.dataType, member))),
        ),
    )
    return F.when(F.is_valid_utf8(text), F.get(found, F.lit(0)))


def event_time(text: Column) -> Column:
    """UTC instant named by ISO-8601 text, truncated (not rounded) to the
    second. Impossible dates and unsupported forms give null."""
    parsed = F.try_to_timestamp(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.date_trunc("second", parsed))


def archive_event_time(text: Column) -> Column:
    """UTC instant of raw-zone time text (yyyy-MM-dd HH:mm:ss), else null."""
    parsed = F.try_to_timestamp(text, F.lit(ARCHIVE_TIME_FORMAT))
    return F.when(text.rlike(ARCHIVE_TIME_PATTERN), parsed)


def archive_time_text(ts: Column) -> Column:
    """Event time written as the raw zone writes it."""
    return F.date_format(ts, ARCHIVE_TIME_FORMAT)


def whole_number(text: Column, sql_type: str) -> Column:
    """Integer value of text that is a whole base-10 number (optional sign,
    surrounding white space ignored) within the range of ``sql_type``;
    anything else gives null."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(sql_type))


def normalized_id(text: Column) -> Column:
    """Transaction id as investigators match it: surrounding white space
    removed and lower-cased. Empty results become null so they never match."""
    trimmed = F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != F.lit(""), trimmed)


def normalized_outcome(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def encode_archive_row(*cols: str) -> Column:
    """One JSON object per row with every member present and nulls written
    as null. Non-finite amounts are written as the bare tokens NaN,
    Infinity and -Infinity, which Spark's JSON reader accepts."""
    body = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    amount = F.col("amount")
    non_finite = F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
    return F.when(
        non_finite,
        F.regexp_replace(body, r'"amount":"(NaN|Infinity|-Infinity)"', '"amount":$1'),
    ).otherwise(body)
