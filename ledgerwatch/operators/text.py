"""Text diagnostics: merchant spelling variants and schema drift in bodies.

Python runs only as an Arrow-batched pandas UDF on reduced input: merchant
normalisation sees each distinct merchant text once, after a grouped count.
Key extraction is built-in JSON functions only.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.codec import parse_single
from ledgerwatch.schema import WIRE_FIELDS

# The UDFs below are shipped to Python workers by value, so executors need
# only the Python standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize_name(text: str) -> str:
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(T.StringType())
def normalize_name(texts: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower-cased."""
    return texts.map(lambda t: None if t is None else _normalize_name(t))


WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _shared_name(text: str) -> str:
    plain = re.sub(f"[{WHITE_SPACE}]+", " ", unicodedata.normalize("NFC", text))
    return plain.strip(" ").lower()


@F.arrow_udf(T.StringType())
def shared_name(texts: pa.Array) -> pa.Array:
    """What spellings of one name have in common: Unicode NFC, lower case, and
    single spaces within but not around it. Works on a batch's distinct texts."""
    coded = texts.dictionary_encode()
    return pa.array([_shared_name(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)


def merchant_text_variants(valid: DataFrame) -> DataFrame:
    """Normalized merchant names with two or more distinct raw spellings."""
    raw = valid.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n")
    )
    named = raw.withColumn("normalized_name", normalize_name("merchant"))
    return (
        named.groupBy("normalized_name")
        .agg(F.array_sort(F.collect_list("merchant")).alias("variants"), F.sum("n").alias("txn_count"))
        .where(F.size("variants") >= 2)
    )


def top_level_keys(body: Column) -> Column:
    """Top-level member names of a body that the transaction decoder accepts, else null."""
    return parse_single(body, "map<string,string>", F.map_keys)


def unknown_payload_keys(records: DataFrame) -> DataFrame:
    """(member_name, messages): top-level members outside the fixed schema."""
    text = F.col("value").cast("string")
    bodies = records.select(top_level_keys(text).alias("keys"))
    names = bodies.select(F.explode(F.array_distinct("keys")).alias("member_name"))
    return (
        names.where(~F.col("member_name").isin(*WIRE_FIELDS))
        .groupBy("member_name")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# Reference SQL (DuckDB) over valid rows: merchant spellings that normalize
# (NFC, surrounding white space removed, lower-cased) to the same name.
def _variants_sql() -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    return TRANSACTIONS_SQL_CTE + r"""
SELECT normalized_name, list_sort(list(merchant)) AS variants, sum(n) AS txn_count
FROM (SELECT merchant, count(*) AS n,
             lower(regexp_replace(nfc_normalize(merchant), '^\s+|\s+$', '', 'g')) AS normalized_name
      FROM valid GROUP BY merchant) m
GROUP BY 1 HAVING count(*) >= 2
"""


MERCHANT_TEXT_VARIANTS_SQL = _variants_sql()


# Reference SQL (DuckDB): top-level member names outside the fixed schema,
# over bodies that are valid UTF-8 JSON objects.
UNKNOWN_PAYLOAD_KEYS_SQL = """
WITH bodies AS (SELECT try(decode(value)) AS body FROM txn_messages),
objects AS (
  SELECT body FROM bodies
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
names AS (SELECT unnest(list_distinct(json_keys(body))) AS member_name FROM objects)
SELECT member_name, count(*) AS messages FROM names
WHERE member_name NOT IN ('transaction_id', 'account_id', 'amount', 'channel', 'merchant', 'location', 'timestamp')
GROUP BY 1
"""
