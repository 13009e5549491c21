"""Linked tables for dashboards: one of scored transactions, and one each of
the channels, merchants and locations that these refer to.

Spellings that differ only in case, white space or Unicode form share an entry,
whose label is the spelling that most transactions carry. An entry's key is a
digest of what the spellings have in common. It is worked out on each row, so
building the tables never joins or shuffles transactions, however many of them
name one merchant, and keys stay the same from one build to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.text import shared_name

NAMED = ("channel", "merchant", "location")
FACTS = ("msg_id", "event_date", "account_id", "amount", "risk_score", "is_fraud")


def keyed(scored: DataFrame) -> DataFrame:
    """Scored rows with ``<name>_key`` for each named column; null names have no key."""
    keys = {f"{c}_key": F.md5(shared_name(c).cast("binary")) for c in NAMED}
    return scored.withColumns({"event_date": F.to_date("event_time"), **keys})


def entries(rows: DataFrame) -> DataFrame:
    """(kind, key, label, spellings, txn_count): every name that keyed rows refer to."""
    each = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(f"{c}_key").alias("key"), F.col(c).alias("text")) for c in NAMED])
    texts = rows.select(F.explode(each).alias("e")).select("e.*").where("key is not null")
    counts = texts.groupBy("kind", "key", "text").agg(F.count("*").alias("n"))
    # the most frequent spelling; of equally frequent ones the first by code point
    label = F.min(F.struct(-F.col("n"), "text"))["text"]
    return counts.groupBy("kind", "key").agg(label.alias("label"), F.count("*").alias("spellings"), F.sum("n").alias("txn_count"))


@dataclass(frozen=True)
class AnalyticsTables:
    """The tables in one folder: ``facts`` by event date, and ``names`` by kind."""

    root: str

    def build(self, scored: DataFrame) -> None:
        """Write all tables into the folder, which must not hold any yet, and check them."""
        rows = keyed(scored).persist(StorageLevel.DISK_ONLY)
        try:
            facts = rows.select(*FACTS, *[f"{c}_key" for c in NAMED])
            facts.write.partitionBy("event_date").parquet(f"{self.root}/facts")
            entries(rows).write.partitionBy("kind").parquet(f"{self.root}/names")
        finally:
            rows.unpersist()
        self.check(scored.sparkSession)

    def facts(self, spark: SparkSession) -> DataFrame:
        keys = ", ".join(f"{c}_key string" for c in NAMED)
        schema = f"msg_id bigint, account_id string, amount double, risk_score int, is_fraud boolean, {keys}, event_date date"
        return spark.read.schema(schema).parquet(f"{self.root}/facts")

    def names(self, spark: SparkSession, kind: str) -> DataFrame:
        """The entries of one column, such as ``merchant``."""
        schema = "key string, label string, spellings bigint, txn_count bigint, kind string"
        return spark.read.schema(schema).parquet(f"{self.root}/names").where(F.col("kind") == kind).drop("kind")

    def check(self, spark: SparkSession) -> None:
        """Raise an error if an entry is missing or there twice."""
        for kind in NAMED:
            known = self.names(spark, kind).groupBy("key").agg(F.count("*").alias("n"))
            used = self.facts(spark).select(F.col(f"{kind}_key").alias("key")).where("key is not null").distinct()
            wrong = used.join(known, "key", "full").where("n is null or n > 1")
            if not wrong.isEmpty():
                raise ValueError(f"{kind} keys without exactly one entry: {[r['key'] for r in wrong.limit(5).collect()]}")

    def resolved(self, spark: SparkSession) -> DataFrame:
        """Transactions with the label of each name in place of its key."""
        rows = self.facts(spark)
        for kind in NAMED:
            named = self.names(spark, kind).select(F.col("key").alias(f"{kind}_key"), F.col("label").alias(kind))
            rows = rows.join(named, f"{kind}_key", "left")
        return rows.select("msg_id", "event_date", "account_id", *NAMED, "amount", "risk_score", "is_fraud")


# Reference SQL (DuckDB): scored rows with each name replaced by its most frequent spelling.
def _analytics_sql() -> str:
    from ledgerwatch.operators.transactions import TRANSACTIONS_SQL_CTE

    spaces = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    name = f"lower(trim(regexp_replace(nfc_normalize(%s), '{spaces}', ' ', 'g'), ' '))"
    labels = "".join(
        f""", {c}s AS (
  SELECT name, first(text ORDER BY n DESC, text) AS label
  FROM (SELECT {c} AS text, {name % c} AS name, count(*) AS n FROM scored WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY name
)"""
        for c in NAMED
    )
    joins = "\n".join(f"LEFT JOIN {c}s ON {c}s.name = {name % f's.{c}'}" for c in NAMED)
    return f"""{TRANSACTIONS_SQL_CTE}{labels}
SELECT s.msg_id, CAST(s.event_time AS DATE) AS event_date, s.account_id,
       channels.label AS channel, merchants.label AS merchant, locations.label AS location, s.amount, s.risk_score, s.is_fraud
FROM scored s
{joins}
"""


ANALYTICS_TABLES_SQL = _analytics_sql()
