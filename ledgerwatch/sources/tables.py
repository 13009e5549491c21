"""Readers for the Parquet tables ledgerwatch works on.

Tables live in one folder as ``<folder>/<name>.parquet``. Only the columns
a job selects are read: Spark prunes the Parquet scan to them and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schema import ARCHIVE_SCHEMA, TOPIC_RECORD_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed topic records (``txn_messages``) as a static table."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(folder, "txn_messages"))


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the raw lake zone archived in earlier runs."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(folder, "raw_archive"))


def case_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_outcomes")


def risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "risk_tiers")
