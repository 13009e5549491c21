"""Tables whose day partitions are replaced atomically.

Data is written into a new version folder, partitioned by ``event_date``.
Only then is a manifest written: one small JSON file listing, for every day
of the table, the folder that currently holds it. Readers take the newest
manifest and read the folders it lists, so they see either the old or the
new state of every replaced day, never a mixture, and never a half-written
version (its manifest does not exist yet). Replacing some days rewrites
those days only; untouched days keep pointing at their old folders.

The manifest has one entry per day, not per file, so it stays small; the
data itself is only ever read and written by Spark executors.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

DATE_COL = "event_date"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


class PublishedTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def _manifests(self) -> str:
        return f"{self.root}/_manifests"

    def _entries(self, spark: SparkSession) -> tuple[int, list[tuple[str, str]]]:
        """(version, [(day text, folder)]) of the newest manifest."""
        try:
            manifests = spark.read.schema("version long, day string, folder string").json(self._manifests)
            newest = manifests.agg(F.max("version")).first()[0]
        except AnalysisException:
            return 0, []
        if newest is None:
            return 0, []
        rows = manifests.where(F.col("version") == newest).where(F.col("folder").isNotNull()).collect()
        return int(newest), [(r["day"], r["folder"]) for r in rows]

    def version(self, spark: SparkSession) -> int:
        return self._entries(spark)[0]

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        _, entries = self._entries(spark)
        if not entries:
            return None
        reader = spark.read.option("basePath", f"{self.root}/data")
        if schema:
            reader = reader.schema(schema)
        df = reader.parquet(*[folder for _, folder in entries])
        return df.drop("version")

    def replace_days(
        self,
        spark: SparkSession,
        rows: DataFrame,
        days: list[dt.date | None] | None = None,
    ) -> int:
        """Publish ``rows`` (which carry ``event_date``) as the new content of
        ``days``; with ``days=None`` the rows replace the whole table. Days in
        the list without rows are removed. Returns the new version number."""
        old_version, old_entries = self._entries(spark)
        version = old_version + 1
        tag = f"{version}-{uuid.uuid4().hex[:8]}"
        base = f"{self.root}/data/version={tag}"
        rows.hint("rebalance", DATE_COL).write.mode("errorifexists").partitionBy(DATE_COL).parquet(base)
        written = (
            spark.read.parquet(base).select(DATE_COL).distinct().collect()
            if _has_files(spark, base)
            else []
        )
        new_days = {_day_text(r[DATE_COL]): f"{base}/{DATE_COL}={_day_text(r[DATE_COL])}" for r in written}
        replaced = None if days is None else {_day_text(d) for d in days}
        entries = {}
        if replaced is not None:
            entries = {day: folder for day, folder in old_entries if day not in replaced}
        entries.update(new_days)
        manifest = [(version, day, folder) for day, folder in sorted(entries.items())]
        if not manifest:
            manifest = [(version, None, None)]
        (
            spark.createDataFrame(manifest, "version long, day string, folder string")
            .coalesce(1)
            .write.mode("append")
            .json(self._manifests)
        )
        return version


def _day_text(day) -> str:
    return _NULL_DAY if day is None else day.isoformat()


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
