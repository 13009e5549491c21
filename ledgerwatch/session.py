"""Session settings and shared work folders.

Dates, hours and minutes in every report are UTC, so jobs pin the session
time zone to UTC. Streaming checkpoints, lake zones and intermediate tables
live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which must be visible to every executor; a machine-local temporary folder is
used only when that setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set by the cluster.

    In local mode without the setting, a fresh temporary folder is created
    and registered, as tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerwatch/{name}-{uuid.uuid4().hex[:12]}"
