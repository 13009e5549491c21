"""What a stream remembers from one micro-batch to the next, as small tables.

Each batch reads the table of the batch before it and writes its own. A batch
that is run again after a failure therefore finds the same memory as the first
time, and what it has to read depends on the rows it may still need, not on the
length of the stream. A repeated write adds rows that are already there, so
readers must treat equal rows as one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BatchMemory:
    path: str
    schema: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; nothing for the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{batch_id - 1}")

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.path}/{batch_id}")
