"""Per-micro-batch delivery to the operational database, then the warehouse.

Each batch is persisted once, counted once, and skipped entirely when
empty. The database receives the wide operational shape first; the
warehouse receives the conformed shape only after the database write has
finished. A failed write raises, which stops the query; the restart re-runs
the batch and the batch-keyed appends add only the rows still missing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators import shapes
from ledgerwatch.schema import SCORED_COLUMNS
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.exactly_once import BatchKeyedAppend


@dataclass
class BatchFanout:
    """``foreachBatch`` callback. ``batch_log`` (optional) receives one
    (batch_id, row_count) row per batch, empty batches included."""

    operational: BatchKeyedAppend | None
    warehouse: BatchKeyedAppend | None
    batch_log: Endpoint | None = None
    counts: dict = field(default_factory=dict, init=False)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_df.select(*SCORED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = batch.count()
            self.counts[batch_id] = rows
            if self.batch_log is not None:
                log = batch.sparkSession.createDataFrame(
                    [(int(batch_id), int(rows))], "batch_id long, row_count long"
                )
                self.batch_log.append(log)
            if rows == 0:
                return
            if self.operational is not None:
                self.operational.write(shapes.operational_projection(batch), batch_id)
            if self.warehouse is not None:
                conformed = shapes.warehouse_conform(shapes.warehouse_projection(batch))
                self.warehouse.write(conformed, batch_id)
        finally:
            batch.unpersist()


def latest_batch_counts(log: DataFrame) -> DataFrame:
    """One row per batch id from a batch log that a retried batch may have
    written twice (both rows carry the same count)."""
    return log.groupBy("batch_id").agg(F.max("row_count").alias("row_count"))
