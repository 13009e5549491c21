"""Exactly-once appends of micro-batches to a table without any key.

Equal rows may all be right there, so a retried batch can't look its rows up.
Instead, the first attempt at a batch notes how many rows equal to the batch's
own the table already holds, and only then appends. A retry compares the table
with that note: what came on top has landed, and the rest is appended.

The stream must be the table's only writer while a batch is being retried.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sinks.endpoint import Endpoint

COPIES = "copies"


@dataclass
class CountedAppend:
    """``foreachBatch`` callback. ``notes`` is a folder kept beside the
    checkpoint; ``time_column`` limits which rows of the table are compared."""

    endpoint: Endpoint
    notes: str
    time_column: str = "timestamp"
    _resumed: bool = field(default=True, init=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not rows.isEmpty():
                # Only the first batch of a run can have been tried before.
                note = self._note_of(rows, batch_id) if self._resumed else None
                if note is None:
                    self._take_note(rows, batch_id)
                    self.endpoint.append(rows)
                else:
                    self.endpoint.append(self._missing(rows, note))
            self._resumed = False
        finally:
            rows.unpersist()

    @property
    def _finished(self) -> Endpoint:
        return Endpoint.files(f"{self.notes}/finished")

    def _note_of(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        finished = self._finished.read_if_exists(rows.sparkSession)
        found = None if finished is None else finished.where(F.col("batch_id") == batch_id).first()
        return None if found is None else rows.sparkSession.read.parquet(found["note"])

    def _take_note(self, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.notes}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        self._landed(rows).write.parquet(path)
        # An interrupted note is never listed, and nothing was appended after it.
        self._finished.append(rows.sparkSession.createDataFrame([(batch_id, path)], "batch_id long, note string"))

    def _landed(self, rows: DataFrame) -> DataFrame:
        """Distinct rows of the batch that the table holds, with their number."""
        table = self.endpoint.read(rows.sparkSession)
        time = F.col(self.time_column)
        first, last = rows.agg(F.min(time), F.max(time)).first()
        near = table.where(time.isNull() | time.between(F.lit(first), F.lit(last)))
        near = near.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema])
        both = _counted(rows, own=F.lit(1), copies=F.lit(0)).union(_counted(near, own=F.lit(0), copies=F.lit(1)))
        return _totals(both, rows.columns).where("own > 0 AND copies > 0").select(*rows.columns, COPIES)

    def _missing(self, rows: DataFrame, note: DataFrame) -> DataFrame:
        parts = [
            _counted(rows, own=F.lit(1), copies=F.lit(0)),
            _counted(self._landed(rows), own=F.lit(0), copies=F.col(COPIES)),
            _counted(note, own=F.lit(0), copies=-F.col(COPIES)),
        ]
        left = _totals(parts[0].union(parts[1]).union(parts[2]), rows.columns).where("own > copies")
        return left.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("own") - F.col(COPIES)))).select(*rows.columns)


def _counted(rows: DataFrame, own: Column, copies: Column) -> DataFrame:
    columns = [c for c in rows.columns if c != COPIES]
    return rows.select(*columns, own.cast("long").alias("own"), copies.cast("long").alias(COPIES))


def _totals(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(F.sum("own").alias("own"), F.sum(COPIES).alias(COPIES))
