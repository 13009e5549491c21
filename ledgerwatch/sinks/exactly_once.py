"""Exactly-once appends of micro-batches to targets that only append.

``foreachBatch`` delivers at least once: after a failure, Spark re-runs the
last micro-batch that its commit log does not record, with the same batch id
and the same rows. Every earlier batch is committed, so only the first batch
a run executes can already be (fully or partly) in a target.

Rows are stamped with the stream name and batch id. For the first batch of a
run the target is read back with a filter on that pair (pushed down to the
database or the Parquet scan) and the batch is anti-joined with it on the
row key, so a retried batch appends exactly the rows that are missing. Later
batches of the run are appended directly, with no read.

A table that exists without these two columns keeps its shape. Its landed rows
are found by key alone, read within the range of keys that the batch covers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sinks.endpoint import Endpoint

STREAM_COL = "stream_name"
BATCH_COL = "batch_id"


def stream_identity(name: str, checkpoint: str) -> str:
    """Name that pairs with batch ids: batch ids restart with a new
    checkpoint, so the identity includes a digest of the checkpoint path."""
    return f"{name}-{hashlib.sha1(checkpoint.encode('utf-8')).hexdigest()[:12]}"


@dataclass
class BatchKeyedAppend:
    endpoint: Endpoint
    stream_name: str
    key: str = "msg_id"
    _stamps: bool | None = field(default=None, init=False)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        existing, stamps = None, self._stamps
        if stamps is None:
            existing = self.endpoint.read_if_exists(rows.sparkSession)
            stamps = existing is None or {STREAM_COL, BATCH_COL} <= set(existing.columns)
        if existing is not None:
            landed = self._of_batch(existing, batch_id) if stamps else self._in_key_range(existing, rows)
            rows = rows.join(landed.select(self.key), self.key, "left_anti")
        if stamps:
            rows = rows.withColumns({STREAM_COL: F.lit(self.stream_name), BATCH_COL: F.lit(batch_id).cast("long")})
        self.endpoint.append(rows)
        self._stamps = stamps

    def _of_batch(self, existing: DataFrame, batch_id: int) -> DataFrame:
        return existing.where((F.col(STREAM_COL) == self.stream_name) & (F.col(BATCH_COL) == batch_id))

    def _in_key_range(self, existing: DataFrame, rows: DataFrame) -> DataFrame:
        first, last = rows.agg(F.min(self.key), F.max(self.key)).first()
        return existing.where(F.col(self.key).between(first, last))
