"""Retried batches into a table whose rows have no key and may be equal."""

from collections import Counter
import datetime as dt

import pytest

from ledgerwatch.plans import lake, streams
from ledgerwatch.sinks.counted import CountedAppend
from ledgerwatch.sinks.endpoint import Endpoint

SCHEMA = "transaction_id string, timestamp timestamp"
NOON = dt.datetime(2024, 1, 1, 12)


class Interrupted(Endpoint):
    """Writes only the first ``written`` rows of an append, then fails."""

    written = 0

    def append(self, df):
        super().append(df.orderBy("transaction_id").limit(self.written))
        raise OSError("connection lost")


def _held(endpoint, spark):
    return Counter(tuple(r) for r in endpoint.read(spark).collect())


@pytest.mark.parametrize("written", [0, 1, 3, 5])
def test_retried_batch_adds_only_what_is_missing(spark, scratch, written):
    table = Endpoint.files(f"{scratch}/table")
    earlier = [("a", NOON), ("a", NOON), ("z", None)]
    batch = [("a", NOON), ("a", NOON), ("b", None), ("b", None), (None, NOON)]
    table.append(spark.createDataFrame(earlier, SCHEMA))
    rows = spark.createDataFrame(batch, SCHEMA)

    failing = Interrupted("parquet", table.path)
    object.__setattr__(failing, "written", written)
    with pytest.raises(OSError):
        CountedAppend(failing, f"{scratch}/notes")(rows, 7)
    restarted = CountedAppend(table, f"{scratch}/notes")
    restarted(rows, 7)
    assert _held(table, spark) == Counter(earlier + batch)
    restarted(rows, 8)
    assert _held(table, spark) == Counter(earlier + batch + batch)


def test_stream_fills_the_table_like_the_batch_write(spark, data_dir):
    streamed = streams.operational_table_stream(spark, f"{data_dir}/odd")
    written = lake.operational_table_write(spark, f"{data_dir}/odd")
    assert streamed.schema == written.schema
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, written.collect()))
