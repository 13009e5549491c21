"""Streaming job: stream equals batch, restarts, sink failures, watermarks."""

import datetime as dt
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import transactions as tx
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sources.topic import TopicSource
from ledgerwatch.streaming.job import TransactionStreamJob, await_all
from ledgerwatch.streaming.loader import load_processed_zone

from helpers import body, records

UTC = dt.timezone.utc


def _land(spark, path, bodies, start_id, times=None):
    records(spark, bodies, start_id=start_id, msg_times=times).coalesce(1).write.mode("append").parquet(path)


def _ids(df):
    return sorted(r.msg_id for r in df.select("msg_id").collect())


def _bodies(n, start=0):
    out = []
    for i in range(start, start + n):
        amount = [250.5, 9000.0, 0.0, 60000.0][i % 4]
        out.append(body(transaction_id=f"tx-{i}", amount=amount, timestamp=f"2024-01-0{1 + i % 3}T10:0{i % 10}:00"))
    return out


def _job(root, landing, operational=None, warehouse=None, max_files=None):
    return TransactionStreamJob(
        TopicSource(format="parquet", path=landing, max_per_trigger=max_files),
        f"{root}/lake",
        f"{root}/ck",
        operational=operational,
        warehouse=warehouse,
    )


def test_stream_equals_batch_and_resumes(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, _bodies(12), 1)
    wh = Endpoint.files(f"{scratch}/wh")
    op = Endpoint.files(f"{scratch}/op")
    _job(scratch, landing, op, wh).run(spark)
    _land(spark, landing, _bodies(8, 12), 13)
    job = _job(scratch, landing, op, wh)
    job.run(spark)
    recs = spark.read.parquet(landing)
    scored = tx.scored(tx.decode(recs))
    expected = _ids(scored)
    assert _ids(spark.read.parquet(job.zone("processed"))) == expected
    assert _ids(spark.read.parquet(job.zone("raw"))) == _ids(recs)
    assert _ids(spark.read.parquet(job.zone("invalid"))) == _ids(tx.invalid(tx.decode(recs)))
    assert _ids(op.read(spark)) == expected
    assert _ids(wh.read(spark)) == expected


@dataclass(frozen=True)
class FlakyEndpoint(Endpoint):
    """Writes only some rows, then fails, while ``state['fail']`` is set."""

    state: dict = None

    def append(self, df):
        if self.state["fail"]:
            self.state["fail"] = False
            if self.state.get("partial"):
                super().append(df.where(F.col("msg_id") % 2 == 0))
            raise RuntimeError("load failed")
        super().append(df)


@pytest.mark.parametrize("partial", [False, True])
def test_sink_failure_then_restart_leaves_no_duplicates(spark, scratch, partial):
    landing = f"{scratch}/landing"
    _land(spark, landing, _bodies(10), 1)
    _land(spark, landing, _bodies(10, 10), 11)
    op_state = {"fail": partial, "partial": True}
    wh_state = {"fail": True}
    op = FlakyEndpoint("parquet", f"{scratch}/op", state=op_state)
    wh = FlakyEndpoint("parquet", f"{scratch}/wh", state=wh_state)
    with pytest.raises(Exception):
        _job(scratch, landing, op, wh, max_files=1).run(spark, outputs=("fanout",))
    job = _job(scratch, landing, op, wh, max_files=1)
    if partial:
        with pytest.raises(Exception):
            job.run(spark, outputs=("fanout",))
        job = _job(scratch, landing, op, wh, max_files=1)
    job.run(spark, outputs=("fanout",))
    expected = _ids(tx.scored(tx.decode(spark.read.parquet(landing))))
    assert _ids(op.read(spark)) == expected
    assert _ids(wh.read(spark)) == expected


def test_empty_batches_write_nothing(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [b"oops", body(amount=-1)], 1)
    op = Endpoint.files(f"{scratch}/op")
    job = _job(scratch, landing, op, Endpoint.files(f"{scratch}/wh"))
    job.run(spark)
    assert op.read_if_exists(spark) is None
    assert spark.read.parquet(job.zone("invalid")).count() == 2
    assert sorted(job.fanout.counts.values()) == [0]


def test_lake_to_warehouse_loads_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, _bodies(6), 1)
    job = _job(scratch, landing)
    job.run(spark, outputs=("processed",))
    wh = Endpoint.files(f"{scratch}/wh")

    def load():
        await_all([load_processed_zone(spark, job.zone("processed"), wh, f"{scratch}/ck-load")])

    load()
    load()
    _land(spark, landing, _bodies(6, 6), 7)
    _job(scratch, landing).run(spark, outputs=("processed",))
    load()
    assert _ids(wh.read(spark)) == _ids(tx.scored(tx.decode(spark.read.parquet(landing))))


def test_publish_a_stream_and_preview_the_job(spark, scratch):
    from ledgerwatch.schema import ARCHIVE_SCHEMA
    from ledgerwatch.streaming.publish import TopicSink, messages

    # Archive rows made up for the test, landed as files and streamed.
    rows = [("t1", "1", 10.5, "POS", "m", "x", "2026-02-01 00:00:00"), (None, None, float("nan"), None, None, None, None)]
    spark.createDataFrame(rows, ARCHIVE_SCHEMA).write.parquet(f"{scratch}/archive")
    stream = spark.readStream.schema(ARCHIVE_SCHEMA).parquet(f"{scratch}/archive")
    sink = TopicSink("t", format="parquet", path=f"{scratch}/topic")
    await_all([sink.publish(messages(stream), checkpoint=f"{scratch}/ck-pub")])
    back = spark.read.parquet(f"{scratch}/topic").select(F.from_json(F.col("value").cast("string"), ARCHIVE_SCHEMA).alias("r"))
    assert back.count() == 2

    landing = f"{scratch}/landing"
    _land(spark, landing, _bodies(3), 1)
    job = TransactionStreamJob(TopicSource(format="parquet", path=landing), f"{scratch}/lake", f"{scratch}/ck", preview=True)
    queries = job.run(spark, outputs=())
    assert set(queries) == {"preview"}
