"""The monitoring job as one command: options, failures, and outputs without rows."""

import pytest

from ledgerwatch.plans import lake, streams
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.streaming.__main__ import job_from
from ledgerwatch.streaming.job import await_all
from helpers import body, raw_body, records


def test_command_describes_source_targets_and_trigger():
    job = job_from([
        "--source", "format=kafka", "servers=broker:9092", "topic=bank", "min_partitions=8", "kafka.group.id=g=1",
        "--lake", "/lake", "--checkpoints", "/checkpoints", "--operational", "format=jdbc", "url=jdbc:x", "dbtable=t",
    ])
    assert (job.source.servers, job.source.topic, job.source.min_partitions, job.source.options) == ("broker:9092", "bank", 8, {"kafka.group.id": "g=1"})
    assert job.operational == Endpoint("jdbc", None, {"url": "jdbc:x", "dbtable": "t"})
    assert job.warehouse is None and job.trigger == "30 seconds"
    with pytest.raises(SystemExit):
        job_from(["--source", "kafka", "--lake", "/lake", "--checkpoints", "/checkpoints"])


def test_one_failure_ends_an_open_job(spark, scratch):
    records(spark, [body(), body(amount=9000.0), raw_body("x")]).write.parquet(f"{scratch}/landing")

    class Refusing(Endpoint):
        def append(self, df):
            raise RuntimeError("no space left in the warehouse")

    arguments = ["--source", f"path={scratch}/landing", "--lake", f"{scratch}/lake", "--checkpoints", f"{scratch}/checkpoints", "--trigger"]
    job = job_from([*arguments, "1 second"])
    job.name, job.warehouse = "refused", Refusing("parquet", f"{scratch}/warehouse")
    with pytest.raises(Exception, match="no space left"):
        job.run(spark)
    assert not [q.name for q in spark.streams.active if q.name.startswith("refused")]
    again = job_from([*arguments, "availableNow"])
    again.name, again.warehouse = "refused", Endpoint.files(f"{scratch}/warehouse")
    again.run(spark)
    assert again.read_delivered(spark, "warehouse").count() == again.read_zone(spark, "processed").count() == 2
    assert again.read_zone(spark, "raw").count() == 3


def test_an_endless_job_ends_with_its_first_query(spark, scratch):
    rate = spark.readStream.format("rate").load()
    endless, short = [rate.writeStream.format("noop").trigger(**t).option("checkpointLocation", f"{scratch}/{i}").start() for i, t in enumerate([{"processingTime": "1 second"}, {"once": True}])]
    await_all([endless, short], endless=True)
    assert not endless.isActive and not short.isActive


@pytest.fixture()
def nothing_valid(spark, scratch):
    records(spark, [body(amount=-1.0), raw_body("x")]).write.parquet(f"{scratch}/txn_messages.parquet")
    return scratch


@pytest.mark.parametrize("name", ["jdbc_append", "warehouse_append", "batch_fanout_sink", "lake_to_warehouse"])
def test_targets_without_rows_are_empty_tables(spark, nothing_valid, name):
    got = getattr(streams, name)(spark, nothing_valid)
    assert got.count() == 0 and "msg_id" in got.columns


def test_audit_and_tables_without_valid_rows(spark, nothing_valid):
    assert lake.sink_consistency_audit(spark, nothing_valid).count() == 3
    assert lake.analytics_tables_build(spark, nothing_valid).count() == 0
