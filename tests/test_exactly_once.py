"""Batch-keyed appends add each row once across a retried batch."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sinks.exactly_once import BatchKeyedAppend, stream_identity


def test_missing_target_reads_as_absent(spark, scratch):
    assert Endpoint.files(f"{scratch}/nothing-here").read_if_exists(spark) is None


def test_retried_batch_appends_only_missing_rows(spark, scratch):
    target = Endpoint.files(f"{scratch}/t")
    batch0 = spark.range(10).select(F.col("id").alias("msg_id"), (F.col("id") * 2).alias("v"))
    name = stream_identity("s", f"{scratch}/ck")
    # A first attempt that landed only the even rows before failing.
    BatchKeyedAppend(target, name).write(batch0.where(F.col("msg_id") % 2 == 0), 0)
    retry = BatchKeyedAppend(target, name)
    retry.write(batch0, 0)
    batch1 = spark.range(10, 15).select(F.col("id").alias("msg_id"), (F.col("id") * 2).alias("v"))
    retry.write(batch1, 1)
    ids = sorted(r.msg_id for r in target.read(spark).collect())
    assert ids == list(range(15))


def test_existing_table_keeps_its_columns_and_rows(spark, scratch):
    target = Endpoint.files(f"{scratch}/t")
    rows = spark.range(20).select(F.col("id").alias("msg_id"), (F.col("id") * 2).alias("v"))
    target.append(rows.where("msg_id < 5"))
    # The first attempt lands some rows of the batch, then fails.
    BatchKeyedAppend(target, "s").write(rows.where("msg_id in (5, 8)"), 0)
    retry = BatchKeyedAppend(target, "s")
    retry.write(rows.where("msg_id between 5 and 9"), 0)
    retry.write(rows.where("msg_id >= 10"), 1)
    assert target.read(spark).columns == ["msg_id", "v"]
    assert sorted(r.msg_id for r in target.read(spark).collect()) == list(range(20))


def test_unreadable_target_is_not_taken_for_a_missing_one(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    with pytest.raises(Exception):
        Endpoint(format="no-such-format", path=f"{scratch}/t").read_if_exists(spark)


def test_identity_follows_the_checkpoint():
    assert stream_identity("s", "/a/ck") == stream_identity("s", "/a/ck")
    assert stream_identity("s", "/a/ck") != stream_identity("s", "/b/ck")
