"""Topic source options and the Kafka record shape (no broker needed)."""

import datetime as dt

import pytest

from ledgerwatch.sources.topic import TopicSource, from_kafka_records, landed_topic


def test_kafka_options_read_from_the_earliest_retained_offsets():
    source = TopicSource(format="kafka", servers="b1:9092,b2:9092", topic="bank_transactions", max_per_trigger=1000, min_partitions=64)
    opts = source._kafka_options()
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "bank_transactions"
    assert opts["startingOffsets"] == "earliest"
    assert opts["failOnDataLoss"] == "false"
    with pytest.raises(ValueError):
        TopicSource(format="kafka")._kafka_options()


def test_kafka_rows_become_landed_records(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(None, b"{}", "bank_transactions", 3, 17, t)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = from_kafka_records(rows).first()
    assert got.msg_id == (3 << 40) + 17
    assert (got.msg_partition, got.msg_offset, got.msg_key, bytes(got.value)) == (3, 17, None, b"{}")


def test_landed_topic_addresses_one_file_as_a_glob(data_dir):
    source = landed_topic(f"{data_dir}/sf0.001/", min_partitions=4)
    assert source.path.endswith("/sf0.001/txn_messages.parque[t]")
    assert source.min_partitions == 4
