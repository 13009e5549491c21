"""Inputs at the edge: odd times and quotes, empty outputs, failing queries, other time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.codec import PLAIN_BODY_PATTERN, event_time
from ledgerwatch.functions.validation import is_surely_valid
from ledgerwatch.operators import reports, tiers
from ledgerwatch.operators import transactions as tx
from ledgerwatch.operators.text import unknown_payload_keys
from ledgerwatch.plans import batch
from ledgerwatch.session import use_utc
from ledgerwatch.sinks.published import PublishedTable
from ledgerwatch.sources.tables import topic_records
from ledgerwatch.sources.topic import TopicSource
from ledgerwatch.streaming.job import TransactionStreamJob, await_all, invalid_rows
from helpers import body, raw_body, records


def test_time_text_with_a_line_end_is_rejected(spark):
    rows = spark.createDataFrame([("2024-01-01T10:00:00\n",), ("2024-01-01T10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(event_time(F.col("t"))).collect()] == [True, False]


def test_single_quoted_body_is_not_json(spark):
    got = tx.decode(records(spark, [raw_body("{'merchant': 'shop'}"), body()])).orderBy("msg_id").collect()
    assert [r.merchant for r in got] == [None, "shop"]


@pytest.mark.parametrize("text", ['{"merchant": "a"} junk', '{"merchant": "a"}{"merchant": "b"}', '{"merchant": "a"}, {"merchant": "b"}', '{"merchant": "a"}] junk', '[{"merchant": "a"}]', '{"merchant":"a"}],"end":true,"body":[{"merchant":"b"}', '{"merchant":"a"},{"end":"end"}]', '{"merchant": "a"'])
def test_only_a_single_object_is_a_body(spark, text):
    rows = records(spark, [raw_body(text)])
    assert tx.decode_wire(rows, keep=()).first() == (None,) * 7
    assert unknown_payload_keys(records(spark, [raw_body(text.replace("merchant", "memo"))])).count() == 0


def test_values_of_the_wrong_kind_are_null(spark):
    bodies = ['{"merchant": true, "amount": "NaN"}', '{"merchant": {"n": 1}, "amount": "Infinity"}', '{"merchant": [1], "amount": true}', '{"merchant": null, "amount": "5"}']
    got = tx.decode_wire(records(spark, [raw_body(b) for b in bodies])).collect()
    assert [(r.merchant, r.amount) for r in got] == [(None, None)] * 4


def test_numbers_in_text_fields_keep_their_spelling(spark):
    numbers = ["1234", "-0", "0", "12.70", "1e3", "-0.50", "12345678901234567890123", "NaN"]
    bodies = [f'{{"memo": {{"merchant": 7.0}}, "merchant": {n}, "amount": {n}}}' for n in numbers]
    got = tx.decode_wire(records(spark, [raw_body(b) for b in bodies])).orderBy("msg_id").collect()
    assert [r.merchant for r in got] == numbers
    assert [r.amount for r in got[:-1]] == [float(n) for n in numbers[:-1]] and got[-1].amount != got[-1].amount


def test_ordinary_bodies_are_read_by_type_with_the_same_values(spark, data_dir):
    table = topic_records(spark, f"{data_dir}/sf0.001")
    text = F.col("value").cast("string")
    by_type = table.where(text.rlike(PLAIN_BODY_PATTERN))
    assert by_type.count() > 0.9 * table.count()
    # A member that is neither text nor number has the whole body read by kind.
    by_kind = by_type.withColumn("value", F.regexp_replace(text, r"^\{", '{"memo": true, ').cast("binary"))
    assert by_kind.where(text.rlike(PLAIN_BODY_PATTERN)).isEmpty()
    assert sorted(tx.decode_wire(by_type).collect(), key=repr) == sorted(tx.decode_wire(by_kind).collect(), key=repr)


def test_rejected_rows_are_found_without_decoding_sound_bodies(spark, data_dir):
    # Bodies made up for the test, each close to a valid one.
    amounts = ["5", "0", "0.5", "-5", "999999.999999", "999999.99999999999999", "1000000", "1e7", '"5"', "null", "05", "5."]
    bodies = [body(), None, b"", *[body().replace(b'"merchant": "', b'"merchant": "' + x) for x in (b"\xff", b"\t", b"\\q", b"\\u00f8")]]
    bodies += [raw_body('{"transaction_id": "a", "account_id": 1, "amount": %s, "channel": "c", "merchant": "m", "location": "l", "timestamp": "t"}' % a) for a in amounts]
    for rows in (records(spark, bodies), topic_records(spark, f"{data_dir}/odd")):
        want = tx.invalid(tx.decode(rows)).select("msg_id", "reject_reasons")
        assert sorted(invalid_rows(rows).select("msg_id", "reject_reasons").collect(), key=repr) == sorted(want.collect(), key=repr)
    assert rows.where(is_surely_valid(F.col("value"))).count() > 0.8 * rows.count()


def test_no_shuffle_between_scan_and_decoding(spark, data_dir):
    plan = batch.decoded(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_compliance_period_is_utc(spark):
    start = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    rows = records(spark, [body(amount=9000.0, timestamp=f"2024-01-01T{h:02d}:30:00") for h in (9, 10, 11)])
    use_utc(spark)
    assert reports.compliance_report(tx.scored(tx.decode(rows)), start, start + dt.timedelta(hours=1)).count() == 1


def test_no_tiers_give_no_scores(spark):
    valid = tx.valid(tx.decode(records(spark, [body()])))
    assert tiers.score_all(valid, []).count() == 0


def test_zones_without_rows_are_empty(spark, scratch):
    records(spark, [body()]).write.parquet(f"{scratch}/valid")
    job = TransactionStreamJob(TopicSource(path=f"{scratch}/valid"), f"{scratch}/lake", f"{scratch}/checkpoints")
    job.run(spark, outputs=("invalid", "processed"))
    assert job.read_zone(spark, "invalid").count() == 0
    assert job.read_zone(spark, "processed").count() == 1


def test_a_failure_stops_queries_that_would_run_on(spark, scratch):
    records(spark, [body()]).write.parquet(f"{scratch}/in")

    def fail(rows, batch_id):
        raise RuntimeError("sink is down")

    stream = TopicSource(path=f"{scratch}/in").read_stream(spark)
    steady = stream.writeStream.format("noop").trigger(processingTime="1 second").option("checkpointLocation", f"{scratch}/a").start()
    failing = stream.writeStream.foreachBatch(fail).trigger(processingTime="1 second").option("checkpointLocation", f"{scratch}/b").start()
    with pytest.raises(Exception, match="sink is down"):
        await_all([steady, failing])
    assert not steady.isActive


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(dt.date(2024, 1, 1)).alias("event_date"))
        table = PublishedTable(f"{scratch}/table")
        table.replace_days(spark, rows)
        assert len(table.read(spark).inputFiles()) > 1
        assert table.read(spark).count() == 200_000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
