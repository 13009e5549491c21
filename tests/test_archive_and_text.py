"""Archive round trips, replay, compaction, published tables and text checks."""

import datetime as dt
import json
import unicodedata

from pyspark.sql import functions as F

from ledgerwatch.operators import archive as arc
from ledgerwatch.operators import text
from ledgerwatch.operators import transactions as tx
from ledgerwatch.plans import batch, lake
from ledgerwatch.schema import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from ledgerwatch.sinks.published import PublishedTable

from helpers import body, records


class _Members(list):
    """Member (name, value) pairs of one decoded JSON object."""


def _python_top_level_keys(text_body):
    """Independent key lister: Python's JSON reader accepts NaN/Infinity."""
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=_Members).raw_decode(text_body.lstrip())
    except ValueError:
        return None
    return [k for k, _ in obj] if isinstance(obj, _Members) else None


def _multiset(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_json_encode_round_trips_the_archive(spark, data_dir):
    archive = batch.archive_rows(spark, f"{data_dir}/odd")
    bodies = arc.encode_archive(archive)
    back = bodies.select(F.from_json("body", ARCHIVE_SCHEMA).alias("r")).select("r.*")
    assert _multiset(back) == _multiset(archive.select(*ARCHIVE_COLUMNS))


def test_json_encode_writes_non_finite_amounts_bare(spark):
    rows = [("t", "a", float("nan"), None, "m", "é", None), ("u", None, float("-inf"), "c", None, None, "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    got = [r.body for r in arc.encode_archive(df).collect()]
    assert '"amount":NaN' in got[0] and '"amount":-Infinity' in got[1]
    assert '"channel":null' in got[0]
    assert list(json.loads(got[1].replace("-Infinity", "0"))) == list(ARCHIVE_COLUMNS)


def test_replay_of_decoded_rows_equals_scoring(spark, data_dir):
    from ledgerwatch.functions.codec import archive_time_text

    decoded = batch.decoded(spark, f"{data_dir}/odd")
    as_archive = decoded.withColumn("event_time", archive_time_text(F.col("event_time"))).select(*ARCHIVE_COLUMNS)
    replayed, _ = arc.replay(as_archive, "standard")
    direct = tx.scored(decoded).drop("msg_id")
    assert _multiset(replayed) == _multiset(direct.select(*replayed.columns))


def test_raw_zone_compaction_keeps_the_multiset(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = lake.raw_zone_compaction(spark, folder)
    archive = batch.archive_rows(spark, folder)
    assert _multiset(got.select(*ARCHIVE_COLUMNS)) == _multiset(archive)
    dates = got.where(F.col("event_date").isNotNull()).select(
        (F.col("event_date") == F.to_date(F.substring("event_time", 1, 10))).alias("ok")
    )
    assert dates.where(~F.col("ok")).count() == 0


def test_published_table_replaces_days_atomically(spark, scratch):
    table = PublishedTable(f"{scratch}/t")
    d1, d2, d3 = dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)
    first = spark.createDataFrame([(1, d1), (2, d2), (3, None)], "v long, event_date date")
    table.replace_days(spark, first)
    second = spark.createDataFrame([(20, d2), (30, d3)], "v long, event_date date")
    table.replace_days(spark, second, [d2, d3])
    assert sorted(r.v for r in table.read(spark).collect()) == [1, 3, 20, 30]
    table.replace_days(spark, second, [d2, d3])
    assert sorted(r.v for r in table.read(spark).collect()) == [1, 3, 20, 30]
    table.replace_days(spark, second.limit(0), [d1])
    assert sorted(r.v for r in table.read(spark).collect()) == [3, 20, 30]


def test_merchant_text_variants_against_python(spark):
    names = ["Café", "Café", " café ", "CAFÉ", "Shop", "shop", "Solo", "Solo"]
    bodies = [body(merchant=m, transaction_id=f"t{i}") for i, m in enumerate(names)]
    valid = tx.valid(tx.decode(records(spark, bodies)))
    got = {r.normalized_name: (r.variants, r.txn_count) for r in text.merchant_text_variants(valid).collect()}
    want = {}
    for m in names:
        want.setdefault(unicodedata.normalize("NFC", m).strip().lower(), []).append(m)
    want = {k: (sorted(set(v)), len(v)) for k, v in want.items() if len(set(v)) >= 2}
    assert got == want


def test_unknown_payload_keys_against_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.member_name: r.messages for r in batch.unknown_payload_keys(spark, folder).collect()}
    recs = batch.records(spark, folder).select("value").collect()
    known = {"transaction_id", "account_id", "amount", "channel", "merchant", "location", "timestamp"}
    want = {}
    for r in recs:
        if r.value is None:
            continue
        try:
            keys = _python_top_level_keys(bytes(r.value).decode("utf-8"))
        except UnicodeDecodeError:
            continue
        for k in set(keys or []):
            if k not in known:
                want[k] = want.get(k, 0) + 1
    assert got == want


def test_top_level_keys_with_non_finite_values(spark):
    # Bodies made up for the test.
    bodies = [
        '{"a": NaN, "b": [Infinity, 1], "c": {"d": -Infinity}}',
        '{"x": "NaN, not a number"}',
        '[1, 2]',
        '{"a": 1',
        '{"m": [NaN,NaN, -Infinity], "n": NaN}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.k for r in df.select(text.top_level_keys(F.col("body")).alias("k")).collect()]
    assert got == [["a", "b", "c"], ["x"], None, None, ["m", "n"]]
