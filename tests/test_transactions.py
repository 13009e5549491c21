import datetime as dt

import pytest
from helpers import body, raw_body, records
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwatch import HIGH_VALUE, STANDARD
from ledgerwatch.operators import transactions as tx

UTC = dt.timezone.utc

# amount JSON text -> (reasons or None, std score, std flag, hv score, hv flag)
AMOUNT_CASES = [
    ("0.01", None, 10, False, 10, False),
    ("3000", None, 10, False, 10, False),
    ("3000.01", None, 40, False, 10, False),
    ("5000", None, 40, False, 10, False),
    ("5000.01", None, 70, False, 10, False),
    ("8000", None, 70, False, 10, False),
    ("8000.01", None, 95, True, 10, False),
    ("20000", None, 95, True, 10, False),
    ("20000.01", None, 95, True, 40, False),
    ("50000", None, 95, True, 40, False),
    ("50000.01", None, 95, True, 70, True),
    ("100000", None, 95, True, 70, True),
    ("100000.01", None, 95, True, 95, True),
    ("999999.99", None, 95, True, 95, True),
    ("1000000", ["amount_too_large"], None, None, None, None),
    ("NaN", ["amount_too_large"], None, None, None, None),
    ("Infinity", ["amount_too_large"], None, None, None, None),
    ("-Infinity", ["non_positive_amount"], None, None, None, None),
    ("0", ["non_positive_amount"], None, None, None, None),
    ("-5", ["non_positive_amount"], None, None, None, None),
    ("null", ["missing_amount"], None, None, None, None),
    ('"12.5"', ["missing_amount"], None, None, None, None),
]


def _amount_body(text):
    return raw_body(
        '{"transaction_id": "tx-1", "account_id": 1234, "amount": %s, "channel": "POS", '
        '"merchant": "shop", "location": "Lakeside", "timestamp": "2024-01-01T10:00:00.123456"}' % text
    )


def test_amount_cases(spark):
    recs = records(spark, [_amount_body(c[0]) for c in AMOUNT_CASES])
    decoded = tx.decode(recs)
    std = {r.msg_id: r for r in tx.scored(decoded, STANDARD).collect()}
    hv = {r.msg_id: r for r in tx.scored(decoded, HIGH_VALUE).collect()}
    bad = {r.msg_id: r.reject_reasons for r in tx.invalid(decoded).collect()}
    for i, (text, reasons, s, f, h, hf) in enumerate(AMOUNT_CASES, start=1):
        if reasons is None:
            assert i not in bad, text
            assert (std[i].risk_score, std[i].is_fraud) == (s, f), text
            assert (hv[i].risk_score, hv[i].is_fraud) == (h, hf), text
        else:
            assert i not in std, text
            assert bad[i] == reasons, text


def test_other_fields(spark):
    cases = [
        (body(transaction_id=None), ["missing_transaction_id"], "transaction_id", None),
        (body(transaction_id=""), None, "transaction_id", ""),
        (body(merchant=None), ["missing_merchant"], "merchant", None),
        (body(merchant=""), None, "merchant", ""),
        (body(account_id=1234), None, "account_id", "1234"),
        (body(account_id="ACC-1"), None, "account_id", "ACC-1"),
        (body(account_id=3000000000), None, "account_id", "3000000000"),
        (body(channel=None), None, "channel", None),
        (body(channel="Mobile  Banking"), None, "channel", "Mobile  Banking"),
    ]
    decoded = {r.msg_id: r for r in tx.decode(records(spark, [c[0] for c in cases])).collect()}
    reasons = {r.msg_id: r.reject_reasons for r in tx.invalid(tx.decode(records(spark, [c[0] for c in cases]))).collect()}
    for i, (_, rej, field, value) in enumerate(cases, start=1):
        assert decoded[i][field] == value
        assert reasons.get(i) == rej


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01T10:00:00.999999", dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=UTC)),
        ("2024-01-01T01:00:00+03:00", dt.datetime(2023, 12, 31, 22, 0, 0, tzinfo=UTC)),
        ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=UTC)),
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=UTC)),
        ("2024-01-01", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("2024-02-30T00:00:00", None),
        ("2024-13-01T00:00:00", None),
        ("2024-01-32", None),
        ("not-a-time", None),
        ("10:00:00", None),
        ("", None),
        (1772353918, None),
        (None, None),
    ],
)
def test_event_time(spark, text, expected):
    got = tx.decode(records(spark, [body(timestamp=text)])).first().event_time
    if expected is None:
        assert got is None
    else:
        assert got.astimezone(UTC) == expected


BROKEN = [b"oops", b"{}", b"null", b'[{"transaction_id": "a"}]', b'{"transaction_id": "a"', b"", None, b'{"transaction_id": "\xff\xfe", "amount": 1, "merchant": "m"}']


def test_broken_payloads_give_one_null_row_each(spark):
    recs = records(spark, BROKEN)
    decoded = tx.decode(recs, with_payload=True).collect()
    assert len(decoded) == len(BROKEN)
    for r in decoded:
        assert all(r[c] is None for c in ("transaction_id", "account_id", "amount", "channel", "merchant", "location", "event_time"))
    bad = tx.invalid(tx.decode(recs)).collect()
    assert len(bad) == len(BROKEN)
    assert all(r.reject_reasons == ["missing_transaction_id", "missing_amount", "missing_merchant"] for r in bad)


def test_payload_replaces_each_invalid_sequence_once(spark):
    # Bytes made up for the test: a lone continuation pair and a cut-off 3-byte sequence.
    values = [b"ab\xff\xfecd", b"x\xe2\x82", b"", None, "Brød".encode()]
    got = [r.payload for r in tx.payloads(records(spark, values)).orderBy("msg_id").collect()]
    want = [None if v is None else v.decode("utf-8", "replace") for v in values]
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_valid_and_invalid_partition_the_table(spark, data_dir, folder):
    from ledgerwatch.sources.tables import topic_records

    recs = topic_records(spark, f"{data_dir}/{folder}")
    decoded = tx.decode(recs)
    v = tx.valid(decoded).select("msg_id")
    i = tx.invalid(decoded).select("msg_id")
    assert v.count() + i.count() == recs.count()
    assert v.union(i).distinct().count() == recs.count()


def test_decode_parses_once_and_adds_no_shuffle(spark, data_dir):
    import contextlib
    import io

    from ledgerwatch.schema import TOPIC_RECORD_SCHEMA

    scan = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{data_dir}/sf0.001/txn_messages.parquet")
    scored = tx.scored(tx.decode(scan))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        scored.explain()
    plan = out.getvalue()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0.01, max_value=999999.99), min_size=2, max_size=20))
def test_score_never_falls_as_amount_rises(spark, amounts):
    df = spark.createDataFrame([(float(a),) for a in sorted(amounts)], "amount double")
    for rules in (STANDARD, HIGH_VALUE):
        scores = [r[0] for r in df.select(rules.risk_score(F.col("amount"))).collect()]
        assert scores == sorted(scores)
