"""Case joins, distributed ranking, exact medians and offset gaps."""

import datetime as dt
import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import cases as cs
from ledgerwatch.operators.offsets import offset_gaps
from ledgerwatch.operators.ranking import exact_median_by, global_rank
from ledgerwatch.plans import batch

UTC = dt.timezone.utc


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", "c", None]), rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k string, v double").repartition(5)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")]).orderBy("rank").collect()
    want = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert [r.id for r in ranked] == [r[0] for r in want]
    assert [r["rank"] for r in ranked] == list(range(1, 501))


def test_exact_median_by_group(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.random()) for _ in range(301)] + [("even", float(x)) for x in (4, 1, 3, 2)] + [("one", 9.0)]
    rows += [("skip", None), (None, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    got = {r.k: r.median for r in exact_median_by(df, "k", "v").collect()}
    assert got["even"] == 2.5 and got["one"] == 9.0 and got[None] == 6.0
    assert got["hot"] == pytest.approx(statistics.median(v for k, v in rows if k == "hot"))
    assert "skip" not in got


def test_offset_gaps_against_brute_force(spark):
    rnd = random.Random(11)
    present = []
    for p in range(3):
        offs = [o for o in range(200) if rnd.random() > 0.1]
        present += [(p, o) for o in offs]
    present += [(5, 7)]  # a partition with a single offset has no gaps
    df = spark.createDataFrame(present, "msg_partition int, msg_offset long")
    want = []
    for p in {p for p, _ in present}:
        offs = sorted(o for q, o in present if q == p)
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.append((p, a + 1, b - 1, b - a - 1))
    got = [tuple(r) for r in offset_gaps(df).collect()]
    assert sorted(got) == sorted(want)


@pytest.fixture(scope="module")
def case_inputs(spark):
    # Made up for the test: transactions and analyst-typed case ids.
    valid = spark.createDataFrame(
        [
            (1, "TX-A", "acc1", 9000.0),
            (2, "tx-a", "acc1", 100.0),
            (3, "tx-b", "acc2", 60000.0),
            (4, "tx-c", "acc2", 9500.0),
            (5, "", "acc3", 9900.0),
            (6, "tx-d", None, 9100.0),
        ],
        "msg_id long, transaction_id string, account_id string, amount double",
    ).withColumns({"event_time": F.lit(dt.datetime(2026, 3, 9, tzinfo=UTC)), "channel": F.lit("POS")})

    def t(d):
        return dt.datetime(2026, 3, d, tzinfo=UTC)

    cases = spark.createDataFrame(
        [
            (10, " tx-a ", t(1), t(2), "legitimate "),
            (11, "TX-A", t(3), t(4), "Confirmed_Fraud"),
            (12, "tx-b", t(1), None, None),
            (13, "tx-c", t(2), t(5), "inconclusive"),
            (14, "  ", t(2), t(5), "confirmed_fraud"),
        ],
        "case_id long, transaction_id string, opened_at timestamp, closed_at timestamp, outcome string",
    )
    return valid, cases


def test_labels_take_latest_case(spark, case_inputs):
    _, cases = case_inputs
    got = {r.match_id: r.label for r in cs.labels(cases).collect()}
    assert got == {"tx-a": 1}


def test_compliance_queue_skips_covered_rows(spark, case_inputs):
    valid, cases = case_inputs
    scored = valid.withColumns({"is_fraud": F.col("amount") > 8000, "risk_score": F.lit(95)})
    got = sorted(r.msg_id for r in cs.compliance_case_queue(scored, cases).collect())
    assert got == [5, 6]


def test_account_case_exposure(spark, case_inputs):
    valid, cases = case_inputs
    got = {r.account_id: r for r in cs.account_case_exposure(valid, cases).collect()}
    assert set(got) == {"acc1", "acc2"}
    assert (got["acc1"].covered_txns, got["acc1"].confirmed_txns, got["acc1"].confirmed_amount) == (2, 2, 9100.0)
    assert (got["acc2"].covered_txns, got["acc2"].confirmed_txns, got["acc2"].confirmed_amount, got["acc2"].open_txns) == (2, 0, None, 1)


def test_rule_backtest_counts(spark, case_inputs):
    valid, cases = case_inputs
    got = {r.rule_set: r for r in cs.rule_backtest(valid, cases).collect()}
    std, hv = got["standard"], got["high_value"]
    assert (std.tp, std.fp, std.fn, std.tn) == (1, 0, 1, 0)
    assert std.precision == 1.0 and std.recall == 0.5
    assert (hv.tp, hv.fp, hv.fn, hv.tn) == (0, 0, 2, 0)
    assert hv.precision is None and hv.recall == 0.0


def test_case_resolution_stats_on_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = batch.case_resolution_stats(spark, folder).toPandas()
    cases = batch.case_rows(spark, folder).toPandas()
    cases["day"] = pd.to_datetime(cases.opened_at, utc=True).dt.date
    closed = cases[cases.closed_at.notna()]
    hours = (pd.to_datetime(closed.closed_at, utc=True) - pd.to_datetime(closed.opened_at, utc=True)).dt.total_seconds() / 3600
    med = hours.groupby(closed.day).median()
    assert got.cases_opened.sum() == len(cases)
    for r in got.itertuples():
        if r.day in med.index:
            assert r.median_hours_to_close == pytest.approx(med[r.day])
        else:
            assert pd.isna(r.median_hours_to_close)


def test_case_backlog_by_age_against_python(spark, data_dir):
    as_of = dt.datetime(2026, 3, 31, tzinfo=UTC)
    cases = batch.case_rows(spark, f"{data_dir}/odd")
    got = {r.age_days: r.open_cases for r in cs.case_backlog_by_age(cases, as_of).collect()}
    want = {}
    for r in cases.collect():
        opened = r.opened_at.replace(tzinfo=UTC)
        closed = r.closed_at.replace(tzinfo=UTC) if r.closed_at else None
        if opened <= as_of and (closed is None or closed > as_of):
            age = int((as_of - opened).total_seconds() // 86400)
            want[age] = want.get(age, 0) + 1
    assert got == want
