"""Streams that drop resends, correct closed minutes, report overdue alerts and keep sessions.

All messages and cases here are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

import pytest

from helpers import T0, body, records
from ledgerwatch.plans import streams
from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sources.topic import TopicSource
from ledgerwatch.streaming.job import await_all
from ledgerwatch.streaming.late_minutes import corrected_counts, minute_counts_query
from ledgerwatch.streaming.resends import resend_removal_query
from ledgerwatch.streaming.sessions import session_query, sessions

MINUTE = dt.timedelta(minutes=1)


def in_runs(spark, folder, bodies, times, cuts, start):
    """Land the rows in several files, and run the query anew after each."""
    for a, b in zip([0, *cuts], [*cuts, len(bodies)]):
        records(spark, bodies[a:b], start_id=a, msg_times=times[a:b]).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        await_all([start(TopicSource(path=f"{folder}/landing").read_stream(spark))])


@pytest.mark.parametrize("cuts", [[], [2, 17, 40]])
def test_resends_are_dropped_within_the_span(spark, scratch, cuts):
    rng = random.Random(3)
    sent = [(0, 0), (10, 0), (15, 1), (20, 0), (30, 1), (31, 1), (35, 0)] + [(36 + i, rng.randrange(4)) for i in range(60)]
    kinds = [body(), body(amount=9000), body(transaction_id="tx-1", amount=1), body(amount=None)]
    last, expected = {}, []
    for i, (at, kind) in enumerate(sent):
        if kind != 3 and (kind not in last or at - last[kind] > 15):
            last[kind] = at
            expected.append(i)
    kept = Endpoint.files(f"{scratch}/kept")
    in_runs(spark, scratch, [kinds[k] for _, k in sent], [T0 + at * MINUTE for at, _ in sent], cuts, lambda r: resend_removal_query(r, kept, f"{scratch}/checkpoint"))
    assert sorted(r.msg_id for r in kept.read(spark).collect()) == expected


def test_late_transactions_are_added_to_closed_minutes(spark, scratch):
    happened = [0, 0, 1, 5, 12, 0, 1, 11, 30, 2, 29, 12, 41]
    bodies = [body(timestamp=(T0 + m * MINUTE).isoformat()) for m in happened]
    closed, late = Endpoint.files(f"{scratch}/closed"), Endpoint.files(f"{scratch}/late")
    in_runs(spark, scratch, bodies, [T0] * len(bodies), [5, 9, 10], lambda r: minute_counts_query(r, closed, late, f"{scratch}/checkpoint"))
    got = {r.minute.minute: (r.txn_count, r.late_count) for r in corrected_counts(spark, closed, late).collect()}
    counts = Counter(happened)
    assert {m: n for m, (n, _) in got.items()} == {m: counts[m] for m in counts if m + 11 <= 41}
    assert {m: n for m, (_, n) in got.items() if n} == {0: 1, 1: 1, 2: 1, 12: 1}


@pytest.mark.parametrize("cuts", [[], [30, 31, 150]])
def test_sessions_equal_a_plain_loop_in_any_order_of_arrival(spark, scratch, cuts):
    rng = random.Random(8)
    events = [("busy", rng.randrange(3000)) for _ in range(150)] + [(f"account {i % 5}", rng.choice([0, 29, 30, 60, 89, 200])) for i in range(50)]
    rng.shuffle(events)
    expected = {}
    for account, at in sorted(events):
        runs = expected.setdefault(account, [])
        if runs and at - runs[-1][-1] < 30:
            runs[-1].append(at)
        else:
            runs.append([at])
    bodies = [body(account_id=a, location=None if at % 2 else f"town {at % 3}", timestamp=(T0 + at * MINUTE).isoformat()) for a, at in events]
    sums = Endpoint.files(f"{scratch}/sums")
    in_runs(spark, scratch, bodies, [T0] * len(bodies), cuts, lambda r: session_query(r, sums, f"{scratch}/checkpoint"))
    start = T0.replace(tzinfo=None)
    got = sorted((r.account_id, (r.session_start - start) // MINUTE, (r.session_end - start) // MINUTE, r.txn_count, r.location_count) for r in sessions(sums.read(spark)).collect())
    assert got == sorted((a, s[0], s[-1], len(s), len({x % 3 for x in s if x % 2 == 0})) for a, runs in expected.items() for s in runs)


@pytest.mark.parametrize("job", [streams.resend_removal_stream, streams.late_minute_corrections, streams.account_sessions_stream])
def test_a_topic_without_valid_messages_gives_no_rows(spark, scratch, job):
    records(spark, [b"", b"[]", None]).write.parquet(f"{scratch}/txn_messages.parquet")
    assert job(spark, scratch).count() == 0
