"""Stored daily summaries against exact counts and quantiles."""

import datetime as dt

import pytest
from ledgerwatch.plans import batch, lake
from helpers import body, records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_are_within_the_stated_error(spark, data_dir, folder):
    rows = batch.scored_rows(spark, f"{data_dir}/{folder}").select("event_time", "account_id", "amount").where("event_time is not null").collect()
    days = [r.event_time.date() for r in rows]
    want = {}
    for r, day in zip(rows, days):
        for key in (("month", day.replace(day=1)), ("week", day - dt.timedelta(days=day.weekday()))):
            want.setdefault(key, []).append(r)
    got = {(r.period, r.first_day): r for r in lake.period_activity_report(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(want)
    for key, members in want.items():
        accounts = len({r.account_id for r in members} - {None})
        amounts = sorted(r.amount for r in members)
        low, high = (amounts[max(0, -int(-q * len(amounts) // 1) - 1)] for q in (0.49, 0.51))
        assert got[key].txn_count == len(members) and got[key].total_amount == pytest.approx(sum(amounts))
        assert abs(got[key].active_accounts - accounts) <= max(1, 0.05 * accounts)
        assert low <= got[key].median_amount <= high
