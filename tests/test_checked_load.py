"""Days enter the warehouse whole, once, and only if they pass their check.

All messages here are made up for the test.
"""

import datetime as dt

from helpers import T0, body, records
from ledgerwatch.plans.checked_load import load_checked_days
from ledgerwatch.sinks.published import PublishedTable


def test_days_held_back_come_in_under_a_higher_limit(spark, scratch):
    invalid = {0: 0, 1: 1, 2: 5}
    sent = [(day, i < bad) for day, bad in invalid.items() for i in range(10)]
    rows = records(spark, [body(amount=None if bad else 5) for _, bad in sent], msg_times=[T0 + dt.timedelta(days=day) for day, _ in sent])
    warehouse = PublishedTable(f"{scratch}/warehouse")

    def run(limit):
        report = load_checked_days(spark, rows, warehouse, limit).orderBy("day").collect()
        return [(r.total_count, r.invalid_count, r.passed, r.loaded_count) for r in report]

    assert run(0.04) == [(10, 0, True, 10), (10, 1, False, 0), (10, 5, False, 0)]
    version = warehouse.version(spark)
    assert run(0.04)[0] == (10, 0, True, 10) and warehouse.version(spark) == version
    assert run(0.1) == [(10, 0, True, 10), (10, 1, True, 9), (10, 5, False, 0)]
    assert run(0.0)[1] == (10, 1, False, 9)
    assert warehouse.read(spark).count() == warehouse.read(spark).select("msg_id").distinct().count() == 19
