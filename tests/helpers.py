"""Builders for small topic records used across tests."""

from __future__ import annotations

import datetime as dt
import json

from ledgerwatch.schema import TOPIC_RECORD_SCHEMA

BASE = {
    "transaction_id": "tx-1",
    "account_id": 1234,
    "amount": 250.5,
    "channel": "POS",
    "merchant": "shop",
    "location": "Lakeside",
    "timestamp": "2024-01-01T10:00:00.123456",
}

T0 = dt.datetime(2024, 1, 1, 10, 0, 5, tzinfo=dt.timezone.utc)


def body(**changes) -> bytes:
    """The base message with some members replaced (``None`` writes null)."""
    msg = dict(BASE)
    msg.update(changes)
    return json.dumps(msg).encode("utf-8")


def raw_body(text: str) -> bytes:
    return text.encode("utf-8")


def records(spark, bodies, start_id: int = 1, msg_times=None):
    """Topic records with consecutive ids and offsets on partition 0."""
    rows = []
    for i, value in enumerate(bodies):
        t = msg_times[i] if msg_times else T0 + dt.timedelta(seconds=i)
        rows.append((start_id + i, "bank_transactions", 0, start_id + i, None, value, t))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
