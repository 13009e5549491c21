"""Reports against brute-force pandas computations over the odd tables."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.plans import batch

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def scored_pd(spark, odd):
    df = batch.scored_rows(spark, odd, keep=("msg_id", "msg_time")).toPandas()
    df["event_time"] = pd.to_datetime(df["event_time"], utc=True)
    df["msg_time"] = pd.to_datetime(df["msg_time"], utc=True)
    return df


@pytest.fixture(scope="module")
def decoded_pd(spark, odd):
    from ledgerwatch.functions.validation import is_valid

    from pyspark.sql import functions as F

    df = (
        batch.decoded(spark, odd, keep=("msg_id", "msg_time"))
        .withColumns({"ok": is_valid(), "amount_null": F.col("amount").isNull(), "amount_nan": F.isnan("amount")})
        .toPandas()
    )
    df["event_time"] = pd.to_datetime(df["event_time"], utc=True)
    df["msg_time"] = pd.to_datetime(df["msg_time"], utc=True)
    return df


def _rows(df, cols):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is None else v for v in r))
    return sorted(out, key=repr)


def _spark_rows(sdf, cols):
    pdf = sdf.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pd.to_datetime(pdf[c], utc=True)
    return _rows(pdf, cols)


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-6)
            else:
                assert u == v


def test_top_accounts(spark, odd, scored_pd):
    s = scored_pd[scored_pd.account_id.notna()]
    g = s.groupby("account_id").agg(txn_count=("msg_id", "size"), total_amount=("amount", "sum"), fraud_alerts=("is_fraud", "sum"))
    g = g.reset_index().sort_values(["txn_count", "account_id"], ascending=[False, True]).head(10)
    got = batch.top_accounts(spark, odd).orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, len(g) + 1))
    assert list(got.account_id) == list(g.account_id)
    assert list(got.txn_count) == list(g.txn_count)
    assert np.allclose(got.total_amount, g.total_amount)


def test_top_merchants_ties_by_name(spark, odd, scored_pd):
    g = scored_pd.groupby("merchant", dropna=False).agg(txn_count=("msg_id", "size"), total_amount=("amount", "sum")).reset_index()
    want = g.sort_values(["txn_count", "merchant"], ascending=[False, True]).head(5)
    got = batch.top_merchants(spark, odd, by="txn_count").orderBy("rank").toPandas()
    assert list(got.merchant) == list(want.merchant)


def test_account_behavior(spark, odd, scored_pd):
    s = scored_pd.copy()
    s["account_id"] = s["account_id"].fillna("<null>")
    g = s.groupby("account_id").agg(
        txn_count=("msg_id", "size"),
        total_amount=("amount", "sum"),
        max_amount=("amount", "max"),
        merchant_count=("merchant", "nunique"),
        fraud_alerts=("is_fraud", "sum"),
    ).reset_index()
    got = batch.account_behavior(spark, odd).fillna({"account_id": "<null>"})
    cols = ["account_id", "txn_count", "total_amount", "max_amount", "merchant_count", "fraud_alerts"]
    _close(_spark_rows(got, cols), _rows(g, cols))


def test_velocity_windows(spark, odd, scored_pd):
    s = scored_pd[scored_pd.account_id.notna() & scored_pd.event_time.notna()].copy()
    s["window_start"] = s.event_time.dt.floor("10min")
    g = s.groupby(["account_id", "window_start"]).agg(txn_count=("msg_id", "size"), fraud_alerts=("is_fraud", "sum")).reset_index()
    g = g[g.txn_count >= 5]
    got = batch.account_velocity_windows(spark, odd)
    cols = ["account_id", "window_start", "txn_count", "fraud_alerts"]
    assert _spark_rows(got, cols) == _rows(g, cols)


def test_daily_kpis(spark, odd, decoded_pd):
    day = dt.date(2026, 3, 10)
    d = decoded_pd[decoded_pd.event_time.dt.date == day]
    got = batch.daily_kpis(spark, odd, day).first()
    assert got.txn_count == len(d)
    assert got.failed_count == int((~d.ok).sum())
    assert got.fraud_alerts == int((d.ok & (d.amount > 8000)).sum())
    assert got.txn_count == (d.ok.sum() + got.failed_count)


def test_data_quality_report(spark, odd, decoded_pd):
    d = decoded_pd
    want = {
        "missing_transaction_id": d.transaction_id.isna().sum(),
        "missing_amount": d.amount_null.sum(),
        "non_positive_amount": (d.amount <= 0).sum(),
        "amount_too_large": ((d.amount >= 1e6) | d.amount_nan).sum(),
        "missing_merchant": d.merchant.isna().sum(),
        "null_account_id": d.account_id.isna().sum(),
        "null_channel": d.channel.isna().sum(),
        "null_location": d.location.isna().sum(),
        "null_event_time": d.event_time.isna().sum(),
    }
    got = {r.check_name: (r.failed_rows, r.total_rows) for r in batch.data_quality_report(spark, odd).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == (int(v), len(d)), k


def test_late_arrivals(spark, odd, scored_pd):
    s = scored_pd[scored_pd.event_time.notna()]
    lag = (s.msg_time - s.event_time).dt.total_seconds()
    want = s[lag > 300]
    got = batch.late_arrivals(spark, odd).toPandas()
    assert sorted(got.msg_id) == sorted(want.msg_id)
    lag_by_id = dict(zip(s.msg_id, lag))
    assert all(r.lag_seconds == math.floor(lag_by_id[r.msg_id]) for r in got.itertuples())


def _lower_quantile(values, q):
    v = np.sort(np.asarray(values))
    q = min(max(q, 0.0), 1.0)
    k = max(int(math.ceil(q * len(v))), 1)
    return v[k - 1]


def test_event_lag_quantiles_within_bounds(spark, odd, scored_pd):
    s = scored_pd[scored_pd.event_time.notna()].copy()
    s["lag"] = (s.msg_time - s.event_time).dt.total_seconds()
    s["day"] = s.msg_time.dt.date
    got = batch.event_lag_quantiles(spark, odd).toPandas()
    for r in got.itertuples():
        lags = s[s.day == r.day].lag.values
        assert r.n == len(lags)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _lower_quantile(lags, q - 0.01) <= v + 1e-6
            assert v <= _lower_quantile(lags, q + 0.01) + 1e-6


def test_amount_quantiles_within_bounds(spark, odd, scored_pd):
    got = batch.amount_quantiles(spark, odd).toPandas()
    for r in got.itertuples():
        amounts = scored_pd[scored_pd.merchant == r.merchant].amount.values
        assert r.n == len(amounts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _lower_quantile(amounts, q - 0.01) <= v <= _lower_quantile(amounts, q + 0.01)


def test_distinct_accounts_daily_within_five_percent(spark, odd, scored_pd):
    s = scored_pd[scored_pd.event_time.notna() & scored_pd.account_id.notna()]
    exact = s.groupby(s.event_time.dt.date).account_id.nunique()
    got = {r.day: r.distinct_accounts for r in batch.distinct_accounts_daily(spark, odd).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_compliance_report_order_and_ranks(spark, odd, scored_pd):
    start, end = pd.Timestamp("2026-03-08", tz="UTC"), pd.Timestamp("2026-03-15", tz="UTC")
    s = scored_pd[scored_pd.is_fraud & (scored_pd.event_time >= start) & (scored_pd.event_time < end)]
    want = s.sort_values(["amount", "transaction_id", "msg_id"], ascending=[False, True, True])
    got = batch.compliance_report(spark, odd).orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got.msg_id) == list(want.msg_id)


def test_console_preview(spark, odd, scored_pd):
    want = scored_pd.sort_values(["transaction_id", "msg_id"], key=lambda c: c.map(lambda v: v.encode() if isinstance(v, str) else v)).head(100)
    got = batch.console_preview(spark, odd).orderBy("rank").toPandas()
    assert list(got.msg_id) == list(want.msg_id)
    assert list(got["rank"]) == list(range(1, 101))


def test_rule_set_comparison(spark, odd, scored_pd):
    got = batch.rule_set_comparison(spark, odd).toPandas()
    assert got.txn_count.sum() == len(scored_pd)
    assert got.standard_flagged.sum() == (scored_pd.amount > 8000).sum()
    assert got.high_value_flagged.sum() == (scored_pd.amount > 50000).sum()


def test_fraud_rate_by_channel(spark, odd, scored_pd):
    s = scored_pd.copy()
    s["channel"] = s["channel"].fillna("<null>")
    g = s.groupby("channel").agg(txn_count=("msg_id", "size"), fraud_alerts=("is_fraud", "sum")).reset_index()
    got = batch.fraud_rate_by_channel(spark, odd).fillna({"channel": "<null>"}).toPandas()
    m = got.merge(g, on="channel", suffixes=("", "_want"))
    assert len(m) == len(g) == len(got)
    assert (m.txn_count == m.txn_count_want).all() and (m.fraud_alerts == m.fraud_alerts_want).all()
    assert np.allclose(m.fraud_rate, m.fraud_alerts / m.txn_count)


def test_transactions_per_minute_and_daily(spark, odd, scored_pd):
    s = scored_pd[scored_pd.event_time.notna()]
    per_min = s.groupby(s.event_time.dt.floor("min")).size()
    got = {pd.Timestamp(r.minute).tz_localize("UTC") if pd.Timestamp(r.minute).tzinfo is None else pd.Timestamp(r.minute): r.txn_count for r in batch.transactions_per_minute(spark, odd).collect()}
    assert len(got) == len(per_min)
    assert sum(got.values()) == len(s)
    daily = {r.day: r.txn_count for r in batch.daily_trends(spark, odd).collect()}
    assert daily == s.groupby(s.event_time.dt.date).size().to_dict()


def test_fraud_rate_by_location_daily(spark, odd, scored_pd):
    s = scored_pd[scored_pd.event_time.notna()].copy()
    s["day"] = s.event_time.dt.date
    s["location"] = s["location"].fillna("<null>")
    g = s.groupby(["day", "location"]).agg(txn_count=("msg_id", "size"), fraud_alerts=("is_fraud", "sum")).reset_index()
    got = batch.fraud_rate_by_location(spark, odd).fillna({"location": "<null>"}).toPandas()
    m = got.merge(g, on=["day", "location"], suffixes=("", "_want"))
    assert len(m) == len(g) == len(got)
    assert (m.txn_count == m.txn_count_want).all() and (m.fraud_alerts == m.fraud_alerts_want).all()
    assert np.allclose(m.fraud_rate, m.fraud_alerts / m.txn_count)


def test_account_spend_anomaly_against_pandas(spark, odd, scored_pd):
    s = scored_pd[scored_pd.account_id.notna() & scored_pd.event_time.notna()].copy()
    s["day"] = s.event_time.dt.floor("D")
    want = set()
    by_account = {a: g for a, g in s.groupby("account_id")}
    for r in s.itertuples():
        g = by_account[r.account_id]
        prior = g[(g.day < r.day) & (g.day >= r.day - pd.Timedelta(days=30))]
        if len(prior) and r.amount > 3.0 * prior.amount.mean():
            want.add(r.msg_id)
    got = {r.msg_id for r in batch.account_spend_anomaly(spark, odd).collect()}
    assert got == want
