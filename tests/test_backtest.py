"""Backtest engine: hand-worked drift example and a day-by-day brute force on stored data."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sectorflow.operators import backtest as bt
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.plans.backtests import StrategyBacktests

D = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 5)]


def test_drift_turnover_and_equity(spark):
    closes = spark.createDataFrame(
        [("A", D[0], 100.0), ("A", D[1], 110.0), ("A", D[2], 121.0), ("A", D[3], 121.0),
         ("B", D[0], 100.0), ("B", D[1], 100.0), ("B", D[2], 90.0), ("B", D[3], 81.0)],
        "ticker string, date date, close double")
    weights = spark.createDataFrame(
        [(1, D[0], "A", 0.5), (1, D[0], "B", 0.5), (1, D[2], "B", 1.0)],
        "sid long, trade_date date, ticker string, weight double")
    trades = spark.createDataFrame([(1, D[0]), (1, D[2])], "sid long, trade_date date")
    plans = spark.createDataFrame([(1, 10.0, None)], "sid long, cost_bps double, end_date date")
    out = bt.run_backtest(spark, plans, weights, trades, closes, SessionCalendar(tuple(D)))
    turnover = {r["trade_date"]: r["traded"] for r in out["turnover"].collect()}
    assert turnover[D[0]] == pytest.approx(1.0)
    assert turnover[D[2]] == pytest.approx(1.146919, abs=1e-6)
    rows = sorted(out["returns"].collect(), key=lambda r: r["date"])
    assert [round(r["equity"], 6) for r in rows] == [0.999, 1.04895, 1.052736, 0.947463]
    assert [round(r["drawdown"], 6) + 0.0 for r in rows] == [-0.001, 0.0, 0.0, -0.1]
    metrics = out["metrics"].collect()[0]
    assert metrics["sessions"] == 4
    assert metrics["max_drawdown"] == pytest.approx(-0.1)
    assert metrics["cagr"] == pytest.approx(0.947463 ** (252 / 4) - 1, rel=1e-4)


def test_cash_period_holds_flat(spark):
    closes = spark.createDataFrame(
        [("A", d, 100.0 + i) for i, d in enumerate(D)], "ticker string, date date, close double")
    weights = spark.createDataFrame([(1, D[1], "A", 1.0)], "sid long, trade_date date, ticker string, weight double")
    trades = spark.createDataFrame([(1, D[0]), (1, D[1])], "sid long, trade_date date")
    plans = spark.createDataFrame([(1, 0.0, D[2])], "sid long, cost_bps double, end_date date")
    out = bt.run_backtest(spark, plans, weights, trades, closes, SessionCalendar(tuple(D)))
    rows = sorted(out["returns"].collect(), key=lambda r: r["date"])
    assert [r["date"] for r in rows] == D[:3]
    assert [r["gross"] for r in rows[:2]] == [0.0, 0.0]
    assert rows[2]["gross"] == pytest.approx(102.0 / 101.0 - 1)


def _brute_force(weights, trades, closes, calendar, cost_bps, end_dates):
    """Day-by-day simulation with explicit holdings, for comparison."""
    px = {}
    for t in {w[2] for w in weights}:
        last = None
        for d in calendar:
            v = closes.get((t, d))
            last = v if v is not None else last
            px[(t, d)] = last
    new = defaultdict(dict)
    for sid, d, t, w in weights:
        new[(sid, d)][t] = w
    out = {}
    trade_days = defaultdict(set)
    for sid, d in trades:
        trade_days[sid].add(d)
    for sid, days in trade_days.items():
        end = end_dates[sid] or calendar[-1]
        hold, eq, peak, prev = {}, 1.0, 1.0, None
        for d in [c for c in calendar if min(days) <= c <= end]:
            gross = 0.0
            if hold and prev is not None:
                g_now = sum(w * px[(t, d)] / p0 for t, (w, p0) in hold.items())
                g_prev = sum(w * px[(t, prev)] / p0 for t, (w, p0) in hold.items())
                gross = g_now / g_prev - 1
            cost = 0.0
            if d in days:
                total = sum(w * px[(t, d)] / p0 for t, (w, p0) in hold.items())
                drift = {t: w * px[(t, d)] / p0 / total for t, (w, p0) in hold.items()} if hold else {}
                target = new.get((sid, d), {})
                traded = sum(abs(target.get(t, 0.0) - drift.get(t, 0.0)) for t in set(target) | set(drift))
                cost = traded * cost_bps[sid] / 10000
                hold = {t: (w, px[(t, d)]) for t, w in target.items()}
            ret = (1 + gross) * (1 - cost) - 1
            eq *= 1 + ret
            peak = max(peak, eq)
            out[(sid, d)] = (gross, ret, eq, eq / peak - 1)
            prev = d
    return out


def test_strategy_returns_match_brute_force(spark, tables):
    job = StrategyBacktests(spark, tables)
    weights = [tuple(r) for r in job.weights().select("sid", "trade_date", "ticker", "weight").collect()]
    trades = [tuple(r) for r in job.dates.select("sid", "trade_date").collect()]
    closes = {(r["ticker"], r["date"]): r["close"] for r in job.inputs.closes.collect()}
    plans = job.plans.collect()
    expected = _brute_force(weights, trades, closes, job.inputs.calendar.dates,
                            {p["sid"]: p["cost_bps"] for p in plans}, {p["sid"]: p["end_date"] for p in plans})
    got = {(r["sid"], r["date"]): (r["gross"], r["ret"], r["equity"], r["drawdown"])
           for r in job.run()["returns"].collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        for a, b in zip(got[key], values):
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9), key


def test_weights_sum_to_one(spark, tables):
    job = StrategyBacktests(spark, tables)
    sums = job.weights().groupBy("sid", "signal_date").sum("weight").collect()
    assert sums
    assert all(math.isclose(r["sum(weight)"], 1.0, rel_tol=1e-12) for r in sums)


def test_sessions_of_many_strategies_are_spread_over_tasks(spark):
    """Each strategy's sessions, also where a trade falls on the last session or after the end."""
    days = [dt.date(2025, 1, 1) + dt.timedelta(k) for k in range(60)]
    traded = {sid: [days[k] for k in ({3, 20, 59} if sid % 2 else {sid % 60})] for sid in range(300)}
    ends = {sid: [None, days[40], days[58]][sid % 3] for sid in traded}
    trades = spark.createDataFrame([(sid, d) for sid, on in traded.items() for d in on], "sid long, trade_date date")
    plans = spark.createDataFrame(list(ends.items()), "sid long, end_date date")
    periods = bt._periods(trades, SessionCalendar(tuple(days)), spark, plans)
    expected = set()
    for sid, on in traded.items():
        for d in days:
            reported = d <= (ends[sid] or days[-1])
            if min(on) <= d and (reported or d <= max(on)):
                expected.add((sid, d, max((t for t in on if t < d), default=None), reported))
    rows = periods.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == len(expected) and {tuple(r)[:4] for r in rows} == expected
    assert len({r["task"] for r in rows}) > 4
