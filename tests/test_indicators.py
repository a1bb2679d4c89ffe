"""Indicators: hand-worked values and brute-force recomputation on stored data."""

import bisect
import datetime as dt
import math

import numpy as np
import pytest

from sectorflow.operators import indicators as ind
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.plans import indicators as jobs
from sectorflow.sources.bars import close_select
from tests.helpers import bars

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]
CLOSES = [10.0, 11.0, 13.0, 12.0, 14.0, 15.0]


@pytest.fixture()
def six(spark):
    frame = bars(spark, {"X": dict(zip(DAYS, CLOSES))})
    return close_select(frame), SessionCalendar.from_bars(frame)


def _series(frame, col):
    return [r[col] for r in sorted(frame.collect(), key=lambda r: r["date"])]


def _approx(got, want):
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a is None and b is None) or a == pytest.approx(b, abs=1e-6)


def test_hand_worked_values(spark, six):
    closes, cal = six
    panel = ind.panel_of(closes, cal, spark)
    _approx(_series(ind.sma(panel, 3), "sma"), [None, None, 11.333333, 12, 13, 13.666667])
    _approx(_series(ind.ema(closes, 3), "ema"), [10, 10.5, 11.75, 11.875, 12.9375, 13.96875])
    _approx(_series(ind.rsi(closes, 3), "rsi"), [None, None, None, 75, 85.714286, 89.189189])
    m = ind.macd(closes, 2, 3, 2)
    _approx(_series(m, "line"), [0, 0.166667, 0.472222, 0.199074, 0.420525, 0.483925])
    _approx(_series(m, "signal"), [0, 0.111111, 0.351852, 0.25, 0.363683, 0.443844])
    _approx(_series(ind.momentum(panel, 3), "momentum"), [None, None, None, 0.2, 0.272727, 0.153846])
    _approx(_series(ind.volatility(panel, 3), "volatility"), [None, None, None, 2.09943, 2.305109, 1.948694])


def _by_ticker(closes_rows):
    out = {}
    for r in closes_rows:
        out.setdefault(r["ticker"], []).append((r["date"], r["close"]))
    return {t: sorted(v) for t, v in out.items()}


def _ema(x, n):
    a, e, out = 2 / (n + 1), None, []
    for v in x:
        e = v if e is None else e + a * (v - e)
        out.append(e)
    return out


def _rsi(x, n):
    out, g, l_ = [], None, None
    for k in range(len(x)):
        if k < n:
            out.append(None)
            continue
        if k == n:
            ch = [x[i] - x[i - 1] for i in range(1, n + 1)]
            g = sum(max(c, 0) for c in ch) / n
            l_ = sum(max(-c, 0) for c in ch) / n
        else:
            c = x[k] - x[k - 1]
            g += (max(c, 0) - g) / n
            l_ += (max(-c, 0) - l_) / n
        out.append(50.0 if g + l_ == 0 else 100 * g / (g + l_))
    return out


def test_recursive_indicators_match_loops(spark, tables):
    closes = close_select(spark.read.parquet(f"{tables}/daily_bars.parquet"))
    series = _by_ticker(closes.filter("close IS NOT NULL").collect())
    got_ema = {(r["ticker"], r["date"]): r["ema"] for r in jobs.ema(spark, tables).collect()}
    got_rsi = {(r["ticker"], r["date"]): r["rsi"] for r in jobs.rsi(spark, tables).collect()}
    got_macd = {(r["ticker"], r["date"]): r for r in jobs.macd(spark, tables).collect()}
    assert len(got_ema) == sum(len(v) for v in series.values())
    for t, pts in series.items():
        dates = [d for d, _ in pts]
        x = [c for _, c in pts]
        for d, e in zip(dates, _ema(x, 20)):
            assert got_ema[(t, d)] == pytest.approx(e, rel=1e-9)
        for d, v in zip(dates, _rsi(x, 14)):
            assert (v is None and got_rsi[(t, d)] is None) or got_rsi[(t, d)] == pytest.approx(v, rel=1e-9)
        line = [a - b for a, b in zip(_ema(x, 12), _ema(x, 26))]
        sig = _ema(line, 9)
        for d, li, si in zip(dates, line, sig):
            assert got_macd[(t, d)]["line"] == pytest.approx(li, rel=1e-9, abs=1e-12)
            assert got_macd[(t, d)]["signal"] == pytest.approx(si, rel=1e-9, abs=1e-12)


def test_snapshot_and_chart_agree_with_series(spark, tables):
    snap = {r["ticker"]: r for r in jobs.indicator_snapshot(spark, tables).collect()}
    last = max(r["as_of"] for r in snap.values())
    sma = {r["ticker"]: r["sma"] for r in jobs.sma(spark, tables).filter(f"date = DATE'{last}'").collect()}
    ema = {r["ticker"]: r["ema"] for r in jobs.ema(spark, tables).filter(f"date = DATE'{last}'").collect()}
    mom = {r["ticker"]: r["momentum"] for r in jobs.momentum(spark, tables).filter(f"date = DATE'{last}'").collect()}
    for t, r in snap.items():
        m = r["indicators"]
        assert set(m) == set(ind.SNAPSHOT_KEYS)
        for key, ref in (("SMA_50", sma.get(t)), ("EMA_20", ema.get(t)), ("MOM_63", mom.get(t))):
            assert (m[key] is None and ref is None) or m[key] == pytest.approx(ref, rel=1e-9)
    charts = {r["ticker"]: r["points"] for r in jobs.chart_series(spark, tables).collect()}
    sma_all = {(r["ticker"], r["date"]): r["sma"] for r in jobs.sma(spark, tables).collect()}
    for t, points in charts.items():
        assert len(points) == 126
        assert [p["date"] for p in points] == sorted(p["date"] for p in points)
        for p in points:
            ref = sma_all[(t, p["date"])]
            assert (p["sma_50"] is None and ref is None) or p["sma_50"] == pytest.approx(ref, rel=1e-9)


def _reference(kind, params, dense):
    """Value at the last element of ``dense`` (closes on the shared calendar, None when missing)."""
    n = params[0]
    if kind == "SMA":
        w = dense[-n:]
        return sum(w) / n if len(w) == n and all(v is not None for v in w) else None
    if kind == "MOM":
        if len(dense) <= n or dense[-1] is None or not dense[-1 - n]:
            return None
        return dense[-1] / dense[-1 - n] - 1
    if kind == "VOL":
        rets = [None if (a is None or not b) else a / b - 1 for a, b in zip(dense[1:], dense[:-1])]
        w = rets[-n:]
        if n < 2 or len(w) < n or any(v is None for v in w):
            return None
        return float(np.std(w, ddof=1)) * math.sqrt(252)
    if kind == "RET":
        padded, last = [], None
        for v in dense:
            last = v if v is not None else last
            padded.append(last)
        if len(padded) < 2 or padded[-1] is None or not padded[-2]:
            return None
        return padded[-1] / padded[-2] - 1
    if dense[-1] is None:
        return None
    x = [v for v in dense if v is not None]
    if kind == "EMA":
        return _ema(x, n)[-1]
    if kind == "RSI":
        return _rsi(x, n)[-1]
    f, s, g = params
    line = [a - b for a, b in zip(_ema(x, f), _ema(x, s))]
    return line[-1]
