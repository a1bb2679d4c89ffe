"""Valid but unusual inputs with results worked out by hand."""

import datetime as dt

from sectorflow.operators.backtest import backtest_returns
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.indicators import chart_series


def test_equity_stays_at_zero_after_a_total_loss(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    periods = spark.createDataFrame([(1, d) for d in days], "sid int, date date")
    growth = spark.createDataFrame([(1, d, days[0], g) for d, g in zip(days, (1.5, 0.0, 0.0))], "sid int, date date, t0 date, g double")
    costs = spark.createDataFrame([], "sid int, trade_date date, cost double")
    rows = sorted(backtest_returns(periods, growth, costs).collect(), key=lambda r: r["date"])
    assert [r["ret"] for r in rows] == [0.5, -1.0, 0.0]
    assert [r["equity"] for r in rows] == [1.5, 0.0, 0.0]


def test_a_ticker_without_recent_bars_keeps_its_chart(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(200)]
    closes = spark.createDataFrame([("NEW", d, 1.0) for d in days] + [("OLD", days[0], 2.0)], "ticker string, date date, close double")
    charts = {r["ticker"]: r["points"] for r in chart_series(closes, SessionCalendar(days), spark).collect()}
    assert len(charts["OLD"]) == len(charts["NEW"]) == 126
    assert all(p["close"] is None for p in charts["OLD"])
