"""Signal evaluation, revisions, leadership, forecasts and benchmarks against hand-worked and plain versions.

All prices, funds and scores here are made up.
"""

import datetime as dt
import random

import numpy as np
import pytest

from sectorflow.operators import backtest, relative, signals
from sectorflow.operators.calendar import SessionCalendar, dense_panel
from sectorflow.operators.forecast import fit_linear, forecast_column
from sectorflow.operators.returns import trailing_return
from sectorflow.operators.scoring import score_history, sector_scores, week_end_sessions
from sectorflow.plans import factors, market
from sectorflow.sources.bars import close_select, price_scan
from tests.helpers import BAR_SCHEMA, bars, by_key, universe

START = dt.date(2024, 1, 1)


def weekdays(n, start=START):
    days = [start + dt.timedelta(days=i) for i in range(2 * n + 7)]
    return [d for d in days if d.weekday() < 5][:n]


def test_zero_close_at_either_anchor_gives_no_return(spark):
    days = weekdays(2)
    closes = bars(spark, {"AAA": dict(zip(days, (1.0, 0.0))), "BBB": dict(zip(days, (0.0, 1.0))), "CCC": dict(zip(days, (1.0, 2.0)))})
    assert {r[0]: r[1] for r in trailing_return(closes, 1).collect()} == {"AAA": None, "BBB": None, "CCC": 1.0}


def test_spells_run_over_a_week_without_sessions(spark):
    # The third week of January has no session at all.
    dates = [dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2024, 1, 26), dt.date(2024, 2, 2)]
    ranks = {"A": (1, 2, 1, 4), "B": (4, 3, 3, 1), "C": (2, 4, 2, 2), "D": (4, 4, 4, 4)}
    rows = [(d, s, 0.1, r) for s, found in ranks.items() for d, r in zip(dates, found)] + [(dates[0], "E", None, 1)]
    history = spark.createDataFrame(rows, "as_of date, sector string, trailing_return double, rank bigint")
    found = {tuple(r) for r in signals.leadership_spells(history, dates, spark).collect()}
    assert found == {
        ("A", dates[0], dates[2], 3, 1, False), ("B", dates[1], dates[3], 3, 1, True),
        ("C", dates[0], dates[0], 1, 2, False), ("C", dates[2], dates[3], 2, 2, True)}


def test_rank_correlation_with_ties(spark):
    # Friday's scores against the return to the next Friday.
    days = weekdays(10)
    friday, later = days[4], days[9]
    signal = {"A": 0.3, "B": 0.2, "C": 0.2, "D": 0.1, "E": 0.0, "F": -0.1, "G": None}
    gains = {"A": 0.10, "B": 0.05, "C": 0.20, "D": 0.05, "E": -0.10, "F": 0.00, "G": 0.5}
    closes = {f"{s}1": {d: 100.0 * (1 + g if d == later else 1) for d in days} for s, g in gains.items()}
    funds = universe(spark, [(f"{s}1", s, s, "sector") for s in gains])
    history = spark.createDataFrame([(friday, s, v) for s, v in signal.items()], "as_of date, sector string, trailing_return double")
    found = signals.signal_evaluation(spark, funds, bars(spark, closes), history, SessionCalendar(tuple(days)), (5, 63)).collect()
    assert len(found) == 1
    row = found[0]
    by_signal, by_later = [6, 4.5, 4.5, 3, 2, 1], [5, 3.5, 6, 3.5, 1, 2]
    assert (row["as_of"], row["horizon"], row["sectors"]) == (friday, 5, 6)
    assert row["rank_ic"] == pytest.approx(np.corrcoef(by_signal, by_later)[0, 1])
    assert row["spread"] == pytest.approx((0.10 + 0.05 + 0.20) / 3 - (0.05 - 0.10 + 0.00) / 3)


def test_equal_scores_have_no_rank_correlation(spark):
    days = weekdays(10)
    closes = bars(spark, {t: {d: 100.0 + i * n for i, d in enumerate(days)} for n, t in enumerate(("AAA", "BBB", "CCC"))})
    funds = universe(spark, [(t, t, t, "sector") for t in ("AAA", "BBB", "CCC")])
    history = spark.createDataFrame([(days[4], t, 0.0) for t in ("AAA", "BBB", "CCC")], "as_of date, sector string, trailing_return double")
    row = signals.signal_evaluation(spark, funds, closes, history, SessionCalendar(tuple(days)), (5,)).first()
    assert (row["sectors"], row["rank_ic"], row["spread"]) == (3, None, None)


def test_late_bars_change_final_scores_only(spark):
    days, draw = weekdays(15), random.Random(4)
    rows, evening = [], lambda d, late=0: dt.datetime.combine(d, dt.time(22)) + dt.timedelta(days=late)
    for ticker in ("AAA", "BBB", "CCC"):
        for d in days:
            p = 100 * draw.uniform(0.8, 1.2)
            rows.append((ticker, d, p, p, p, p, p, 1, evening(d)))
    funds = universe(spark, [("AAA", "a", "Tech", "sector"), ("BBB", "b", "Energy", "sector"), ("CCC", "c", "Tech", "sector")])
    as_of = week_end_sessions(SessionCalendar(tuple(days)))

    def revisions(found):
        frame = spark.createDataFrame(found, BAR_SCHEMA)
        history = score_history(spark, funds, frame, as_of, 3)
        out = signals.score_revisions(spark, funds, frame, history, as_of, 3).collect()
        return {(r["as_of"], r["sector"]): r.asDict() for r in out}

    plain = revisions(rows)
    assert len(plain) == 2 * len(as_of)
    assert all(r["return_change"] == 0 and r["rank_change"] == 0 for r in plain.values())
    # A correction of the second Friday that is there by the third one, and a session that nobody knew of for a month.
    fixed = (*rows[9][:2], *(500.0,) * 5, 1, evening(days[9], 4))
    late = [*rows, fixed, ("BBB", dt.date(2024, 1, 6), *(7.0,) * 5, 1, evening(dt.date(2024, 1, 6), 30))]
    changed = revisions(late)
    for key in plain:
        if key[0] < as_of[2]:
            assert (changed[key]["known_return"], changed[key]["known_rank"]) == (plain[key]["known_return"], plain[key]["known_rank"])
    assert changed[days[9], "Tech"]["return_change"] > 1
    # What a run that evening would have said.
    for a in as_of:
        then = spark.createDataFrame([r for r in late if r[1] <= a and r[8].date() <= a], BAR_SCHEMA)
        for sector, r in by_key(sector_scores(funds, then, 3)).items():
            assert changed[a, sector]["known_return"] == pytest.approx(r["trailing_return"])
            assert changed[a, sector]["known_rank"] == r["rank"]


def test_fit_equals_plain_least_squares(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(500, 3))
    y = 0.3 + x @ [0.5, -1.0, 0.0] + draw.normal(size=500)
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, y double")
    found = fit_linear(rows, ["a", "b", "c"], "y")
    plain = np.linalg.lstsq(np.column_stack([np.ones(500), x]), y, rcond=None)[0]
    assert list(found.values()) == pytest.approx(plain.tolist())
    value = rows.limit(1).select("a", "b", "c", forecast_column(found).alias("f")).first()
    assert value["f"] == pytest.approx(plain[0] + plain[1:] @ list(value)[:3])
    # A predictor that never varies takes part of the intercept; forecasts stay the same.
    same = fit_linear(rows.selectExpr("a", "b", "c", "0D as d", "y"), ["a", "b", "c", "d"], "y")
    assert (same["intercept"], same["d"]) == (pytest.approx(plain[0]), 0)
    assert fit_linear(rows.limit(0), ["a"], "y") is None


def test_stored_forecast_equals_a_plain_fit(spark, tables, tmp_path):
    found = factors.return_forecast(spark, tables, str(tmp_path / "weights")).toPandas().set_index("ticker")
    inputs = factors.FactorInputs(spark, tables)
    table = inputs.scored().select("ticker", "session", "close", "momentum_z", "accel_z", "vol_z", "value_z").toPandas()
    table = table.sort_values(["ticker", "session"])
    ahead = table.groupby("ticker")["close"].shift(-21)
    table["y"] = (ahead / table["close"] - 1).where((ahead != 0) & (table["close"] != 0))
    x = np.column_stack([np.ones(len(table)), table["momentum_z"], table[["accel_z", "vol_z", "value_z"]].fillna(0)])
    used = table["y"].notna() & table["momentum_z"].notna()
    plain = np.linalg.lstsq(x[used], table["y"][used], rcond=None)[0]
    weights = {r["term"]: r["weight"] for r in spark.read.parquet(str(tmp_path / "weights")).collect()}
    assert list(weights) and sorted(weights.values()) == pytest.approx(sorted(plain.tolist()), abs=1e-9)
    last = table["session"] == table["session"].max()
    expected = dict(zip(table["ticker"][last], (x @ plain)[last]))
    assert found["forecast"].to_dict() == pytest.approx(expected, abs=1e-9, nan_ok=True)
    known = found["forecast"].dropna()
    assert found.loc[known.idxmax(), "rank"] == 1
    assert (found.loc[found["forecast"].isna(), "rank"] == len(found) + 1).all()


def test_strategy_beside_a_benchmark(spark):
    days, draw = weekdays(40), np.random.default_rng(6)
    r, b = draw.normal(0, 0.01, 40), draw.normal(0, 0.01, 40)
    returns = spark.createDataFrame([(1, d, float(v)) for d, v in zip(days, r)] + [(2, days[-2], 0.1), (2, days[-1], 0.2), (3, days[-1], 0.1)],
                                    "sid bigint, date date, ret double")
    benchmarks = spark.createDataFrame([("BMK", d, float(v)) for d, v in zip(days, b)] + [("FLAT", d, 0.0) for d in days]
                                       + [("GAP", d, None) for d in days], "ticker string, date date, ret double")
    found = {(x["sid"], x["benchmark"]): x for x in relative.strategy_vs_benchmark(returns, benchmarks).collect()}
    # The third strategy has no session after its first trade.
    assert set(found) == {(1, "BMK"), (1, "FLAT"), (2, "BMK"), (2, "FLAT")}
    x, active = found[1, "BMK"], r[1:] - b[1:]
    assert x["sessions"] == 39
    assert x["active_return"] == pytest.approx(active.mean() * 252)
    assert x["tracking_error"] == pytest.approx(active.std(ddof=1) * 252 ** 0.5)
    assert x["information_ratio"] == pytest.approx(active.mean() / active.std(ddof=1) * 252 ** 0.5)
    assert x["beta"] == pytest.approx(np.cov(r[1:], b[1:])[0, 1] / b[1:].var(ddof=1))
    assert found[1, "FLAT"]["beta"] is None
    assert (found[2, "BMK"]["tracking_error"], found[2, "BMK"]["information_ratio"], found[2, "BMK"]["beta"]) == (None, None, None)


def test_trade_after_the_end_is_measured_against_held_weights(spark):
    days = weekdays(4)
    closes = spark.createDataFrame(
        [(t, d, p) for t, prices in (("A", (100.0, 110.0, 121.0, 121.0)), ("B", (100.0, 100.0, 90.0, 81.0))) for d, p in zip(days, prices)],
        "ticker string, date date, close double")
    weights = spark.createDataFrame([(1, d, t, 0.5) for d in (days[0], days[3]) for t in "AB"], "sid long, trade_date date, ticker string, weight double")
    trades = spark.createDataFrame([(1, days[0]), (1, days[3])], "sid long, trade_date date")
    plans = spark.createDataFrame([(1, 10.0, days[2])], "sid long, cost_bps double, end_date date")
    out = backtest.run_backtest(spark, plans, weights, trades, closes, SessionCalendar(tuple(days)))
    traded = {r["trade_date"]: r["traded"] for r in out["turnover"].collect()}
    # By the fourth day A has grown to 0.605 and B shrunk to 0.405.
    assert traded == {days[0]: 1.0, days[3]: pytest.approx(2 * (0.605 / 1.01 - 0.5))}
    assert sorted(r["date"] for r in out["returns"].collect()) == days[:3]


def test_breadth_counts_each_fund_once_per_sector(spark):
    days = weekdays(3)
    closes = bars(spark, {"AAA": dict(zip(days, (1.0, 2.0, 2.0))), "BBB": dict(zip(days, (2.0, 1.0, 3.0)))})
    funds = universe(spark, [("AAA", "a", "Tech", "sector"), ("AAA", "again", "Tech", "sector"), ("AAA", "a", "Energy", "sector"),
                             ("BBB", "b", "Tech", "sector"), ("NEW", "n", "Tech", "sector"), ("NEW", "n", "Empty", "sector"), ("BBB", "b", "Other", "benchmark")])
    panel = dense_panel(close_select(closes), funds.select("ticker").distinct(), SessionCalendar(tuple(days)), spark)
    found = {(r["sector"], r["date"]): (r["funds"], r["rising"], r["breadth"]) for r in relative.sector_breadth(funds, panel, 1).collect()}
    assert len(found) == 9
    assert found["Tech", days[0]] == (0, 0, None) and found["Tech", days[1]] == (2, 1, 0.5) and found["Tech", days[2]] == (2, 1, 0.5)
    assert found["Energy", days[1]] == (1, 1, 1.0) and found["Empty", days[2]] == (0, 0, None)


def test_the_panel_has_every_listed_ticker_on_every_session(spark):
    days = weekdays(5)
    closes = spark.createDataFrame(
        [("AAA", days[0], 1.0), ("AAA", days[3], None), ("BBB", days[2], 2.0), ("CCC", days[4], 3.0), ("OTHER", days[1], 4.0), (None, days[1], 5.0)],
        "ticker string, date date, close double")
    listed = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("NEW",), (None,)], "ticker string")
    priced = {("AAA", days[0]): 1.0, ("BBB", days[2]): 2.0, ("CCC", days[4]): 3.0}
    expected = sorted((str(t), d, i + 1, priced.get((t, d))) for t in ("AAA", "BBB", "CCC", "NEW", None) for i, d in enumerate(days))
    found = dense_panel(closes, listed, SessionCalendar(tuple(days)), spark).collect()
    assert sorted((str(r["ticker"]), r["date"], r["session"], r["close"]) for r in found) == expected
    # Bars outside the calendar do not count.
    short = dense_panel(closes, listed, SessionCalendar(tuple(days[1:3])), spark).collect()
    assert len(short) == 10 and [(r["ticker"], r["session"]) for r in short if r["close"] is not None] == [("BBB", 2)]
    assert dense_panel(closes, listed, SessionCalendar(()), spark).count() == 0


def test_relative_returns_list_every_pair(spark):
    scores = spark.createDataFrame([("Tech", 0.5), ("Energy", None)], "sector string, trailing_return double")
    benchmarks = spark.createDataFrame([("BM1", 0.25), ("BM2", None)], "ticker string, trailing_return double")
    assert {tuple(r) for r in relative.benchmark_relative(scores, benchmarks).collect()} == {
        ("Tech", "BM1", 0.5, 0.25, 0.25), ("Tech", "BM2", 0.5, None, None), ("Energy", "BM1", None, 0.25, None), ("Energy", "BM2", None, None, None)}
    assert relative.benchmark_relative(scores, benchmarks.limit(0)).count() == 0


def test_weekly_closes_are_those_of_the_last_row(spark, tables):
    days = weekdays(7, dt.date(2024, 1, 3))
    closes = bars(spark, {"AAA": {days[0]: 1.0, days[2]: None, days[3]: 4.0}, "BBB": {days[0]: 2.0}})
    found = {tuple(r) for r in price_scan(closes, ["AAA"], interval="1wk").collect()}
    assert found == {("AAA", dt.date(2024, 1, 1), None), ("AAA", dt.date(2024, 1, 8), 4.0)}
    assert price_scan(closes, [], interval="1wk").columns == ["ticker", "date", "close"]
    with pytest.raises(ValueError, match="interval"):
        price_scan(closes, None, interval="2h")
    assert market.price_interval_scan(spark, tables).filter("dayofweek(date) <> 2").count() == 0
