"""Attribution, walk-forward choice, sector fit, archived runs and live scores against plain versions.

All prices, trades and funds here are made up.
"""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorflow.operators import selection
from sectorflow.operators.attribution import sector_attribution
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.indicators import panel_of
from sectorflow.operators.scoring import sector_scores
from sectorflow.operators.sector_fit import clean_labels, sector_fit
from sectorflow.plans import backfill, backtests
from sectorflow.sources.bars import close_select
from sectorflow.streaming import live_scores
from sectorflow.streaming.trades import TICK_SCHEMA
from tests.helpers import BAR_SCHEMA, bars, by_key, universe

UTC = dt.timezone.utc
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]


def test_attribution_by_hand(spark):
    # A and B are bought half each; on the third day all goes to B, which loses everything on the fourth.
    a, b = (DAYS[0], "A", 0.5), (DAYS[0], "B", 0.5)
    rows = [(1, DAYS[1], *a, 0.55), (1, DAYS[1], *b, 0.5), (1, DAYS[2], *a, 0.605), (1, DAYS[2], *b, 0.45),
            (1, DAYS[3], DAYS[2], "B", 1.0, 0.0), (1, DAYS[4], DAYS[2], "B", 1.0, 0.0)]
    growth = spark.createDataFrame(rows, "sid int, date date, t0 date, ticker string, weight double, g double") \
        .withColumn("reported", F.lit(True))
    returns = spark.createDataFrame([(1, d) for d in DAYS], "sid int, date date")
    sectors = spark.createDataFrame([("A", "Tech")], "ticker string, sector string")
    found = by_key(sector_attribution(growth, returns, sectors))
    assert found["Tech"]["sessions"] == 2 and found[None]["sessions"] == 4
    assert found["Tech"]["contribution"] == pytest.approx(0.05 + 0.055 / 1.05)
    assert found[None]["contribution"] == pytest.approx(-0.05 / 1.05 - 1)
    assert found["Tech"]["mean_weight"] == pytest.approx((0.5 + 0.55 / 1.05) / 5)
    assert found[None]["mean_weight"] == pytest.approx((0.5 + 0.5 / 1.05 + 1 + 0) / 5)


def test_stored_contributions_add_up(spark, tables):
    found = backtests.strategy_attribution(spark, tables).groupBy("strategy_id").agg(F.sum("contribution").alias("total"))
    gross = backtests.backtest_returns(spark, tables).groupBy("strategy_id").agg(F.sum("gross").alias("gross"))
    rows = found.join(gross, "strategy_id", "full").collect()
    assert rows and all(r["total"] == pytest.approx(r["gross"], abs=1e-9) for r in rows)


def test_walk_forward_equals_a_plain_loop(spark):
    draw = np.random.default_rng(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(150)]
    series = {s: draw.normal(size=150) / 50 for s in (1, 2, 3)}
    series[4] = series[3]  # An exact tie.
    series[5] = np.zeros(150)  # Never varies.
    starts = {1: 0, 2: 40, 3: 5, 4: 5, 5: 0}
    rows = [(s, d, float(r)) for s in series for d, r in list(zip(days, series[s]))[starts[s]:]]
    settings = {1: (21, 1, "weekly"), 2: (21, 3, "monthly"), 3: (63, 1, "weekly"), 4: (63, 1, "monthly"), 5: (21, 1, "monthly")}
    found = selection.walk_forward(
        spark.createDataFrame(rows, "sid int, date date, ret double"),
        spark.createDataFrame([(s, *v) for s, v in settings.items()], "sid int, lookback int, top_k int, rebalance_period string"), 30)
    found = {r["month"]: r for r in found.collect()}

    expected = {}
    for month in sorted({d.replace(day=1) for d in days}):
        rated, earned = [], []
        for s in series:
            own = [(d, r) for t, d, r in rows if t == s]
            inside = [r for d, r in own if d.replace(day=1) == month]
            past = [r for d, r in own if d < month][-30:]
            if inside:
                earned.append(np.prod(np.add(inside, 1)) - 1)
                if len(past) == 30 and np.std(past) > 0:
                    rated.append((-round(np.mean(past) / np.std(past, ddof=1) * 252 ** 0.5, 9), settings[s], earned[-1]))
        if rated:
            expected[month] = (*min(rated), max(earned))
    assert set(found) == set(expected) and len(expected) == 4
    for month, (down, chosen, earned, best) in expected.items():
        r = found[month]
        assert (r["lookback"], r["top_k"], r["rebalance_period"]) == chosen
        assert (r["past_sharpe"], r["month_return"], r["best_return"]) == (pytest.approx(-down), pytest.approx(earned), pytest.approx(best))


def test_candidates_are_all_combinations(spark):
    rows = selection.candidate_strategies(spark, DAYS[0]).collect()
    assert len({tuple(r[c] for c in selection.SETTINGS) for r in rows}) == len(rows) == 24


def test_fit_finds_the_sector_a_fund_moves_with(spark):
    draw = np.random.default_rng(6)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    moves = {"X": draw.normal(size=80), "Y": draw.normal(size=80)}
    follows = {"A": "X", "B": "X", "C": "Y", "D": "Y", "E": "Y", "F": "X"}
    closes = {t: dict(zip(days, (100 * np.exp(np.cumsum(moves[s] + draw.normal(size=80) / 5) / 100)).tolist())) for t, s in follows.items()}
    closes["A"][days[20]] = None
    closes["G"] = {d: 7.0 for d in days}  # Never moves.
    closes["H"] = {d: 9.0 + i % 3 for i, d in enumerate(days[:30])}  # Too short.
    listed = [("A", "a", " x", "sector"), ("B", "b", "X", "sector"), ("C", "c", "Y", "sector"), ("D", "d", "y ", "sector"),
              ("E", "e", "X", "sector"), ("F", "f", None, "sector"), ("G", "g", "Y", "sector"), ("H", "h", " ", "sector")]
    table = close_select(bars(spark, closes))
    panel = panel_of(table, SessionCalendar(tuple(days)), spark)
    found = by_key(sector_fit(panel, clean_labels(universe(spark, listed)), days[1]), "ticker")
    assert set(found) == set("ABCDEFGH")
    assert {t: found[t]["best_sector"] for t in found} == {**{t: s for t, s in follows.items()}, "G": None, "H": None}
    assert (found["F"]["listed_sector"], found["F"]["listed_corr"], found["E"]["listed_sector"]) == (None, None, "X")
    assert found["E"]["best_corr"] > 0.8 > found["E"]["listed_corr"]

    label = {"A": "X", "B": "X", "E": "X", "C": "Y", "D": "Y", "G": "Y"}
    returns = {t: np.array([np.nan if None in (p.get(a), p.get(b)) else p[b] / p[a] - 1 for a, b in zip(days, days[1:])]) for t, p in closes.items()}
    for t in label.keys() - {"G"}:
        mean = np.nanmean([returns[o] for o in label if o != t and label[o] == label[t]], axis=0)
        both = ~np.isnan(returns[t]) & ~np.isnan(mean)
        assert found[t]["listed_corr"] == pytest.approx(np.corrcoef(returns[t][both], mean[both])[0, 1])


FUNDS = [("AAA", "a", "Tech", "sector"), ("BBB", "b", "Énergie", "sector"), ("CCC", "c", "Market", "benchmark"), ("ZZZ", "z", "Tech", "sector")]


def bar(ticker, day, price, arrived):
    return (ticker, day, *(price,) * 5, 1, dt.datetime.combine(*arrived, UTC))


def test_archived_runs_see_only_what_had_arrived(spark, tmp_path):
    evening = dt.time(22)
    rows = [bar("QQQ", DAYS[0], 5.0, (DAYS[0], evening))]  # Not listed.
    rows += [bar(t, d, 100.0 + 7 * i * (1 if t == "AAA" else -1), (d, evening)) for t in ("AAA", "BBB", "CCC") for i, d in enumerate(DAYS[1:])]
    rows.append(bar("AAA", DAYS[1], 50.0, (DAYS[3], dt.time(0))))  # Arrives with the run itself, so one run later counts.
    funds, target = universe(spark, FUNDS), str(tmp_path / "archive")
    moments = [dt.datetime.combine(d, dt.time(), UTC) for d in DAYS]

    def stored(data, times=moments, instruments=funds):
        return by_key(backfill.backfill_documents(spark, instruments, spark.createDataFrame(data, BAR_SCHEMA), target, times), "run")

    found = stored([*rows, rows[3]])
    stamps = sorted(found)
    assert [found[s]["failed_check"] for s in stamps] == ["price_rows", "priced_tickers", None, None, None]
    assert found[stamps[0]]["sectors"] is None and "price_rows" in found[stamps[0]]["message"]
    assert stamps[2] == found[stamps[2]]["generated_at"] == "2024-01-03T00:00:00Z"
    for stamp, moment in list(zip(stamps, moments))[2:]:
        then = spark.createDataFrame([r for r in rows if r[8] < moment], BAR_SCHEMA)
        expected = by_key(sector_scores(funds, then))
        assert [s["sector"] for s in found[stamp]["sectors"]] == list(expected)
        for s in found[stamp]["sectors"]:
            assert s["trailing_return"] == pytest.approx(expected[s["sector"]]["trailing_return"]) and s["rank"] == expected[s["sector"]]["rank"]
        assert set(found[stamp]["ticker_trailing_return"]) == {"AAA", "BBB", "CCC", "ZZZ"}
        assert found[stamp]["ticker_trailing_return"]["ZZZ"] is None

    # A run that fails when repeated leaves its record only, and other runs stay as they were.
    assert stored(rows, moments[3:4], universe(spark, FUNDS[2:3]))[stamps[3]]["failed_check"] == "sector_rows"
    kept = by_key(backfill.read_archive(spark, target), "run")
    assert set(kept) == set(stamps) and kept[stamps[3]]["sectors"] is None
    assert all(kept[s] == found[s] for s in stamps if s != stamps[3])
    before = dt.datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    assert min(stored(rows, None)) >= before


def test_live_scores_in_any_order_and_after_a_restart(spark, tmp_path):
    closes = bars(spark, {t: {d: 100.0 + i for i, d in enumerate(DAYS[:3])} for t in ("AAA", "BBB", "CCC")})
    funds = universe(spark, FUNDS)
    at = lambda day, hour: dt.datetime.combine(day, dt.time(hour), UTC)
    # The third day has a daily bar too, which trades of that day replace.
    trades = [("AAA", at(DAYS[2], 15), 1, 150.0), ("AAA", at(DAYS[2], 16), 2, 120.0), ("AAA", at(DAYS[2], 16), 3, 130.0),
              ("AAA", at(DAYS[2], 17), 4, 0.0), ("AAA", at(DAYS[2], 17), 5, float("nan")), ("BBB", at(DAYS[1], 20), 6, 500.0)]
    frame = lambda rows: spark.createDataFrame([(t, ts, seq, p, 1, "V") for t, ts, seq, p in rows], TICK_SCHEMA)

    for turn, order in enumerate(itertools.islice(itertools.permutations(trades), 0, 720, 500)):
        work = str(tmp_path / f"work-{turn}")
        frame([]).coalesce(1).write.parquet(f"{work}/landing/none")
        run = lambda: live_scores.live_sector_scores(spark, funds, closes, f"{work}/landing", work)
        start = by_key(run())
        assert start["Tech"]["as_of"] == DAYS[2] and start["Tech"]["trailing_return"] == pytest.approx(0.02)
        for part in (order[:3], order[3:], order[:2]):  # The last two come again.
            frame(part).coalesce(1).write.parquet(f"{work}/landing/{len(list((tmp_path / f'work-{turn}' / 'landing').iterdir()))}")
            found = by_key(run())
        assert found["Tech"]["as_of"] == DAYS[2]
        assert (found["Tech"]["trailing_return"], found["Énergie"]["trailing_return"]) == (pytest.approx(0.3), None)
        assert by_key(live_scores.latest_scores(spark, work)) == found
