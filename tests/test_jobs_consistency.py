"""Laws tying jobs together on the stored tables."""

import datetime as dt
import math

import pytest
from sectorflow.plans import backtests, factors, sectors
from sectorflow.plans.backtests import StrategyBacktests
from sectorflow.sources.tables import read_table


def test_score_reasons_order_terms(spark, tables):
    ranked = {r["ticker"]: r for r in factors.rankings(spark, tables).collect()}
    reasons = factors.score_reasons(spark, tables).collect()
    scored = {t for t, r in ranked.items() if r["score"] is not None}
    assert {(r["ticker"], r["tone"]) for r in reasons} == {(t, tone) for t in scored for tone in ("concise", "detailed")}
    for r in reasons:
        wb = ranked[r["ticker"]]["weight_breakdown"].asDict()
        order = sorted(wb, key=lambda k: (-abs(wb[k]), k))
        assert r["top_term"] == order[0]
        assert r["top_sign"] == (wb[order[0]] > 0) - (wb[order[0]] < 0)
        if r["tone"] == "detailed":
            assert r["terms"] == order
        else:
            assert r["terms"] == order[:1] and r["recent_return"] is None
        assert r["top_term"] in r["explanation"]


def test_rankings_ranks(spark, tables):
    rows = factors.rankings(spark, tables).collect()
    n = len(rows)
    for r in rows:
        if r["score"] is None:
            assert r["rank"] == n + 1
        else:
            assert r["rank"] == 1 + sum(1 for o in rows if o["score"] is not None and o["score"] > r["score"])
        assert 0 <= r["confidence"] < 1


def test_removing_a_strategy_leaves_others_unchanged(spark, tables):
    everything = {r["sid"]: r for r in StrategyBacktests(spark, tables).run()["metrics"].collect()}
    some = {r["sid"]: r for r in StrategyBacktests(spark, tables, only=[1002, 1005, 1013]).run()["metrics"].collect()}
    assert set(some) <= {1002, 1005, 1013}
    for sid, r in some.items():
        for k in ("sessions", "cagr", "max_drawdown", "vol", "sharpe", "turnover"):
            a, b = r[k], everything[sid][k]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)
        assert r["max_drawdown"] <= 0


def test_strategy_backtests_cover_every_strategy(spark, tables):
    out = backtests.strategy_backtests(spark, tables).collect()
    assert len(out) == read_table(spark, tables, "strategies").count()
    for r in out:
        assert r["sessions"] >= 0
        if r["sessions"] == 0:
            assert r["cagr"] is None


def test_approx_median_within_rank_bounds(spark, tables):
    from sectorflow.operators import scoring
    from sectorflow.operators.returns import trailing_return
    from sectorflow.sources.universe import universe
    uni = universe(read_table(spark, tables, "instruments"))
    bars = read_table(spark, tables, "daily_bars")
    rows = scoring.scored_rows(uni, trailing_return(bars, 63, "1y", tickers=uni.select("ticker")))
    values = {}
    for r in rows.collect():
        values.setdefault(r["sector"], [])
        if r["trailing_return"] is not None:
            values[r["sector"]].append(r["trailing_return"])
    approx = {r["sector"]: r for r in sectors.approx_sector_median(spark, tables).collect()}
    assert set(approx) == set(values)
    for sector, vs in values.items():
        vs.sort()
        m = len(vs)
        assert approx[sector]["n"] == m
        if m == 0:
            assert approx[sector]["trailing_return"] is None
            continue
        lo, hi = max(1, math.floor(0.49 * m)), min(m, math.ceil(0.51 * m) + 1)
        assert vs[lo - 1] <= approx[sector]["trailing_return"] <= vs[hi - 1]


def test_quarantine_and_accepted_partition_distinct_rows(spark, tables):
    from sectorflow.operators import quality
    bars = read_table(spark, tables, "daily_bars")
    q = quality.bars_quarantine(bars).count()
    a = quality.bars_accepted(bars).count()
    assert q + a == bars.select(*quality.BAR_FIELDS).dropDuplicates().count()
