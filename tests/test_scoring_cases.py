"""Hand-worked scoring cases: gaps, ties, missing sectors, short history, dirty input."""

import datetime as dt
import math

import pytest

from sectorflow.operators import scoring
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.returns import simple_returns, trailing_return
from sectorflow.sources.bars import close_select, price_scan
from sectorflow.sources.universe import universe as clean_universe
from tests.helpers import bars, by_key, universe

D1, D2, D3, D4 = dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 1, 9)

GAPPY = {
    "AAA": {D1: 80.0, D2: 100.0, D3: 110.0, D4: 150.0},
    "BBB": {D1: 100.0, D2: 100.0, D3: 100.0, D4: 125.0},
    "CCC": {D1: 100.0, D2: 100.0, D4: 50.0},
    "DDD": {D1: 50.0, D2: 40.0, D3: 45.0, D4: 50.0},
    "EEE": {D2: 80.0, D3: 90.0, D4: 100.0},
    "FFF": {D1: 10.0, D2: 10.0, D3: 10.0},
    "ZZZ": {D1: 100.0, D2: 100.0, D3: 100.0, D4: 200.0},
}
FUNDS = [("AAA", "a", "Tech", "sector"), ("BBB", "b", "Tech", "sector"), ("CCC", "c", "Tech", "sector"),
         ("DDD", "d", "Energy", "sector"), ("EEE", "e", "Health", "sector"),
         ("FFF", "f", "Utilities", "sector"), ("GGG", "g", "Materials", "sector"),
         ("ZZZ", "z", "Broad", "benchmark")]


@pytest.fixture()
def gappy(spark):
    return universe(spark, FUNDS), bars(spark, GAPPY)


def _check(rows, expected):
    assert set(rows) == set(expected)
    for sector, (ret, z, rank) in expected.items():
        r = rows[sector]
        assert r["rank"] == rank, sector
        for got, want in ((r["trailing_return"], ret), (r["zscore"], z)):
            if want is None:
                assert got is None, sector
            else:
                assert got == pytest.approx(want, abs=1e-6), sector


def test_lookback_two_mean(spark, gappy):
    uni, b = gappy
    _check(by_key(scoring.sector_scores(uni, b, lookback=2)), {
        "Energy": (0.25, 0.707107, 1), "Health": (0.25, 0.707107, 1), "Tech": (0.083333, -1.414214, 3),
        "Materials": (None, None, 6), "Utilities": (None, None, 6)})


def test_lookback_two_median_degenerate_spread(spark, gappy):
    uni, b = gappy
    _check(by_key(scoring.sector_scores(uni, b, lookback=2, agg="median")), {
        "Energy": (0.25, 0.0, 1), "Health": (0.25, 0.0, 1), "Tech": (0.25, 0.0, 1),
        "Materials": (None, 0.0, 6), "Utilities": (None, 0.0, 6)})


def test_short_history_falls_back_to_first_session(spark, gappy):
    uni, b = gappy
    _check(by_key(scoring.sector_scores(uni, b, lookback=63)), {
        "Energy": (0.0, -1.0, 2), "Health": (None, None, 6), "Tech": (0.208333, 1.0, 1),
        "Materials": (None, None, 6), "Utilities": (None, None, 6)})


def test_lookback_counts_shared_sessions(spark, gappy):
    _, b = gappy
    returns = by_key(trailing_return(b, lookback=1), "ticker")
    assert returns["CCC"]["trailing_return"] is None
    assert returns["AAA"]["trailing_return"] == pytest.approx(150 / 110 - 1)


def test_lookback_zero_and_negative(spark, gappy):
    _, b = gappy
    returns = by_key(trailing_return(b, lookback=0), "ticker")
    assert returns["AAA"]["trailing_return"] == 0.0
    assert returns["FFF"]["trailing_return"] is None
    with pytest.raises(ValueError):
        trailing_return(b, lookback=-1)
    with pytest.raises(ValueError):
        trailing_return(b, lookback=2.5)


def test_simple_returns_pad_and_unfilled(spark, gappy):
    uni, b = gappy
    cal = SessionCalendar.from_bars(b)
    tickers = spark.createDataFrame([("CCC",)], "ticker string")
    closes = close_select(b)
    padded = {r["date"]: r["ret"] for r in simple_returns(closes, tickers, cal, spark, "pad").collect()}
    assert D1 not in padded
    assert [padded[d] for d in (D2, D3, D4)] == [0.0, 0.0, -0.5]
    everyone = spark.createDataFrame([(t,) for t in GAPPY], "ticker string")
    raw = {r["date"]: r["ret"] for r in simple_returns(closes, everyone, cal, spark, None).collect()
           if r["ticker"] == "CCC"}
    assert [raw[d] for d in (D2, D3, D4)] == [0.0, None, None]


def test_missing_and_priced_tickers(spark, gappy):
    from sectorflow.operators.quality import missing_tickers, priced_tickers
    uni, b = gappy
    assert [r["ticker"] for r in missing_tickers(uni, b).collect()] == ["GGG"]
    assert {r["ticker"] for r in priced_tickers(uni, b).collect()} == set(GAPPY)


def test_sample_document_zscores(spark):
    # Made-up sector names; returns and z-scores follow the published sample.
    rets = [0.15, 0.12, 0.10, 0.09, 0.06, 0.03, 0.02, 0.00, -0.01, -0.03, -0.05]
    zs = [1.712093, 1.229195, 0.907263, 0.746297, 0.263399, -0.219499, -0.380465, -0.702397, -0.863363,
          -1.185295, -1.507227]
    closes = {f"T{i:02d}": {D1: 100.0, D2: 100.0 * (1 + r)} for i, r in enumerate(rets)}
    closes["BMA"] = {D1: 100.0, D2: 107.0}
    closes["BMB"] = {D1: 100.0, D2: 114.0}
    funds = [(f"T{i:02d}", "n", f"S{i:02d}", "sector") for i in range(len(rets))] + \
        [("BMA", "n", "Broad", "benchmark"), ("BMB", "n", "Tech", "benchmark")]
    out = scoring.sector_scores(universe(spark, funds), bars(spark, closes)).collect()
    assert [r["rank"] for r in out] == list(range(1, 12))
    for r, z in zip(out, zs):
        assert r["zscore"] == pytest.approx(z, abs=1e-6)


def test_dirty_fund_list_rows(spark):
    # Made-up fund list with padded, lower-case and odd-type rows.
    funds = universe(spark, [("\t aaa  ", "n", "Tech", "sector"), ("NA", "n", "Tech", "sector"),
                             ("BBB", "n", "Tech", "Sector"), ("CCC", "n", "Tech", "sector "),
                             ("DDD", "n", None, "sector"), ("  ", "n", "Tech", "sector"),
                             ("EEE", "n", "Tech", None)])
    cleaned = clean_universe(funds)
    assert sorted(r["ticker"] for r in cleaned.collect()) == ["AAA", "BBB", "CCC", "DDD", "EEE", "NA"]
    closes = {t: {D1: 100.0, D2: 110.0} for t in ("AAA", "NA", "BBB", "CCC", "DDD", "EEE")}
    out = by_key(scoring.sector_scores(cleaned, bars(spark, closes)))
    assert list(out) == ["Tech"]
    assert out["Tech"]["trailing_return"] == pytest.approx(0.1)


def test_nan_and_zero_anchor_closes(spark):
    closes = {"AAA": {D1: float("nan"), D2: 10.0}, "BBB": {D1: 0.0, D2: 10.0}, "CCC": {D1: 5.0, D2: 10.0}}
    out = by_key(trailing_return(bars(spark, closes), lookback=1), "ticker")
    assert out["AAA"]["trailing_return"] is None
    assert out["BBB"]["trailing_return"] is None
    assert out["CCC"]["trailing_return"] == pytest.approx(1.0)


def test_rounding_noise_counts_as_no_spread(spark):
    closes = {"AAA": {D1: 1.0, D2: 1.3}, "BBB": {D1: 1.0, D2: 1.0 + (0.1 + 0.2)}}
    funds = universe(spark, [("AAA", "n", "X", "sector"), ("BBB", "n", "Y", "sector")])
    out = scoring.sector_scores(funds, bars(spark, closes), lookback=1).collect()
    assert [r["zscore"] for r in out] == [0.0, 0.0]
    single = scoring.sector_scores(universe(spark, [("AAA", "n", "X", "sector")]), bars(spark, closes), lookback=1)
    assert single.collect()[0]["zscore"] == 0.0


def test_latest_delivery_wins_and_null_adjusted_close_stays_null(spark):
    rows = [("AAA", D1, 1.0, 1.0, 1.0, 9.0, 9.0, 1, dt.datetime(2024, 1, 5)),
            ("AAA", D1, 1.0, 1.0, 1.0, 8.0, 8.0, 1, dt.datetime(2024, 1, 9)),
            ("BBB", D1, 1.0, 1.0, 1.0, 7.0, None, 1, dt.datetime(2024, 1, 5))]
    frame = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, "
                                  "close double, adj_close double, volume bigint, ingested_at timestamp")
    out = by_key(close_select(frame), "ticker")
    assert out["AAA"]["close"] == 8.0
    assert out["BBB"]["close"] is None
    with pytest.raises(ValueError):
        close_select(frame.drop("adj_close", "close"))


def test_empty_ticker_list_gives_empty_prices(spark, gappy):
    _, b = gappy
    out = price_scan(b, [], period="1y")
    assert out.columns == ["ticker", "date", "close"]
    assert out.count() == 0


def test_scaling_a_ticker_changes_no_score(spark, gappy):
    uni, b = gappy
    from pyspark.sql import functions as F
    scaled = b.withColumn("adj_close", F.when(F.col("ticker") == "AAA", F.col("adj_close") * 7.5)
                          .otherwise(F.col("adj_close")))
    base = by_key(scoring.sector_scores(uni, b, lookback=2))
    again = by_key(scoring.sector_scores(uni, scaled, lookback=2))
    for sector, r in base.items():
        assert r["rank"] == again[sector]["rank"]
        if r["zscore"] is not None:
            assert again[sector]["zscore"] == pytest.approx(r["zscore"], abs=1e-12)


def test_later_bars_change_no_earlier_history(spark, gappy):
    uni, b = gappy
    more = b.unionByName(bars(spark, {"AAA": {dt.date(2024, 1, 15): 999.0}}))
    early = [dt.date(2024, 1, 5), dt.date(2024, 1, 9)]
    before = scoring.score_history(spark, uni, b, early, lookback=1).collect()
    after = scoring.score_history(spark, uni, more, early, lookback=1).collect()
    key = lambda r: (r["as_of"], r["sector"])
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)
    assert {key(r) for r in before} == {key(r) for r in after}


def test_zscores_standardise(spark, tables):
    from sectorflow.plans import sectors
    rows = [r for r in sectors.sector_scores(spark, tables).collect() if r["zscore"] is not None]
    zs = [r["zscore"] for r in rows]
    mean = sum(zs) / len(zs)
    sd = math.sqrt(sum((z - mean) ** 2 for z in zs) / len(zs))
    assert mean == pytest.approx(0.0, abs=1e-9)
    assert sd == pytest.approx(1.0, abs=1e-9)
