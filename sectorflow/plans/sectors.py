"""Sector scoring jobs on the stored fund list and bars (lookback 63, period 1y)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators import relative, scoring, sector_fit as fit, signals
from sectorflow.operators.calendar import SessionCalendar, dense_panel
from sectorflow.operators.factors import sector_tickers
from sectorflow.operators.indicators import panel_of
from sectorflow.operators.returns import trailing_return, trailing_return_in_window
from sectorflow.plans.market import bars_of, instruments_of
from sectorflow.sources.bars import close_select
from sectorflow.sources.universe import sector_filter, universe

LOOKBACK = 63
PERIOD = "1y"


def _inputs(spark: SparkSession, tables_dir: str):
    bars = bars_of(spark, tables_dir)
    return universe(instruments_of(spark, tables_dir)), bars


def sector_scores(spark: SparkSession, tables_dir: str, lookback: int = LOOKBACK,
                  agg: str = "mean", period: str = PERIOD) -> DataFrame:
    """Flagship: sectors ranked by the mean trailing return of their sector funds."""
    uni, bars = _inputs(spark, tables_dir)
    return scoring.sector_scores(uni, bars, lookback, agg, period)


def trailing_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """63-session trailing return of every ticker with bars."""
    return trailing_return(bars_of(spark, tables_dir), LOOKBACK, PERIOD)


def trailing_returns_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing return with a lookback longer than the year: first session to last."""
    return trailing_return_in_window(bars_of(spark, tables_dir), 400, PERIOD)


def _ticker_returns(uni: DataFrame, bars: DataFrame) -> DataFrame:
    return trailing_return(bars, LOOKBACK, PERIOD, tickers=uni.select("ticker"))


def universe_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    uni, bars = _inputs(spark, tables_dir)
    return scoring.universe_returns(uni, _ticker_returns(uni, bars))


def _sectors(spark: SparkSession, tables_dir: str, agg: str) -> DataFrame:
    uni, bars = _inputs(spark, tables_dir)
    rows = scoring.scored_rows(uni, _ticker_returns(uni, bars))
    return scoring.sector_aggregate(rows, agg)


def sector_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sectors(spark, tables_dir, "mean")


def sector_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sectors(spark, tables_dir, "median")


def approx_sector_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    uni, bars = _inputs(spark, tables_dir)
    return scoring.approx_sector_median(scoring.scored_rows(uni, _ticker_returns(uni, bars)))


def sector_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.sector_moments(sector_mean(spark, tables_dir))


def sector_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.with_zscore(sector_mean(spark, tables_dir)).select("sector", "trailing_return", "zscore")


def sector_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.with_rank(sector_mean(spark, tables_dir)).select("sector", "trailing_return", "rank")


def lookback_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    uni, bars = _inputs(spark, tables_dir)
    return scoring.lookback_sweep(spark, uni, bars, (21, 63, 126, 252), "mean", PERIOD)


def score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    uni, bars = _inputs(spark, tables_dir)
    return scoring.score_history(spark, uni, bars, None, LOOKBACK, "mean", PERIOD)


def leadership_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sector joined the top three, and how long it stayed."""
    uni, bars = _inputs(spark, tables_dir)
    calendar = SessionCalendar.from_bars(bars)
    history = scoring.score_history(spark, uni, bars, None, LOOKBACK, "mean", PERIOD, calendar)
    return signals.leadership_spells(history, scoring.week_end_sessions(calendar), spark)


def signal_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the weekly scores told later returns, over 5, 21 and 63 sessions."""
    uni, bars = _inputs(spark, tables_dir)
    calendar = SessionCalendar.from_bars(bars)
    history = scoring.score_history(spark, uni, bars, None, LOOKBACK, "mean", PERIOD, calendar)
    return signals.signal_evaluation(spark, uni, bars, history, calendar)


def score_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's scores as known that evening, beside the final ones."""
    uni, bars = _inputs(spark, tables_dir)
    calendar = SessionCalendar.from_bars(bars)
    as_of_dates = scoring.week_end_sessions(calendar)
    history = scoring.score_history(spark, uni, bars, as_of_dates, LOOKBACK, "mean", PERIOD, calendar)
    return signals.score_revisions(spark, uni, bars, history, as_of_dates, LOOKBACK, PERIOD)


def sector_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sector's funds with positive momentum, on every session."""
    uni, bars = _inputs(spark, tables_dir)
    funds = sector_filter(uni).filter(F.col("sector").isNotNull()).select("ticker").distinct()
    panel = dense_panel(close_select(bars), funds, SessionCalendar.from_bars(bars), spark)
    return relative.sector_breadth(uni, panel)


def benchmark_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's trailing return less each benchmark's over the same sessions."""
    uni, bars = _inputs(spark, tables_dir)
    returns = _ticker_returns(uni, bars)
    benchmarks = relative.benchmark_tickers(uni).join(returns, "ticker", "left")
    return relative.benchmark_relative(scoring.score_sectors(uni, returns), benchmarks)


def sector_fit(spark: SparkSession, tables_dir: str, sessions: int = 252) -> DataFrame:
    """Which sector each fund moved with over the latest year, beside the one it is listed in."""
    instruments, bars = instruments_of(spark, tables_dir), bars_of(spark, tables_dir)
    calendar = SessionCalendar.from_bars(bars)
    funds = sector_tickers(instruments, bars)
    closes = close_select(bars.join(funds, "ticker", "left_semi"))
    panel = panel_of(closes, calendar, spark, tail=sessions + 1, tickers=funds)
    first = calendar.dates[-sessions:][0] if calendar.dates else None
    return fit.sector_fit(panel, fit.clean_labels(universe(instruments)), first)
