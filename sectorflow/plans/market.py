"""Jobs on the fund list and the stored bars: prices, calendar, panel, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators import calendar as cal_ops
from sectorflow.operators import quality, reshape, returns
from sectorflow.sources import bars as bar_src
from sectorflow.sources import universe as uni_src
from sectorflow.sources.tables import read_table


def bars_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def instruments_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments")


def ticker_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored symbol and normal form for every fund-list row."""
    return uni_src.ticker_normalize(instruments_of(spark, tables_dir))


def sector_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund-list rows of type exactly ``sector``."""
    return uni_src.sector_filter(uni_src.universe(instruments_of(spark, tables_dir)))


def session_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct bar date, numbered."""
    return cal_ops.session_calendar(bars_of(spark, tables_dir))


def close_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current close per bar, from the adjusted close column."""
    return bar_src.close_select(bars_of(spark, tables_dir))


def date_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes dated in [2025-01-01, 2026-01-01)."""
    bars = bar_src.date_range_filter(bars_of(spark, tables_dir), dt.date(2025, 1, 1), dt.date(2026, 1, 1))
    return bar_src.close_select(bars)


def period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes of the last six months; the period overrides the explicit bounds."""
    bars = bars_of(spark, tables_dir)
    return bar_src.price_scan(bars, None, period="6mo",
                              start=dt.date(2024, 1, 1), end=dt.date(2024, 6, 1))


def price_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's closes of every fund-list ticker."""
    bars = bars_of(spark, tables_dir)
    tickers = uni_src.universe_tickers(instruments_of(spark, tables_dir))
    return bar_src.price_scan(bars, tickers, period="1y")


def price_interval_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last year's weekly closes of every fund-list ticker."""
    tickers = uni_src.universe_tickers(instruments_of(spark, tables_dir))
    return bar_src.price_scan(bars_of(spark, tables_dir), tickers, period="1y", interval="1wk")


def price_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-by-ticker closes of the benchmarks and one unpriced symbol."""
    return reshape.price_matrix(bar_src.close_select(bars_of(spark, tables_dir)), ["BM1", "BM2", "BM3", "NA"])


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark matrix turned back into long rows."""
    return reshape.wide_to_long(price_matrix(spark, tables_dir), ["BM1", "BM2", "BM3", "NA"])


def panel_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fund-list ticker on every session."""
    bars = bars_of(spark, tables_dir)
    calendar = cal_ops.SessionCalendar.from_bars(bars)
    tickers = uni_src.universe_tickers(instruments_of(spark, tables_dir))
    panel = cal_ops.dense_panel(bar_src.close_select(bars), tickers, calendar, spark)
    return panel.select("ticker", "date", "close")


def priced_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.priced_tickers(instruments_of(spark, tables_dir), bars_of(spark, tables_dir))


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_tickers(instruments_of(spark, tables_dir), bars_of(spark, tables_dir))


def input_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.input_checks(instruments_of(spark, tables_dir), bars_of(spark, tables_dir))


def simple_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded one-session returns of every priced fund-list ticker."""
    bars = bars_of(spark, tables_dir)
    calendar = cal_ops.SessionCalendar.from_bars(bars)
    tickers = quality.priced_tickers(instruments_of(spark, tables_dir), bars)
    return returns.simple_returns(bar_src.close_select(bars), tickers, calendar, spark, fill="pad")


def data_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the last 252 sessions with a usable close, per fund-list ticker."""
    bars = bars_of(spark, tables_dir)
    calendar = cal_ops.SessionCalendar.from_bars(bars)
    tickers = uni_src.universe_tickers(instruments_of(spark, tables_dir))
    return quality.data_completeness(bars, tickers, calendar)
