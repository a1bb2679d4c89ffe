"""Indicator jobs on the stored bars (shared calendar, latest-delivered adjusted closes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorflow.operators import indicators as ind
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.sources.bars import close_select
from sectorflow.sources.tables import read_table


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker with bars on every session."""
    bars = read_table(spark, tables_dir, "daily_bars")
    return ind.panel_of(close_select(bars), SessionCalendar.from_bars(bars), spark, tickers=bars.select("ticker").distinct())


def _closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return close_select(read_table(spark, tables_dir, "daily_bars"))


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.sma(_panel(spark, tables_dir), 50)


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.momentum(_panel(spark, tables_dir), 63)


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.volatility(_panel(spark, tables_dir), 63)


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.ema(_closes(spark, tables_dir), 20)


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.rsi(_closes(spark, tables_dir), 14)


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.macd(_closes(spark, tables_dir), 12, 26, 9)


def indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = read_table(spark, tables_dir, "daily_bars")
    return ind.indicator_snapshot(close_select(bars), SessionCalendar.from_bars(bars), spark, bars.select("ticker").distinct())


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = read_table(spark, tables_dir, "daily_bars")
    return ind.chart_series(close_select(bars), SessionCalendar.from_bars(bars), spark, tickers=bars.select("ticker").distinct())
