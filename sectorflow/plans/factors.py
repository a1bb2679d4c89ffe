"""Multi-factor jobs over sector funds: z-scores, composite score, confidence, rankings, reasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import rank_desc_nulls_last
from sectorflow.operators import factors as fac
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.forecast import fit_linear, forecast_column
from sectorflow.session import checkpoint_root, fresh_folder
from sectorflow.sources.bars import close_select
from sectorflow.sources.tables import read_table

GENERATED_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


class FactorInputs:
    """Tables and the calendar shared by the factor jobs of one run."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.bars = read_table(spark, tables_dir, "daily_bars")
        self.instruments = read_table(spark, tables_dir, "instruments")
        self.tables_dir = tables_dir
        self.closes = close_select(self.bars)
        self.calendar = SessionCalendar.from_bars(self.bars)
        self.sector_tickers = fac.sector_tickers(self.instruments, self.bars)

    @property
    def fundamentals(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "fundamentals")

    def raw(self, tickers: DataFrame | None = None, tail: int | None = None,
            keep_dates: DataFrame | None = None, ahead: int | None = None) -> DataFrame:
        return fac.raw_factors(self.closes, tickers if tickers is not None else self.sector_tickers,
                               self.calendar, self.spark, self.fundamentals, self.closes, tail, keep_dates, ahead)

    def scored_prices(self) -> DataFrame:
        """Cross-sections of the factors that prices alone give; factor data is not read."""
        return fac.cross_section(fac.raw_factors(self.closes, self.sector_tickers, self.calendar, self.spark))

    def scored(self, tail: int | None = None, weights=None) -> DataFrame:
        """Sector-fund cross-sections per session."""
        return fac.cross_section(self.raw(tail=tail), ("date",), weights)

    def rankings(self, generated_at: dt.datetime = GENERATED_AT, as_of: dt.date | None = None,
                 weights=None) -> DataFrame:
        """Ranked sector funds on the latest session (or ``as_of``)."""
        as_of = as_of or self.calendar.last
        scored = self.scored(tail=fac.LOOKBEHIND, weights=weights) if as_of == self.calendar.last else \
            fac.cross_section(fac.raw_factors(
                self.closes.filter(F.col("date") <= F.lit(as_of)), self.sector_tickers,
                SessionCalendar(self.calendar.up_to(as_of)), self.spark, self.fundamentals, self.closes,
                fac.LOOKBEHIND), ("date",), weights)
        at = scored.filter(F.col("date") == F.lit(as_of))
        ranked = fac.rank_scores(at.join(fac.ticker_sectors(self.instruments), "ticker", "left"))
        return ranked.select("ticker", "sector", "score", "confidence", "weight_breakdown", "rank",
                             F.lit(as_of).alias("as_of"),
                             F.lit(generated_at).cast("timestamp").alias("generated_at"))

    def reasons(self) -> DataFrame:
        return fac.score_reasons(self.rankings(), fac.recent_return(self.closes, self.calendar))


def momentum_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.momentum_zscores(FactorInputs(spark, tables_dir).scored_prices())


def acceleration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.acceleration(FactorInputs(spark, tables_dir).scored_prices())


def composite_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.composite_score(FactorInputs(spark, tables_dir).scored())


def confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.confidence(FactorInputs(spark, tables_dir).scored())


def rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FactorInputs(spark, tables_dir).rankings()


def score_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FactorInputs(spark, tables_dir).reasons()


def return_forecast(spark: SparkSession, tables_dir: str, target: str | None = None, ahead: int = 21) -> DataFrame:
    """Forecast each sector fund's return over the next sessions from what its score factors meant so far.

    Writes the fitted intercept and weights (``term, weight``) to ``target``.
    """
    inputs = FactorInputs(spark, tables_dir)
    predictors = ["momentum_z", "accel_z", "vol_z", "value_z"]
    checkpoint_root(spark)
    rows = fac.cross_section(inputs.raw(ahead=ahead)).select(
        "ticker", "date", "momentum_z", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in predictors[1:]), "ahead").checkpoint()
    weights = fit_linear(rows.filter("momentum_z is not null and ahead is not null"), predictors, "ahead")
    spark.createDataFrame(list((weights or {}).items()), "term string, weight double").write.parquet(
        target or fresh_folder(spark, "forecast-weights"))
    latest = rows.filter(F.col("date") == F.lit(inputs.calendar.last)).withColumn("forecast", forecast_column(weights))
    # One row per sector fund.
    rank = rank_desc_nulls_last(F.col("forecast"), Window.partitionBy("date"))
    return latest.select("ticker", F.col("date").alias("as_of"), "forecast", rank.alias("rank"))
