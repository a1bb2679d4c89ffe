"""Publishing jobs: the daily scores document, its display rows and the command-line scorer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators import quality, reports, scoring
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.returns import trailing_return
from sectorflow.session import fresh_folder
from sectorflow.sources import documents
from sectorflow.sources.tables import read_table
from sectorflow.sources.universe import universe, universe_scan

# Stamp of documents that are built again from stored tables, so that equal tables give equal documents.
GENERATED_AT = "2027-01-01T00:00:00Z"
PUBLISH_CHECKS = ("price_rows", "priced_tickers", "sector_rows")


def build_document(universe_rows: DataFrame, bars: DataFrame, period: str = "1y", lookback: int = 63,
                   generated_at: str = GENERATED_AT, calendar: SessionCalendar | None = None) -> DataFrame:
    """The scores document for a fund list and bars (lazy, one row)."""
    calendar = calendar or SessionCalendar.from_bars(bars)
    tickers = universe_rows.select("ticker").distinct()
    returns = trailing_return(bars, lookback, period, calendar=calendar, tickers=tickers)
    scores = scoring.score_sectors(universe_rows, returns, "mean")
    ticker_map = reports.ticker_return_map(tickers, returns)
    return reports.scores_document(scores, ticker_map, generated_at, period, lookback)


def publish_scores(spark: SparkSession, instruments: DataFrame, bars: DataFrame, target: str,
                   period: str = "1y", lookback: int = 63, generated_at: str | None = None) -> DataFrame:
    """Daily job: check inputs, score sectors, replace the document at ``target``.

    The document is stamped with the current UTC time unless one is given.
    Failed checks stop the job before anything is written. Any failure
    writes an error record next to the document and re-raises; the
    previous document stays in place.
    """
    generated_at = generated_at or reports.utc_stamp(dt.datetime.now(dt.timezone.utc))
    try:
        quality.require_checks(quality.input_checks(instruments, bars, PUBLISH_CHECKS), PUBLISH_CHECKS)
        document = build_document(universe(instruments), bars, period, lookback, generated_at)
        return documents.publish_document(spark, document, target)
    except Exception as error:
        documents.write_error_record(spark, target, error)
        raise


def publish_scores_document(spark: SparkSession, tables_dir: str, target: str | None = None,
                            generated_at: str = GENERATED_AT) -> DataFrame:
    """Publish the document from the stored tables and return what was written."""
    target = target or f"{fresh_folder(spark, 'published')}/scores"
    return publish_scores(spark, read_table(spark, tables_dir, "instruments"),
                          read_table(spark, tables_dir, "daily_bars"), target, generated_at=generated_at)


def scores_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the document twice to one target (the second with lookback 21); read back what remains."""
    target = f"{fresh_folder(spark, 'sink')}/scores"
    first = build_document(universe(read_table(spark, tables_dir, "instruments")),
                           read_table(spark, tables_dir, "daily_bars"))
    stored = documents.publish_document(spark, first, target)
    documents.publish_document(spark, stored.withColumn("lookback", F.lit(21).cast("int")), target)
    return documents.read_document(spark, target)


def scores_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the published document back as one row per sector with its metadata."""
    return reports.document_rows(publish_scores_document(spark, tables_dir))


def scores_page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display table built only from the stored document."""
    return reports.page_rows(publish_scores_document(spark, tables_dir))


def display_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = scoring.sector_scores(universe(read_table(spark, tables_dir, "instruments")),
                                   read_table(spark, tables_dir, "daily_bars"))
    return reports.display_format(scores)


def zscore_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = scoring.sector_scores(universe(read_table(spark, tables_dir, "instruments")),
                                   read_table(spark, tables_dir, "daily_bars"))
    return reports.zscore_bar(scores)


def ticker_return_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    uni = universe(read_table(spark, tables_dir, "instruments"))
    bars = read_table(spark, tables_dir, "daily_bars")
    tickers = uni.select("ticker").distinct()
    return reports.ticker_return_map(tickers, trailing_return(bars, 63, "1y", tickers=tickers))


def parse_lookback(value) -> int:
    """A whole, non-negative number of sessions, refused before any data is read."""
    text = str(value).strip()
    if not text.isdigit():
        raise ValueError(f"lookback must be a whole, non-negative number of sessions, got {value!r}")
    return int(text)


def sector_scores_cli(spark: SparkSession, csv_path: str, bars_path: str, period: str = "1y",
                      lookback="63") -> DataFrame:
    """Score sectors from a fund-list CSV and stored bars; rows in rank order with a position."""
    lb = parse_lookback(lookback)
    uni = universe_scan(spark, csv_path).filter(F.col("ticker").isNotNull())
    bars = spark.read.parquet(bars_path)
    quality.require_checks(quality.input_checks(uni, bars, PUBLISH_CHECKS), PUBLISH_CHECKS)
    scores = scoring.sector_scores(uni, bars, lb, "mean", period)
    from pyspark.sql import Window
    pos = F.row_number().over(Window.orderBy(F.asc_nulls_last("rank"), "sector")).cast("int")
    return scores.select(pos.alias("position"), "sector", "trailing_return", "zscore", "rank")
