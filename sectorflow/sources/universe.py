"""The hand-kept fund list: ``ticker, name, sector, type`` as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import normalize_ticker

UNIVERSE_COLUMNS = ("ticker", "name", "sector", "type")


def require_columns(columns, required=UNIVERSE_COLUMNS) -> None:
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"fund list lacks required column(s): {', '.join(missing)}")


def universe_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a fund-list CSV as text.

    Header names are trimmed and must include the four scoring columns
    (matched case-sensitively); other columns are dropped. Every field is
    text and only an empty field is NULL, so tokens such as ``NA`` stay
    ordinary symbols. Tickers are normalised; rows whose ticker becomes
    empty are kept with a NULL ticker.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", True).option("escape", '"')
           .option("encoding", "UTF-8").csv(path))
    trimmed = [c.strip() for c in raw.columns]
    require_columns(trimmed)
    named = raw.toDF(*trimmed)
    return named.select(normalize_ticker("ticker").alias("ticker"), "name", "sector", "type")


def normalized_instruments(instruments: DataFrame) -> DataFrame:
    """Every listed row with a normalised ticker (NULL when empty), repeats kept."""
    require_columns(instruments.columns)
    return instruments.select(normalize_ticker("ticker").alias("ticker"), "name", "sector", "type")


def universe(instruments: DataFrame) -> DataFrame:
    """Scoring universe: normalised listed rows without an empty or NULL ticker."""
    return normalized_instruments(instruments).filter(F.col("ticker").isNotNull())


def universe_tickers(instruments: DataFrame) -> DataFrame:
    """Distinct normalised universe tickers."""
    return universe(instruments).select("ticker").distinct()


def ticker_normalize(instruments: DataFrame) -> DataFrame:
    """``raw, ticker`` for every listed row: the stored symbol and its normal form."""
    return instruments.select(F.col("ticker").alias("raw"), normalize_ticker("ticker").alias("ticker"))


def sector_filter(universe_rows: DataFrame) -> DataFrame:
    """Rows whose type is exactly ``sector`` (benchmarks and odd spellings excluded)."""
    return universe_rows.filter(F.col("type") == F.lit("sector"))
