"""Wide and long price layouts.

The long layout (``ticker, date, close``) is the working form everywhere;
the date-by-ticker matrix exists only for export to tools that want it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_matrix(closes: DataFrame, tickers: list[str]) -> DataFrame:
    """``date`` plus one close column per requested ticker, in request order.

    Every distinct date of ``closes`` gets a row; unknown tickers give
    all-NULL columns. The pivot values are given explicitly, so Spark does
    not scan for them, and the matrix width is the request's length.
    """
    tickers = list(dict.fromkeys(tickers))
    dates = closes.select("date").distinct()
    wanted = closes.filter(F.col("ticker").isin(tickers)) if tickers else closes.limit(0)
    pivoted = wanted.groupBy("date").pivot("ticker", tickers).agg(F.first("close"))
    out = dates.join(pivoted, "date", "left")
    return out.select("date", *[F.col(f"`{t}`").cast("double").alias(t) for t in tickers]).orderBy("date")


def wide_to_long(matrix: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Long ``ticker, date, close`` rows from a matrix, one per cell, NULL cells kept.

    Ticker columns are every column but ``date``. A single-column input
    named ``close`` (one ticker's series) takes the first requested symbol.
    """
    value_cols = [c for c in matrix.columns if c != "date"]
    if value_cols == ["close"]:
        if not tickers:
            raise ValueError("a single-ticker series needs the requested symbol")
        return matrix.select(F.lit(tickers[0]).alias("ticker"), "date", F.col("close").cast("double"))
    long = matrix.unpivot("date", [F.col(f"`{c}`").cast("double").alias(c) for c in value_cols], "ticker", "close")
    return long.select("ticker", "date", "close")
