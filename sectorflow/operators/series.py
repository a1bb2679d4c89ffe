"""Per-ticker ordered series for charts and API answers.

Each series array is bounded by the requested date range (one element per
session at most), so it fits in one row whatever the size of the market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ohlcv_series(current: DataFrame, tickers: DataFrame, start=None, end=None) -> DataFrame:
    """``ticker, data``: each requested ticker's bars in ``[start, end)``, date-ordered."""
    bars = current
    if start is not None:
        bars = bars.filter(F.col("date") >= F.lit(start))
    if end is not None:
        bars = bars.filter(F.col("date") < F.lit(end))
    bars = bars.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    point = F.struct("date", "open", "high", "low", "close", F.col("volume").cast("bigint").alias("volume"))
    return bars.groupBy("ticker").agg(F.sort_array(F.collect_list(point)).alias("data"))
