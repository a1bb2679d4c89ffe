"""Trailing returns on the shared calendar, and one-session returns.

The trailing return reads only the two anchor sessions: the anchors are
found on the (small) calendar first and then pushed into the bar scan as a
literal date filter, so the bulk of history is never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import price_return, safe_ratio_return
from sectorflow.operators.calendar import SessionCalendar, check_lookback, dense_panel
from sectorflow.sources.bars import close_column


def anchored_returns(bars: DataFrame, base: dt.date | None, latest: dt.date | None,
                     tickers: DataFrame | None = None) -> DataFrame:
    """``ticker, trailing_return`` = close(latest) / close(base) - 1.

    Each close is the latest delivery's value on that date; a ticker without
    a bar, or with a NULL, NaN or zero close at either anchor, gets NULL.
    The rows are every distinct ticker in ``bars`` (or in ``tickers`` when
    given). One shuffle: the anchor rows and the ticker-only rows are
    unioned and folded per ticker with partial aggregation.
    """
    chosen = close_column(bars)
    if tickers is None:
        tickers = bars.select("ticker")
    ticker_rows = tickers.select(
        "ticker", F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("px"), F.lit(None).cast("timestamp").alias("ingested_at"))
    if base is None or latest is None:
        anchor_rows = ticker_rows.limit(0)
    else:
        anchor_rows = bars.filter(F.col("date").isin(base, latest)).select(
            "ticker", "date", F.col(chosen).cast("double").alias("px"), "ingested_at")
    rows = ticker_rows.unionByName(anchor_rows)
    is_hi = F.col("date") == F.lit(latest)
    is_lo = F.col("date") == F.lit(base)
    per_ticker = rows.groupBy("ticker").agg(
        F.max_by(F.when(is_hi, F.col("px")), F.when(is_hi, F.col("ingested_at"))).alias("hi"),
        F.max_by(F.when(is_lo, F.col("px")), F.when(is_lo, F.col("ingested_at"))).alias("lo"))
    return per_ticker.select(
        "ticker", price_return(F.col("hi"), F.col("lo")).alias("trailing_return"))


def trailing_return(bars: DataFrame, lookback: int = 63, period: str | None = "1y",
                    as_of: dt.date | None = None, calendar: SessionCalendar | None = None,
                    tickers: DataFrame | None = None) -> DataFrame:
    """Trailing return of every ticker over ``lookback`` shared sessions.

    Sessions are the distinct bar dates in ``(as_of - period, as_of]``; with
    no more than ``lookback`` of them the first session is the base.
    """
    check_lookback(lookback)
    calendar = calendar or SessionCalendar.from_bars(bars)
    anchors = calendar.anchors(lookback, period, as_of)
    base, latest = anchors if anchors else (None, None)
    return anchored_returns(bars, base, latest, tickers)


def trailing_return_in_window(bars: DataFrame, lookback: int, period: str | None = "1y",
                              as_of: dt.date | None = None,
                              calendar: SessionCalendar | None = None) -> DataFrame:
    """Trailing returns of the tickers that have a bar inside the period window."""
    calendar = calendar or SessionCalendar.from_bars(bars)
    sessions = calendar.window(period, as_of)
    if not sessions:
        return anchored_returns(bars, None, None).limit(0)
    in_window = bars.filter((F.col("date") >= F.lit(sessions[0])) & (F.col("date") <= F.lit(sessions[-1])))
    return trailing_return(bars, lookback, period, as_of, calendar, tickers=in_window.select("ticker"))


def simple_returns(closes: DataFrame, tickers: DataFrame, calendar: SessionCalendar,
                   spark: SparkSession, fill: str | None = "pad") -> DataFrame:
    """One-session returns per ticker on the shared calendar.

    ``fill="pad"`` carries the last non-null close over gaps, so a gap
    returns 0; ``fill=None`` uses each session's own close. Sessions on
    which every ticker's return is NULL are dropped (the first one always
    is). Windows are per ticker over at most one row per session.
    """
    if fill not in ("pad", None):
        raise ValueError("fill must be 'pad' or None")
    panel = dense_panel(closes, tickers, calendar, spark)
    w = Window.partitionBy("ticker").orderBy("session")
    if fill == "pad":
        price = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    else:
        price = F.col("close")
    with_p = panel.withColumn("p", price)
    rets = with_p.select("ticker", "date", safe_ratio_return(F.col("p"), F.lag("p").over(w)).alias("ret"))
    live = rets.groupBy("date").agg(F.count("ret").alias("n")).filter(F.col("n") > 0).select("date")
    return rets.join(live, "date", "left_semi").select("ticker", "date", "ret")
