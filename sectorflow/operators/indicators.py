"""Technical indicators per ticker and session.

* Window indicators (SMA, momentum, volatility) run on the dense panel of
  the shared calendar with row frames partitioned by ticker; each partition
  holds one row per session, so it is bounded by history length.
* Recursive indicators (EMA, RSI, MACD) cannot be written as window frames
  (each value depends on the previous output), so all of them are computed
  in one grouped pandas pass per ticker over its non-null closes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions import recursive
from sectorflow.functions.columns import safe_ratio_return
from sectorflow.operators.calendar import SessionCalendar, dense_panel

TRADING_DAYS = 252


def _w():
    return Window.partitionBy("ticker").orderBy("session")


def sma_column(n: int):
    """Mean of the last ``n`` closes; NULL unless all ``n`` exist."""
    frame = _w().rowsBetween(1 - n, 0)
    return F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))


def momentum_column(n: int):
    """close / close ``n`` sessions earlier - 1 (NULL if either is missing or the base is 0)."""
    return safe_ratio_return(F.col("close"), F.lag("close", n).over(_w()))


def one_session_return():
    return safe_ratio_return(F.col("close"), F.lag("close", 1).over(_w()))


def volatility_column(n: int, ret_col: str = "ret"):
    """Annualised sample deviation of the last ``n`` returns; NULL unless all exist."""
    frame = _w().rowsBetween(1 - n, 0)
    return F.when(F.count(ret_col).over(frame) == n,
                  F.stddev_samp(ret_col).over(frame) * F.lit(math.sqrt(TRADING_DAYS)))


def sma(panel: DataFrame, n: int = 50) -> DataFrame:
    """``ticker, date, close, sma`` on the dense panel."""
    return panel.select("ticker", "date", "close", sma_column(n).alias("sma"))


def momentum(panel: DataFrame, n: int = 63) -> DataFrame:
    """``ticker, date, momentum``: n-session return without filling or fallback."""
    return panel.select("ticker", "date", momentum_column(n).alias("momentum"))


def volatility(panel: DataFrame, n: int = 63) -> DataFrame:
    """``ticker, date, volatility``: rolling annualised deviation of one-session returns."""
    with_ret = panel.withColumn("ret", one_session_return())
    return with_ret.select("ticker", "date", volatility_column(n).alias("volatility"))


def panel_of(closes: DataFrame, calendar: SessionCalendar, spark: SparkSession,
             tail: int | None = None, tickers: DataFrame | None = None) -> DataFrame:
    """Dense panel of every ticker in ``closes``; ``tail`` keeps only the last sessions.

    ``tickers`` lists them where a cheaper source is at hand than the merged
    closes, such as the bars they come from.

    With ``tail`` the calendar and the closes are both cut before the
    panel is built, so a snapshot never touches the whole history. Tickers
    without a bar in these sessions keep their place in the panel.
    """
    tickers = closes.select("ticker").distinct() if tickers is None else tickers
    if tail is not None:
        dates = calendar.dates[-tail:]
        calendar = SessionCalendar(dates)
        closes = closes.filter(F.col("date") >= F.lit(dates[0])) if dates else closes.limit(0)
    return dense_panel(closes, tickers, calendar, spark)


# --- recursive indicators -------------------------------------------------

def _recursive_schema(emas, rsis, macds) -> str:
    cols = ["ticker string", "date date", "close double"]
    cols += [f"ema_{n} double" for n in emas]
    cols += [f"rsi_{n} double" for n in rsis]
    for f, s, g in macds:
        cols += [f"macd_{f}_{s}_{g} double", f"macd_signal_{f}_{s}_{g} double", f"macd_hist_{f}_{s}_{g} double"]
    return ", ".join(cols)


def recursive_indicators(closes: DataFrame, emas=(20,), rsis=(14,), macds=((12, 26, 9),)) -> DataFrame:
    """EMA, RSI and MACD columns per ticker and date with a non-null close.

    One ``applyInPandas`` pass per ticker computes every requested series;
    gaps in the calendar are skipped, not filled.
    """
    emas, rsis, macds = tuple(emas), tuple(rsis), tuple(tuple(m) for m in macds)
    schema = _recursive_schema(emas, rsis, macds)

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pdf["close"].to_numpy(dtype=float)
        out = {"ticker": pdf["ticker"].to_numpy(), "date": pdf["date"].to_numpy(), "close": x}
        for n in emas:
            out[f"ema_{n}"] = recursive.ema(x, n)
        for n in rsis:
            out[f"rsi_{n}"] = recursive.wilder_rsi(x, n)
        for f, s, g in macds:
            line, sig, hist = recursive.macd(x, f, s, g)
            out[f"macd_{f}_{s}_{g}"] = line
            out[f"macd_signal_{f}_{s}_{g}"] = sig
            out[f"macd_hist_{f}_{s}_{g}"] = hist
        return pd.DataFrame(out)

    usable = closes.filter(F.col("close").isNotNull()).select("ticker", "date", "close")
    result = usable.groupBy("ticker").applyInPandas(per_ticker, schema)
    # NaN from the kernels (RSI before n changes) is reported as NULL.
    value_cols = [c for c in result.columns if c not in ("ticker", "date", "close")]
    return result.select("ticker", "date", "close",
                         *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in value_cols])


def ema(closes: DataFrame, n: int = 20) -> DataFrame:
    out = recursive_indicators(closes, emas=(n,), rsis=(), macds=())
    return out.select("ticker", "date", "close", F.col(f"ema_{n}").alias("ema"))


def rsi(closes: DataFrame, n: int = 14) -> DataFrame:
    out = recursive_indicators(closes, emas=(), rsis=(n,), macds=())
    return out.select("ticker", "date", F.col(f"rsi_{n}").alias("rsi"))


def macd(closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    out = recursive_indicators(closes, emas=(), rsis=(), macds=((fast, slow, signal),))
    key = f"{fast}_{slow}_{signal}"
    return out.select("ticker", "date", F.col(f"macd_{key}").alias("line"),
                      F.col(f"macd_signal_{key}").alias("signal"), F.col(f"macd_hist_{key}").alias("hist"))


SNAPSHOT_KEYS = ("SMA_50", "EMA_20", "RSI_14", "MACD_12_26_9", "MACD_SIGNAL_12_26_9",
                 "MACD_HIST_12_26_9", "MOM_63", "VOL_63", "RET_1")


def indicator_snapshot(closes: DataFrame, calendar: SessionCalendar, spark: SparkSession,
                       tickers: DataFrame | None = None) -> DataFrame:
    """``ticker, as_of, indicators``: the standard indicators at the latest session.

    Window indicators use only the last 64 sessions; the recursive ones need
    each ticker's whole history and are then cut to the as-of date. RET_1
    pads over gaps with the latest earlier close.
    """
    as_of = calendar.last
    tickers = closes.select("ticker").distinct() if tickers is None else tickers
    tail = panel_of(closes, calendar, spark, tail=64, tickers=tickers)
    win = tail.withColumn("ret", one_session_return()).select(
        "ticker", "date",
        sma_column(50).alias("SMA_50"), momentum_column(63).alias("MOM_63"),
        volatility_column(63).alias("VOL_63")).filter(F.col("date") == F.lit(as_of))
    rec = recursive_indicators(closes).filter(F.col("date") == F.lit(as_of)).select(
        "ticker", F.col("ema_20").alias("EMA_20"), F.col("rsi_14").alias("RSI_14"),
        F.col("macd_12_26_9").alias("MACD_12_26_9"),
        F.col("macd_signal_12_26_9").alias("MACD_SIGNAL_12_26_9"),
        F.col("macd_hist_12_26_9").alias("MACD_HIST_12_26_9"))
    prev = calendar.dates[-2] if len(calendar) > 1 else None
    usable = closes.filter(F.col("close").isNotNull() & (F.col("date") <= F.lit(as_of)))
    padded = usable.groupBy("ticker").agg(
        F.max_by("close", "date").alias("p_now"),
        F.max_by(F.when(F.col("date") <= F.lit(prev), F.col("close")),
                 F.when(F.col("date") <= F.lit(prev), F.col("date"))).alias("p_prev"))
    ret1 = padded.select("ticker", safe_ratio_return(F.col("p_now"), F.col("p_prev")).alias("RET_1"))
    # The panel has every ticker.
    joined = win.join(rec, "ticker", "left").join(ret1, "ticker", "left")
    entries = []
    for k in SNAPSHOT_KEYS:
        entries += [F.lit(k), F.nanvl(F.col(k), F.lit(None).cast("double"))]
    return joined.select("ticker", F.lit(as_of).alias("as_of"), F.create_map(*entries).alias("indicators"))


def chart_series(closes: DataFrame, calendar: SessionCalendar, spark: SparkSession,
                 sessions: int = 126, sma_n: int = 50, ema_n: int = 20, tickers: DataFrame | None = None) -> DataFrame:
    """``ticker, points``: the last ``sessions`` sessions with SMA and EMA overlays.

    Overlays are computed on enough history to be defined at the first
    point (SMA) or on the whole history (EMA); each points array has one
    element per session in the range, bounded by ``sessions``.
    """
    dates = calendar.dates[-sessions:]
    if not dates:
        return closes.limit(0).select("ticker", F.array().alias("points"))
    start = dates[0]
    panel = panel_of(closes, calendar, spark, tail=sessions + sma_n - 1, tickers=tickers)
    with_sma = panel.select("ticker", "date", "close", sma_column(sma_n).alias("sma")) \
        .filter(F.col("date") >= F.lit(start))
    rec = recursive_indicators(closes, emas=(ema_n,), rsis=(), macds=()) \
        .filter(F.col("date") >= F.lit(start)).select("ticker", "date", F.col(f"ema_{ema_n}").alias("ema"))
    cells = with_sma.join(rec, ["ticker", "date"], "left")
    point = F.struct(F.col("date"), F.col("close"), F.col("sma").alias(f"sma_{sma_n}"),
                     F.col("ema").alias(f"ema_{ema_n}"))
    return cells.groupBy("ticker").agg(F.sort_array(F.collect_list(point)).alias("points"))
