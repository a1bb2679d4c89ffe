"""Daily vendor bars: current version per key, close choice, range filters.

Deliveries may repeat a bar or revise it later; the row with the latest
``ingested_at`` per ``(ticker, date)`` is the true one. The merge is a hash
aggregate on ``(ticker, date)``, so map-side partial aggregation collapses
repeats before the shuffle and a hot ticker is spread over its dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.columns import month_start, nan_to_null, week_start
from sectorflow.sources.periods import period_start

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
# Intervals of price reads, and the first day of each.
INTERVALS = {"1d": None, "1wk": week_start, "1mo": month_start}
BAR_COLUMNS = ("ticker", "date", *PRICE_COLUMNS, "volume", "ingested_at")


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)``: the values of the latest delivery.

    NaN prices become NULL; everything else is kept as delivered. Columns
    the caller does not use are pruned by the optimizer (each value is its
    own ``max_by`` aggregate).
    """
    values = [c for c in BAR_COLUMNS if c in bars.columns and c not in ("ticker", "date", "ingested_at")]
    aggs = [F.max_by(c, "ingested_at").alias(c) for c in values]
    aggs.append(F.max("ingested_at").alias("ingested_at"))
    merged = bars.groupBy("ticker", "date").agg(*aggs)
    out = [F.col("ticker"), F.col("date")]
    for c in values:
        out.append(nan_to_null(c).alias(c) if c in PRICE_COLUMNS else F.col(c))
    out.append(F.col("ingested_at"))
    return merged.select(*out)


def close_column(bars: DataFrame) -> str:
    """The close the table offers: ``adj_close`` if present, else ``close``.

    The choice is per table, never per row, so an adjusted close that is
    NULL stays NULL even when the raw close is set.
    """
    if "adj_close" in bars.columns:
        return "adj_close"
    if "close" in bars.columns:
        return "close"
    raise ValueError("bar table has neither an adj_close nor a close column")


def close_select(bars: DataFrame) -> DataFrame:
    """Current closes ``ticker, date, close`` from raw deliveries (NaN as NULL)."""
    chosen = close_column(bars)
    latest = bars.groupBy("ticker", "date").agg(F.max_by(chosen, "ingested_at").alias("close")) \
        if "ingested_at" in bars.columns else bars.select("ticker", "date", F.col(chosen).alias("close"))
    return latest.select("ticker", "date", nan_to_null("close").alias("close"))


def latest_date(frame: DataFrame, column: str = "date") -> dt.date | None:
    """The greatest date in ``frame`` (one scalar collected to the driver)."""
    return frame.agg(F.max(column)).first()[0]


def date_range_filter(prices: DataFrame, start: dt.date | str | None = None,
                      end: dt.date | str | None = None) -> DataFrame:
    """Keep ``start <= date < end``; a missing bound leaves that side open."""
    out = prices
    if start is not None:
        out = out.filter(F.col("date") >= F.lit(_as_date(start)))
    if end is not None:
        out = out.filter(F.col("date") < F.lit(_as_date(end)))
    return out


def period_filter(prices: DataFrame, period: str, as_of: dt.date | None = None) -> DataFrame:
    """Keep ``(as_of - period, as_of]``; ``as_of`` defaults to the latest date."""
    if as_of is None:
        as_of = latest_date(prices)
    if as_of is None:
        return prices.limit(0)
    lower = period_start(as_of, period)
    return prices.filter((F.col("date") > F.lit(lower)) & (F.col("date") <= F.lit(as_of)))


def price_scan(bars: DataFrame, tickers, period: str | None = None,
               start=None, end=None, as_of: dt.date | None = None, interval: str = "1d") -> DataFrame:
    """Stored closes for some tickers and a period or bounds.

    ``interval`` is ``1d``, ``1wk`` or ``1mo``. Weeks and months are dated by
    their first day and have the close of their latest row, even a NULL one.

    ``tickers`` is a list of symbols or a one-column DataFrame of them (or
    None for every ticker); a DataFrame is applied as a semi join so the
    list can be as large as the market. A period overrides explicit bounds.
    An empty list gives an empty result with the price schema.
    """
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {', '.join(INTERVALS)}, not {interval!r}")
    prices = close_select(bars)
    if period is not None:
        if as_of is None:
            as_of = latest_date(bars)
        prices = period_filter(prices, period, as_of)
    else:
        prices = date_range_filter(prices, start, end)
    if isinstance(tickers, DataFrame):
        wanted = tickers.select(F.col(tickers.columns[0]).alias("ticker")).dropna().distinct()
        prices = prices.join(wanted, "ticker", "left_semi")
    elif tickers is not None:
        tickers = [t for t in dict.fromkeys(tickers) if t is not None]
        prices = prices.filter(F.col("ticker").isin(tickers)) if tickers else prices.limit(0)
    if INTERVALS[interval] is None:
        return prices
    first_day = INTERVALS[interval]("date")
    return prices.groupBy("ticker", first_day.alias("start")).agg(F.max_by("close", "date").alias("close")) \
        .select("ticker", F.col("start").alias("date"), "close")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
