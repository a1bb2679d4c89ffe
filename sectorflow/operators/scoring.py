"""Sector scores: aggregate fund returns by sector, z-score and rank across sectors.

Plan shape: per-ticker returns (one shuffle on ticker) -> join with the fund
list -> aggregate by sector -> windows over the sector table. Sector tables
hold one row per sector (or per sector and as-of date), so their windows are
small; where several as-of dates or lookbacks are scored at once, windows are
partitioned by that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import price_return, rank_desc_nulls_last, zscore
from sectorflow.operators.calendar import SessionCalendar, check_lookback
from sectorflow.operators.returns import trailing_return
from sectorflow.sources.bars import close_column
from sectorflow.sources.universe import sector_filter

AGGS = ("mean", "median")


def check_aggregate(agg: str) -> None:
    if agg not in AGGS:
        raise ValueError(f"sectors are aggregated by one of {', '.join(AGGS)}, not {agg!r}")


def universe_returns(universe_rows: DataFrame, returns: DataFrame) -> DataFrame:
    """Every fund-list row with its ticker's trailing return (NULL when unpriced)."""
    return universe_rows.join(returns, "ticker", "left") \
        .select("ticker", "name", "sector", "type", "trailing_return")


def scored_rows(universe_rows: DataFrame, returns: DataFrame, keys=()) -> DataFrame:
    """Sector-type fund rows with a non-null sector, joined to returns on ticker (and keys)."""
    rows = sector_filter(universe_rows).filter(F.col("sector").isNotNull())
    return rows.join(returns, [*keys, "ticker"], "left")


def sector_aggregate(rows: DataFrame, agg: str = "mean", keys=()) -> DataFrame:
    """Mean or exact median of the non-null returns per sector (and keys)."""
    check_aggregate(agg)
    fn = F.avg if agg == "mean" else F.median
    return rows.groupBy(*keys, "sector").agg(fn("trailing_return").alias("trailing_return"))


def approx_sector_median(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per sector with a bounded rank error, plus the exact count.

    ``percentile_approx`` keeps a fixed-size sketch per group (partial
    aggregation merges sketches), so memory does not grow with the sector's
    size; its rank error is at most ``m / accuracy``.
    """
    return rows.groupBy("sector").agg(
        F.percentile_approx("trailing_return", 0.5, accuracy).alias("trailing_return"),
        F.count("trailing_return").alias("n"))


def sector_moments(sectors: DataFrame) -> DataFrame:
    """One row: sectors, n non-null, mu and population sigma of sector returns."""
    return sectors.agg(
        F.count(F.lit(1)).alias("sectors"),
        F.count("trailing_return").alias("n"),
        F.avg("trailing_return").alias("mu"),
        F.stddev_pop("trailing_return").alias("sigma"))


def with_zscore(sectors: DataFrame, keys=()) -> DataFrame:
    """Add ``zscore``; a degenerate spread gives 0.0 to every sector."""
    w = Window.partitionBy(*keys)
    r = F.col("trailing_return")
    return sectors.withColumn(
        "zscore", zscore(r, F.avg(r).over(w), F.stddev_pop(r).over(w), zero_nulls=True))


def with_rank(sectors: DataFrame, keys=()) -> DataFrame:
    """Add ``rank``: best first, ties share the lowest rank, NULL returns rank N + 1."""
    return sectors.withColumn("rank", rank_desc_nulls_last(F.col("trailing_return"), Window.partitionBy(*keys)))


def score_sectors(universe_rows: DataFrame, returns: DataFrame, agg: str = "mean", keys=()) -> DataFrame:
    """Sector table ``[keys], sector, trailing_return, zscore, rank`` from ticker returns."""
    rows = scored_rows(universe_rows, returns)
    sectors = sector_aggregate(rows, agg, keys)
    return with_rank(with_zscore(sectors, keys), keys) \
        .select(*keys, "sector", "trailing_return", "zscore", "rank")


def sector_scores(universe_rows: DataFrame, bars: DataFrame, lookback: int = 63, agg: str = "mean",
                  period: str | None = "1y", as_of: dt.date | None = None,
                  calendar: SessionCalendar | None = None) -> DataFrame:
    """Flagship: rank sectors by the mean (or median) trailing return of their sector funds.

    Sorted by rank, then sector.
    """
    check_aggregate(agg)
    returns = trailing_return(bars, lookback, period, as_of, calendar,
                              tickers=universe_rows.select("ticker"))
    return score_sectors(universe_rows, returns, agg).orderBy("rank", "sector")


def _anchor_table(spark: SparkSession, pairs: list[tuple]) -> DataFrame:
    """``key, role, date`` rows for (key, base, latest) triples; bounded by the calendar."""
    rows = []
    for key, base, latest in pairs:
        rows.append((key, "lo", base))
        rows.append((key, "hi", latest))
    return spark.createDataFrame(rows, "key string, role string, date date")


def multi_anchor_returns(bars: DataFrame, anchors: DataFrame, key_col: str, key_type: str) -> DataFrame:
    """Trailing returns for many anchor pairs at once: ``key, ticker, trailing_return``.

    ``anchors`` (key, role, date) is small (two rows per key); it is
    broadcast into a join with the bars of the anchor dates only. Every
    ticker is returned for every key, NULL where an anchor close is missing.
    """
    chosen = close_column(bars)
    anchor_dates = [r[0] for r in anchors.select("date").distinct().collect()]
    px = bars.filter(F.col("date").isin(anchor_dates)).select(
        "ticker", "date", F.col(chosen).cast("double").alias("px"), "ingested_at")
    latest = px.groupBy("ticker", "date").agg(F.max_by("px", "ingested_at").alias("px"))
    tagged = latest.join(F.broadcast(anchors), "date")
    per = tagged.groupBy("key", "ticker").agg(
        F.max(F.when(F.col("role") == "hi", F.col("px"))).alias("hi"),
        F.max(F.when(F.col("role") == "lo", F.col("px"))).alias("lo"),
        F.count(F.when(F.col("role") == "hi", 1)).alias("has_hi"),
        F.count(F.when(F.col("role") == "lo", 1)).alias("has_lo"))
    return per.select(
        F.col("key").cast(key_type).alias(key_col), "ticker",
        F.when((F.col("has_hi") > 0) & (F.col("has_lo") > 0),
               price_return(F.col("hi"), F.col("lo"))).alias("trailing_return"))


def scores_by_key(spark: SparkSession, universe_rows: DataFrame, returns: DataFrame, keys: list[str],
                  agg: str = "mean") -> DataFrame:
    """Sector rows ``key, sector, trailing_return, zscore, rank`` for returns ``key, ticker, trailing_return``.

    Every key scores every listed sector, also those without any return. Only
    the distinct sectors are repeated for each key, not the fund list.
    """
    rows = sector_filter(universe_rows).filter(F.col("sector").isNotNull()).select("ticker", "sector")
    found = sector_aggregate(rows.join(returns, "ticker"), agg, ("key",))
    sectors = rows.agg(F.collect_set("sector"))
    every = spark.createDataFrame([(k,) for k in keys], "key string").withColumn("sectors", sectors.scalar())
    listed = every.select("key", F.explode("sectors").alias("sector")).join(found, ["key", "sector"], "left")
    return with_rank(with_zscore(listed, ("key",)), ("key",)).select("key", "sector", "trailing_return", "zscore", "rank")


def keyed_returns(spark: SparkSession, bars: DataFrame, calendar: SessionCalendar, specs,
                  period: str | None = "1y") -> DataFrame:
    """Trailing returns for many ``(key, as_of, lookback)`` specs in one pass.

    Returns ``key, ticker, trailing_return`` (key as a string). Only bars of
    anchor dates are read; the anchor table has two rows per spec.
    """
    pairs = []
    for key, as_of, lookback in specs:
        check_lookback(lookback)
        anchors = calendar.anchors(lookback, period, as_of)
        if anchors:
            pairs.append((str(key), anchors[0], anchors[1]))
    return multi_anchor_returns(bars, _anchor_table(spark, pairs), "key", "string"), [p[0] for p in pairs]


def keyed_sector_scores(spark: SparkSession, universe_rows: DataFrame, bars: DataFrame,
                        calendar: SessionCalendar, specs, agg: str = "mean",
                        period: str | None = "1y") -> tuple[DataFrame, DataFrame]:
    """Sector scores for many ``(key, as_of, lookback)`` specs in one job.

    Returns ``(returns, scores)``: ticker returns ``key, ticker,
    trailing_return`` and sector rows ``key, sector, trailing_return,
    zscore, rank`` with z-scores and ranks computed within each key.
    """
    returns, keys = keyed_returns(spark, bars, calendar, specs, period)
    return returns, scores_by_key(spark, universe_rows, returns, keys, agg)


def lookback_sweep(spark: SparkSession, universe_rows: DataFrame, bars: DataFrame,
                   lookbacks=(21, 63, 126, 252), agg: str = "mean", period: str | None = "1y",
                   calendar: SessionCalendar | None = None) -> DataFrame:
    """Sector scores for several lookbacks in one job; z-scores and ranks per lookback."""
    calendar = calendar or SessionCalendar.from_bars(bars)
    specs = [(lb, None, lb) for lb in lookbacks]
    _, scores = keyed_sector_scores(spark, universe_rows, bars, calendar, specs, agg, period)
    return scores.select(F.col("key").cast("int").alias("lookback"), "sector", "trailing_return", "zscore", "rank")


def week_end_sessions(calendar: SessionCalendar) -> list[dt.date]:
    """The last session of every Monday-start calendar week."""
    out = []
    for i, d in enumerate(calendar.dates):
        nxt = calendar.dates[i + 1] if i + 1 < len(calendar.dates) else None
        if nxt is None or nxt.isocalendar()[:2] != d.isocalendar()[:2]:
            out.append(d)
    return out


def score_history(spark: SparkSession, universe_rows: DataFrame, bars: DataFrame,
                  as_of_dates: list[dt.date] | None = None, lookback: int = 63, agg: str = "mean",
                  period: str | None = "1y", calendar: SessionCalendar | None = None) -> DataFrame:
    """The flagship as of many dates in one job: ``as_of, sector, trailing_return, zscore, rank``.

    Defaults to the last session of every week. For an as-of date A only
    sessions up to A count (A plays the latest date), using the final,
    corrected bars.
    """
    check_lookback(lookback)
    calendar = calendar or SessionCalendar.from_bars(bars)
    if as_of_dates is None:
        as_of_dates = week_end_sessions(calendar)
    specs = [(a.isoformat(), a, lookback) for a in as_of_dates]
    _, scores = keyed_sector_scores(spark, universe_rows, bars, calendar, specs, agg, period)
    return scores.select(F.col("key").cast("date").alias("as_of"), "sector", "trailing_return", "zscore", "rank")
