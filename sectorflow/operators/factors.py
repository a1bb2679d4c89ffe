"""Multi-factor scores: momentum, acceleration, volatility and value, z-scored per cross-section.

Two stages keep the shuffles to a minimum:

1. ``raw_factors``: per-ticker windows on the dense panel (one sort by
   ticker and session) give each ticker's own factor values.
2. ``cross_section``: windows partitioned by a cross-section key (the
   session for market-wide scores, a request id for ad-hoc baskets) give
   z-scores, the weighted score, its dispersion and the confidence.

Raw values never depend on which tickers they are compared with, so one
raw table serves every cross-section.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import price_return, safe_ratio_return, zscore
from sectorflow.operators.calendar import SessionCalendar, dense_panel
from sectorflow.operators.indicators import momentum_column, one_session_return, volatility_column
from sectorflow.sources.fundamentals import fundamentals_asof
from sectorflow.sources.universe import normalized_instruments

# Sessions in 3, 6 and 12 months, the acceleration gap and a trading year.
M3, M6, M12 = 63, 126, 252
YEAR = 252
# Sessions a ticker's own windows reach back for any factor at one date.
LOOKBEHIND = max(M12, M3 + M3, YEAR) + 1


@dataclass(frozen=True)
class Weights:
    """Composite-score weights of momentum, acceleration, volatility and value."""

    momentum: float = 0.5
    accel: float = 0.2
    vol: float = 0.2
    value: float = 0.1


def sector_tickers(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct tickers listed at least once with type exactly ``sector`` and having bars."""
    listed = normalized_instruments(instruments).filter(
        F.col("ticker").isNotNull() & (F.col("type") == "sector")).select("ticker").distinct()
    # Bars shrink to their distinct tickers in each task before any shuffle.
    return listed.join(bars.select("ticker").distinct(), "ticker", "left_semi")


def ticker_sectors(instruments: DataFrame) -> DataFrame:
    """``ticker, sector``: the smallest non-null sector among a ticker's sector-type rows."""
    listed = normalized_instruments(instruments).filter(
        F.col("ticker").isNotNull() & (F.col("type") == "sector"))
    return listed.groupBy("ticker").agg(F.min("sector").alias("sector"))


def raw_factors(closes: DataFrame, tickers: DataFrame, calendar: SessionCalendar, spark: SparkSession,
                fundamentals: DataFrame | None = None, price_keys: DataFrame | None = None,
                tail: int | None = None, keep_dates: DataFrame | None = None, ahead: int | None = None) -> DataFrame:
    """Per ticker and session: close, m3, m6, m12, accel, vol63, vol21, closes in the last year, value.

    ``ahead`` adds the return over so many sessions after each one, as ``ahead``.

    ``tail`` limits the panel to the last sessions needed for values at the
    latest of them (use ``LOOKBEHIND``), so a snapshot does not process the
    whole history. ``keep_dates`` (a ``date`` column, at most one row per
    session) keeps only those sessions in the result; the trailing windows
    still see the whole history, but the factor-data lookup runs only for
    the kept sessions. ``value`` is the ``value`` factor known on the date
    for price rows (``price_keys``), NULL elsewhere.
    """
    if tail is not None:
        calendar = SessionCalendar(calendar.dates[-tail:])
        if calendar.dates:
            closes = closes.filter(F.col("date") >= F.lit(calendar.dates[0]))
    panel = dense_panel(closes, tickers, calendar, spark)
    w = Window.partitionBy("ticker").orderBy("session")
    year = w.rowsBetween(1 - YEAR, 0)
    staged = panel.withColumn("ret", one_session_return()).withColumn("m3", momentum_column(M3))
    raw = staged.select(
        "ticker", "date", "session", "close", "m3",
        momentum_column(M6).alias("m6"), momentum_column(M12).alias("m12"),
        (F.col("m3") - F.lag("m3", M3).over(w)).alias("accel"),
        volatility_column(M3).alias("vol63"), volatility_column(21).alias("vol21"),
        F.count("close").over(year).alias("closes_year"),
        *([] if ahead is None else [price_return(F.lead("close", ahead).over(w), F.col("close")).alias("ahead")]))
    if keep_dates is not None:
        keep_dates = F.broadcast(keep_dates.select("date").distinct())
        raw = raw.join(keep_dates, "date", "left_semi")
    if fundamentals is None:
        return raw.withColumn("value", F.lit(None).cast("double"))
    keys = price_keys if price_keys is not None else closes
    if tail is not None and calendar.dates:
        keys = keys.filter(F.col("date") >= F.lit(calendar.dates[0]))
    if keep_dates is not None:
        keys = keys.join(keep_dates, "date", "left_semi")
    known = fundamentals_asof(keys.join(tickers, "ticker", "left_semi"), fundamentals) \
        .filter(F.col("factor") == "value").select("ticker", "date", F.col("value"))
    return raw.join(known, ["ticker", "date"], "left")


def _z(col: str, w) -> Column:
    c = F.col(col)
    return zscore(c, F.avg(c).over(w), F.stddev_pop(c).over(w), zero_nulls=False)


def _mean_of(*cols: str) -> Column:
    present = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))
    return F.when(present > 0, total / present)


def cross_section(raw: DataFrame, keys=("date",), weights: Weights | Column | None = None) -> DataFrame:
    """Z-scores, composite score and confidence within each cross-section ``keys``.

    ``weights`` is a ``Weights`` (same for all rows) or None for the
    defaults; per-row weights can be supplied as columns ``w_momentum``,
    ``w_accel``, ``w_vol``, ``w_value`` on ``raw`` by passing ``weights="columns"``.
    Adds z3, z6, z12, momentum_z, accel_z, vol_z, value_z, the four
    contributions, score, dispersion s and confidence.
    """
    w = Window.partitionBy(*keys)
    zs = raw.select(
        "*", _z("m3", w).alias("z3"), _z("m6", w).alias("z6"), _z("m12", w).alias("z12"),
        _z("accel", w).alias("accel_z"), _z("vol63", w).alias("vol_z"), _z("value", w).alias("value_z"))
    zs = zs.withColumn("momentum_z", _mean_of("z3", "z6", "z12"))
    if weights == "columns":
        wm, wa, wv, wf = (F.col("w_momentum"), F.col("w_accel"), F.col("w_vol"), F.col("w_value"))
    else:
        wts = weights or Weights()
        wm, wa, wv, wf = (F.lit(wts.momentum), F.lit(wts.accel), F.lit(wts.vol), F.lit(wts.value))
    contrib = zs.select(
        "*",
        (wm * F.col("momentum_z")).alias("c_momentum"),
        (wa * F.coalesce(F.col("accel_z"), F.lit(0.0))).alias("c_accel"),
        (-wv * F.coalesce(F.col("vol_z"), F.lit(0.0))).alias("c_vol"),
        (wf * F.coalesce(F.col("value_z"), F.lit(0.0))).alias("c_value"))
    scored = contrib.withColumn("score", F.col("c_momentum") + F.col("c_accel") + F.col("c_vol") + F.col("c_value"))
    scored = scored.withColumn("s", F.stddev_pop("score").over(w))
    c = F.col("closes_year") / F.lit(float(YEAR))
    inner = c * F.col("s") / (F.lit(1.0) + F.col("s")) / (F.lit(1.0) + F.col("vol21"))
    confidence = F.when(F.col("score").isNull() | F.col("s").isNull() | F.col("vol21").isNull(), F.lit(0.0)) \
        .otherwise(F.cbrt(inner))
    return scored.withColumn("confidence", confidence).withColumn(
        "weight_breakdown", F.struct(F.col("c_momentum").alias("momentum"), F.col("c_accel").alias("accel"),
                                     F.col("c_vol").alias("vol"), F.col("c_value").alias("value")))


def momentum_zscores(scored: DataFrame) -> DataFrame:
    return scored.select("ticker", "date", "z3", "z6", "z12", "momentum_z")


def acceleration(scored: DataFrame) -> DataFrame:
    return scored.select("ticker", "date", "accel", "accel_z")


def composite_score(scored: DataFrame) -> DataFrame:
    return scored.select("ticker", "date", "score", "weight_breakdown")


def confidence(scored: DataFrame) -> DataFrame:
    return scored.select("ticker", "date", "confidence")


def rank_scores(frame: DataFrame, keys=()) -> DataFrame:
    """Add ``rank``: 1 + tickers with a strictly greater score; NULL scores rank N + 1."""
    from sectorflow.functions.columns import rank_desc_nulls_last
    return frame.withColumn("rank", rank_desc_nulls_last(F.col("score"), Window.partitionBy(*keys)))


TERMS = ("momentum", "accel", "vol", "value")


def score_reasons(rankings: DataFrame, recent: DataFrame) -> DataFrame:
    """Factor attribution of each scored fund in a concise and a detailed tone.

    ``recent`` holds ``ticker, recent_return``. Terms are ordered by absolute
    contribution (largest first), then by name; the explanation is text
    built from the top term and its direction.
    """
    scored = rankings.filter(F.col("score").isNotNull())
    pairs = F.array(*[F.struct(F.lit(t).alias("name"), F.col(f"weight_breakdown.{t}").alias("v")) for t in TERMS])
    ordered = F.array_sort(pairs, lambda a, b: F.when(F.abs(a["v"]) > F.abs(b["v"]), -1)
                           .when(F.abs(a["v"]) < F.abs(b["v"]), 1)
                           .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0))
    base = scored.join(recent, "ticker", "left").select("ticker", "sector", "score", ordered.alias("ordered"),
                                                        "recent_return")
    top = F.col("ordered")[0]
    sign = F.signum(top["v"]).cast("int")
    base = base.withColumn("top_term", top["name"]).withColumn("top_sign", sign)
    tones = base.withColumn("tone", F.explode(F.array(F.lit("concise"), F.lit("detailed"))))
    detailed = F.col("tone") == "detailed"
    terms = F.when(detailed, F.transform("ordered", lambda x: x["name"])).otherwise(F.array(top["name"]))
    direction = F.when(F.col("top_sign") > 0, F.lit("raised")).when(F.col("top_sign") < 0, F.lit("lowered")) \
        .otherwise(F.lit("did not move"))
    concise_text = F.format_string("%s: %s %s the score most.", F.col("ticker"), F.col("top_term"), direction)
    parts = F.array_join(F.transform("ordered", lambda x: F.format_string("%s %+.3f", x["name"], x["v"])), ", ")
    recent_text = F.when(F.col("recent_return").isNull(), F.lit("recent return unavailable")) \
        .otherwise(F.format_string("%.2f%% over the last 21 sessions", F.col("recent_return") * 100))
    detailed_text = F.format_string("%s scores %.3f: %s %s it most (contributions: %s); %s.",
                                    F.col("ticker"), F.col("score"), F.col("top_term"), direction, parts, recent_text)
    return tones.select(
        "ticker", "tone", terms.alias("terms"), "top_term", "top_sign",
        F.when(detailed, F.col("recent_return")).alias("recent_return"),
        F.when(detailed, detailed_text).otherwise(concise_text).alias("explanation"))


def recent_return(closes: DataFrame, calendar: SessionCalendar, sessions: int = 21,
                  as_of=None) -> DataFrame:
    """``ticker, recent_return``: close at the as-of session over the close ``sessions`` earlier, minus 1."""
    dates = calendar.up_to(as_of) if as_of is not None else calendar.dates
    if len(dates) <= sessions:
        return closes.select("ticker").distinct().withColumn("recent_return", F.lit(None).cast("double"))
    latest, base = dates[-1], dates[-1 - sessions]
    picked = closes.filter(F.col("date").isin(latest, base)).groupBy("ticker").agg(
        F.max(F.when(F.col("date") == F.lit(latest), F.col("close"))).alias("hi"),
        F.max(F.when(F.col("date") == F.lit(base), F.col("close"))).alias("lo"))
    return picked.select("ticker", safe_ratio_return(F.col("hi"), F.col("lo")).alias("recent_return"))
