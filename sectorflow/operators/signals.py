"""What the weekly sector scores were worth: later returns, revisions, and who led for how long.

As-of dates, horizons and anchors come from the session calendar, so tables of
them are bounded by the length of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import correlation, price_return
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.scoring import multi_anchor_returns, scores_by_key, sector_aggregate, week_end_sessions
from sectorflow.sources.bars import close_column
from sectorflow.sources.universe import sector_filter

HORIZONS = (5, 21, 63)
# Sectors on each side of the leader-laggard spread.
SIDE = 3
_DAY = 86_400_000_000


def leadership_spells(history: DataFrame, as_of_dates: list[dt.date], spark: SparkSession, best: int = 3) -> DataFrame:
    """``sector, first_as_of, last_as_of, weeks, best_rank, ongoing`` per unbroken stay among the leaders.

    ``history`` has ``as_of, sector, trailing_return, rank``. A sector leads at
    an as-of date if it has a return and a rank up to ``best``. Dates are
    neighbours when they stand next to each other in ``as_of_dates``, however
    many days lie between them.
    """
    places = spark.createDataFrame([(d, i) for i, d in enumerate(sorted(as_of_dates))], "as_of date, place int")
    leads = history.filter(F.col("trailing_return").isNotNull() & (F.col("rank") <= best)).join(F.broadcast(places), "as_of")
    # Within a spell, place and row number grow together.
    number = F.row_number().over(Window.partitionBy("sector").orderBy("place"))
    spells = leads.withColumn("spell", F.col("place") - number).groupBy("sector", "spell").agg(
        F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"),
        F.count(F.lit(1)).alias("weeks"), F.min("rank").alias("best_rank"))
    latest = F.lit(max(as_of_dates, default=None)).cast("date")
    return spells.select("sector", "first_as_of", "last_as_of", "weeks", "best_rank", (F.col("last_as_of") == latest).alias("ongoing"))


def _average_rank(column: str, *keys: str) -> Column:
    """Rank from the lowest value up; equal values share their average rank."""
    below = F.rank().over(Window.partitionBy(*keys).orderBy(column))
    return below + (F.count(F.lit(1)).over(Window.partitionBy(*keys, column)) - 1) / 2


def signal_evaluation(spark: SparkSession, universe_rows: DataFrame, bars: DataFrame, history: DataFrame,
                      calendar: SessionCalendar, horizons=HORIZONS) -> DataFrame:
    """``as_of, horizon, sectors, rank_ic, spread``: did higher scores go with higher later returns?

    ``history`` has ``as_of, sector, trailing_return``. A sector's later return
    is the mean of its funds' over ``horizon`` sessions. ``rank_ic`` correlates
    the two rankings; ``spread`` is the mean later return of the three highest
    scores less that of the three lowest, with equal scores in order of name.
    """
    place = {d: i for i, d in enumerate(calendar.dates)}
    pairs = [(f"{a}|{h}", a, h, calendar.dates[place[a] + h])
             for a in week_end_sessions(calendar) for h in horizons if place[a] + h < len(calendar)]
    tested = spark.createDataFrame([p[:3] for p in pairs], "key string, as_of date, horizon int")
    anchors = spark.createDataFrame([(k, role, d) for k, a, _, b in pairs for role, d in (("lo", a), ("hi", b))],
                                    "key string, role string, date date")
    funds = sector_filter(universe_rows).filter(F.col("sector").isNotNull()).select("ticker", "sector")
    later = sector_aggregate(funds.join(multi_anchor_returns(bars, anchors, "key", "string"), "ticker"), "mean", ("key",))
    later = later.withColumnRenamed("trailing_return", "later").join(F.broadcast(tested), "key")
    both = later.join(history.select("as_of", "sector", F.col("trailing_return").alias("signal")), ["as_of", "sector"])
    both = both.filter("later is not null and signal is not null").select(
        "key", "sector", "signal", "later", _average_rank("signal", "key").alias("by_signal"), _average_rank("later", "key").alias("by_later"))

    differ = (F.min("signal") < F.max("signal")) & (F.min("later") < F.max("later"))
    # One element per sector.
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("signal")).alias("down"), "sector", "later")))
    mean = lambda part: F.aggregate(part, F.lit(0.0), lambda total, x: total + x["later"]) / SIDE
    found = both.groupBy("key").agg(
        F.count(F.lit(1)).alias("sectors"), F.when(differ, correlation("by_signal", "by_later")).alias("rank_ic"), ordered.alias("ordered"))
    spread = F.when(F.col("sectors") >= 2 * SIDE, mean(F.slice("ordered", 1, SIDE)) - mean(F.slice("ordered", -SIDE, SIDE)))
    return tested.join(found, "key", "left").select(
        "as_of", "horizon", F.coalesce("sectors", F.lit(0)).cast("bigint").alias("sectors"),
        # Rounding can leave the range of a correlation; a null stays null.
        F.when(F.col("rank_ic").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "rank_ic"))).alias("rank_ic"), spread.alias("spread"))


def returns_as_seen(spark: SparkSession, bars: DataFrame, runs: list[tuple[str, int, dt.date | None]], lookback: int = 63,
                    period: str | None = "1y") -> DataFrame:
    """``key, ticker, trailing_return`` as each run saw them.

    A run is ``(key, time in microseconds UTC, last session or None)``. Two times
    count for every bar: its session, and when it arrived. A run sees what had
    arrived before it, and takes sessions, the latest date and prices from those
    bars alone.
    """
    arrived = F.unix_micros("ingested_at")
    seen = sorted(tuple(r) for r in bars.groupBy("date").agg(F.min(arrived)).collect())
    anchors = []
    for key, moment, last in runs:
        sessions = SessionCalendar(tuple(d for d, first in seen if first < moment and (last is None or d <= last)))
        for role, day in zip(("lo", "hi"), sessions.anchors(lookback, period) or ()):
            anchors.append((key, role, day, moment))
    days = sorted({x[2] for x in anchors})
    anchors = F.broadcast(spark.createDataFrame(anchors, "key string, role string, date date, moment bigint"))
    prices = bars.filter(F.col("date").isin(days)).select("ticker", "date", F.col(close_column(bars)).alias("px"), arrived.alias("arrived"))
    known = prices.join(anchors, "date").filter("arrived < moment")
    price = lambda role: F.max_by(F.when(F.col("role") == role, F.col("px")), F.when(F.col("role") == role, F.col("arrived")))
    return known.groupBy("key", "ticker").agg(price("hi").alias("hi"), price("lo").alias("lo")) \
        .select("key", "ticker", price_return(F.col("hi"), F.col("lo")).alias("trailing_return"))


def known_returns(spark: SparkSession, bars: DataFrame, as_of_dates: list[dt.date], lookback: int = 63,
                  period: str | None = "1y") -> DataFrame:
    """Returns as a run at the end of each as-of date, at midnight UTC, saw them; ``key`` is the date."""
    runs = [(a.isoformat(), ((a - dt.date(1970, 1, 1)).days + 1) * _DAY, a) for a in as_of_dates]
    return returns_as_seen(spark, bars, runs, lookback, period)


def score_revisions(spark: SparkSession, universe_rows: DataFrame, bars: DataFrame, history: DataFrame,
                    as_of_dates: list[dt.date], lookback: int = 63, period: str | None = "1y") -> DataFrame:
    """Each as-of date's scores as known that evening beside the final ones in ``history``.

    Changes are final less known; a change of return is null if either is.
    """
    returns = known_returns(spark, bars, as_of_dates, lookback, period)
    known = scores_by_key(spark, universe_rows, returns, [a.isoformat() for a in as_of_dates])
    known = known.select(F.col("key").cast("date").alias("as_of"), "sector", F.col("trailing_return").alias("known_return"), F.col("rank").alias("known_rank"))
    final = history.select("as_of", "sector", F.col("trailing_return").alias("final_return"), F.col("rank").alias("final_rank"))
    return final.join(known, ["as_of", "sector"]).select(
        "as_of", "sector", "known_return", "final_return", (F.col("final_return") - F.col("known_return")).alias("return_change"),
        "known_rank", "final_rank", (F.col("final_rank") - F.col("known_rank")).alias("rank_change"))
