"""The shared session calendar and the dense ticker-by-session panel.

Returns and indicators count sessions on one calendar shared by every
ticker (the distinct dates on which any ticker has a bar), never on a
ticker's own rows. The calendar has one row per trading day, so it is
bounded by the length of history (about 252 rows a year) whatever the
number of tickers or bars; that bound is what makes collecting it to the
Spark driver and broadcasting it safe.
"""

from __future__ import annotations

import bisect
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.sources.periods import period_start


def session_calendar(bars: DataFrame) -> DataFrame:
    """``date, session``: every distinct bar date, numbered 1, 2, ... ascending.

    The numbering window has no partition key; it runs over the distinct
    dates only, which are bounded by the length of history.
    """
    dates = bars.select("date").distinct()
    return dates.select("date", F.row_number().over(Window.orderBy("date")).cast("int").alias("session"))


@dataclass(frozen=True)
class SessionCalendar:
    """Sorted distinct session dates, held on the driver (bounded by history length)."""

    dates: tuple

    @classmethod
    def from_bars(cls, bars: DataFrame) -> "SessionCalendar":
        rows = bars.select("date").distinct().collect()
        return cls(tuple(sorted(r[0] for r in rows if r[0] is not None)))

    def __len__(self) -> int:
        return len(self.dates)

    @property
    def last(self) -> dt.date | None:
        return self.dates[-1] if self.dates else None

    def up_to(self, as_of: dt.date) -> tuple:
        """Sessions on or before ``as_of``."""
        return self.dates[:bisect.bisect_right(self.dates, as_of)]

    def window(self, period: str | None, as_of: dt.date | None = None) -> tuple:
        """Sessions in ``(as_of - period, as_of]``; ``as_of`` defaults to the last session."""
        if as_of is None:
            as_of = self.last
        if as_of is None:
            return ()
        upto = self.up_to(as_of)
        if period is None:
            return upto
        lower = period_start(as_of, period)
        return upto[bisect.bisect_right(upto, lower):]

    def anchors(self, lookback: int, period: str | None = "1y",
                as_of: dt.date | None = None) -> tuple[dt.date, dt.date] | None:
        """Base and latest session of a trailing return.

        The base is ``lookback`` sessions before the latest one, or the first
        session of the window when it holds no more than ``lookback``
        sessions (the fallback applies to the whole table, never per ticker).
        """
        check_lookback(lookback)
        sessions = self.window(period, as_of)
        if not sessions:
            return None
        n = len(sessions)
        base = n - lookback if n > lookback else 1
        return sessions[base - 1], sessions[-1]

    def latest_before(self, end: dt.date | None) -> dt.date | None:
        """The latest session strictly before ``end`` (or the last one if ``end`` is None)."""
        if end is None:
            return self.last
        i = bisect.bisect_left(self.dates, end)
        return self.dates[i - 1] if i > 0 else None

    def to_df(self, spark: SparkSession) -> DataFrame:
        """``date, session`` as a DataFrame for broadcast joins; a century of sessions has some 25,000 rows."""
        return F.broadcast(spark.createDataFrame([(d, i + 1) for i, d in enumerate(self.dates)], "date date, session int"))


def check_lookback(lookback) -> int:
    if isinstance(lookback, bool) or not isinstance(lookback, int):
        raise ValueError(f"lookback must be a whole number of sessions, got {lookback!r}")
    if lookback < 0:
        raise ValueError(f"lookback must not be negative, got {lookback}")
    return lookback


def dense_panel(closes: DataFrame, tickers: DataFrame, calendar: SessionCalendar,
                spark: SparkSession) -> DataFrame:
    """Every ticker on every session: ``ticker, date, session, close`` (NULL without a bar).

    Each bar of a ticker is followed by the sessions up to its next bar, so only
    the bars are shuffled, never the (larger) panel, and windows per ticker over
    the panel need no shuffle of their own. ``tickers`` are distinct.
    """
    sessions = calendar.to_df(spark)
    # Session 0 leads every ticker's bars; the sessions before its first bar follow it.
    listed = tickers.select("ticker", F.lit(0).alias("priced"), F.lit(None).cast("double").alias("close"))
    bars = closes.join(tickers, "ticker", "left_semi").join(sessions, "date").select("ticker", F.col("session").alias("priced"), "close")
    # Few bars can make many rows, so the number of partitions is named: adaptive
    # execution would size tasks by the bars they read.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = listed.repartition(parts, "ticker").unionByName(bars.repartition(parts, "ticker"))
    following = F.lead("priced").over(Window.partitionBy("ticker").orderBy("priced"))
    spans = rows.withColumn("start", F.greatest("priced", F.lit(1))) \
        .withColumn("end", F.greatest("priced", F.coalesce(following - 1, F.lit(len(calendar)))))
    cells = spans.withColumn("session", F.explode(F.when(F.col("start") <= F.col("end"), F.sequence("start", "end"))))
    return cells.join(sessions, "session").select(
        "ticker", "date", "session", F.when(F.col("session") == F.col("priced"), F.col("close")).alias("close"))
