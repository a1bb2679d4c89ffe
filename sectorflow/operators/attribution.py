"""Which sectors a backtest's return came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried_holdings(growth: DataFrame) -> DataFrame:
    """``sid, date, ticker, share, gain`` per holding carried into a session.

    ``growth`` has ``sid, date, t0, ticker, weight, g``, with ``g`` the value of
    a holding bought at ``t0``. ``share`` is the holding's part of the portfolio
    at the session before and ``gain`` what it adds to the session's gross
    return. A holding without a price is worth nothing; after a total loss both
    are 0.
    """
    # Both windows lie within one holding period, so they share one shuffle.
    held = growth.repartition("sid", "t0").withColumn("g", F.coalesce("g", F.lit(0.0)))
    own = Window.partitionBy("sid", "t0", "ticker").orderBy("date")
    before = held.withColumn("before", F.coalesce(F.lag("g").over(own), "weight"))
    total = F.sum("before").over(Window.partitionBy("sid", "t0", "date"))
    part = lambda value: F.coalesce(F.try_divide(value, total), F.lit(0.0))
    return before.select("sid", "date", "ticker", part(F.col("before")).alias("share"), part(F.col("g") - F.col("before")).alias("gain"))


def sector_attribution(growth: DataFrame, returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """``sid, sector, sessions, mean_weight, contribution`` per strategy and sector it ever held.

    ``sectors`` has ``ticker, sector``; tickers without a sector form one group.
    A strategy's contributions add up to the sum of its gross returns, before
    costs. ``mean_weight`` is over all sessions in ``returns``, also those
    without the sector.
    """
    carried = carried_holdings(growth.filter("reported")).join(sectors, "ticker", "left")
    daily = carried.groupBy("sid", "sector", "date").agg(F.sum("share").alias("share"), F.sum("gain").alias("gain"))
    found = daily.groupBy("sid", "sector").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("share").alias("share"), F.sum("gain").alias("contribution"))
    length = returns.groupBy("sid").agg(F.count(F.lit(1)).alias("length"))
    return found.join(length, "sid").select(
        "sid", "sector", "sessions", (F.col("share") / F.col("length")).alias("mean_weight"), "contribution")
