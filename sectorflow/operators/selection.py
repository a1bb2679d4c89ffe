"""Choosing a strategy's settings by past performance alone."""

from __future__ import annotations

import datetime as dt
import itertools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import month_start

YEAR = 252
SETTINGS = ("lookback", "top_k", "rebalance_period")


def candidate_strategies(spark: SparkSession, start: dt.date | None, lookbacks=(21, 63, 126, 252), top_ks=(1, 3, 5),
                         periods=("monthly", "weekly"), cost_bps: float = 10.0) -> DataFrame:
    """Every combination of settings as a sector strategy, in the form of the strategies table."""
    rows = [(i, lookback, top_k, period, cost_bps, "sector", start)
            for i, (lookback, top_k, period) in enumerate(itertools.product(lookbacks, top_ks, periods), 1)]
    frame = spark.createDataFrame(rows, "strategy_id bigint, lookback int, top_k int, rebalance_period string, "
                                        "cost_bps double, score_source string, start_date date")
    weights = {f"w_{factor}": F.lit(0.0) for factor in ("momentum", "accel", "vol", "value")}
    return frame.withColumns({"end_date": F.lit(None).cast("date"), **weights})


def monthly_records(returns: DataFrame, past: int = YEAR) -> DataFrame:
    """``sid, month, past_sharpe, month_return`` from daily returns ``sid, date, ret``.

    ``past_sharpe`` is the annualised ratio of mean to deviation over the last
    ``past`` sessions before the month; NULL if there are fewer or they do not
    vary.
    """
    before = Window.partitionBy("sid").orderBy("date").rowsBetween(-past, -1)
    ratio = F.try_divide(F.avg("ret").over(before) * math.sqrt(YEAR), F.stddev_samp("ret").over(before))
    rated = returns.select("sid", "date", "ret", month_start("date").alias("month"),
                           F.when(F.count("ret").over(before) == past, ratio).alias("sharpe"))
    return rated.groupBy("sid", "month").agg(
        F.min_by("sharpe", "date").alias("past_sharpe"), (F.product(F.col("ret") + 1) - 1).alias("month_return"))


def walk_forward(returns: DataFrame, settings: DataFrame, past: int = YEAR) -> DataFrame:
    """``month, <settings>, past_sharpe, month_return, best_return`` per month with a pick.

    The pick has the highest ``past_sharpe``, compared to nine decimals; ties go
    to the first settings in ascending order. ``best_return`` is the highest
    that any strategy earned in the month.
    """
    records = monthly_records(returns, past).join(settings, "sid")
    order = F.struct((-F.round("past_sharpe", 9)).alias("down"), *SETTINGS, "past_sharpe", "month_return")
    picked = records.groupBy("month").agg(
        F.min(F.when(F.col("past_sharpe").isNotNull(), order)).alias("pick"), F.max("month_return").alias("best_return"))
    return picked.filter("pick is not null").select(
        "month", *(F.col(f"pick.{c}").alias(c) for c in (*SETTINGS, "past_sharpe", "month_return")), "best_return")
