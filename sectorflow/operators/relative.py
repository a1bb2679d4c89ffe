"""Sectors and strategies beside benchmarks, and how many of a sector's funds rise."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.operators.indicators import momentum
from sectorflow.sources.universe import sector_filter

YEAR = 252


def benchmark_tickers(universe_rows: DataFrame) -> DataFrame:
    """Distinct tickers listed at least once with type exactly ``benchmark``."""
    return universe_rows.filter(F.col("type") == "benchmark").select("ticker").distinct()


def sector_breadth(universe_rows: DataFrame, panel: DataFrame, n: int = 63) -> DataFrame:
    """``sector, date, funds, rising, breadth``: the share of a sector's funds with positive momentum.

    ``panel`` holds every listed fund on every session. A fund counts once in
    each sector that lists it; one without momentum on a session does not count
    there.
    """
    members = sector_filter(universe_rows).filter(F.col("sector").isNotNull()).select("ticker", "sector").distinct()
    found = momentum(panel, n).join(members, "ticker").groupBy("sector", "date").agg(
        F.count("momentum").alias("funds"), F.count_if(F.col("momentum") > 0).alias("rising"))
    return found.withColumn("breadth", F.try_divide("rising", "funds"))


def benchmark_relative(scores: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Every sector's return less every benchmark's: ``sector, benchmark, sector_return, benchmark_return, relative_return``.

    ``benchmarks`` has ``ticker, trailing_return``, a few rows of the hand-kept
    fund list, which each sector row gets as one list.
    """
    listed = benchmarks.agg(F.collect_list(F.struct(F.col("ticker").alias("benchmark"), F.col("trailing_return").alias("benchmark_return"))))
    rows = scores.select("sector", F.col("trailing_return").alias("sector_return"), listed.scalar().alias("benchmarks"))
    return rows.select("sector", "sector_return", F.inline("benchmarks")).select(
        "sector", "benchmark", "sector_return", "benchmark_return", (F.col("sector_return") - F.col("benchmark_return")).alias("relative_return"))


def strategy_vs_benchmark(returns: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """``sid, benchmark, sessions, active_return, tracking_error, information_ratio, beta``.

    ``returns`` has ``sid, date, ret`` from each strategy's first trade on,
    ``benchmarks`` ``ticker, date, ret``. The first trade's session is left out,
    as holdings are bought at its close. One aggregate holds all moments.
    """
    first = returns.groupBy("sid").agg(F.min("date").alias("first_trade"))
    own = returns.join(first, "sid").filter("date > first_trade").select("sid", "date", F.col("ret").alias("r"))
    other = benchmarks.select(F.col("ticker").alias("benchmark"), "date", F.col("ret").alias("b"))
    both = own.join(other, "date").filter("r is not null and b is not null").withColumn("active", F.col("r") - F.col("b"))
    found = both.groupBy("sid", "benchmark").agg(
        F.count(F.lit(1)).alias("sessions"), (F.avg("active") * YEAR).alias("active_return"),
        # Null for a single session.
        (F.stddev_samp("active") * math.sqrt(YEAR)).alias("tracking_error"),
        F.when(F.min("b") < F.max("b"), F.covar_samp("r", "b") / F.var_samp("b")).alias("beta"))
    ratio = F.try_divide("active_return", "tracking_error")
    return found.select("sid", "benchmark", "sessions", "active_return", "tracking_error", ratio.alias("information_ratio"), "beta")
