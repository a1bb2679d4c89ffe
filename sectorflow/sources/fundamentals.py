"""Point-in-time factor data: current values after restatements, and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorflow.functions.columns import nan_to_null, strip_unicode

FACTORS = ("value", "quality", "earnings_yield", "leverage")


def normalized_factors(fundamentals: DataFrame) -> DataFrame:
    """Factor names stripped of white space and lower-cased."""
    return fundamentals.withColumn("factor", F.lower(strip_unicode("factor")))


def fundamentals_latest(fundamentals: DataFrame) -> DataFrame:
    """One row per ``(ticker, factor, period_end)``: the latest version and a version count.

    A NULL latest value stays NULL; older versions are not used.
    """
    rows = normalized_factors(fundamentals).filter(F.col("factor").isin(*FACTORS))
    return rows.groupBy("ticker", "factor", "period_end").agg(
        F.max("available_date").alias("available_date"),
        F.max_by("value", "available_date").alias("value"),
        F.count_distinct("available_date").alias("versions")) \
        .select("ticker", "factor", "period_end", "available_date", nan_to_null("value").alias("value"),
                "versions")


def fundamentals_asof(price_keys: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """For each price ``(ticker, date)`` and factor: the value known on that date.

    Known rows have ``available_date <= date`` and a usable value; among them
    the greatest ``period_end`` wins, then the latest ``available_date``.
    Implemented as a union of factor events and price rows followed by a
    running maximum per ``(ticker, factor)`` in date order (events sort
    before prices on the same date), so there is no range join. Each window
    partition holds one ticker-factor's history.
    """
    facts = normalized_factors(fundamentals).filter(nan_to_null("value").isNotNull())
    events = facts.select(
        "ticker", "factor", F.col("available_date").alias("date"), F.lit(0).alias("kind"),
        F.struct("period_end", "available_date", "value").alias("state"))
    factor_keys = facts.select("ticker", "factor").distinct()
    prices = price_keys.select("ticker", "date").distinct().join(factor_keys, "ticker")
    price_rows = prices.select("ticker", "factor", "date", F.lit(1).alias("kind"),
                               F.lit(None).cast(events.schema["state"].dataType).alias("state"))
    w = Window.partitionBy("ticker", "factor").orderBy("date", "kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    known = events.unionByName(price_rows).withColumn("known", F.max("state").over(w))
    return known.filter((F.col("kind") == 1) & F.col("known").isNotNull()).select(
        "ticker", "date", "factor", F.col("known.period_end").alias("period_end"),
        F.col("known.available_date").alias("available_date"), F.col("known.value").alias("value"))
