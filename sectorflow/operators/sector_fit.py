"""Do the sector labels of the hand-kept fund list agree with how the funds move?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.columns import SIGMA_EPSILON, correlation, strip_unicode
from sectorflow.operators.indicators import one_session_return
from sectorflow.sources.universe import sector_filter


def clean_labels(universe_rows: DataFrame) -> DataFrame:
    """``ticker, listed_sector``: each fund's first sector label, stripped and upper-cased."""
    labels = sector_filter(universe_rows).select("ticker", F.upper(strip_unicode("sector")).alias("label"))
    return labels.filter("label <> ''").groupBy("ticker").agg(F.min("label").alias("listed_sector"))


def sector_fit(panel: DataFrame, labels: DataFrame, since, least: int = 63) -> DataFrame:
    """``ticker, listed_sector, listed_corr, best_sector, best_corr`` per fund in ``panel``.

    ``panel`` has every fund on every session, with one session before ``since``
    for the first return. A fund's one-session returns are correlated with the
    mean return of each label's other funds, over sessions where both exist. A
    correlation is NULL for fewer than ``least`` such sessions or if a side
    never varies. The label list is hand-kept, so a fund meets a few labels only.
    """
    returns = panel.select("ticker", "date", one_session_return().alias("r")).filter(F.col("date") >= F.lit(since)) \
        .filter("r is not null").join(labels, "ticker", "left")
    groups = returns.filter("listed_sector is not null").groupBy(F.col("listed_sector").alias("label"), "date") \
        .agg(F.sum("r").alias("total"), F.count("r").alias("funds"))
    # A fund is taken out of its own label's mean.
    member = F.coalesce(F.col("label") == F.col("listed_sector"), F.lit(False))
    others = F.try_divide(F.col("total") - F.when(member, F.col("r")).otherwise(0.0), F.col("funds") - member.cast("int"))
    pairs = returns.join(groups, "date").select("ticker", "label", member.alias("member"), "r", others.alias("m")).filter("m is not null")
    varies = lambda c: F.max(c) - F.min(c) > SIGMA_EPSILON
    fits = pairs.groupBy("ticker", "label", "member").agg(
        F.when((F.count(F.lit(1)) >= least) & varies("r") & varies("m"), correlation("r", "m")).alias("corr")).filter("corr is not null")
    best = fits.groupBy("ticker").agg(
        F.max(F.when(F.col("member"), F.col("corr"))).alias("listed_corr"),
        F.min(F.struct((-F.col("corr")).alias("down"), "label", "corr")).alias("best"))
    return panel.select("ticker").distinct().join(labels, "ticker", "left").join(best, "ticker", "left").select(
        "ticker", "listed_sector", "listed_corr", F.col("best.label").alias("best_sector"), F.col("best.corr").alias("best_corr"))
