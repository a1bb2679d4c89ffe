"""Data checks: presence of tickers, completeness, pre-publication checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.functions.columns import nan_to_null
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.sources.bars import close_column
from sectorflow.sources.universe import normalized_instruments, universe_tickers


def priced_tickers(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct fund-list tickers with at least one bar (even an all-NULL one)."""
    return universe_tickers(instruments).join(bars.select("ticker").distinct(), "ticker", "left_semi")


def missing_tickers(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct fund-list tickers without any bar."""
    return universe_tickers(instruments).join(bars.select("ticker").distinct(), "ticker", "left_anti")


def data_completeness(bars: DataFrame, tickers: DataFrame, calendar: SessionCalendar,
                      sessions: int = 252) -> DataFrame:
    """``ticker, closes, completeness`` over the latest ``sessions`` calendar sessions."""
    window = calendar.dates[-sessions:]
    chosen = close_column(bars)
    if window:
        recent = bars.filter((F.col("date") >= F.lit(window[0])) & (F.col("date") <= F.lit(window[-1])))
    else:
        recent = bars.limit(0)
    latest = recent.groupBy("ticker", "date").agg(F.max_by(chosen, "ingested_at").alias("close"))
    counts = latest.filter(nan_to_null("close").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("closes"))
    out = tickers.join(counts, "ticker", "left")
    closes = F.coalesce(F.col("closes"), F.lit(0)).cast("bigint")
    return out.select("ticker", closes.alias("closes"), (closes / F.lit(float(sessions))).alias("completeness"))


CHECKS = ("price_rows", "priced_tickers", "sector_rows", "null_tickers",
          "duplicate_tickers", "duplicate_price_keys")


def input_checks(instruments: DataFrame, bars: DataFrame, wanted=CHECKS) -> DataFrame:
    """``check, n, passed`` for the conditions publishing depends on, or some of them.

    Each count is one aggregate; they are unioned into a small table.
    """
    listed = normalized_instruments(instruments)
    uni = listed.filter(F.col("ticker").isNotNull())
    price_rows = bars.agg(F.count(F.lit(1)).alias("n")).select(F.lit("price_rows").alias("check"), "n")
    priced = uni.select("ticker").distinct().join(bars.select("ticker").distinct(), "ticker", "left_semi") \
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("priced_tickers").alias("check"), "n")
    sector_rows = uni.agg(F.count(F.when(F.col("type") == "sector", 1)).alias("n")) \
        .select(F.lit("sector_rows").alias("check"), "n")
    null_tickers = listed.agg(F.count(F.when(F.col("ticker").isNull(), 1)).alias("n")) \
        .select(F.lit("null_tickers").alias("check"), "n")
    dup_tickers = uni.groupBy("ticker").count().filter(F.col("count") > 1) \
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("duplicate_tickers").alias("check"), "n")
    dup_keys = bars.groupBy("ticker", "date").count().filter(F.col("count") > 1) \
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("duplicate_price_keys").alias("check"), "n")
    counts = dict(zip(CHECKS, (price_rows, priced, sector_rows, null_tickers, dup_tickers, dup_keys)))
    table = reduce(DataFrame.unionByName, (counts[c] for c in CHECKS if c in wanted))
    passed = F.when(F.col("check").isin("price_rows", "priced_tickers", "sector_rows"), F.col("n") > 0) \
        .otherwise(F.col("n") == 0)
    return table.select("check", F.col("n").cast("bigint").alias("n"), passed.alias("passed"))


class InputCheckError(ValueError):
    """Raised when a required input check fails; names every failed check."""


def require_checks(checks: DataFrame, required=CHECKS) -> list:
    """Raise ``InputCheckError`` naming every failed check among ``required``.

    The check table has six rows, so collecting it is cheap.
    """
    rows = checks.collect()
    failed = [f"{r['check']} (n={r['n']})" for r in rows if r["check"] in required and not r["passed"]]
    if failed:
        raise InputCheckError("input checks failed: " + ", ".join(failed))
    return rows


def _usable(col: str):
    return F.col(col).isNotNull() & ~F.isnan(col)


def bar_reasons():
    """Array of the rules a delivered bar breaks, in rule order."""
    missing = F.col("adj_close").isNull() | F.isnan("adj_close")
    nonpos = (_usable("close") & (F.col("close") <= 0)) | (_usable("adj_close") & (F.col("adj_close") <= 0))
    bounds = _usable("high") & _usable("low")
    outside = lambda c: _usable(c) & ((F.col(c) < F.col("low")) | (F.col(c) > F.col("high")))
    bad_range = bounds & ((F.col("high") < F.col("low")) | outside("open") | outside("close"))
    rules = [F.when(missing, F.lit("missing_close")), F.when(nonpos, F.lit("nonpositive_close")),
             F.when(bad_range, F.lit("bad_range"))]
    return F.filter(F.array(*rules), lambda x: x.isNotNull())


BAR_FIELDS = ("ticker", "date", "ingested_at", "open", "high", "low", "close", "adj_close", "volume")


def classify_bars(bars: DataFrame) -> DataFrame:
    """Distinct delivered bars with their broken rules (empty when accepted)."""
    return bars.select(*BAR_FIELDS).dropDuplicates().withColumn("reasons", bar_reasons())


def bars_quarantine(bars: DataFrame) -> DataFrame:
    """Delivered bars scoring cannot use or that break price sanity, with reasons."""
    return classify_bars(bars).filter(F.size("reasons") > 0)


def bars_accepted(bars: DataFrame) -> DataFrame:
    """Distinct delivered bars breaking no rule, unchanged."""
    return classify_bars(bars).filter(F.size("reasons") == 0).drop("reasons")


def universe_quarantine(instruments: DataFrame) -> DataFrame:
    """Fund-list rows that scoring would drop or double-count, with reasons in rule order."""
    from sectorflow.functions.columns import normalize_ticker
    rows = instruments.select(normalize_ticker("ticker").alias("ticker_clean"), "ticker", "name", "sector", "type")
    counts = rows.filter(F.col("ticker_clean").isNotNull()).groupBy("ticker_clean").agg(F.count(F.lit(1)).alias("listed"))
    rows = rows.join(counts, "ticker_clean", "left")
    rules = [
        F.when(F.col("ticker_clean").isNull(), F.lit("empty_ticker")),
        F.when(F.col("listed") > 1, F.lit("duplicate_ticker")),
        F.when(~F.coalesce(F.col("type").isin("sector", "benchmark"), F.lit(False)), F.lit("bad_type")),
        F.when((F.col("type") == "sector") & (F.col("sector").isNull() | (F.col("sector") == "")),
               F.lit("missing_sector")),
    ]
    reasons = F.filter(F.array(*rules), lambda x: x.isNotNull())
    return rows.select("ticker_clean", "ticker", "name", "sector", "type", reasons.alias("reasons")) \
        .filter(F.size("reasons") > 0)
