"""Rebuild the archive of scores documents, each as a run at its own time would have written it.

All runs are computed together. The archive has one folder per run, with one
line of JSON: the whole document, or the record of why the run failed. Writing
runs again replaces their folders and no others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.reports import DOCUMENT_SCHEMA, finite, utc_stamp
from sectorflow.operators.scoring import scores_by_key
from sectorflow.operators.signals import returns_as_seen
from sectorflow.session import fresh_folder
from sectorflow.sources.tables import read_table
from sectorflow.sources.universe import sector_filter, universe

UTC = dt.timezone.utc
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
ARCHIVE_SCHEMA = f"{DOCUMENT_SCHEMA}, failed_check STRING, message STRING, run STRING"


def failed_checks(universe_rows: DataFrame, bars: DataFrame, moments: list[int]) -> list[str | None]:
    """The first check before publishing that fails for a run at each time, or None.

    Bars only ever arrive, so the first arrival of any bar, and of one for a
    listed fund, decide for all runs.
    """
    arrivals = bars.groupBy("ticker").agg(F.min(F.unix_micros("ingested_at")).alias("first"))
    listed = universe_rows.select("ticker", F.lit(True).alias("listed")).distinct()
    any_bar, listed_bar = arrivals.join(listed, "ticker", "left").agg(F.min("first"), F.min(F.when(F.col("listed"), F.col("first")))).first()
    no_sectors = sector_filter(universe_rows).isEmpty()

    def first_failure(moment: int) -> str | None:
        if any_bar is None or any_bar >= moment:
            return "price_rows"
        if listed_bar is None or listed_bar >= moment:
            return "priced_tickers"
        return "sector_rows" if no_sectors else None

    return [first_failure(m) for m in moments]


def run_documents(spark: SparkSession, universe_rows: DataFrame, bars: DataFrame, runs: list[tuple[str, int]],
                  period: str, lookback: int) -> DataFrame:
    """``run, document`` with the JSON text of every run ``(stamp, time in microseconds)``."""
    keys = [stamp for stamp, _ in runs]
    returns = returns_as_seen(spark, bars, [(*r, None) for r in runs], lookback, period)
    element = F.struct("rank", "sector", finite("trailing_return").alias("trailing_return"), finite("zscore").alias("zscore"))
    plain = lambda x: F.struct(x["sector"].alias("sector"), x["trailing_return"].alias("trailing_return"), x["zscore"].alias("zscore"), x["rank"].alias("rank"))
    sectors = scores_by_key(spark, universe_rows, returns, keys).groupBy("key") \
        .agg(F.transform(F.sort_array(F.collect_list(element)), plain).alias("sectors"))
    # Every document lists every fund, also those without a price.
    tickers = universe_rows.agg(F.sort_array(F.collect_set("ticker")))
    every = spark.createDataFrame([(k,) for k in keys], "key string").withColumn("tickers", tickers.scalar())
    funds = every.select("key", F.explode("tickers").alias("ticker")).join(returns, ["key", "ticker"], "left")
    entries = F.sort_array(F.collect_list(F.struct("ticker", finite("trailing_return").alias("r"))))
    mapped = funds.groupBy("key").agg(F.map_from_entries(entries).alias("ticker_trailing_return"))
    # Without a sector name, a document has no sectors.
    none = F.array().cast("array<struct<sector:string,trailing_return:double,zscore:double,rank:bigint>>")
    document = F.struct(F.col("key").alias("generated_at"), F.lit(period).alias("period"), F.lit(lookback).alias("lookback"),
                        F.coalesce("sectors", none).alias("sectors"), "ticker_trailing_return")
    return mapped.join(sectors, "key", "left").select(F.col("key").alias("run"), F.to_json(document, {"ignoreNullFields": "false"}).alias("document"))


def backfill_documents(spark: SparkSession, instruments: DataFrame, bars: DataFrame, target: str,
                       moments: list[dt.datetime] | None = None, period: str = "1y", lookback: int = 63) -> DataFrame:
    """Write the document of every run to the archive at ``target``; return these runs as stored.

    Runs are given by their times, and only bars that had arrived by then count.
    Without any time, there is one run now. A failed run leaves a record of its
    failed check in place of a document, and stops no other run.
    """
    moments = [dt.datetime.now(UTC)] if moments is None else moments
    runs = sorted({utc_stamp(m): (m - _EPOCH) // dt.timedelta(microseconds=1) for m in moments}.items())
    uni = universe(instruments)
    failures = dict(zip((stamp for stamp, _ in runs), failed_checks(uni, bars, [m for _, m in runs])))
    good = [r for r in runs if failures[r[0]] is None]
    failed = spark.createDataFrame([(s, s, f, f"nothing was published, as the check {f} failed") for s, f in failures.items() if f],
                                   "run string, generated_at string, failed_check string, message string")
    records = failed.select("run", F.to_json(F.struct("generated_at", "failed_check", "message")).alias("document"))
    if good:
        records = records.unionByName(run_documents(spark, uni, bars, good, period, lookback))
    records.repartition("run").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").text(target)
    return read_archive(spark, target).filter(F.col("run").isin([stamp for stamp, _ in runs]))


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Every archived run: the columns of its document, or ``failed_check`` and ``message``."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(target)


def publish_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One run at the start of every session's day, UTC, from the bars that had arrived by then."""
    bars = read_table(spark, tables_dir, "daily_bars")
    moments = [dt.datetime.combine(d, dt.time(), UTC) for d in SessionCalendar.from_bars(bars).dates]
    stored = backfill_documents(spark, read_table(spark, tables_dir, "instruments"), bars,
                                target or fresh_folder(spark, "archive"), moments)
    return stored.select(F.substring("run", 1, 10).cast("date").alias("run_date"), "generated_at", "failed_check", "sectors")
