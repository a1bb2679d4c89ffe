"""Sector scores between daily bars, with each fund priced at its latest trade.

Every micro-batch of trades is reduced to the last good trade per ticker and UTC
day and stored in a folder named by its batch id. The latest of these is the
ticker's last trade, whatever the order of arrival and however often a trade
comes. A batch that failed halfway runs again under its id and replaces only
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.functions.columns import utc_date
from sectorflow.operators.bars import good_price
from sectorflow.operators.calendar import SessionCalendar
from sectorflow.operators.scoring import sector_scores
from sectorflow.sources.bars import close_column, latest_date
from sectorflow.sources.universe import universe
from sectorflow.streaming.trades import trade_stream

LAST_TRADE_SCHEMA = "ticker string, date date, ts timestamp, seq bigint, price double"
SCORE_SCHEMA = "sector string, as_of date, trailing_return double, zscore double, rank bigint"


def last_trades(trades: DataFrame) -> DataFrame:
    """``ticker, date, ts, seq, price``: the last good trade per ticker and UTC day."""
    last = F.max_by(F.struct("ts", "seq", "price"), F.struct("ts", "seq")).alias("last")
    return trades.filter(good_price()).groupBy("ticker", utc_date("ts").alias("date")).agg(last).select("ticker", "date", "last.*")


def score_at_trades(universe_rows: DataFrame, bars: DataFrame, calendar: SessionCalendar, trades: DataFrame,
                    lookback: int = 63, period: str | None = "1y") -> DataFrame:
    """``sector, as_of, trailing_return, zscore, rank`` with the latest trades as the last session's closes.

    The last session is the latest day in ``trades``; daily bars count before it
    only, and a fund that did not trade on it has no return. Without any trade
    the daily bars are scored alone. ``calendar`` holds the sessions of ``bars``.
    """
    today = latest_date(trades)
    if today is None:
        today, prices = calendar.last, bars
    else:
        close = close_column(bars)
        # A day's last trade has the greatest time, which takes the place of a bar's delivery.
        traded = trades.filter(F.col("date") == F.lit(today)).groupBy("ticker", "date").agg(
            F.max_by("price", F.struct("ts", "seq")).alias(close), F.max("ts").alias("ingested_at"))
        prices = bars.filter(F.col("date") < F.lit(today)).select("ticker", "date", close, "ingested_at").unionByName(traded)
        calendar = SessionCalendar((*(d for d in calendar.dates if d < today), today))
    scores = sector_scores(universe_rows, prices, lookback, "mean", period, calendar=calendar)
    return scores.select("sector", F.lit(today).cast("date").alias("as_of"), "trailing_return", "zscore", "rank")


def live_sector_scores(spark: SparkSession, instruments: DataFrame, bars: DataFrame, landing: str, workspace: str,
                       lookback: int = 63, period: str | None = "1y", files_per_batch: int = 1) -> DataFrame:
    """Drain the trades under ``landing``, publishing scores after every micro-batch; return the latest ones.

    ``workspace`` holds the last trades, the published scores and the streaming
    checkpoint; started again with it, the job goes on where it stopped. A new
    workspace begins with the scores of the daily bars.
    """
    store, published = f"{workspace}/last-trades", f"{workspace}/scores"
    uni, calendar = universe(instruments), SessionCalendar.from_bars(bars)

    def publish(batch_id: int, mode: str = "overwrite") -> None:
        trades = spark.read.schema(f"{LAST_TRADE_SCHEMA}, batch bigint").parquet(store)
        # One row per sector.
        score_at_trades(uni, bars, calendar, trades, lookback, period).coalesce(1).write.mode(mode).parquet(f"{published}/batch={batch_id}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        last_trades(batch).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        publish(batch_id)

    spark.createDataFrame([], LAST_TRADE_SCHEMA).write.mode("ignore").parquet(f"{store}/batch=-1")
    publish(-1, "ignore")
    query = (trade_stream(spark, landing, files_per_batch).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{workspace}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_scores(spark, workspace)


def latest_scores(spark: SparkSession, workspace: str) -> DataFrame:
    """The scores published last in ``workspace``."""
    published = spark.read.schema(f"{SCORE_SCHEMA}, batch bigint").parquet(f"{workspace}/scores")
    latest = published.agg(F.max("batch")).first()[0]
    return published.filter(F.col("batch") == F.lit(latest)).drop("batch")
