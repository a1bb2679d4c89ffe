"""Streaming hourly bars from the trade feed.

Event time is the trade's ``ts`` with a 10-minute allowed lateness. Repeated
deliveries of a sequence number are dropped within the watermark, bad prints
are filtered, and each (ticker, hour) bar is appended once, after the
watermark passes the end of its hour, so bars are never revised. The feed
closes the last open hour with a heartbeat record (a trade record with a
non-positive price, which bars ignore) stamped after the session end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.operators.bars import good_price

TICK_SCHEMA = "ticker string, ts timestamp, seq bigint, price double, size bigint, venue string"


def trade_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(TICK_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def hourly_bars_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       lateness: str = "10 minutes", files_per_batch: int = 1) -> DataFrame:
    """Append finished hourly bars to ``table``; return the table once the feed is drained."""
    trades = (trade_stream(spark, landing, files_per_batch)
              .withWatermark("ts", lateness)
              .dropDuplicatesWithinWatermark(["seq"])
              .filter(good_price()))
    order = F.struct("ts", "seq")
    bars = trades.groupBy("ticker", F.window("ts", "1 hour")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trades"))
    out = bars.select("ticker", F.col("window.start").alias("bar_start"), "open", "high", "low", "close",
                      "volume", "trades")
    query = (out.writeStream.outputMode("append").format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)
