"""Locate and read the stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
