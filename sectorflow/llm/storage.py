"""Intermediate results and files in the folder that every executor shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from sectorflow.session import fresh_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rows that go to Python at once. Their buffers double as they fill, lie outside the heap, and each task has its own.
BATCH_BYTES = 2 << 20
# Parallel reads of a Parquet file run on threads of their own, and each keeps a buffer outside the heap for its longest read.
READ_SETTING = "parquet.hadoop.vectored.io.enabled"
SETTINGS = {BATCH_SETTING: str(BATCH_BYTES), READ_SETTING: "false"}


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Keep buffers outside the heap small, whatever the length of texts, by those ``SETTINGS`` that the session leaves open."""
    still_open = [name for name in SETTINGS if spark.conf.get(name, None) is None]
    for name in still_open:
        spark.conf.set(name, SETTINGS[name])
    try:
        yield
    finally:
        for name in still_open:
            spark.conf.unset(name)


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back: its work is done once and survives lost executors."""
    folder = fresh_folder(frame.sparkSession, purpose)
    with small_buffers(frame.sparkSession):
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's or file's address, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def crc32s(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each run of ids as little-endian unsigned 32-bit integers."""
    import zlib

    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    return np.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], np.int64)
