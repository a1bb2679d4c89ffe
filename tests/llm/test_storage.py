"""Intermediate results of long texts."""

import pyarrow as pa
from pyspark.sql import functions as F

from sectorflow.llm.storage import BATCH_BYTES, BATCH_SETTING, READ_SETTING, written


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    found = written(texts.mapInArrow(sizes, "rows bigint, bytes bigint"), "sizes").collect()
    assert sum(r["rows"] for r in found) == 400
    assert max(r["bytes"] for r in found) < 1.1 * BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING, None) is None


def direct_buffers(spark):
    """Bytes outside the heap that the session's buffers hold."""
    pools = spark._jvm.java.lang.management.ManagementFactory.getPlatformMXBeans(
        spark._jvm.java.lang.Class.forName("java.lang.management.BufferPoolMXBean"))
    return next(p.getMemoryUsed() for p in pools if p.getName() == "direct")


def test_reading_long_columns_leaves_no_buffers_outside_the_heap(spark):
    rows = spark.range(0, 40_000, 1, 1).select(F.concat(*(F.sha2(F.concat("id", F.lit(f" {k}")), 512) for k in range(8))).alias("text"))
    stored = written(rows, "texts")
    before = direct_buffers(spark)
    written(stored.where("text > '0'"), "again")
    assert direct_buffers(spark) - before < 4 << 20
    assert spark.conf.get(READ_SETTING, None) is None
