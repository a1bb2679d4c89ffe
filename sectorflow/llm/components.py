"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id, component`` for every end of the links ``a, b``; a component is named by its smallest id.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step keeps the components and leaves at most as many links as before.
    """
    links = written(_ordered(links), "links")
    before = None
    while True:
        # Large step: neighbours on both sides learn of the smallest node, larger ones are linked to it.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Small step: the same among each node's smaller neighbours and itself.
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        moved = links.join(least, "b")
        links = written(_ordered(moved.select("a", F.col("least").alias("b")).unionByName(moved.select("b", F.col("least").alias("a")).toDF("a", "b"))), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    # Every link now joins a component's smallest node to another one.
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(links.select("a", "a").toDF("id", "component")).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller end first."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
