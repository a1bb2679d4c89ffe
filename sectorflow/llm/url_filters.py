"""Address filters: explicit rules first, then a list of hosts in a cascade of Bloom filters.

The first level of a cascade holds the listed hosts. The next one holds the
other hosts of the corpus that pass it by chance, the one after that the listed
hosts that pass the second, and so on until none passes by chance. So every
host of the corpus is told apart exactly, with a few bits per listed host and
without joining the addresses with the list. Every level hashes the host's name
anew, so two hosts that share a hash at one level part at the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import mix
from sectorflow.llm.storage import written
from sectorflow.sources.tables import read_table

# Hosts that one cascade tells apart. A larger corpus is cut into parts by hash, each with a cascade of its own.
HOSTS_PER_PART = 50_000_000

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
# Words that put a host on the list when a part of its name holds one.
LISTED_WORDS = ["adult", "ads", "bets", "casino", "pills", "spam"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``verdict`` and ``rule`` of the longest of the rules (verdict, host, path) that fit; null if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, suffix, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == suffix) | host.endswith(f".{suffix}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(suffix + start).alias("rule"))).otherwise(found)
    return found


@dataclass
class Level:
    """A Bloom filter: its bits in bytes, and how many of them each key sets."""

    bits: np.ndarray
    hashes: int

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        first, step = mix(keys), mix(keys ^ np.uint64(0xB100)) | np.uint64(1)
        for k in range(self.hashes):
            yield (first + np.uint64(k) * step) % np.uint64(8 * len(self.bits))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in self.places(keys):
            found &= (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def level_key(depth: int) -> Column:
    """A host's hash at one level."""
    return F.xxhash64(F.lit(depth), "host")


def listed(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether hosts of the corpus are on the list, given their hashes (hosts x levels): the first level that one fails decides."""
    answer, still = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    for depth, level in enumerate(levels):
        passed = still & level.holds(keys[:, depth])
        answer[still & ~passed] = depth % 2 == 1
        still = passed
    answer[still] = len(levels) % 2 == 1
    return answer


def _filter_of(keys: DataFrame, count: int, chance: float) -> Level:
    """A filter of ``count`` keys; tasks send only the bytes they have set."""
    hashes = max(1, round(-math.log2(chance)))
    size = math.ceil(count * hashes / math.log(2) / 8) + 8
    empty = Level(np.zeros(size, np.uint8), hashes)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros(size, np.uint8)
            for at in empty.places(batch.column("key").to_numpy().view(np.uint64)):
                np.bitwise_or.at(bits, (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
            used = np.flatnonzero(bits)
            yield pa.RecordBatch.from_pydict({"place": used, "bits": bits[used].astype(np.int32)})

    rows = keys.mapInArrow(mark, "place bigint, bits int").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size, np.uint8)
    bits[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return Level(bits, hashes)


def cascade(hosts: DataFrame) -> list[Level]:
    """Levels that tell apart all distinct ``host`` names by their ``listed`` flag."""
    counts = {r["listed"]: r["count"] for r in hosts.groupBy("listed").count().collect()}
    inside, outside = hosts.where("listed").select("host"), hosts.where("not listed").select("host")
    n_inside, n_outside = counts.get(True, 0), counts.get(False, 0)
    levels: list[Level] = []
    while n_inside:
        # The first level lets through about as many others as there are listed hosts; half of them pass each later one.
        chance = 0.5 if levels else min(0.5, max(n_inside / max(n_outside, 1) / 2, 1e-6))
        key = level_key(len(levels)).alias("key")
        level = _filter_of(inside.select(key), n_inside, chance)
        levels.append(level)

        def passing(batches: Iterator[pa.RecordBatch], level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(["host"]).filter(pa.array(level.holds(batch.column("key").to_numpy().view(np.uint64))))

        wrong = written(outside.select("host", key).mapInArrow(passing, "host string"), "passing-hosts")
        inside, outside, n_inside, n_outside = wrong, inside, wrong.count(), n_inside
    return levels


def with_verdict(pages: DataFrame, rules: list[tuple[str, str, str]], blocked_hosts: DataFrame, hosts_per_part: int = HOSTS_PER_PART) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` per page.

    ``blocked_hosts`` is the list, in the column ``host``; it meets each
    distinct host of the corpus once, never the pages. A null address, or one
    without ``://``, has an empty host and path. Without a fitting rule, listed
    hosts are blocked. Other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"))
    wanted = blocked_hosts.select("host").distinct().withColumn("listed", F.lit(True))
    hosts = written(pages.select("host").distinct().join(wanted, "host", "left").select("host", F.coalesce("listed", F.lit(False)).alias("listed")), "hosts")
    parts = max(1, -(-hosts.count() // hosts_per_part))
    judged = None
    for part in range(parts):
        own = F.pmod(F.xxhash64("host"), F.lit(parts)) == part
        levels = cascade(hosts.where(own))

        def look_up(batches: Iterator[pa.RecordBatch], levels=levels) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("keys").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, len(levels))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(listed(levels, keys))], ["page_id", "host", "path", "listed"])

        keys = F.array(*(level_key(depth) for depth in range(len(levels)))).cast("array<bigint>")
        found = pages.where(own).withColumn("keys", keys).mapInArrow(look_up, "page_id bigint, host string, path string, listed boolean")
        judged = found if judged is None else judged.unionByName(found)
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        F.col("found.verdict"), F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def unwanted_hosts(pages: DataFrame) -> DataFrame:
    """The hosts of some pages that call themselves by one of ``LISTED_WORDS``."""
    host, _ = host_and_path(F.col("url"))
    return pages.select(host.alias("host")).distinct().where(F.col("host").rlike("(^|[.-])(" + "|".join(LISTED_WORDS) + ")([.-]|$)"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_table(spark, tables, "pages")
    return with_verdict(pages, RULES, unwanted_hosts(pages))
