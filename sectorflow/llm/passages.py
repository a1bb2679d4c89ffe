"""Passages that documents share: all runs of fifty words that an earlier document has too.

Texts are cut into chunks at places that the words themselves choose. A gear
hash rolls over the words: it shifts by a bit and adds a fixed random number for
each word. A place is a cut if its hash is the least of some twelve neighbouring
places. An insertion therefore moves cuts in its own neighbourhood only, and
every run of fifty words holds a chunk that is the same wherever the run stands.
Chunks are known by a digest, and those found in one document alone are done
with. Runs around the other chunks are compared by a digest of all their words.
Those that an earlier document has are repeats, and where they overlap they make
one passage with exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import mix, slices, text_of
from sectorflow.llm.expressions import WHITE_SPACE, named
from sectorflow.llm.hash_filters import hash_filter, passes
from sectorflow.llm.storage import written
from sectorflow.sources.tables import read_table

# Words that a repeated passage has at least.
LEAST_WORDS = 50
# Words that a gear hash looks back on, and neighbouring places of which the one with the least hash is a cut.
GEAR_WORDS = 4
NEIGHBOURS = 12
# Words from a run's start to the first cut that nothing before the run can change. The chunk that begins there ends
# by word SETTLED + 2 * NEIGHBOURS - 1, and nothing after the run can change that cut either.
SETTLED = GEAR_WORDS + NEIGHBOURS - 2
_SLICE = 2 << 20
_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(0xC0DE)) | np.uint64(1)
_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_BASE = 0x9E3779B97F4A7C15
KEYS = "doc_id bigint, key bigint"
RUNS = "doc_id bigint, digest bigint, start int, length int"


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Bytes that begin a character of a script written without spaces.

    By the first two bytes of their UTF-8 form: Thai and Lao, Burmese, Khmer,
    kana and Chinese characters.
    """
    pair = data.astype(np.uint16) << 8
    pair[:-1] |= data[1:]
    found = np.zeros(len(data), bool)
    for first, last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xF0A0, 0xF0B3)):
        found |= (pair >= first) & (pair <= last)
    return found


def _least_of_neighbours(values: np.ndarray) -> np.ndarray:
    """Places whose value is the least of some ``NEIGHBOURS`` places in a row; equal ones all count."""
    if len(values) < NEIGHBOURS:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(values, NEIGHBOURS).min(axis=1)
    edge = np.zeros(NEIGHBOURS - 1, np.uint64)
    best = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, least, edge]), NEIGHBOURS).max(axis=1)
    return np.flatnonzero(best == values)


class Runs:
    """The runs of ``LEAST_WORDS`` words of some texts: each one's text in ``row``, first word in ``first`` and chunk in ``key``."""

    def __init__(self, texts: pa.Array):
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        self.offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        begin = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset] if self.offsets[-1] else 0
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begin:begin + self.offsets[-1]]
        filled = ~_SPACE[self.data]
        new = filled.copy()
        new[1:] &= ~filled[:-1]
        texts_at = self.offsets[:-1][sizes > 0]
        new[texts_at] = filled[texts_at]
        if len(self.data) and self.data.max() >= 0xE0:
            # Where a script has no spaces, every character is a word.
            heads = np.flatnonzero((self.data & 0xC0) != 0x80)
            alone = _unspaced(self.data)[heads]
            alone[1:] |= alone[:-1]
            new[heads[alone]] = filled[heads[alone]]
        # Bytes of words before each place.
        before = np.concatenate([[0], np.cumsum(filled)])
        starts = np.flatnonzero(new)
        lengths = np.diff(before[starts], append=before[-1])
        self.starts, self.ends = starts, starts + lengths
        row = np.searchsorted(self.offsets, starts, side="right") - 1
        self.first = np.arange(max(len(starts) - LEAST_WORDS + 1, 0))
        self.first = self.first[row[self.first] == row[self.first + LEAST_WORDS - 1]]
        self.row = row[self.first]
        if not len(self.first):
            self.key = np.zeros(0, np.uint64)
            return
        place = np.arange(before[-1]) - np.repeat(before[starts], lengths)
        words = np.add.reduceat(_VALUES[self.data[filled]] * _powers(_BASE, int(lengths.max()))[place], before[starts])
        words = mix(words + lengths.astype(np.uint64))
        # Sums of the words' hashes, each times a power of its place; dividing by a power makes them independent of the place.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)])
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), len(words))
        gear = words.copy()
        for back in range(1, GEAR_WORDS):
            gear[back:] += words[:-back] << np.uint64(back)
        cuts = _least_of_neighbours(gear)
        # A chunk reaches from one cut to the next, with the words that the first one's hash looked at.
        chunk = np.maximum(cuts[:-1] - GEAR_WORDS + 1, 0)
        digests = self.hashes(chunk, cuts[1:] + 1 - chunk)
        self.key = digests[np.searchsorted(cuts, self.first + SETTLED)]

    def hashes(self, first: np.ndarray, words: np.ndarray | int) -> np.ndarray:
        """Hashes of the runs of some words that begin at the words ``first``."""
        return mix((self.sums[first + words] - self.sums[first]) * self.inverse[first])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=_SLICE):
        runs = Runs(text_of(batch))
        new = np.ones(len(runs.key), bool)
        new[1:] = (runs.key[1:] != runs.key[:-1]) | (runs.row[1:] != runs.row[:-1])
        ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(runs.row[new]))
        yield pa.RecordBatch.from_pydict({"doc_id": ids, "key": runs.key[new].view(np.int64)})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, start, length, first_doc_id`` per passage that a document with a smaller id has too.

    A passage has ``LEAST_WORDS`` words or more; the white space between them
    may differ. In scripts without spaces every character counts as a word.
    Positions count characters from 0. Null and empty texts and rows without a
    ``doc_id`` have no passages. Repeats within one document stay. Rows that
    share a ``doc_id`` count as one document, so they need the same text. Other
    columns are not read.
    """
    texts = docs.where("doc_id is not null and text <> ''").select("doc_id", "text")
    several = F.min("doc_id") < F.max("doc_id")
    shared = hash_filter(texts.mapInArrow(_keys, KEYS).groupBy("key").agg(several.alias("several")).where("several"))

    def runs_of_shared_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE):
            runs = Runs(text_of(batch))
            chosen = passes(shared, runs.key)
            first, row = runs.first[chosen], runs.row[chosen]
            if not len(first):
                continue
            # Positions in characters: bytes that continue one do not count.
            characters = np.concatenate([[0], np.cumsum((runs.data & 0xC0) != 0x80)])
            start, end = characters[runs.starts[first]], characters[runs.ends[first + LEAST_WORDS - 1]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(row)), "digest": runs.hashes(first, LEAST_WORDS).view(np.int64),
                "start": (start - characters[runs.offsets[row]]).astype(np.int32), "length": (end - start).astype(np.int32)})

    runs = texts.mapInArrow(runs_of_shared_chunks, RUNS)
    firsts = runs.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    # Read back, it reaches the join by a shuffle of its own, so Spark can split the rows of a very common run.
    firsts = written(firsts.where("first_doc_id < last").drop("last"), "shared-runs")
    repeats = runs.join(firsts.hint("shuffle_hash"), "digest").where("first_doc_id < doc_id")
    # A document's repeats make one passage as long as each begins before the furthest end so far.
    by_place = Window.partitionBy("doc_id").orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    joined = repeats.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), (F.max(F.col("start") + F.col("length")) - F.min("start")).alias("length"),
        F.min("first_doc_id").alias("first_doc_id")).drop("run")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut repeated passages from all documents but the first that has them; all rows and columns stay."""
    found = written(repeated_passages(docs), "passages")
    cuts = found.groupBy(F.col("doc_id").alias("__cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("__cuts"))
    text = F.col("text")
    # What stands before each cut, from the end of the one before, and what follows the last one.
    ends = F.concat(F.array(F.lit(0)), F.transform("__cuts", lambda c: c["start"] + c["length"]))
    stops = F.concat(F.transform("__cuts", lambda c: c["start"]), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(ends, stops, lambda a, b: F.substring(text, a + 1, b - a)), "")
    joined = docs.join(cuts, docs["doc_id"] == cuts["__cut_id"], "left")
    return joined.withColumn("text", F.when(F.col("__cuts").isNull(), text).otherwise(kept)).select(*named(docs))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages over all documents."""
    return repeated_passages(read_table(spark, tables, "documents"))
