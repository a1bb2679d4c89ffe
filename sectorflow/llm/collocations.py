"""Phrases whose words stand together more often than chance explains.

Texts are parsed into chunks at places that the words themselves mark: where a
hash of the next four words is a multiple of a fixed number. A chunk ends with
the four words that the next one begins with, so every run of up to five words
that starts before them lies in one chunk. Equal passages give equal chunks,
wherever they stand, and each distinct chunk is kept once with the number of
its uses. Phrases are then counted inside distinct chunks only, by those uses;
a phrase that starts in the shared four words counts in the later chunk alone.

Counting goes from single words to longer phrases. A phrase can only be
frequent if both its parts one word shorter are, and these are looked up in a
filter of fixed size. The filter may let a rare phrase through but never stops
a frequent one, and the last count is by text, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import gather, mix, offsets_of, slices, text_of
from sectorflow.llm.hash_filters import hash_filter, passes
from sectorflow.llm.storage import written
from sectorflow.sources.tables import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
# Phrases reported for each language.
REPORTED = 2000
# A phrase goes if a longer one that holds it has at least this share of its occurrences.
ABSORBED_PERCENT = 100
# Words between two marked places on average.
MARKED = 32
UNKNOWN = "und"
CHUNKS = "lang string, chunk string, last boolean, own int"
_OVERLAP = MOST_WORDS - 1
_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Texts cut from UTF-8 bytes; they may overlap."""
    offsets = offsets_of(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(gather(data, starts, lengths)))


def _parsed(batches: Iterator[pa.RecordBatch], marked: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        # The line end after each text ends its last word and piece.
        texts = pc.ascii_lower(pc.binary_join_element_wise(text_of(batch), "\n", ""))
        begins = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[begins[0]:begins[-1]]
        kind = _KIND[data]
        in_word = kind == _WORD
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            continue
        # Words with one space after each.
        kept = in_word.copy()
        kept[ends] = True
        clean = np.where(in_word, data, np.uint8(32))[kept]
        at = offsets_of(ends - starts + 1)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(clean)).dictionary_encode()
        hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.indices.to_numpy()]
        piece = np.cumsum(kind == _BREAK)[starts]
        opens = np.diff(piece, prepend=-1) != 0
        rolled = np.zeros(max(len(starts) - _OVERLAP + 1, 0), np.uint64)
        for k in range(_OVERLAP):
            rolled = mix(rolled + hashes[k:k + len(rolled)])
        cuts = (rolled % np.uint64(marked) == 0) & (piece[:len(rolled)] == piece[len(starts) - len(rolled):])
        first = opens.copy()
        first[:len(rolled)] |= cuts
        first = np.flatnonzero(first)
        following = np.append(first[1:], len(starts))
        last = np.append(opens[first[1:]], True)
        stop = np.where(last, following, following + _OVERLAP)
        row = np.searchsorted(begins - begins[0], starts[first], side="right") - 1
        yield pa.RecordBatch.from_pydict({
            "lang": batch.column("lang").take(pa.array(row)), "chunk": _strings(clean, at[first], at[stop] - at[first] - 1),
            "last": last, "own": (following - first).astype(np.int32)})


class Phrases:
    """Hashes of the phrases in some distinct chunks, from one word up, as far as the filters let them pass."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs, self.chunks = batch.column("lang"), batch.column("chunk")
        lists = pc.split_pattern(self.chunks, " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        words = lists.flatten()
        coded = words.dictionary_encode()
        self.words = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
        self.row = np.repeat(np.arange(len(self.chunks)), np.diff(offsets))
        self.uses = batch.column("uses").to_numpy()
        place = np.arange(len(self.words)) - offsets[self.row]
        self.own = place < batch.column("own").to_numpy()[self.row]
        # Where each word begins and ends in the chunks' bytes.
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.begin = offsets_of(sizes)[:-1] + np.arange(len(sizes)) - self.row
        self.end = self.begin + sizes

    def by_length(self, filters: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the first words and hashes of the phrases that pass, up to one word more than there are filters."""
        seeds = pd.util.hash_array(self.langs.to_numpy(zero_copy_only=False), categorize=False)[self.row]
        at, keys = np.arange(len(self.words)), mix(seeds ^ self.words)
        for length, bits in enumerate(filters, 1):
            frequent = passes(bits, keys)
            at, keys = at[frequent], keys[frequent]
            yield length, at, keys
            # A longer phrase needs both its parts, one word apart in the same chunk.
            both = np.flatnonzero((np.diff(at) == 1) & (self.row[at[:-1]] == self.row[at[1:] + length - 1]))
            at, keys = at[both], mix(keys[both] + self.words[at[both] + length] * np.uint64(2 * length + 1))
        yield len(filters) + 1, at, keys

    def counts(self, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of the phrases that count here, one place of each, and their uses."""
        at, keys = at[self.own[at]], keys[self.own[at]]
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        new = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
        return keys[new], at[new], np.add.reduceat(self.uses[self.row[at]], new) if len(new) else np.zeros(0, np.int64)


def _filter(chunks: DataFrame, filters: list[np.ndarray], least_count: int) -> np.ndarray:
    """A bit for the hash of every frequent phrase one word longer than the last filter's."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "chunk"):
            phrases = Phrases(batch)
            *_, (_, at, keys) = phrases.by_length(filters)
            keys, _, uses = phrases.counts(at, keys)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "uses": uses})

    counts = chunks.mapInArrow(hashed, "key bigint, uses bigint").groupBy("key").agg(F.sum("uses").alias("uses"))
    return hash_filter(counts.where(F.col("uses") >= least_count))


def frequent_phrases(chunks: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Return ``lang, phrase, n_words, f`` of all phrases that occur often enough, single words included."""
    filters: list[np.ndarray] = []
    for _ in range(_OVERLAP):
        filters.append(_filter(chunks, filters, least_count))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "chunk"):
            phrases = Phrases(batch)
            chunks = phrases.chunks
            begin = np.frombuffer(chunks.buffers()[1], np.int32)[chunks.offset]
            data = np.frombuffer(chunks.buffers()[2], np.uint8)[begin:]
            for length, at, keys in phrases.by_length(filters):
                _, at, uses = phrases.counts(at, keys)
                begins = phrases.begin[at]
                yield pa.RecordBatch.from_pydict({
                    "lang": phrases.langs.take(pa.array(phrases.row[at])), "phrase": _strings(data, begins, phrases.end[at + length - 1] - begins),
                    "n_words": np.full(len(at), length, np.int32), "uses": uses})

    found = chunks.mapInArrow(spelled, "lang string, phrase string, n_words int, uses bigint")
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("uses").alias("f")).where(F.col("f") >= least_count)


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, reported: int = REPORTED, marked: int = MARKED) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score`` of the strongest phrases of each language.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the weakest cut and
    ``n`` all words of the language; the score is ``1000 a n / (l r)``, floored.
    A-Z are lower-cased. No phrase goes across ``.,;:!?`` or a line end. Null
    and empty texts have no phrases, a null ``lang`` is ``und``, and repeated
    rows count as often as they stand there. Other columns are not read.
    """
    parsed = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(partial(_parsed, marked=marked), CHUNKS)
    chunks = written(parsed.groupBy("lang", "chunk", "last").agg(F.first("own").alias("own"), F.count("*").alias("uses")), "chunks")
    return ranked_phrases(chunks, least_count, reported)


def ranked_phrases(chunks: DataFrame, least_count: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """``collocations`` of texts that are already parsed into distinct chunks."""
    phrases = written(frequent_phrases(chunks, least_count), "phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("uses")).alias("n"))

    # Each way to cut a phrase in two, with the counts of both parts, which are at least as frequent.
    cuts = phrases.where("n_words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("left")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang")
    # The products can pass 64 bits; decimals hold them exactly.
    score = F.expr("1000 * cast(a as decimal(15)) * cast(n as decimal(16)) div (cast(l as decimal(16)) * cast(r as decimal(16)))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))

    # Whatever holds a phrase has a part one word longer than it, at least as frequent as the whole.
    longer = phrases.where("n_words > 2").withColumn("at", F.length(F.substring_index("phrase", " ", 1)))
    parts = F.array(F.expr("substring_index(phrase, ' ', n_words - 1)"), F.expr("substring(phrase, at + 2)"))
    longer = longer.select("lang", F.explode(parts).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = weakest.select("lang", "phrase", "cut.*").join(longer, ["lang", "phrase"], "left")
    free = free.where(F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of every language over all documents."""
    return collocations(read_table(spark, tables, "documents"))
