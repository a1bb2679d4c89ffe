"""Packs tokenised documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on whole sequences rather than single
documents. Pieces are dealt at random to islands of bounded size, so every
island sees the same mix of lengths. An island evolves a few packings: a child
takes well-filled sequences of one parent, drops the other parent's sequences
that hold any of the same pieces, and puts the displaced pieces where they fit
best. Between epochs each island's best-filled sequences migrate to the next
island as lists of lengths, which that island fills with pieces of its own.
The emptiest sequences of all islands are then packed again together, until
one island holds all that is left.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import offsets_of, text_of
from sectorflow.llm.storage import crc32s, written
from sectorflow.llm.tokens import SLICE_BYTES, text_encoder
from sectorflow.sources.tables import read_table

CAPACITY = 2048
ISLAND_PIECES = 8192
EPOCHS = 2
POPULATION = 4
CHILDREN = 12
MIGRANTS = 256
# Share of an island's sequences, the emptiest ones, that the next level packs again.
REPACKED = 0.05
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pieces_of(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Encode all texts and cut those over ``capacity`` tokens; only a text's first piece may be shorter.

    A null text is empty and has only the end id. Rows that repeat a
    ``doc_id`` are packed like any others. Other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in encoder.slices(batches, SLICE_BYTES):
            ids, offsets = encoder.encode(text_of(batch), end_id)
            sizes = np.diff(offsets)
            counts = -(-sizes // capacity)
            piece = np.arange(counts.sum()) - np.repeat(offsets_of(counts)[:-1], counts)
            length = np.where(piece == 0, np.repeat(sizes - (counts - 1) * capacity, counts), capacity)
            ends = offsets_of(length)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts))).cast(pa.int64()),
                "piece": piece.astype(np.int32), "start": ends[:-1] - np.repeat(offsets[:-1], counts),
                "length": length, "ids_crc32": crc32s(ids, ends)})

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class Packer:
    """Packings of one island's pieces; a packing is a list of sequences, each a list of piece numbers."""

    def __init__(self, lengths: list[int], capacity: int, seed: int):
        self.lengths, self.capacity, self.random = lengths, capacity, random.Random(seed)

    def fill(self, sequence: list[int]) -> int:
        return sum(map(self.lengths.__getitem__, sequence))

    def best_fit(self, packing: list[list[int]], pieces: list[int]) -> list[list[int]]:
        """Put each piece, in the given order, into the sequence it leaves the least room in."""
        by_room, rooms = defaultdict(list), 0
        for at, sequence in enumerate(packing):
            room = self.capacity - self.fill(sequence)
            by_room[room].append(at)
            rooms |= 1 << room
        for piece in pieces:
            length = self.lengths[piece]
            enough = rooms >> length
            if enough:
                room = length + (enough & -enough).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                packing[at].append(piece)
            else:
                room, at = self.capacity, len(packing)
                packing.append([piece])
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
        return packing

    def fresh(self, noise: float) -> list[list[int]]:
        """Longest first, with the order disturbed by ``noise``."""
        keys = [x * (1 + noise * self.random.random()) for x in self.lengths]
        return self.best_fit([], sorted(range(len(keys)), key=keys.__getitem__, reverse=True))

    def score(self, packing: list[list[int]]) -> tuple[int, float]:
        """Fewer sequences first, then room gathered in few of them."""
        return -len(packing), sum((self.fill(s) / self.capacity) ** 2 for s in packing)

    def child(self, mother: list[list[int]], donated: list[list[int]]) -> list[list[int]]:
        """Inject whole sequences, remove what they duplicate and best-fit what that displaces."""
        taken = {piece for s in donated for piece in s}
        kept, displaced = [], []
        for sequence in mother:
            if taken.isdisjoint(sequence):
                kept.append(sequence)
            else:
                displaced += [p for p in sequence if p not in taken]
        kept.sort(key=self.fill, reverse=True)
        loose = len(kept) // 50
        displaced += [p for s in kept[len(kept) - loose:] for p in s]
        displaced.sort(key=self.lengths.__getitem__, reverse=True)
        return self.best_fit([list(s) for s in donated + kept[:len(kept) - loose]], displaced)

    def matched(self, patterns: list[list[int]]) -> list[list[int]]:
        """Sequences of own pieces with the lengths of another island's sequences."""
        free = defaultdict(list)
        for piece, length in enumerate(self.lengths):
            free[length].append(piece)
        found = []
        for pattern in patterns:
            need = {x: pattern.count(x) for x in pattern}
            if all(len(free[x]) >= n for x, n in need.items()):
                found.append([free[x].pop() for x in pattern])
        return found

    def evolve(self, population: list[list[list[int]]], patterns: list[list[int]]) -> list[list[int]]:
        ranked = sorted(((self.score(p), p) for p in population), key=lambda x: x[0], reverse=True)
        least = -(-sum(self.lengths) // self.capacity)
        for turn in range(CHILDREN):
            if len(ranked[0][1]) <= least:
                break
            mother, father = (x[1] for x in self.random.sample(ranked, 2))
            if turn == 0 and patterns:
                donated = self.matched(patterns)
            else:
                full = sorted(father, key=self.fill, reverse=True)[:max(1, len(father) // 2)]
                donated = self.random.sample(full, max(1, len(full) // 2))
            born = self.child(mother, donated)
            ranked.append((self.score(born), born))
            ranked.sort(key=lambda x: x[0], reverse=True)
            ranked.pop()
        return ranked[0][1]


def _evolved(pieces: pd.DataFrame, patterns: list[list[int]], capacity: int) -> pd.DataFrame:
    """One epoch of an island; ``bin`` holds its best packing so far, -1 before the first epoch."""
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
    packer = Packer(pieces["length"].tolist(), capacity, seed=len(pieces))
    population = [packer.fresh(noise) for noise in np.linspace(0, 0.3, POPULATION).tolist()]
    if (pieces["bin"] >= 0).all():
        population[-1] = [g.tolist() for g in pieces.groupby("bin").indices.values()]
    best = sorted(packer.evolve(population, patterns), key=packer.fill, reverse=True)
    pieces["bin"] = np.repeat(np.arange(len(best)), [len(s) for s in best])[np.argsort(np.concatenate(best), kind="stable")]
    fills = np.array([packer.fill(s) for s in best])
    pieces["filled"] = fills[pieces["bin"]]
    pieces["bins"] = len(best)
    return pieces


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; an empty table gives an empty one."""
    shape = f"{PIECES}, island int, bin int, filled bigint, bins int"

    def first_epoch(island: pd.DataFrame) -> pd.DataFrame:
        return _evolved(island, [], capacity)

    def later_epoch(island: pd.DataFrame, migrants: pd.DataFrame) -> pd.DataFrame:
        if island.empty:
            return island
        patterns = [list(x) for x in migrants.sort_values("bin")["lengths"]]
        return _evolved(island, patterns, capacity)

    names = [x.split()[0] for x in PIECES.split(", ")]
    whole = F.col("length") == capacity
    # A full piece is a sequence of its own and takes part in no search.
    done = [pieces.where(whole).withColumns({"level": F.lit(0), "island": F.lit(0), "bin": F.monotonically_increasing_id()})]
    rest, level = pieces.where(~whole), 0
    while count := rest.count():
        level += 1
        islands = -(-count // island_pieces)
        dealt = rest.select(*names).withColumns({
            "island": F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(islands)).cast("int"),
            "bin": F.lit(-1), "filled": F.lit(0).cast("bigint"), "bins": F.lit(0)})
        packed = written(dealt.groupBy("island").applyInPandas(first_epoch, shape), "packing")
        for _ in range(1, EPOCHS if islands > 1 else 1):
            best = packed.where(F.col("bin") < MIGRANTS).groupBy("island", "bin").agg(F.sort_array(F.collect_list("length")).alias("lengths"))
            moved = best.withColumn("island", F.pmod(F.col("island") + 1, F.lit(islands)))
            packed = written(packed.groupBy("island").cogroup(moved.groupBy("island")).applyInPandas(later_epoch, shape), "packing")
        # Bins are numbered from the fullest.
        again = (F.col("bin") >= F.floor(F.col("bins") * (1 - REPACKED))) & (F.col("filled") < capacity) & F.lit(islands > 1)
        done.append(packed.where(~again).select(*names, F.lit(level).alias("level"), "island", F.col("bin").cast("bigint").alias("bin")))
        rest = packed.where(again)
    placed = done[0]
    for part in done[1:]:
        placed = placed.unionByName(part)
    return _with_offsets(placed, names)


def _with_offsets(placed: DataFrame, names: list[str]) -> DataFrame:
    """Number the sequences and lay their pieces end to end."""
    from pyspark.sql import Window

    # Bits: level 7, island 32, sequence 24; full pieces keep their own number under level 0.
    number = F.when(F.col("level") == 0, F.col("bin")).otherwise(
        F.shiftleft(F.col("level").cast("bigint"), 56).bitwiseOR(F.shiftleft(F.col("island").cast("bigint"), 24)).bitwiseOR(F.col("bin")))
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*names, number.alias("sequence_id")).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(written(pieces_of(docs, tokenizer, 0), "pieces"))
