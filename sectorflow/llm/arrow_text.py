"""Vectorised helpers for text that reaches Python as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once in a task. Working arrays are a small multiple of it.
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``limit`` bytes of text, or one longer row.

    Arrow's memory goes back to the system after each batch: a Python worker lives on when its task ends, and would keep it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def text_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column, null as the empty text."""
    return pc.fill_null(batch.column(column).cast(pa.string()), "")


def gather(table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the runs ``table[start:start + length]`` in order."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return table[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Words:
    """The white-space separated words of some texts, A-Z lower-cased unless told otherwise, each distinct word held once.

    ``distinct`` has the words, ``at`` the place in it of every word in text
    order, and ``offsets`` where each text's words begin in ``at``.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        values = lists.flatten()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        real = pc.greater(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        if not real.all():
            offsets = offsets_of(real)[offsets]
            values = values.filter(pa.array(real))
        coded = values.dictionary_encode()
        self.distinct = coded.dictionary
        self.at = coded.indices.to_numpy()
        self.offsets = offsets

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for every word in text order, equal for equal words in any task."""
        if not len(self.distinct):
            return np.zeros(0, np.uint64)
        found = pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False)
        return found[self.at]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words per text, ascending, and their offsets.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, offsets = words.hashes(), words.offsets
    counts = np.diff(offsets)
    full = np.maximum(counts - size + 1, 0)
    starts = gather(np.arange(len(hashes)), offsets[:-1], full)
    rolled = np.zeros(len(starts), np.uint64)
    for k in range(size):
        rolled = mix(rolled + hashes[starts + k] + np.uint64(k + 1))
    text = np.repeat(np.arange(len(counts)), full)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        whole[has] = mix(whole[has] + hashes[offsets[short[has]] + k] + np.uint64(k + 1))
    # A short text never equals a full shingle: its length is part of the value.
    whole = mix(whole ^ counts[short].astype(np.uint64))
    rolled, text = np.concatenate([rolled, whole]), np.concatenate([text, short])
    order = np.lexsort((rolled, text))
    rolled, text = rolled[order], text[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
    return rolled[new], offsets_of(np.bincount(text[new], minlength=len(counts)))
