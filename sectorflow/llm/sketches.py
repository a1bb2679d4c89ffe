"""Similarity sketches of hashed sets by rounds of bin placement.

In each round every element falls into one random bin with a random value, and
a bin keeps the smallest value of the earliest round that reached it. Rounds
from the ``size``-th on place all elements into one bin each, in turn, so after
twice ``size`` rounds no bin is empty. Two sets agree in a bin with the
probability of their Jaccard similarity, and the number of agreeing bins is
concentrated as if the bins were independent, at the cost of few rounds for
sets larger than the sketch.
"""

from __future__ import annotations

import numpy as np

from sectorflow.llm.arrow_text import gather, mix, offsets_of

_ROUND = 0x9E3779B97F4A7C15
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` bins (a power of two, at most 1024) per set; an empty set keeps empty bins."""
    sets = len(offsets) - 1
    bins = np.full(sets * size, EMPTY, np.uint64)
    open_sets = np.flatnonzero(np.diff(offsets))
    shift = np.uint64(64 - size.bit_length() + 1)
    for turn in range(2 * size):
        if not len(open_sets):
            break
        counts = offsets[open_sets + 1] - offsets[open_sets]
        values = mix(gather(elements, offsets[open_sets], counts) + np.uint64(_ROUND * (turn + 1) % (1 << 64)))
        at = np.repeat(open_sets * size, counts) + ((values >> shift).astype(np.int64) if turn < size else turn - size)
        # The round stands above the value's lower 52 bits, so earlier rounds win.
        np.minimum.at(bins, at, (values & np.uint64((1 << 52) - 1)) | np.uint64(turn << 52))
        open_sets = open_sets[(bins.reshape(sets, size)[open_sets] == EMPTY).any(axis=1)]
    return bins.reshape(sets, size)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of neighbouring bins; keys of different bands never stand for the same bins."""
    width = rows.shape[1] // bands
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(rows), bands)).copy()
    for k in range(width):
        keys = mix(keys + rows[:, k::width])
    return keys


def set_digests(elements: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums per set, which no order of elements changes."""
    out = []
    for salt in (np.uint64(1), np.uint64(2)):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(elements * np.uint64(2) + salt), dtype=np.uint64)])
        out.append((total[offsets[1:]] - total[offsets[:-1]]).astype(np.int64))
    return out[0], out[1]
