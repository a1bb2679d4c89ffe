"""Token ids of whole texts, put together from those of their distinct parts.

The vocabularies used here never join text across a single space that stands
between two other characters. Texts are therefore cut there, every distinct
part is encoded once, and its ids are put together again; the ids equal those
of the whole text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sectorflow.llm.arrow_text import gather, offsets_of, slices

# Bytes of distinct parts and their ids that a task remembers; beyond it the memory starts anew.
REMEMBERED = 96 << 20
# Parts that go through the tokenizer as one string.
TOGETHER = 256
# Strings that the tokenizer takes at once. It returns far more than ids, about a hundred bytes a token.
STRINGS = 64
# Text that a task encodes at once.
SLICE_BYTES = 4 << 20
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class PartEncoder:
    """Encodes Arrow arrays of texts and remembers the ids of every distinct part."""

    def __init__(self):
        self.forget()

    def after_space(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, each with the space before it, and where each part's begin."""
        raise NotImplementedError

    def beginnings(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of parts that begin a text."""
        raise NotImplementedError

    def inner(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of parts with any white space in them, each after a space."""
        raise NotImplementedError

    def slices(self, batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
        """A task's texts in slices; after the last one the encoder forgets, as a Python worker outlives its tasks."""
        try:
            yield from slices(batches, limit=limit)
        finally:
            self.forget()

    def forget(self) -> None:
        self.parts = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)
        pa.default_memory_pool().release_unused()

    def _learn(self, parts: pa.Array) -> None:
        ids, starts = self.after_space(parts.to_pylist())
        self.parts = pa.concat_arrays([self.parts, parts])
        self.offsets = np.concatenate([self.offsets[:-1], starts + len(self.ids), [len(self.ids) + len(ids)]])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text's followed by ``end_id`` if given, and every text's offset."""
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        at, parts = coded.indices.to_numpy(), coded.dictionary
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        # White space at the edge of a part means that a space beside it is no safe cut.
        whole = pc.and_(pc.equal(pc.utf8_trim_whitespace(parts), parts), pc.greater(pc.binary_length(parts), 0))
        plain = whole.to_numpy(zero_copy_only=False)
        if self.parts.nbytes + self.ids.nbytes + self.offsets.nbytes > REMEMBERED:
            self.forget()
        found = pc.index_in(parts, self.parts)
        new = plain & found.is_null().to_numpy(zero_copy_only=False)
        known = pc.fill_null(found, 0).to_numpy().copy()
        if new.any():
            known[new] = len(self.parts) + np.arange(np.count_nonzero(new))
            self._learn(parts.filter(pa.array(new)))
        place = known[at]

        # First words have no space before them, and odd texts are encoded apart: both join the table's end.
        odd = np.zeros(len(texts), bool)
        if not plain.all():
            odd[np.repeat(np.arange(len(texts)), np.diff(offsets))[~plain[at]]] = True
        firsts, which = np.unique(at[offsets[:-1]], return_inverse=True)
        extra = self.beginnings(parts.take(pa.array(firsts)).to_pylist())
        place[offsets[:-1]] = len(self.parts) + which
        keep = np.ones(len(place), bool)
        for row in np.flatnonzero(odd):
            keep[offsets[row] + 1:offsets[row + 1]] = False
            place[offsets[row]] = len(self.parts) + len(extra)
            first, *rest = _SAFE_CUT.split(texts[int(row)].as_py())
            extra.append(np.concatenate([*self.beginnings([first]), *self.inner(rest)]))
        offsets, place = offsets_of(keep)[offsets], place[keep]
        if end_id is not None:
            place = np.insert(place, offsets[1:], len(self.parts) + len(extra))
            offsets = offsets + np.arange(len(offsets))
            extra.append(np.array([end_id], np.uint32))

        table = np.concatenate([self.ids, *extra])
        lengths = np.concatenate([np.diff(self.offsets), [len(x) for x in extra]])
        found = gather(table, offsets_of(lengths)[place], lengths[place])
        return found, offsets_of(lengths[place])[offsets]


class TextEncoder(PartEncoder):
    """Encodes by a byte-level tokenizer file of the tokenizers library."""

    def __init__(self, tokenizer_path: str):
        # A Spark task has one core. More threads would save no time, and each would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        # U+0120 stands for the space in byte-level vocabularies.
        self.opens_part = np.zeros(self.size, bool)
        self.opens_part[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True

    def beginnings(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for i in range(0, len(texts), STRINGS):
            found += [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts[i:i + STRINGS], add_special_tokens=False)]
        return found

    def inner(self, parts: list[str]) -> list[np.ndarray]:
        return self.beginnings([f" {p}" for p in parts])

    def after_space(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [parts[i:i + TOGETHER] for i in range(0, len(parts), TOGETHER)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self.beginnings([" " + " ".join(g) for g in groups])])
        starts = np.flatnonzero(self.opens_part[ids])
        if len(starts) != len(parts):
            raise ValueError("the tokenizer joins text across spaces; a byte-level one is needed")
        return ids, starts


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    return TextEncoder(tokenizer_path)
