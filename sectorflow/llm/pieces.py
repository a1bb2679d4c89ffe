"""Encodes and decodes texts with the pieces of a SentencePiece model.

An Aho-Corasick automaton finds every piece that ends at each character, and a
single pass keeps the best-scored way to reach each position. Characters that
no piece covers become their UTF-8 bytes, so decoding gives back the exact text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sectorflow.llm.arrow_text import gather, offsets_of, text_of
from sectorflow.llm.storage import crc32s
from sectorflow.llm.tokens import PartEncoder
from sectorflow.sources.tables import read_table

# Stands for the space in pieces.
SPACE = "▁"
_TEXT_BYTES = 6 << 20
ENCODED = "doc_id bigint, n_pieces bigint, ids_crc32 bigint, restored boolean"


class PieceEncoder(PartEncoder):
    """Every text is encoded as if a space stood before it."""

    def __init__(self, pieces: list[tuple[str, int, float]], byte_ids: list[int]):
        """``pieces`` holds text, id and score; ``byte_ids`` the ids of the 256 single bytes."""
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, number, score in pieces:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"a piece joins text across spaces: {piece!r}")
            self.automaton.add_word(piece, (len(piece), number, score))
        self.automaton.make_automaton()
        self.byte_ids = byte_ids
        # Worse than any way through pieces alone.
        self.byte_score = min(score for _, _, score in pieces) * 2 - 10
        size = max([*byte_ids, *(number for _, number, _ in pieces)]) + 1
        data = [b""] * size
        for piece, number, _ in pieces:
            data[number] = piece.replace(SPACE, " ").encode()
        for value, number in enumerate(byte_ids):
            data[number] = bytes([value])
        self.data = np.frombuffer(b"".join(data), np.uint8)
        self.data_offsets = offsets_of(np.array([len(x) for x in data]))

    @classmethod
    def from_file(cls, model_path: str) -> PieceEncoder:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        return cls([(model.id_to_piece(i), i, model.get_score(i)) for i in plain], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def best_pieces(self, text: str) -> list[int]:
        """Ids of the best-scored pieces of a text whose spaces are written as ``SPACE``."""
        best, via = [0.0] + [None] * len(text), [None] * (len(text) + 1)
        reached = 0
        for last, (length, number, score) in self.automaton.iter(text):
            end = last + 1
            while reached < last:
                reached += 1
                self._by_bytes(best, via, reached)
            before = best[end - length]
            if before is not None and (best[end] is None or before + score > best[end]):
                best[end], via[end] = before + score, (length, number)
        while reached < len(text):
            reached += 1
            self._by_bytes(best, via, reached)
        ids, end = [], len(text)
        while end:
            length, number = via[end]
            ids += [number] if number is not None else [self.byte_ids[b] for b in reversed(text[end - 1].replace(SPACE, " ").encode())]
            end -= length
        return ids[::-1]

    def _by_bytes(self, best: list, via: list, end: int) -> None:
        """Reach a position by the bytes of its last character where no piece ends there."""
        if best[end] is None:
            best[end], via[end] = best[end - 1] + self.byte_score, (1, None)

    def _ids(self, part: str) -> list[int]:
        """Ids of a text after its space; marks that the text itself holds are written as bytes."""
        first, *rest = part.split(SPACE)
        ids = self.best_pieces(SPACE + first.replace(" ", SPACE))
        for more in rest:
            ids += [self.byte_ids[b] for b in SPACE.encode()] + self.best_pieces(more.replace(" ", SPACE))
        return ids

    def beginnings(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._ids(t), np.uint32) for t in texts]

    inner = beginnings

    def after_space(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.beginnings(parts)
        return np.concatenate([np.zeros(0, np.uint32), *found]), offsets_of(np.array([len(x) for x in found], np.int64))[:-1]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, each with the space before it, and every text's offset."""
        sizes = np.diff(self.data_offsets)[ids]
        return gather(self.data, self.data_offsets[ids], sizes), offsets_of(sizes)[offsets]


@functools.lru_cache(maxsize=1)
def piece_encoder(model_path: str) -> PieceEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    return PieceEncoder.from_file(model_path)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode all texts, decode them again and return per document its piece count, checksum and whether the text came back.

    A null text is empty: it has the piece of the space before it. Other
    columns are not read.
    """

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in encoder.slices(batches, _TEXT_BYTES):
            texts = text_of(batch)
            ids, offsets = encoder.encode(texts)
            data, ends = encoder.decode(ids, offsets)
            data = data.tobytes()
            restored = [data[a + 1:b] == text.as_buffer() for text, a, b in zip(texts, ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_pieces": np.diff(offsets), "ids_crc32": crc32s(ids, offsets), "restored": restored})

    return docs.select("doc_id", "text").mapInArrow(both_ways, ENCODED)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in pieces and back."""
    return encoded(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
