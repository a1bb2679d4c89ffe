"""Token ids of a corpus in bit-packed binary files.

Every id takes the fewest bits that hold the vocabulary. A file is a run of
blocks, each starting at a whole byte, then the index: the byte offset of each
block, and every document's id and first token. Eight ids fill as many bytes
as an id has bits, so blocks pack and unpack in a few NumPy operations, and a
reader fetches only the blocks that hold the tokens it wants.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import text_of
from sectorflow.llm.storage import crc32s, file_system, written
from sectorflow.llm.tokens import SLICE_BYTES, text_encoder
from sectorflow.session import fresh_folder
from sectorflow.sources.tables import read_table

BLOCK = 1 << 16
_TAIL = np.dtype([("magic", "S8"), ("bits", "<u8"), ("tokens", "<u8"), ("blocks", "<u8"), ("documents", "<u8")])
_MAGIC = b"TOKBITS1"
MANIFEST = "path string, first_doc_id bigint, n_documents bigint, n_tokens bigint"
READ_BACK = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first, filled up to a multiple of eight ids."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = rows[:, i] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, first + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack`` made."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(rows), 8), np.uint32)
    for i in range(8):
        first, shift = divmod(i * bits, 8)
        value = np.zeros(len(rows), np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= rows[:, first + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


class TokenFileWriter:
    """Writes documents one after another; holds one block and the index in memory."""

    def __init__(self, uri: str, vocabulary: int):
        system, path = file_system(uri)
        self.out = system.open_output_stream(path)
        self.bits = max(1, (vocabulary - 1).bit_length())
        self.rest = np.zeros(0, np.uint32)
        self.written = self.tokens = 0
        self.blocks: list[int] = []
        self.doc_ids: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.starts.append(offsets[:-1] + self.tokens)
        self.tokens += len(ids)
        ids = np.concatenate([self.rest, ids])
        full = len(ids) // BLOCK * BLOCK
        for start in range(0, full, BLOCK):
            self._block(ids[start:start + BLOCK])
        self.rest = ids[full:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.blocks.append(self.written)
        self.out.write(data)
        self.written += len(data)

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        tail = np.array([(_MAGIC, self.bits, self.tokens, len(self.blocks), sum(map(len, self.doc_ids)))], _TAIL)
        index = [np.array([*self.blocks, self.written], "<u8"), *(x.astype("<i8") for x in self.doc_ids),
                 *(x.astype("<u8") for x in self.starts), tail]
        for part in index:
            self.out.write(part.tobytes())
        self.out.close()


class TokenFile:
    """Reads any run of tokens of a file through its index."""

    def __init__(self, uri: str):
        system, path = file_system(uri)
        self.source = system.open_input_file(path)
        size = self.source.size()
        tail = np.frombuffer(self.source.read_at(_TAIL.itemsize, size - _TAIL.itemsize), _TAIL)[0]
        if tail["magic"] != _MAGIC:
            raise ValueError(f"not a token file: {uri}")
        self.bits, self.n_tokens = int(tail["bits"]), int(tail["tokens"])
        blocks, documents = int(tail["blocks"]), int(tail["documents"])
        length = 8 * (blocks + 1 + 2 * documents)
        index = np.frombuffer(self.source.read_at(length, size - _TAIL.itemsize - length), "<i8")
        self.blocks = index[:blocks + 1]
        self.doc_ids = index[blocks + 1:blocks + 1 + documents]
        self.offsets = np.append(index[blocks + 1 + documents:], self.n_tokens)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, reading only their blocks."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        begin = int(self.blocks[first])
        data = self.source.read_at(int(self.blocks[last]) - begin, begin)
        # All blocks but the last hold a multiple of eight ids, so that they unpack as one.
        ids = unpack(data, self.bits, min(last * BLOCK, self.n_tokens) - first * BLOCK)
        return ids[start - first * BLOCK:stop - first * BLOCK]

    def document(self, row: int) -> np.ndarray:
        return self.tokens(int(self.offsets[row]), int(self.offsets[row + 1]))


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Write all texts as token files in ascending ``doc_id`` order and return the list of files.

    Each task writes one file for a range of ids, under a name of its own, so
    a repeated task leaves no half-written file in the list. A null text is
    empty and has only the end id. A null ``doc_id`` comes first and is kept
    as the smallest long; documents that share an id stand together, by text.
    Without documents the list is empty. Other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = text_encoder(tokenizer_path), None
        for batch in encoder.slices(batches, SLICE_BYTES):
            if writer is None:
                uri = f"{folder}/{uuid.uuid4().hex}.tok"
                writer = TokenFileWriter(uri, encoder.size)
                first = batch.column("doc_id")[0].as_py()
            ids, offsets = encoder.encode(text_of(batch), end_id)
            writer.add(batch.column("doc_id").to_numpy(), ids, offsets)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "path": [uri], "first_doc_id": pa.array([first], pa.int64()),
                "n_documents": pa.array([sum(map(len, writer.doc_ids))], pa.int64()),
                "n_tokens": pa.array([writer.tokens], pa.int64())})

    system, path = file_system(folder)
    system.create_dir(path)
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    ordered = docs.select(doc_id.alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(write, MANIFEST), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: its first token's place in the corpus, its length and its ids' checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, at = TokenFile(row["path"]), 0
                while at < len(file.doc_ids):
                    begin = int(file.offsets[at])
                    stop = max(at + 1, int(np.searchsorted(file.offsets, begin + 16 * BLOCK, side="right")) - 1)
                    offsets = file.offsets[at:stop + 1] - begin
                    ids = file.tokens(begin, int(file.offsets[stop]))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": file.doc_ids[at:stop], "start": offsets[:-1] + begin + row["before"],
                        "n_tokens": np.diff(offsets), "ids_crc32": crc32s(ids, offsets)})
                    at = stop

    # One row per file: the running total is small at any size of corpus.
    earlier = Window.orderBy("first_doc_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, READ_BACK)


def packed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded into token files, and each one's tokens as read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, tables, "documents"), tokenizer, 0, fresh_folder(spark, "token-files"))
    return read_token_files(files)
