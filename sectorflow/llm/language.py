"""Languages of texts by a small two-way recurrent network over their bytes.

The network reads windows of bytes in both directions with gated recurrent
units and labels every byte; a text's probabilities are the mean over all its
bytes. It is trained on Spark's driver from a bounded sample of labelled texts
by backpropagation through time. Prediction runs in the tasks, over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import slices, text_of
from sectorflow.sources.tables import read_table

# Texts per language that training reads at most.
SAMPLE_TEXTS = 300
UNITS = 8
STEPS = 350
TRAINED_WINDOWS = 256
TRAINED_BYTES = 48
WINDOW = 96
_COLUMNS = 4096
UNKNOWN = "und"


def _gate(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class Network:
    """Weights by name: inputs (3 units x 256) and states (3 units x units) per direction, outputs and their bias."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 1) -> Network:
        draw = np.random.default_rng(seed).normal
        sizes = {"in_0": (3 * UNITS, 256), "in_1": (3 * UNITS, 256), "state_0": (3 * UNITS, UNITS), "state_1": (3 * UNITS, UNITS),
                 "out": (len(languages), 2 * UNITS), "bias": (len(languages), 1)}
        return cls(languages, {k: draw(0, 0.3, s).astype(np.float32) for k, s in sizes.items()})

    def states(self, data: np.ndarray, real: np.ndarray | None, way: int, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``data`` (bytes x windows), read forwards (0) or backwards (1)."""
        inputs, recurrent = self.weights[f"in_{way}"], self.weights[f"state_{way}"]
        out = np.empty((len(data), UNITS, data.shape[1]), np.float32)
        state = np.zeros(out.shape[1:], np.float32)
        for t in range(len(data))[::-1 if way else 1]:
            x, own = np.take(inputs, data[t], axis=1), recurrent @ state
            x[:2 * UNITS] += own[:2 * UNITS]
            gates = _gate(x[:2 * UNITS])
            keep, reset = gates[:UNITS], gates[UNITS:]
            new = np.tanh(x[2 * UNITS:] + reset * own[2 * UNITS:])
            if trace is not None:
                trace.append((t, state, keep, reset, new, own[2 * UNITS:]))
            state = new + keep * (state - new)
            if real is not None:
                state *= real[t]
            out[t] = state
        return out

    def probabilities(self, both: np.ndarray) -> np.ndarray:
        """Probability of each language (bytes x languages x windows)."""
        logits = np.matmul(self.weights["out"], both) + self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Mean gradient of the cross entropy over all bytes of the windows."""
        traces = [[], []]
        both = np.concatenate([self.states(data, None, way, traces[way]) for way in (0, 1)], axis=1)
        error = self.probabilities(both)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= data.size
        grads = {"out": np.einsum("tln,tun->lu", error, both), "bias": error.sum(axis=(0, 2))[:, None]}
        back = np.matmul(self.weights["out"].T, error)
        for way in (0, 1):
            recurrent = self.weights[f"state_{way}"]
            of_inputs, of_states = np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(recurrent)
            later = np.zeros_like(back[0, :UNITS])
            for t, before, keep, reset, new, own in reversed(traces[way]):
                change = back[t, way * UNITS:(way + 1) * UNITS] + later
                of_new = change * (1 - keep) * (1 - new * new)
                gates = np.concatenate([change * (before - new) * keep * (1 - keep), of_new * own * reset * (1 - reset)])
                through = np.concatenate([gates, of_new * reset])
                of_states += through @ before.T
                np.add.at(of_inputs, data[t], np.concatenate([gates, of_new]).T)
                later = change * keep + recurrent.T @ through
            grads[f"in_{way}"], grads[f"state_{way}"] = of_inputs.T, of_states
        return grads

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        """Adam over random windows, the same number of each language on average."""
        draw = np.random.default_rng(seed)
        padded = [t + b"\0" * max(0, TRAINED_BYTES - len(t)) for t in texts]
        by_language = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            wanted = draw.integers(len(self.languages), size=TRAINED_WINDOWS)
            chosen = [padded[draw.choice(by_language[k])] for k in wanted]
            starts = [draw.integers(len(t) - TRAINED_BYTES + 1) for t in chosen]
            data = np.stack([np.frombuffer(t, np.uint8, TRAINED_BYTES, s) for t, s in zip(chosen, starts)], axis=1)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(data, wanted).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

    def label(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (texts x languages) of texts given as bytes in one array."""
        sizes = np.diff(offsets)
        counts = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), counts)
        first = np.cumsum(counts) - counts
        starts = offsets[text] + WINDOW * (np.arange(len(text)) - first[text])
        left = np.minimum(offsets[text + 1] - starts, WINDOW)
        # Windows of like length go together, so that few need padding.
        order = np.argsort(-left, kind="stable")
        total = np.zeros((len(sizes), len(self.languages)))
        for at in range(0, len(order), _COLUMNS):
            part = order[at:at + _COLUMNS]
            steps = np.arange(left[part[0]])[:, None]
            real = steps < left[part]
            windows = data[np.where(real, starts[part] + steps, 0)]
            mask = None if real.all() else real.astype(np.float32)
            both = np.concatenate([self.states(windows, mask, way) for way in (0, 1)], axis=1)
            found = self.probabilities(both)
            if mask is not None:
                found *= mask[:, None]
            np.add.at(total, text[part], found.sum(axis=0).T)
        return total / np.maximum(sizes, 1)[:, None]


def trained_network(docs: DataFrame) -> Network | None:
    """Train on at most ``SAMPLE_TEXTS`` texts of each language in ``lang``; none without labelled texts."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= SAMPLE_TEXTS).select("doc_id").distinct()
    rows = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi").collect()
    rows = sorted((r["doc_id"], r["lang"], r["text"]) for r in rows if any(map(str.isalpha, r["text"])))
    languages = sorted({r[1] for r in rows})
    if not languages:
        return None
    network = Network.fresh(languages)
    network.train([r[2].encode() for r in rows], np.array([languages.index(r[1]) for r in rows]))
    return network


def with_language(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language.

    Texts that are null or have no letter, and all texts without a trained
    network, are ``und`` with score 0. Only the text is looked at. Columns that
    have these names already are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names, columns = np.array([*network.languages, UNKNOWN]), docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            texts = text_of(batch)
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            found = network.label(data, offsets)
            lettered = batch.column("__lettered").to_numpy(zero_copy_only=False)
            best = np.where(lettered, found.argmax(axis=1), len(network.languages))
            score = np.where(lettered, np.clip(found.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(names[best]), pa.array(score)], [*columns, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return docs.withColumn("__lettered", lettered).mapInArrow(predict, schema)


def held_out() -> Column:
    """A fifth of the documents, by the checksum of their id, which training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the others."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    network = trained_network(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), network).drop("text")
