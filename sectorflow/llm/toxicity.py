"""Severity grades of toxic text by ordinal regression on the words it holds.

One weight per feature gives a text its place on a line, and ordered thresholds
cut the line into grades. Features are a text's distinct words and their first
four letters, hashed, so inflected forms share what is known of their stem.
Most weights are exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import Words, slices, text_of
from sectorflow.sources.tables import read_table

# Labelled texts of each grade that training reads at most.
SAMPLE_TEXTS = 2000
FEATURES = 1 << 18
ROUNDS = 200
SPARSITY = 2e-4
STEM = 4


def features(texts: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and feature number, each once; with ``weights``, only features that have one."""
    words = Words(texts)
    if not len(words.at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    plain = pc.utf8_trim(words.distinct, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    row = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    pairs = []
    for kind, part in enumerate((plain, pc.utf8_slice_codeunits(plain, 0, STEM))):
        number = (pd.util.hash_array(part.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(47)).astype(np.int64) * 2 + kind
        useful = number >= 0 if weights is None else weights[number] != 0
        hit = useful[words.at]
        pairs.append(row[hit] * FEATURES + number[words.at[hit]])
    return np.divmod(np.unique(np.concatenate(pairs)), FEATURES)


@dataclass
class Severity:
    """``thresholds[k]`` lies between grade k and grade k + 1."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fitted(cls, row: np.ndarray, feature: np.ndarray, grades: np.ndarray, rounds: int = ROUNDS) -> Severity:
        """Proximal gradient steps, scaled per feature, on the mean likelihood of the grades."""
        count = int(grades.max()) + 1
        weights, thresholds = np.zeros(FEATURES), np.arange(count - 1, dtype=float) - (count - 2) / 2
        scale, theta_scale = np.full(FEATURES, 1e-12), np.full(count - 1, 1e-12)
        rows = np.arange(len(grades))
        for _ in range(rounds):
            place = np.bincount(row, weights[feature], minlength=len(grades))
            below = np.ones((len(grades), count + 1))
            below[:, 0] = 0
            below[:, 1:count] = 1 / (1 + np.exp(np.clip(place[:, None] - thresholds, -30, 30)))
            upper, lower = below[rows, grades + 1], below[rows, grades]
            share = np.maximum(upper - lower, 1e-9)
            slope = np.bincount(feature, ((1 - upper - lower) / len(grades))[row], minlength=FEATURES)
            scale += slope * slope
            rate = 0.5 / np.sqrt(scale)
            weights -= rate * slope
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SPARSITY, 0)
            pull = np.zeros(count + 1)
            np.add.at(pull, grades + 1, -upper * (1 - upper) / share / len(grades))
            np.add.at(pull, grades, lower * (1 - lower) / share / len(grades))
            theta_scale += pull[1:count] ** 2
            thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(theta_scale) * pull[1:count])
        return cls(weights, thresholds)

    def over(self, texts: pa.Array) -> np.ndarray:
        """Probability per text that its grade is over 0, over 1 and so on."""
        row, feature = features(texts, self.weights)
        place = np.bincount(row, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - place[:, None], -30, 30)))


def fitted_severity(docs: DataFrame, grades: DataFrame) -> Severity | None:
    """Fit to at most ``SAMPLE_TEXTS`` texts of each ``grade`` (0, 1, ...); none unless two grades have texts."""
    order = Window.partitionBy("grade").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = grades.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.max("grade").alias("grade"))
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS).drop("place")
    rows = sorted(map(tuple, docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "grade").collect()))
    found = np.array([r[2] for r in rows], np.int64)
    if len(np.unique(found)) < 2:
        return None
    return Severity.fitted(*features(pa.array([r[1] for r in rows], pa.string())), found)


def with_severity(docs: DataFrame, model: Severity | None) -> DataFrame:
    """Return ``doc_id, severity, toxic``: the expected grade, and whether a grade over 0 is likelier than not.

    A null or empty text, and every text without a fitted model, has severity 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = text_of(batch)
            over = model.over(texts) * (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)[:, None]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "severity": over.sum(axis=1), "toxic": over[:, 0] > 0.5})

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id bigint, severity double, toxic boolean")


def document_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Severity of every document.

    The stored labels know two grades, clean and toxic, so there is one
    threshold and the severity is the probability of being toxic.
    """
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return with_severity(docs, fitted_severity(docs, labels.select("doc_id", F.col("toxic").alias("grade"))))
