"""From raw documents to packed training sequences, stage by stage.

Every stage's result is written to the shared folder and read again, so a
later failure never repeats an earlier stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm import language, near_duplicates, packing, passages, quality
from sectorflow.llm.expressions import named
from sectorflow.llm.storage import written
from sectorflow.sources.tables import read_table

# Least probability of a text's language, less a margin that shrinks with the text: a few characters say little.
# Of labelled good documents that training had not seen, none of ordinary length lies below it.
LEAST_SCORE = 0.65
# Columns of documents that the stages below read.
READ = ("doc_id", "text", "lang")


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that the stages read, and all others in one, so that none clashes with those that the stage adds."""
    others = named(docs.drop(*READ))
    return docs.select(*(c for c in READ if c in docs.columns), F.struct(F.lit(True).alias("__row"), *others).alias("__others"))


def put_back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order."""
    return found.select(*(F.col(c) if c in READ else F.col("__others").getField(c).alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are written in a learned language; those without a letter or with a low score go.

    Without any labelled text there is no network to ask, and a letter is enough.
    """
    network = language.trained_network(docs)
    if network is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = language.with_language(set_aside(docs), network)
    clear = F.col("score") + 1 / F.sqrt(F.length("text")) >= LEAST_SCORE
    return put_back(found.where((F.col("lang_pred") != language.UNKNOWN) & clear), docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that pass the base rules and the cutoffs certified on the labels."""
    found = written(quality.measured(set_aside(docs)), "measures")
    cutoffs = quality.certified_cutoffs(found, read_table(spark, tables, "labels"))
    return put_back(quality.judged(found, cutoffs).where("kept"), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    gone = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*named(docs))


def without_shared_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    return passages.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("shared passages", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), os.path.join("stages", name.replace(" ", "-")))
    return docs
