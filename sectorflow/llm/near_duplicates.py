"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class, and one of its documents
stands for it. Bands of a similarity sketch bring similar classes into common
buckets. Links are confirmed on full shingle sets, in three passes that each
leave out what the earlier ones have joined: every bucket's members with its
first one, then each member with its most similar ones of other groups, then
all remaining pairs whose sketches allow a link. So a large group of copies
costs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.arrow_text import Words, shingles, slices, text_of
from sectorflow.llm.components import connected_components
from sectorflow.llm.sketches import band_keys, set_digests, sketches
from sectorflow.llm.storage import written
from sectorflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BINS = 128
# Bands of four bins miss a pair of similarity 0.75 once in 190,000 times.
BANDS = 32
# Bins of the finer sketches that tell which pairs can be links, and how many must agree.
# At similarity 0.75 fewer do once in ten million times.
FINE_BINS = 1024
LEAST_AGREEING = 696
# Rows of a bucket that are compared with each other at once.
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 100_000
COMPARED_AT_ONCE = 4096
PARTNERS = 4


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        elements, offsets = shingles(Words(text_of(batch)), SHINGLE_WORDS)
        first, second = set_digests(elements, offsets)
        keys = band_keys(sketches(elements, offsets, BINS), BANDS).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": np.diff(offsets), "digest_a": first, "digest_b": second,
            "bands": pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.reshape(-1))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        elements, offsets = shingles(Words(text_of(batch)), SHINGLE_WORDS)
        sketch = (sketches(elements, offsets, FINE_BINS) & np.uint64(255)).astype(np.uint8)
        keys = band_keys(sketches(elements, offsets, BINS), BANDS).astype(np.uint32)
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("doc_id").cast(pa.int64()), "sketch": [x.tobytes() for x in sketch], "keys": [x.tobytes() for x in keys],
            "elements": [elements[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]})


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, two in zip(batch.column("one"), batch.column("two")):
            one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            common = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(common >= SIMILARITY * (len(one) + len(two) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _likely_pairs(batches: Iterator[pa.RecordBatch], partners: int | None) -> Iterator[pa.RecordBatch]:
    """Pairs of different components in each cell whose sketches allow a link; cells arrive in order."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        cells = rest.column("cell").to_numpy()
        done = int(np.searchsorted(cells, cells[-1]))
        if done:
            yield from _pairs_of_cells(rest.slice(0, done), partners)
            rest = rest.slice(done)
    if rest is not None and rest.num_rows:
        yield from _pairs_of_cells(rest, partners)


def _pairs_of_cells(rows: pa.Table, partners: int | None) -> Iterator[pa.RecordBatch]:
    cells, ids, components = (rows.column(c).to_numpy() for c in ("cell", "id", "component"))
    sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, FINE_BINS)
    keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint32).reshape(-1, BANDS)
    own_key = rows.column("key").to_numpy().astype(np.uint32)
    block = rows.column("block").to_numpy()
    # Row i meets the rows after it in its cell.
    last = np.searchsorted(cells, cells, side="right")
    counts = last - np.arange(len(cells)) - 1
    ends = np.cumsum(counts)
    start = 0
    while start < len(cells):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, side="right")))
        one = np.repeat(np.arange(start, stop), counts[start:stop])
        two = one + 1 + np.arange(len(one)) - np.repeat(ends[start:stop] - counts[start:stop] - before, counts[start:stop])
        # Rows of one block meet in a cell of their own, which has no block numbers.
        apart = (components[one] != components[two]) & ((block[one] != block[two]) | (block[one] < 0))
        one, two = one[apart], two[apart]
        agreeing = np.zeros(len(one), np.int64)
        for i in range(0, len(one), COMPARED_AT_ONCE):
            part = slice(i, i + COMPARED_AT_ONCE)
            agreeing[part] = np.count_nonzero(sketch[one[part]] == sketch[two[part]], axis=1)
        likely = np.flatnonzero(agreeing >= LEAST_AGREEING)
        # A pair counts in the bucket of its first common band only.
        first = (keys[one[likely]] == keys[two[likely]]).argmax(axis=1)
        likely = likely[keys[one[likely], first] == own_key[one[likely]]]
        one, two, agreeing = one[likely], two[likely], agreeing[likely]
        if partners is not None and len(one):
            order = np.lexsort((-agreeing, one))
            one, two = one[order], two[order]
            place = np.arange(len(one)) - np.searchsorted(one, one)
            one, two = one[place < partners], two[place < partners]
        yield pa.RecordBatch.from_pydict({"a": ids[one], "b": ids[two]})
        start = stop


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one = sets.select(F.col("id").alias("a"), F.col("elements").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("elements").alias("two"))
    return written(pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(_confirmed, "a bigint, b bigint"), "links")


def _remaining_pairs(buckets: DataFrame, components: DataFrame, sets: DataFrame, partners: int | None) -> DataFrame:
    """Likely pairs of buckets that still hold more than one component."""
    members = buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
    split = split.where("least < most").select("key", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    # A large bucket is cut into blocks, and each pair of blocks is a cell of its own.
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = members.join(split, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    cell = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    block = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own"))
    dealt = dealt.select("id", "component", "key", cell.alias("cell"), block.alias("block")).join(sets.select("id", "sketch", "keys"), "id")
    return dealt.repartition("cell").sortWithinPartitions("cell").select("cell", "id", "component", "key", "block", "sketch", "keys").mapInArrow(
        lambda batches: _likely_pairs(batches, partners), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row of documents.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    than five words has its whole word sequence as its one shingle; a null text
    or one without words has none and is linked with nothing. The document with
    a group's smallest id is kept. Every row is judged by its own text, also
    where rows share a ``doc_id``; a row without one takes no part in naming
    groups, and is kept unless a document with an id has the same text or a
    similar one. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    features = written(docs.mapInArrow(_features, "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>"), "features")
    digest = ["digest_a", "digest_b", "n_shingles"]
    with_words = features.where("n_shingles > 0 and doc_id is not null")
    classes = written(with_words.groupBy(*digest).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")
    banded = classes.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    buckets = written(banded.join(shared.select("key", "first"), "key").select("key", "first", "id"), "buckets")
    sets = written(docs.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        _sets, "id bigint, sketch binary, keys binary, elements binary"), "sets")

    links = _confirm(buckets.select(F.col("first").alias("a"), F.col("id").alias("b")), sets)
    components = written(connected_components(links), "components")
    for partners in (PARTNERS, None):
        more = _confirm(_remaining_pairs(buckets, components, sets, partners), sets)
        if more.isEmpty():
            continue
        links = links.unionByName(more)
        components = written(connected_components(links), "components")

    named = classes.select(*digest, "id").join(components, "id", "left").select(*digest, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return features.drop("bands").join(named, digest, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.col("component").isNull()).alias("kept"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))
