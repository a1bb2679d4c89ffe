"""Near-duplicate vectors by cosine, found exactly through low-dimensional blocks.

Unit vectors with a cosine of at least ``c`` are at a squared distance of at
most ``2 - 2c``. A fixed random rotation spreads a vector's length over all
dimensions, which are then cut into blocks. The squared distances of the blocks
add up to that of the whole, so a similar pair stays within its proportional
share in at least one block. Each block is joined by range: sample points split
it into cells, a vector lives in the cell of its nearest point and also visits
those that its range reaches. Of two cells, only the residents of one visit the
other, so a pair meets once. Pairs that stay within a block's share are
verified on the whole vectors in double precision, in the first such block only.

A task returns how many links each vector has there and a few links that
connect the same vectors, never all pairs, so its output grows with its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.components import connected_components
from sectorflow.llm.storage import written
from sectorflow.sources.tables import read_table

COSINE = 0.95
BLOCKS = 4
# Sample points that split each block, taken from the vectors themselves.
POINTS = 16
# Residents of a cell that a task holds at once, and visitors that pass by them in one task; fuller cells are split.
RESIDENTS = 1 << 15
VISITORS = 1 << 20
# Pairs whose distance is worked out at once.
TOGETHER = 1 << 22
_SLACK = 1e-4
PLACED = "block int, cell int, resident boolean, id bigint, copies bigint, vector binary"


def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def blocks_of(dimensions: int, blocks: int) -> list[slice]:
    ends = np.linspace(0, dimensions, min(blocks, dimensions) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def rotated_units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, rotated; the result for a vector does not depend on its neighbours here."""
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.einsum("ij,jk->ik", vectors, rotation(vectors.shape[1]))


def reached(part: np.ndarray, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest point, and for every point whether vectors within ``reach`` can be nearest to it.

    Vectors nearest to a point lie on its side of the plane half-way to any
    other point, so the distance to that plane decides.
    """
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(-1))
    apart[apart == 0] = np.inf
    squares = ((part[:, None] - points) ** 2).sum(-1)
    behind = ((squares[:, :, None] - squares[:, None, :]) / (2 * apart)).max(axis=2)
    home = squares.argmin(axis=1)
    visits = behind <= reach + _SLACK
    visits[np.arange(len(part)), home] = True
    return home, visits


def met_once(home: np.ndarray, visits: np.ndarray) -> np.ndarray:
    """The visits that are left when of any two cells only one sends its residents to the other.

    Similar vectors reach each other's cells, so one of the two visits is enough.
    The lower cell receives if both numbers are even or both odd, else the higher
    one, so that every cell receives from about half of the others.
    """
    cells, home = np.arange(visits.shape[1]), home[:, None]
    return visits & ((cells == home) | ((cells < home) == ((cells + home) % 2 == 0)))


class Placement:
    """Where vectors live and visit: the sample points by number of dimensions, and the settings of the join."""

    def __init__(self, samples: dict[int, np.ndarray], cosine: float, blocks: int):
        self.samples, self.cosine, self.blocks = samples, cosine, blocks

    def cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, int, np.ndarray, np.ndarray]]:
        """For each block of some rows: the rows, their rotated vectors, the block's number, homes and visits."""
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = pc.list_value_length(vectors).to_numpy()
            for dimensions in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == dimensions))
                turned = rotated_units(rows.column("embedding").flatten().to_numpy().reshape(-1, dimensions))
                sample = self.samples.get(dimensions, np.zeros((1, dimensions)))
                for number, block in enumerate(blocks_of(dimensions, self.blocks)):
                    reach = np.sqrt((2 - 2 * self.cosine) * (block.stop - block.start) / dimensions)
                    # Vectors of different lengths never meet.
                    home, visits = reached(turned[:, block], sample[:, block], reach)
                    yield rows, turned, dimensions * self.blocks + number, home, met_once(home, visits)

    def sizes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, block, home, visits in self.cells(batches):
            cells = visits.shape[1]
            yield pa.RecordBatch.from_pydict({
                "block": np.full(cells, block, np.int32), "cell": np.arange(cells, dtype=np.int32),
                "residents": np.bincount(home, minlength=cells), "visitors": visits.sum(axis=0)})

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, turned, block, home, visits in self.cells(batches):
            row, cell = np.nonzero(visits)
            chosen = rows.select(["id", "copies"]).take(pa.array(row))
            vectors = pa.array([x.tobytes() for x in turned], pa.binary()).take(pa.array(row))
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(row), block, np.int32), "cell": cell.astype(np.int32), "resident": home[row] == cell,
                "id": chosen.column("id"), "copies": chosen.column("copies"), "vector": vectors})


def _forest(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the given ones: each id with the smallest it can reach."""
    ids, ends = np.unique(np.concatenate([one, two]), return_inverse=True)
    one, two = ends[:len(one)], ends[len(one):]
    least = np.arange(len(ids))
    while True:
        low = np.minimum(least[one], least[two])
        after = least.copy()
        # Roots learn of smaller roots; then everyone skips to its root's root.
        np.minimum.at(after, least[one], low)
        np.minimum.at(after, least[two], low)
        after = after[after]
        if (after == least).all():
            break
        least = after
    linked = least != np.arange(len(ids))
    return ids[linked], ids[least[linked]]


class Cell:
    """The residents of one cell, or a part of them, whom all its visitors pass by."""

    def __init__(self, rows: pa.Table, blocks: int, cosine: float):
        self.ids, self.copies, self.vectors = self._read(rows)
        dimensions = self.vectors.shape[1]
        self.cosine, self.block = cosine, rows.column("block")[0].as_py() % blocks
        self.slices = blocks_of(dimensions, blocks)
        self.budgets = [(2 - 2 * cosine) * (s.stop - s.start) / dimensions + 1e-12 for s in self.slices]
        self.part = self.vectors[:, self.slices[self.block]].astype(np.float32)
        self.least = (np.einsum("ij,ij->i", self.part, self.part) - self.budgets[self.block] - _SLACK).astype(np.float32)[:, None] / 2

    @staticmethod
    def _read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist())).reshape(rows.num_rows, -1)
        return rows.column("id").to_numpy(), rows.column("copies").to_numpy(), vectors

    def links(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Linked pairs of a resident and a passing vector: ids and copies of both. Two residents pair by the smaller id."""
        ids, copies, vectors = self._read(rows)
        foreign = ~rows.column("resident").to_numpy()
        part = vectors[:, self.slices[self.block]].astype(np.float32)
        half = np.einsum("ij,ij->i", part, part) / 2
        step = max(1, TOGETHER // len(part))
        for start in range(0, len(self.part), step):
            # The squared distance keeps to the budget where the product exceeds half of both squares less the budget.
            close = self.part[start:start + step] @ part.T - half >= self.least[start:start + step]
            one, two = np.divmod(np.flatnonzero(close), len(part))
            one += start
            keep = foreign[two] | (self.ids[one] < ids[two])
            one, two = one[keep], two[keep]
            for at in range(0, len(one), TOGETHER // 64):
                a, b = one[at:at + TOGETHER // 64], two[at:at + TOGETHER // 64]
                near = np.einsum("ij,ij->i", self.vectors[a], vectors[b]) >= self.cosine
                a, b = a[near], b[near]
                # A pair counts in the first block whose budget it keeps.
                apart = self.vectors[a] - vectors[b]
                within = [np.einsum("ij,ij->i", apart[:, s], apart[:, s]) <= x for s, x in zip(self.slices, self.budgets)]
                first = np.argmax(within, axis=0) == self.block
                if first.any():
                    yield self.ids[a[first]], ids[b[first]], self.copies[a[first]], copies[b[first]]


def _linked(batches: Iterator[pa.RecordBatch], cosine: float, blocks: int) -> Iterator[pa.RecordBatch]:
    """Rows come cell by cell, residents first. Returns ``id, n_links, other``: a part of a vector's links, or a link."""
    current, cell, residents = None, None, []
    for batch in batches:
        tile, first = batch.column("tile").to_numpy(), batch.column("first").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((tile[1:] != tile[:-1]) | (first[1:] != first[:-1])) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(tile)]):
            rows = pa.Table.from_batches([batch.slice(a, b - a)])
            if tile[a] != current:
                current, cell, residents = tile[a], None, []
            if first[a]:
                residents.append(rows)
                continue
            if cell is None:
                if not residents:
                    continue
                cell, residents = Cell(pa.concat_tables(residents), blocks, cosine), []
            for one, two, of_one, of_two in cell.links(rows):
                ids, at = np.unique(np.concatenate([one, two]), return_inverse=True)
                counts = np.zeros(len(ids), np.int64)
                np.add.at(counts, at, np.concatenate([of_two, of_one]))
                low, high = _forest(one, two)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids, low])), pa.array(np.concatenate([counts, np.zeros(len(low), np.int64)])),
                     pa.array(np.concatenate([ids, high]))], ["id", "n_links", "other"])


def near_duplicate_vectors(rows: DataFrame, cosine: float = COSINE, blocks: int = BLOCKS, points: int = POINTS) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` per row of ``vec_id, embedding``.

    Links join vectors of the same length with at least the given cosine;
    equal vectors are always linked. A vector that is null, empty or zero, or
    has a null or non-finite component, has no links and is kept. Ids are taken
    as unique. Other columns are not read.
    """
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    # Equal vectors form one class, which its smallest id stands for.
    classes = written(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")

    samples: dict[int, list] = {}
    for row in classes.orderBy(F.xxhash64("id")).limit(points).collect():
        samples.setdefault(len(row["embedding"]), []).append(row["embedding"])
    placement = Placement({k: rotated_units(np.array(v)) for k, v in samples.items()}, cosine, blocks)
    placed = classes.mapInArrow(placement.rows, PLACED)

    # Full cells are split: parts of the residents meet parts of the visitors in tasks of their own.
    sizes = classes.mapInArrow(placement.sizes, "block int, cell int, residents bigint, visitors bigint")
    parts = sizes.groupBy("block", "cell").agg(F.sum("residents").alias("residents"), F.sum("visitors").alias("visitors")).where("residents > 0")
    parts = written(parts.select(
        "block", "cell", F.ceil(F.col("residents") / RESIDENTS).alias("homes"), F.ceil(F.col("visitors") / VISITORS).alias("ways")), "cell-parts")
    spread = placed.join(parts, ["block", "cell"])
    home, way = F.pmod(F.xxhash64("id"), F.col("homes")), F.pmod(F.xxhash64("id", F.lit(1)), F.col("ways"))
    every = lambda n: F.sequence(F.lit(0).cast("bigint"), n - 1)
    as_resident = F.when(F.col("resident"), F.transform(every(F.col("ways")), lambda w: F.struct(home.alias("home"), w.alias("way"), F.lit(True).alias("first"))))
    as_visitor = F.transform(every(F.col("homes")), lambda h: F.struct(h.alias("home"), way.alias("way"), F.lit(False).alias("first")))
    none = F.array().cast("array<struct<home:bigint,way:bigint,first:boolean>>")
    dealt = spread.select("block", "cell", "resident", "id", "copies", "vector", F.inline(F.concat(F.coalesce(as_resident, none), as_visitor)))
    dealt = dealt.select(F.xxhash64("block", "cell", "home", "way").alias("tile"), "first", "block", "resident", "id", "copies", "vector")
    met = dealt.repartition("tile").sortWithinPartitions("tile", F.desc("first"))
    found = written(met.mapInArrow(lambda batches: _linked(batches, cosine, blocks), "id bigint, n_links bigint, other bigint"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = classes.join(counts, "id", "left").join(components, "id", "left").select(
        "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    own = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    component = F.coalesce("component", "vec_id")
    return own.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all vectors."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))
