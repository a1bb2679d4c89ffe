"""Links of vectors against all pairs compared by plain NumPy, on small vectors made up here."""

import numpy as np
import pytest

from sectorflow.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, id string, copies string"


def plain(rows, cosine=vectors.COSINE):
    """Per id its number of links and the smallest id it reaches."""
    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, v in rows}
    near = {i: [j for j, b in units.items() if i != j and a is not None and b is not None and len(a) == len(b) and (a @ b >= cosine or (a == b).all())]
            for i, a in units.items()}
    least = {i: i for i in units}
    for _ in units:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in units}
    return {(i, len(near[i]), least[i], least[i] == i) for i in units}


def cloud(seed, dimensions=12, centres=12, size=12, spread=0.09):
    """Vectors around some centres, many of them near the limit."""
    draw = np.random.default_rng(seed)
    around = np.repeat(draw.normal(size=(centres, dimensions)), size, axis=0)
    return (around + spread * draw.normal(size=around.shape) * draw.uniform(0, 3, (len(around), 1))).astype(np.float32)


@pytest.mark.parametrize("blocks", [1, 4, 5])
def test_links_equal_all_pairs(spark, blocks):
    draw = np.random.default_rng(blocks)
    found = [v.tolist() for v in cloud(blocks)]
    found += [found[0]] * 4 + [[3 * x for x in found[1]], [-x for x in found[2]]]
    found += [None, [], [0.0] * 12, [None] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1.0], [2.0], [-1.0], [1.0] * 5, [1.0] * 5]
    rows = list(zip(draw.permutation(len(found)).tolist(), found))
    frame = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)
    assert {tuple(r) for r in vectors.near_duplicate_vectors(frame, blocks=blocks).collect()} == plain(rows)


def test_full_cells_are_split(spark, monkeypatch):
    monkeypatch.setattr(vectors, "RESIDENTS", 7)
    monkeypatch.setattr(vectors, "VISITORS", 20)
    rows = list(enumerate(v.tolist() for v in cloud(9, centres=2, size=50)))
    frame = spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA)
    assert {tuple(r) for r in vectors.near_duplicate_vectors(frame).collect()} == plain(rows)


@pytest.mark.parametrize("cells", [1, 5, 16])
def test_two_cells_exchange_visitors_one_way(cells):
    sent = vectors.met_once(np.arange(cells), np.ones((cells, cells), bool))
    assert sent.diagonal().all() and (sent ^ sent.T | np.eye(cells, dtype=bool)).all()
    assert np.ptp(sent.sum(axis=0)) <= 1
    assert not vectors.met_once(np.arange(cells), np.zeros((cells, cells), bool)).any()


def test_empty_table(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
