"""Trained models on held-out texts; all texts are made up here."""

import random

import numpy as np
import pyarrow as pa

from sectorflow.llm import language, toxicity
from tests.llm.texts import odd_docs


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    letters = {"aa": "abcde ", "bb": "vwxyzé "}
    made = [(lang, "".join(draw.choice(letters[lang]) for _ in range(90)) + "a" * (lang == "aa")) for lang in letters for _ in range(40)]
    network = language.Network.fresh(["aa", "bb"])
    network.train([t.encode() for _, t in made[::2]], np.array([lang == "bb" for lang, _ in made[::2]]).astype(int), steps=60)
    texts = [t for _, t in made[1::2]] + [None, "", "12 !?"]
    rows = sorted(language.with_language(odd_docs(spark, texts), network).collect(), key=lambda r: r["doc_id"])
    assert [r["lang_pred"] for r in rows] == [lang for lang, _ in made[1::2]] + ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_gradients_equal_finite_differences():
    network = language.Network.fresh(["a", "b", "c"])
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    data, labels = np.random.default_rng(2).integers(0, 4, (5, 6)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])

    def loss():
        both = np.concatenate([network.states(data, None, way) for way in (0, 1)], axis=1).astype(np.float64)
        return -np.log(network.probabilities(both)[:, labels, np.arange(6)]).mean()

    grads = network.gradients(data, labels)
    for name, at in (("in_0", (3, 1)), ("in_1", (20, 2)), ("state_0", (2, 5)), ("state_1", (18, 3)), ("out", (1, 4)), ("bias", (2, 0))):
        step = 1e-2
        network.weights[name][at] += step
        up = loss()
        network.weights[name][at] -= 2 * step
        down = loss()
        network.weights[name][at] += step
        assert abs((up - down) / (2 * step) - grads[name][at]) < 1e-3


def test_grades_of_held_out_texts():
    draw = random.Random(3)
    # Invented insults of two strengths.
    marks = {0: [], 1: ["grumblehead"], 2: ["grumblehead", "vilesnout"]}
    made = [(g, " ".join([*(draw.choice(["tree", "house", "river", "walk", "blue"]) for _ in range(20)), *marks[g]])) for g in marks for _ in range(60)]
    texts, grades = pa.array([t for _, t in made]), np.array([g for g, _ in made])
    model = toxicity.Severity.fitted(*toxicity.features(texts.take(pa.array(range(0, 180, 2)))), grades[::2])
    over = model.over(texts.take(pa.array(range(1, 180, 2))))
    assert (np.round(over.sum(axis=1)) == grades[1::2]).all()
    assert (np.diff(model.thresholds) >= 0).all()
