"""Periodic runs against a plain search over all starts and periods, on small texts made up here."""

import random
import re

from sectorflow.llm import repetition


def plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // repetition.LEAST_PERIODS + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(repetition.LEAST_WORDS, repetition.LEAST_PERIODS * q):
                # Its smallest period comes first.
                found.setdefault((start, end), q)
            start = max(end - q + 1, start + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def plain_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    draw = random.Random(5)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(1, 80):
            part = [draw.choice("abcA") for _ in range(draw.randint(1, 7))]
            words += part * draw.choice([1, 1, 2, 4, 5, 9]) + part[:draw.randint(0, len(part))]
        yield draw.choice([" ", "  ", " \n", "\t"]).join(words)
    yield from [None, "", " \n", "a", "a " * 6, "a " * 5, "é " * 3000, ("x y " * 40 + "z ") * 30]


def test_runs_equal_a_plain_search(spark):
    rows = [(i, t, "clash") for i, t in enumerate([*texts(), "a " * 6])]
    found = repetition.periodic_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string")).collect()
    assert len(found) == len(rows)
    some = 0
    for row in found:
        words = re.findall(r"[^ \t-\r]+", rows[row["doc_id"]][1] or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs, words
        assert row["collapsed"] == plain_collapsed(words, runs)
        some += len(runs)
    assert some > 300


def test_automaton_alone_finds_the_same_runs():
    for text in texts():
        words = (text or "").split()
        assert repetition.runs_of([hash(w) for w in words]) == plain_runs(words)


def test_summary_takes_the_run_with_most_periods(spark):
    rows = [(1, "b a a a a a a c a a a a a a"), (2, "a b a b a b a b a " + "c " * 6), (3, "no run here"), (4, None)]
    found = {r["doc_id"]: r for r in repetition.run_summary(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    best = {k: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for k, r in found.items()}
    assert best == {1: (2, 1, 6, 1, 6000), 2: (2, 9, 6, 1, 6000), 3: (0, None, None, None, None), 4: (0, None, None, None, None)}
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (found[4]["runs_sha256"], found[4]["collapsed_sha256"], found[3]["runs_sha256"]) == (empty, empty, empty)


def test_empty_table(spark):
    assert repetition.run_summary(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
