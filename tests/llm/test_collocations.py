"""Phrases against counts of every word run by plain Python, on small texts made up here."""

import random
import re
from collections import Counter

import pytest

from sectorflow.llm import collocations

LEAST = 3


def plain(docs, least=LEAST, reported=2000):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < least:
            continue
        if any(lang == other and len(longer) > len(phrase) and f >= a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
               for (other, longer), f in counts.items() if f >= least):
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang]))
    return {(lang, rank, phrase.decode(), -a, l, r, n, -score) for lang, rows in found.items()
            for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:reported], 1)}


@pytest.mark.parametrize("marked", [2, 32])
def test_phrases_equal_plain_counts(spark, marked):
    draw = random.Random(marked)
    vocabulary = ["a", "of", "The", "it's", "é", "日本", "#1", "x" * 50, " "]
    texts = ["".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for _ in range(draw.randint(1, 60))) for _ in range(60)]
    texts += [texts[0]] * 5 + [None, "", " ", ".", "one"]
    docs = [(t, draw.choice(["en", "fr", None])) for t in texts]
    frame = spark.createDataFrame([(i, t, lang, "clash") for i, (t, lang) in enumerate(docs)], "doc_id bigint, text string, lang string, chunk string")
    assert {tuple(r) for r in collocations.collocations(frame, LEAST, marked=marked).collect()} == plain(docs)
    assert {tuple(r) for r in collocations.collocations(frame, LEAST, reported=3, marked=marked).collect()} == plain(docs, reported=3)


def test_large_counts_are_exact(spark):
    """A score whose products pass 64 bits."""
    n = 10 ** 13
    chunks = [("en", "new york", True, 2, n), ("en", "new", True, 1, 3), ("en", "york", True, 1, 7)]
    frame = spark.createDataFrame(chunks, "lang string, chunk string, last boolean, own int, uses bigint")
    found = collocations.ranked_phrases(frame).collect()
    assert [tuple(r) for r in found] == [("en", 1, "new york", n, n + 3, n + 7, 2 * n + 10, 1000 * n * (2 * n + 10) // ((n + 3) * (n + 7)))]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
