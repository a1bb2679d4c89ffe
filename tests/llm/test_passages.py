"""Shared passages against all pairs of runs compared in plain Python, on texts made up here."""

import random
import re

from sectorflow.llm import passages
from tests.llm.texts import odd_docs, sentence


def plain(texts):
    """Per document the stretches covered by fifty-word runs that an earlier document has."""
    first, found = {}, set()
    for doc_id, text in enumerate(texts):
        spans = [m.span() for m in re.finditer(r"[^ \t-\r]+", text or "")]
        words = [text[a:b] for a, b in spans]
        runs = [tuple(words[i:i + passages.LEAST_WORDS]) for i in range(len(words) - passages.LEAST_WORDS + 1)]
        stretch = None
        for i, run in enumerate(runs):
            if first.get(run, doc_id) < doc_id:
                begin, end = spans[i][0], spans[i + passages.LEAST_WORDS - 1][1]
                if stretch and begin <= stretch[1]:
                    stretch[1] = end
                else:
                    stretch and found.add((doc_id, stretch[0], stretch[1] - stretch[0]))
                    stretch = [begin, end]
        stretch and found.add((doc_id, stretch[0], stretch[1] - stretch[0]))
        for run in runs:
            first.setdefault(run, doc_id)
    return found


def test_passages_equal_all_pairs_of_runs(spark):
    draw = random.Random(8)
    # Parts around the least length, ordinary, of one word and of two, put together anew in every text.
    parts = [sentence(draw, draw.randint(20, 90)) for _ in range(40)]
    parts += [" ".join(["no"] * 70), " ".join(["no", "yes"] * 30), " ".join(draw.choice("ab") for _ in range(60))]
    texts = [draw.choice([" ", "\n", "  "]).join(draw.choice(parts) for _ in range(draw.randint(1, 6))) for _ in range(150)]
    texts += [None, "", texts[0], texts[1] + " more"]
    found = {(r["doc_id"], r["start"], r["length"]) for r in passages.repeated_passages(odd_docs(spark, texts)).collect()}
    assert found == plain(texts)
    assert len(found) > 100


def test_an_insertion_moves_few_chunks():
    import pyarrow as pa

    draw = random.Random(3)
    words = sentence(draw, 2000).split()
    one = passages.Runs(pa.array([" ".join(words)]))
    other = passages.Runs(pa.array([" ".join([*words[:1000], "inserted", *words[1000:]])]))
    lost = set(one.key.tolist()) - set(other.key.tolist())
    assert len(set(one.key.tolist())) > 200 and len(lost) <= 6


def test_long_addresses_are_single_words(spark):
    address = "https://example.org/" + "x" * 300
    texts = [f"{address} {sentence(random.Random(1), 48)}", f"{address} {sentence(random.Random(1), 48)}"]
    assert passages.repeated_passages(odd_docs(spark, texts)).count() == 0
