"""Document operators against plain Python versions, on small rows made up here."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sectorflow.llm import fingerprints, near_duplicates, packing, passages, pieces, quality, token_files, url_filters
from sectorflow.llm.tokens import text_encoder
from sectorflow.session import fresh_folder
from tests.llm.texts import DOCS, odd_docs, sentence

ODD_TEXTS = ["", " ", "a  b", " a b ", "hello\n world it's", "tab\t a", "12 34  ", "é  \n\n b ", "▁ mark ▁", "日本語 テキスト", "x" * 5000, None]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(tokenizer, text):
    return [*text_encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(1 << bits, size=1003).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_token_files_hold_the_ids_of_whole_texts(spark, tokenizer):
    docs = odd_docs(spark, ODD_TEXTS)
    found = token_files.read_token_files(token_files.write_token_files(docs, tokenizer, 0, fresh_folder(spark, "tokens"))).collect()
    start = 0
    for row, text in zip(sorted(found, key=lambda r: r["doc_id"]), ODD_TEXTS, strict=True):
        ids = plain_ids(tokenizer, text)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packing_places_every_token_once(spark, tokenizer):
    draw = random.Random(3)
    texts = [sentence(draw, draw.randint(1, 60)) for _ in range(120)] + [None]
    cut = packing.pieces_of(odd_docs(spark, texts), tokenizer, 0, capacity=64)
    rows = packing.pack_pieces(cut, capacity=64, island_pieces=50).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for doc_id, text in enumerate(texts):
        ids, at = plain_ids(tokenizer, text), 0
        for k, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, crc(ids[at:at + r["length"]]))
            assert k == 0 or r["length"] == 64
            at += r["length"]
        assert at == len(ids)
    for held in by_sequence.values():
        at = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        base = sentence(draw, 80).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    texts += ["Two words", "two  words", "", None, texts[0]]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j in range(i):
                if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    rows = sorted(near_duplicates.near_duplicate_groups(odd_docs(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert [r["component_id"] for r in rows] == group
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["kept"] for r in rows] == [g == i for i, g in enumerate(group)]


def test_shared_passages_are_cut_from_later_documents_only(spark):
    draw = random.Random(7)
    shared = sentence(draw, 70)
    texts = [f"{sentence(draw, 60)} {shared} {sentence(draw, 60)}", sentence(draw, 100), f"Été {sentence(draw, 20)} {shared} {sentence(draw, 30)}", None, ""]
    rows = passages.repeated_passages(odd_docs(spark, texts)).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in rows} == {(2, 0)}
    cut = texts[2][rows[0]["start"]:rows[0]["start"] + rows[0]["length"]]
    assert cut in texts[0] and len(cut) > 200
    left = {r["doc_id"]: r["text"] for r in passages.without_repeated_passages(odd_docs(spark, texts)).collect()}
    assert left == {0: texts[0], 1: texts[1], 2: texts[2].replace(cut, ""), 3: None, 4: ""}


def test_every_passage_of_fifty_words_is_found_to_its_ends(spark):
    draw = random.Random(17)
    shared = [sentence(draw, 50 + k % 3) for k in range(300)]
    # Made-up passages of very short words, of one word, and without white space.
    shared += [" ".join(draw.choice("abcdefgh") for _ in range(50)), " ".join(["no"] * 60), "".join(chr(0x4E00 + draw.randrange(900)) for _ in range(300))]
    texts = [f"{sentence(draw, 30)} {s} {sentence(draw, 30)}" for _ in range(2) for s in shared]
    # One word less is no passage.
    texts += [f"{sentence(draw, 30)} {' '.join(shared[0].split()[:49])} {sentence(draw, 30)}"]
    rows = passages.repeated_passages(odd_docs(spark, texts)).collect()
    found = {r["doc_id"]: (r["first_doc_id"], texts[r["doc_id"]][r["start"]:r["start"] + r["length"]]) for r in rows}
    assert found == {len(shared) + k: (k, s) for k, s in enumerate(shared)}


def test_quality_counts_equal_plain_ones(spark):
    texts = ["a b c a b c d", "x\ny\nx\n \n \n", "#1 $2 <b>", " ".join(["spam"] * 60), None, ""]
    rows = sorted(quality.measured(odd_docs(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert [r["n_words"] for r in rows] == [7, 3, 3, 60, 0, 0]
    assert [r["n_repeat_words"] for r in rows] == [6, 0, 0, 60, 0, 0]
    assert [r["n_dup_lines"] for r in rows] == [0, 1, 0, 0, 0, 0]
    assert [r["n_symbols"] for r in rows] == [0, 0, 4, 0, 0, 0]
    assert all(r["base_failed"] for r in rows)


def test_binomial_bound(spark):
    from math import comb, exp

    from pyspark.sql import functions as F
    row = spark.createDataFrame([(3, 200)], "hits bigint, n bigint").select(quality._log_at_most(F.col("hits"), F.col("n"), 0.05)).first()
    assert exp(row[0]) == pytest.approx(sum(comb(200, k) * 0.05 ** k * 0.95 ** (200 - k) for k in range(4)))


def test_a_few_hundred_labels_give_every_language_cutoffs(spark):
    draw = random.Random(13)
    # Made-up counts of texts of 100 words; those of the last 20 texts of each language are full of symbols.
    rows = [(1000 * k + i, lang, 100, 500, 0 if i < 300 else 20, 10, int(draw.random() < 0.05), draw.randint(0, 4), False)
            for k, lang in enumerate(["aa", "bb", "cc", "dd"]) for i in range(320)]
    rows += [(9000 + i, "ee", 100, 500, 20, 10, 0, 0, False) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, " + ", ".join(f"{m} bigint" for m in quality.MEASURES) + ", base_failed boolean")
    labels = docs.selectExpr("doc_id", "int(doc_id % 1000 < 300) as quality")
    cutoffs = quality.certified_cutoffs(docs, labels.where("doc_id < 9000"))
    kept = {r["doc_id"] for r in quality.judged(docs, cutoffs).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[0] >= 9000 or r[0] % 1000 < 300}


def test_cutoffs_of_all_rules_together_lose_few_good_documents(spark):
    from math import comb

    from pyspark.sql import functions as F
    sizes = [148, 149, 307, 2000]
    found = spark.createDataFrame([(n,) for n in sizes], "n bigint").select("n", quality._documents_over(F.col("n"), F.lit(0.05)).alias("k")).collect()
    for n, k in found:
        tail = [sum(comb(n, j) * 0.02 ** j * 0.98 ** (n - j) for j in range(m)) for m in (k, k + 1)]
        assert tail[0] <= 0.05 < tail[1]


def test_fingerprints_choose_the_rightmost_smallest_hash(spark):
    from pyspark.sql import functions as F
    draw = random.Random(11)
    shared = sentence(draw, 11)
    texts = [f"{sentence(draw, 30)} {shared} {sentence(draw, 9)}", f"{shared} {sentence(draw, 40)}", "same same " * 20, "", None, "One"]
    found = fingerprints.fingerprint(F.col("text"))
    rows = [(set(r["h"]), r["p"]) for r in odd_docs(spark, texts).select("doc_id", fingerprints.hashes(found).alias("h"), fingerprints.positions(found).alias("p")).orderBy("doc_id").collect()]
    assert rows[0][0] & rows[1][0]
    for (_, places), text in zip(rows[:3], texts):
        steps = np.diff([-1, *places, len(text.split()) - fingerprints.GRAM_WORDS + 1])
        assert (steps >= 1).all() and (steps <= fingerprints.WINDOW).all()
    assert [len(h) for h, _ in rows[3:]] == [0, 0, 1]


def test_part_copies_without_white_space_are_alike(spark):
    from pyspark.sql import functions as F
    draw = random.Random(19)
    # Made-up text in a script without spaces; the copy starts elsewhere.
    one, two, other = ("".join(chr(0x4E00 + draw.randrange(900)) for _ in range(n)) for n in (600, 55, 600))
    pairs = spark.createDataFrame([(one, two + one[100:]), (one, other)], "a string, b string")
    found = [r[0] for r in pairs.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert found[0] > 0.6 and found[1] < 0.05


def test_best_pieces_score_best_and_texts_come_back():
    table = [("▁", 0, -3.0), ("a", 1, -2.0), ("b", 2, -2.0), ("ab", 3, -3.5), ("▁a", 4, -2.5), ("ba", 5, -1.0), ("aba", 6, -3.2)]
    encoder = pieces.PieceEncoder(table, list(range(10, 266)))
    scores = {p: s for p, _, s in table}

    def best(text):
        return 0.0 if not text else max((scores[text[:k]] + best(text[k:]) for k in range(1, len(text) + 1) if text[:k] in scores), default=-1e9)

    names = {i: p for p, i, _ in table}
    for text in ("▁abab", "▁baba", "▁a", "▁aabba"):
        assert sum(scores[names[i]] for i in encoder.best_pieces(text)) == pytest.approx(best(text))
    texts = [t or "" for t in ODD_TEXTS]
    ids, offsets = encoder.encode(pa.array(texts))
    data, ends = encoder.decode(ids, offsets)
    assert [data.tobytes()[a + 1:b].decode() for a, b in zip(ends[:-1], ends[1:])] == texts


def test_cascade_tells_all_hosts_apart(spark):
    hosts = [f"h{k}.example.com" for k in range(3000)]
    pages = spark.createDataFrame([(k, f"http://{h.upper()}/en/x?q#f") for k, h in enumerate(hosts)] + [(-1, None), (-2, "no address")], "page_id bigint, url string")
    blocked = spark.createDataFrame([(h,) for h in hosts if re.match(r"h\d*7\.", h)] * 2 + [("elsewhere.example.net",), (None,)], "host string")
    for parts in (5000, 1500):
        rows = url_filters.with_verdict(pages, [("allow", "h17.example.com", "/en/")], blocked, hosts_per_part=parts).collect()
        assert len(rows) == 3002
        for r in rows:
            listed = bool(re.match(r"h\d*7\.", r["host"])) and r["host"] != "h17.example.com"
            assert r["verdict"] == ("block" if listed else "allow")
            assert r["rule"] == ("h17.example.com/en/" if r["host"] == "h17.example.com" else None)


def test_hosts_that_share_a_hash_are_told_apart(spark, monkeypatch):
    """Two hosts, one of them listed, whose hash is the same on the first three levels."""
    from pyspark.sql import functions as F
    plain = url_filters.level_key
    monkeypatch.setattr(url_filters, "level_key", lambda depth: F.lit(7).cast("bigint") if depth < 3 else plain(depth))
    pages = spark.createDataFrame([(1, "http://a.example.com/"), (2, "http://b.example.com/")], "page_id bigint, url string")
    rows = url_filters.with_verdict(pages, [], pages.selectExpr("'b.example.com' as host")).collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == {1: "allow", 2: "block"}


def test_longest_fitting_rule_wins(spark):
    # Made-up addresses: subdomains, upper case, a host that only ends alike, and paths that stop at ? or #.
    cases = {"http://x.example.com/en/a": "example.com/en/", "HTTP://WWW.Example.COM/en/?q=/de/": "www.example.com/en/", "http://www.example.com/de/": "com/",
             "http://notexample.com/en/": "com/", "http://a.net/es/#x": "net/es/", "http://a.net/?/es/": None, "http://net/fr/": "net/fr/", "http://example.com": None,
             "no address": None, None: None, "x://a.org/p?u=http://b.com/": None}
    urls = list(cases)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = {urls[r["page_id"]]: r for r in url_filters.with_verdict(pages, url_filters.RULES, pages.selectExpr("'a.org' as host")).collect()}
    assert {u: r["rule"] for u, r in rows.items()} == cases
    assert (rows["http://a.net/es/#x"]["host"], rows["http://a.net/es/#x"]["path"]) == ("a.net", "/es/")
    assert rows["x://a.org/p?u=http://b.com/"]["verdict"] == "block" and rows["http://example.com"]["verdict"] == "allow"


def test_empty_tables_give_empty_results(spark, tokenizer):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert packing.pack_pieces(packing.pieces_of(none, tokenizer, 0)).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, tokenizer, 0, fresh_folder(spark, "tokens"))).count() == 0
