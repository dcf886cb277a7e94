"""Benchmark matches are compared with a plain search for every window in every document."""

import hashlib
import random
import re

import numpy as np

from ledgerline.llm import contamination as C


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_matches(text, items):
    words = plain_words(text)
    hit, found = set(), set()
    for item_id, item in items:
        own = plain_words(item)
        size = min(10, len(own))
        for window in [own[i : i + size] for i in range(len(own) - size + 1)] if own else []:
            for at in range(len(words) - size + 1):
                if words[at : at + size] == window:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


# Invented texts: random words, with passages of invented items.
def made_up_tables():
    rng = random.Random(9)
    vocabulary = ["the", "of", "É", "x2", "and", *(f"w{i}" for i in range(60))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 10, 12, 30])))) for i in range(25)]
    items += [(100, items[0][1]), (101, ""), (102, None), (7, "a second text, under the same id; it is longer than ten words")]
    docs = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([0, 5, 60, 300]))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = (rng.choice(items)[1] or "").upper().split()
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words)))
    return docs + [(500, None), (None, items[5][1]), (3, docs[3][1]), (501, "the " * 50_000)], items


def test_matches_equal_plain_search(spark, tmp_path, monkeypatch):
    docs, items = made_up_tables()
    monkeypatch.setattr(C, "SHARD_WORDS", 700)
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, shard string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    key = lambda row: tuple((x is not None, x) for x in row)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in C.contamination(spark, str(tmp_path)).collect()), key=key)
    want = []
    for doc_id, text in docs:
        n_words, n_hit, found = plain_matches(text, items)
        want.append((doc_id, n_words, n_hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), n_hit > 0))
    assert got == sorted(want, key=key)


def test_proximity_allows_words_off_their_place():
    text = "b x a y c a b c".split()
    lists = {t.encode(): np.array([i for i, w in enumerate(text) if w == t]) for t in set(text)}
    window = [(0, b"a"), (1, b"b"), (2, b"c")]
    assert C.starts_of(window, lists).tolist() == [5]
    assert C.starts_of(window, lists, slop=3).tolist() == [2, 5]
    assert C.starts_of([(0, b"a"), (1, b"none")], lists, slop=3).tolist() == []


def test_filter_keeps_documents_with_short_or_no_matches(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    items = spark.createDataFrame([(1, passage), (2, "the end")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {passage} it is"), (2, "the end"), (None, "free"), (4, None)], "doc_id long, text string")
    assert {r.text for r in C.without_benchmark(docs, items).collect()} == {"the end", "free", None}
    assert C.without_benchmark(docs, items.limit(0)).count() == 4
    assert C.without_benchmark(docs.limit(0), items).count() == 0
