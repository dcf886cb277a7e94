"""Repeated passages are compared with a plain count of every window."""

import hashlib
import random
import re
from collections import Counter

from ledgerline.llm import substrings as S


def plain(texts, size=35):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(" ".join(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    result = []
    for words in split:
        covered = set()
        for i in range(len(words) - size + 1):
            if counts[" ".join(words[i : i + size])] > 1:
                covered.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        result.append((len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest()))
    return result


# Invented texts: random words with shared passages and copies.
def made_up_texts():
    rng = random.Random(11)
    vocabulary = ["the", "of", "É", *(f"w{i}" for i in range(300))]
    passages = [rng.choices(vocabulary, k=k) for k in (20, 35, 36, 60, 90, 200)]
    texts = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.choice([0, 10, 34, 35, 80, 400]))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    alone = rng.choices(vocabulary, k=50)
    twice = rng.choices(vocabulary, k=70)
    texts += [texts[5], texts[7], texts[7], "", None, "x " * 3000, " ".join(alone), " ".join(twice + alone[:9] + twice)]
    return texts


def check(spark, folder):
    texts = made_up_texts()
    ids = [*range(len(texts) - 1), None]
    rows = [(i, t, "x") for i, t in zip(ids, texts)] + [(5, texts[5], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, key string").write.parquet(folder)
    got = Counter(tuple(r) for r in S.repeated_passages(spark, folder.removesuffix("/documents.parquet")).collect())
    assert got == Counter((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows])))


def test_removal_equals_plain_count(spark, tmp_path):
    check(spark, str(tmp_path / "documents.parquet"))


def test_split_buckets_give_the_same(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "BUCKET_STRINGS", 3)
    check(spark, str(tmp_path / "documents.parquet"))


def test_equal_windows_have_equal_minimisers():
    words = [str(i).encode() for i in range(200)]
    windows = {}
    for shift in (0, 17):
        for value, start, size in zip(*S.minimisers(words[shift:])):
            for at in range(start, start + size):
                windows.setdefault(at + shift, set()).add(int(value))
    assert all(len(v) == 1 for v in windows.values()) and len(windows) == 166


def test_no_documents(spark):
    documents, shorter = S.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string"))
    assert documents.count() == shorter.count() == 0
