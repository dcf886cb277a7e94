"""Near-duplicate groups are compared with all pairs of fingerprints, computed plainly."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from ledgerline.llm import near_duplicates as N


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """Smallest doc_id of each row's group, by comparing all pairs."""
    prints = [f for _, f in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    ids = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            ids[g] = min(ids.get(g, doc_id), doc_id)
    return [ids.get(g) for g in group]


# Invented texts: random words, with edited copies.
def made_up_texts():
    rng = random.Random(5)
    vocabulary = ["w" + str(i) for i in range(400)] + ["É", "ß x", " "]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 600]))
        for _ in range(rng.randrange(5)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "EDIT"
            texts.append("\t ".join(copy))
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    return texts + ["", None, " \n", "one", "One ONE", "x " * 100_000]


def test_every_linked_pair_shares_a_position_set():
    assert len(N.POSITION_SETS) == 14
    for touched in combinations(range(8), N.MAX_BITS):
        assert any(not set(touched) & set(s) for s in N.POSITION_SETS)


def test_groups_equal_all_pairs(spark, tmp_path):
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[5]), (None, "nowhere else to be found")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in N.near_duplicates(spark, str(tmp_path)).collect())
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    want = Counter((i, f"{f:016x}", g) for (i, f), g in zip(prints, plain_groups(prints)))
    assert got == want
    kept = N.without_near_duplicates(docs.withColumnRenamed("fingerprint", "_group1")).collect()
    assert len(kept) == len({g for (_, f), g in zip(prints, plain_groups(prints)) if g is not None}) + 1


def test_links_of_dense_fingerprints(spark):
    rng = np.random.default_rng(4)
    prints = {0, 2**64 - 1}
    for _ in range(6):
        centre = int(rng.integers(0, 2**63))
        for _ in range(60):
            prints.add(centre ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))}))
    prints = sorted(prints)
    rows = spark.createDataFrame([(i, int(np.uint64(f).astype(np.int64))) for i, f in enumerate(prints)], "doc_id long, fingerprint long")
    got = {int(np.int64(r.fingerprint).astype(np.uint64)): r.first_id for r in N.near_duplicate_groups(rows).collect()}
    assert [got[f] for f in prints] == plain_groups(list(enumerate(prints)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert N.without_near_duplicates(docs).count() == 0
