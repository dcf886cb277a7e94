"""Shards are checked for even sizes, gapless slots and few parted groups."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import sharding as S


def shards_of(spark, links, n_shards):
    rows = spark.createDataFrame(list(enumerate(links)), "row long, link long")
    got = S.even_shards(rows, n_shards).collect()
    assert sorted(r.row for r in got) == list(range(len(links)))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(n_shards)]
    assert set(slots) <= set(range(n_shards)) and max(sizes) - min(sizes) <= 1
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))
    parted = defaultdict(Counter)
    for r in got:
        parted[links[r.row]][r.shard] += 1
    return parted


def test_groups_stay_together(spark, monkeypatch):
    monkeypatch.setattr(S, "NUMBERED_ROWS", 40)
    rng = random.Random(2)
    links = [i for i in range(150) for _ in range(rng.choice([1, 1, 2, 5, 12]))]
    rng.shuffle(links)
    parted = shards_of(spark, links, 5)
    groups = [c for c in parted.values() if sum(c.values()) > 1]
    whole = sum(len(c) == 1 for c in groups)
    assert whole > 0.8 * len(groups)


def test_a_group_larger_than_a_shard_fills_few(spark):
    links = [0] * 4000 + list(range(1, 6001))
    parted = shards_of(spark, links, 8)
    assert sum(n for _, n in parted[0].most_common(4)) > 3800


def test_a_large_group_gathers_in_few_of_many_shards(spark):
    links = [0] * 3200 + list(range(1, 6401))
    parted = shards_of(spark, links, 24)
    assert len(parted[0]) <= 16


@pytest.mark.parametrize("links", [[], [1], [1, 1], [None] * 9, [3] * 17])
def test_few_rows(spark, links):
    shards_of(spark, links, 4)


def test_job_columns(spark, tmp_path):
    texts = ["a", "a", "é", "", None, "a", "b", "c", "d"]
    docs = [(i if i else None, t, 0) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, shard int").write.parquet(str(tmp_path / "documents.parquet"))
    rows = S.document_shards(spark, str(tmp_path), n_shards=2).collect()
    for r in rows:
        text = (texts[r.doc_id or 0] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "rows", None)
    assert sorted(Counter(r.shard for r in rows).values()) == [4, 5]
