"""Top-k results are compared with all inner products, computed plainly."""

import math

import numpy as np
import pytest

from ledgerline.llm import vector_search as V


def plain(rows, k=10):
    """Expected (query_id, rank, vec_id, score); rows are (vec_id, components)."""
    whole = []
    for vec_id, x in rows:
        if vec_id is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            whole.append((vec_id, np.array([math.floor(1024 * float(np.float32(c))) for c in x], np.int64)))
    result = []
    for i, (query_id, q) in enumerate(whole):
        if query_id % 100 == 0:
            scores = sorted((-int(q @ x), vec_id) for j, (vec_id, x) in enumerate(whole) if j != i)[:k]
            result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores, 1)]
    return sorted(result)


# Invented vectors: clusters, copies and odd rows.
def made_up_rows(n):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * rng.choice([0, 0.1, 1])).tolist()) for i in range(n)]
    rows += [(n, None), (n + 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (n + 2, [float("nan")] * 6), (n + 3, [float("inf")] * 6), (None, [1.0] * 6)]
    return rows + [(100, rows[7][1]), (100, rows[7][1]), (n + 4, [0.0] * 6), (n + 5, [50.0] * 6)]


@pytest.mark.parametrize("region, block", [(8192, 4096), (150, 4)])
def test_results_equal_all_products(spark, tmp_path, monkeypatch, region, block):
    monkeypatch.setattr(V, "PAGE_VECTORS", 20)
    monkeypatch.setattr(V, "REGION_VECTORS", region)
    monkeypatch.setattr(V, "BLOCK_QUERIES", block)
    rows = made_up_rows(900)
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(tuple(r) for r in V.nearest_vectors(spark, str(tmp_path)).collect()) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(0, [1.0]), (1, [2.0]), (2, None)]])
def test_few_vectors(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(tuple(r) for r in V.nearest_vectors(spark, str(tmp_path)).collect()) == plain(rows)


def test_pages_cover_their_members_and_spare_comparisons():
    rng = np.random.default_rng(3)
    points = V.lifted(np.concatenate([rng.normal(c, 0.01, (300, 4)) for c in range(5)]), 100.0)
    pages = V.build_pages(points)
    assert sorted(np.concatenate([p.members for p in pages])) == list(range(len(points)))
    for p in pages:
        assert len(p.members) <= V.PAGE_VECTORS
        assert np.allclose(np.linalg.norm(points[p.members] - p.router, axis=1), p.from_router)
        assert p.from_router.max() == p.radius


def test_queries_skip_regions_that_cannot_hold_a_result(spark, monkeypatch):
    # invented vectors: tight clusters far apart
    monkeypatch.setattr(V, "ROOT_SHARE", 2)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(10, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1)[:, None]
    points = np.floor(centres[np.arange(1000) % 10] + rng.normal(size=(1000, 8))).astype(int)
    vectors = V.saved(spark.createDataFrame([(i, i, p) for i, p in enumerate(points.tolist())], "row long, vec_id long, vector array<long>"), "made-up-vectors")
    queries, seen = vectors.where("row % 50 = 7"), []
    visits = V.Tree.visits
    monkeypatch.setattr(V.Tree, "visits", lambda *args, **named: seen.append(visits(*args, **named)) or seen[-1])
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in V.top_k(vectors, queries, 5).collect()}
    products = points @ points.T
    expected = set()
    for q in range(7, 1000, 50):
        best = sorted((-int(products[q, i]), i) for i in range(1000) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected
    home, others = (s.count() for s in seen)
    assert home == 20 and others < 20 * 15 / 2  # of 15 other regions for each of 20 queries
