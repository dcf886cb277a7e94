import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest as M


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climbed(nodes):
    """The root of a list of digests, and each one's siblings on the way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            beside[i] += nodes[place ^ 1 : (place ^ 1) + 1]
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], beside


@pytest.mark.parametrize("band", [10, 1, 2])
def test_manifest_equals_trees_built_node_by_node(spark, monkeypatch, band):
    monkeypatch.setattr(M, "BAND", band)
    rng = random.Random(band)
    sizes = {"en": 37, None: 1, "": 2, "é": 16, "z": 5}
    rows = [(rng.randrange(10**6), g, f"text {i}" if i % 9 else None, "mine") for g, n in sizes.items() for i in range(n)]
    rows += rows[:3]  # repeated rows are leaves of their own
    leaves = spark.createDataFrame(rows, "id bigint, name string, text string, root string")
    leaves = leaves.withColumn("leaf", M.row_digest("id", "name", "text"))
    found = M.proofs(leaves, "name", "id").withColumn("folded", M.fold("row.leaf", "proof")).collect()

    def digest(row):
        return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r[0], digest(r)) for r in rows if r[1] == g) for g in groups}
    subroots = {g: climbed([d for _, d in trees[g]]) for g in groups}
    root, above = climbed([subroots[g][0] for g in groups])
    want = [
        (digest_, subroots[g][0], root, "".join(beside + above[i]))
        for i, g in enumerate(groups) for (_, digest_), beside in zip(trees[g], subroots[g][1])
    ]
    got = [(r.row.leaf, r.subroot, r.root, "".join(s.digest for s in r.proof)) for r in found]
    assert sorted(got) == sorted(want)
    assert all(r.folded == root and r.row.root == "mine" for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    leaves = spark.range(3000).select("id", (F.col("id") % 2).alias("half"), M.row_digest("id").alias("leaf"), M.row_digest(F.col("id") + 1).alias("now"))
    found = M.proofs(leaves, "half", "id")
    assert found.where(M.fold("row.leaf", "proof") == F.col("root")).count() == 3000
    assert found.where(M.fold("row.now", "proof") == F.col("root")).count() == 0


def test_no_rows(spark):
    assert M.proofs(spark.createDataFrame([], "id int, g string, leaf string"), "g", "id").collect() == []
