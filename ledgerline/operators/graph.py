"""Connected components of a large undirected graph, as DataFrame rounds.

The graph is an edge table (a, b) of bigint node ids.  Rounds alternate two
steps on the edges (the large-star and small-star operations of Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014):

* large-star: every node u links each larger neighbour to m(u), the
  smallest of u and its neighbours;
* small-star: every node u links itself and each smaller neighbour to the
  smallest of them.

Each step is a grouped minimum and a join over the edges; the edge count
never grows, and the number of rounds is O(log n), also on long chains.  At
the end every node links to the smallest node of its component.  Edges are
checkpointed every round so plans do not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller), without self loops or repeats."""
    return pairs.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    m = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _canonical(sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    low = sym.where(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    linked = low.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(own))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge: root is the smallest node of its component."""
    ensure_checkpoint_dir(edges.sparkSession)
    cur = _canonical(edges.select(F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b")))
    cur = cur.checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(cur)).checkpoint(eager=True)
        diff = nxt.withColumn("_n", F.lit(True)).join(cur.withColumn("_c", F.lit(True)), ["a", "b"], "full")
        same = diff.where(F.col("_n").isNull() | F.col("_c").isNull()).limit(1).count() == 0
        cur = nxt
        if same:
            # at the fixed point every node links to its component's smallest node
            roots = cur.groupBy("a").agg(F.min("b").alias("root"))
            tops = cur.select(F.col("b").alias("a")).distinct().join(roots, "a", "left_anti")
            return roots.select(F.col("a").alias("node"), "root").unionByName(
                tops.select(F.col("a").alias("node"), F.col("a").alias("root"))
            )
