"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group form a tree, and the groups' roots
form one more, whose root stands for the whole table.  The digest of a row and
its proof (the digests beside its path to the root) are enough to tell whether
the row is still what it was.

Each node carries the interval of leaf ranks that it covers.  Its ancestors are
the nodes whose intervals contain its own, and its sibling covers what is left
of the parent's interval.  ``BAND`` levels are built at a time: nodes with a
common ancestor that many levels up are worked out together, and the bundle is
then joined to this ancestor for the rest of the path.  So a tree of any size
takes few joins, and no task holds more than 2 ** BAND nodes of it at once.

Digests are lower-case hex SHA-256, also where they are hashed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved
from ledgerline.operators.ordered import global_sequence

#: Levels of a tree that are built together.
BAND = 10


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as its number of UTF-8 bytes, a colon and the value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = (F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(
        proof, leaf, lambda own, side: F.sha2(F.when(side.is_left, F.concat(side.digest, own)).otherwise(F.concat(own, side.digest)), 256)
    )


def _shifted(number: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", number, F.lit(bits) if isinstance(bits, int) else bits)


def _parents(nodes: Column) -> Column:
    """The level above: a node for every two, the last one maybe for one alone."""

    def parent(i: Column) -> Column:
        left, right = F.get(nodes, i), F.get(nodes, i + 1)
        digest = F.sha2(F.concat(left.digest, F.coalesce(right.digest, F.lit(""))), 256)
        return F.struct(left.lo.alias("lo"), F.coalesce(right.hi, left.hi).alias("hi"), digest.alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), parent)


def _siblings(levels: Column, depth: Column, node: Column, height: int) -> Column:
    """The nodes beside a bundle's lowest node and its ancestors within the bundle; an empty digest where there is none."""
    first = F.get(F.get(levels, F.lit(0)), F.lit(0)).lo

    def covering(rank: Column, level: Column) -> Column:
        return F.get(F.get(levels, level), _shifted(rank - first, level + height).cast("int"))

    def sibling(level: Column) -> Column:
        own, parent = covering(node.lo, level), covering(node.lo, level + 1)
        is_left = own.lo > parent.lo
        rest = F.when(is_left, parent.lo).when(own.hi < parent.hi, own.hi)
        return F.struct(F.coalesce(covering(rest, level).digest, F.lit("")).alias("digest"), is_left.alias("is_left"))

    return F.transform(F.slice(F.sequence(F.lit(0), F.lit(BAND - 1)), F.lit(1), depth), sibling)


def _paths(nodes: DataFrame, most: int, height: int = 0) -> DataFrame:
    """(tree, lo, row, path, root) of nodes that lie ``height`` levels up in trees of at most ``most`` leaves.

    ``nodes`` has the columns tree, leaves (of the tree), lo, hi, digest and row.
    """
    count = F.ceil(F.col("leaves") / F.lit(1 << height))
    depth = F.when(count == 1, 0).when(count > 1 << BAND, BAND).otherwise(F.length(F.bin(count - 1)))
    bundles = nodes.groupBy("tree", "leaves", _shifted(F.col("lo"), height + BAND).alias("bundle")).agg(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", "row"))).alias("nodes")
    )
    lowest = F.transform("nodes", lambda n: F.struct(n.lo.alias("lo"), n.hi.alias("hi"), n.digest.alias("digest")))
    levels = F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(BAND)), F.lit(1), F.col("depth")), F.array(lowest),
        lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1)))),
    )
    bundles = saved(bundles.withColumn("depth", depth.cast("int")).withColumn("levels", levels), "manifest-nodes")
    top = F.get(F.element_at("levels", -1), F.lit(0))
    tops = bundles.select("tree", "leaves", top.lo.alias("lo"), top.hi.alias("hi"), top.digest.alias("digest"), F.lit(None).alias("row"))
    if most > 1 << (height + BAND):
        above = _paths(tops, most, height + BAND).select("tree", _shifted(F.col("lo"), height + BAND).alias("bundle"), F.col("path").alias("above"), "root")
        bundles = bundles.join(above, ["tree", "bundle"])
    else:
        bundles = bundles.withColumns({"above": F.array().cast("array<struct<digest: string, is_left: boolean>>"), "root": top.digest})
    each = bundles.select("tree", "levels", "depth", "above", "root", F.explode("nodes").alias("node"))
    path = F.concat(_siblings(F.col("levels"), F.col("depth"), F.col("node"), height), "above")
    return each.select("tree", "node.lo", "node.row", path.alias("path"), "root")


def proofs(leaves: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Each row of ``leaves`` with its place in the manifest: (row, subroot, root, proof).

    ``digest`` names the column of leaf digests (such as ``row_digest``).  Leaves
    stand by ``order`` within their group (nulls first; ties by digest, so equal
    rows are interchangeable), and groups by value, null first.  ``row`` holds
    all columns of ``leaves``, which should be few and short.  ``subroot`` is the
    group's root, and ``proof`` lists (digest, is_left) from the leaf up to
    ``root``, with an empty digest where a node has no sibling.  An empty table
    has no rows and no root.
    """
    own = leaves.select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*leaves.columns).alias("row")
    )
    ranked = global_sequence(saved(own, "manifest-leaves"), ["group", "order", "digest"], "seq")
    trees = ranked.groupBy("group").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("leaves"))
    trees = saved(global_sequence(trees, ["first"], "tree").withColumnRenamed("group", "name"), "manifest-trees")
    number, most = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("leaves"), F.lit(0))).first()
    rank = F.col("seq") - F.col("first")
    placed = ranked.join(trees, F.col("group").eqNullSafe(F.col("name")))
    paths = _paths(placed.select("tree", "leaves", rank.alias("lo"), (rank + 1).alias("hi"), "digest", "row"), most)
    subroots = saved(paths.where("lo = 0").select("tree", F.col("root").alias("subroot")), "manifest-subroots")
    forest = subroots.select(
        F.lit(0).alias("tree"), F.lit(number).alias("leaves"), (F.col("tree") - 1).alias("lo"), F.col("tree").alias("hi"),
        F.col("subroot").alias("digest"), F.struct("tree", "subroot").alias("row"),
    )
    tops = _paths(forest, number).select("row.tree", "row.subroot", F.col("path").alias("above"), F.col("root").alias("whole"))
    return paths.join(saved(tops, "manifest-tops"), "tree").select(
        "row", "subroot", F.col("whole").alias("root"), F.concat("path", "above").alias("proof")
    )
