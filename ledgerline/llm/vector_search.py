"""Exact top-k search by inner product in a paged M-tree.

Inner products are not distances.  With one more coordinate, sqrt(m - |x|^2)
for a stored vector (m the largest squared length) and 0 for a query, the
nearest stored vector is the one with the highest product, and the triangle
inequality holds.

The tree's upper level are regions: each vector belongs to the nearest of the
routing vectors drawn from the table, and a region keeps the radius that covers
it.  Their number grows with the square root of the table, and so does their
usual size.  Below them are pages of up to ``PAGE_VECTORS`` vectors, built once
and stored: a page has its own routing vector, the radius that covers its
members, its distance from the region's routing vector, and each member's
distance from its own.

A query searches its nearest region first.  Its k-th best score there rules out
every region whose bound is beyond it, so it is only sent to the others.  Within
a region it visits pages best first: those whose bound is beyond the k-th best
found are never read, and members whose stored distance shows the same are not
compared.  Bounds only ever rule out vectors that cannot be among the k best, so
the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm.storage import saved
from ledgerline.session import table_path

PAGE_VECTORS = 128
#: A table of n vectors has sqrt(n) / ``ROOT_SHARE`` regions.
ROOT_SHARE = 8
#: Most vectors of a region in one task; larger regions are searched in parts.
REGION_VECTORS = 8_192
#: Most queries that meet a region at a time, about.
BLOCK_QUERIES = 4_096


class Page(NamedTuple):
    """A node of the tree: ``members`` are row numbers of the points it was built from."""

    router: np.ndarray
    radius: float
    members: np.ndarray
    from_router: np.ndarray


class StoredPage(NamedTuple):
    """A page as it is searched."""

    router: np.ndarray
    radius: float
    from_root: float
    from_router: np.ndarray
    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(-1))


def lifted(vectors: np.ndarray, largest: float) -> np.ndarray:
    """``vectors`` with the coordinate that turns products into distances."""
    rest = np.maximum(largest - (vectors**2).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _nearest(points: np.ndarray, routers: np.ndarray) -> np.ndarray:
    """The number of the router nearest to each point."""
    return np.argmin((routers**2).sum(1) - 2 * points @ routers.T, axis=1)


def build_pages(points: np.ndarray) -> list[Page]:
    """Pages over ``points``; near points share a page."""
    pages, waiting = [], [np.arange(len(points))]
    while waiting:
        members = waiting.pop()
        own = points[members]
        if len(members) > PAGE_VECTORS:
            routers = own[np.linspace(0, len(own) - 1, min(16, -(-len(own) // PAGE_VECTORS) + 1)).astype(int)]
            nearest = _nearest(own, routers)
            parts = [members[nearest == i] for i in np.unique(nearest)]
            waiting += parts if len(parts) > 1 else np.array_split(members, -(-len(members) // PAGE_VECTORS))
            continue
        router = own[np.argmin(_distances(own, own.mean(0)))]
        apart = _distances(own, router)
        pages.append(Page(router, float(apart.max()), members, apart))
    return pages


def reach(squares: np.ndarray | float, largest: float, score: np.ndarray | float) -> np.ndarray | float:
    """How far from a query of squared length ``squares`` a vector of at least ``score`` can be, rounding included."""
    length = squares + largest
    return np.sqrt(np.maximum(length - 2 * score, 0)) + 1e-6 * (1 + np.sqrt(length))


def best_first(query: np.ndarray, own_row: int, k: int, pages: list[StoredPage], root: np.ndarray, largest: float, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors for one query; ties go to the smaller id.

    Vectors that score less than ``floor`` may be left out.
    """
    point = np.append(query.astype(float), 0.0)
    squares = float((point**2).sum())
    limit = reach(squares, largest, floor)
    to_root = float(_distances(root, point))
    bounds = np.array([abs(to_root - p.from_root) - p.radius for p in pages])
    scores, ids = np.empty(0, query.dtype), np.empty(0, np.int64)
    for at in np.argsort(bounds).tolist():
        if bounds[at] > limit:
            break
        page = pages[at]
        to_router = float(_distances(page.router, point))
        if to_router - page.radius > limit:
            continue
        near = (np.abs(page.from_router - to_router) <= limit) & (page.rows != own_row)
        scores = np.concatenate([scores, page.vectors[near] @ query])
        ids = np.concatenate([ids, page.ids[near]])
        best = np.lexsort((ids, -scores))[:k]
        scores, ids = scores[best], ids[best]
        if len(scores) == k:
            limit = min(limit, reach(squares, largest, float(scores[-1])))
    return scores, ids


def _matrix(column: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    matrix = np.zeros((len(column), width), dtype)
    for row, vector in zip(matrix, column):
        values = vector.values.to_numpy()
        row[: len(values)] = values
    return matrix


class Tree:
    """An M-tree over ``vectors`` (row, vec_id, vector), stored in the folder that all executors share.

    ``width`` is the length of the longest vector of the table and its queries.
    """

    def __init__(self, vectors: DataFrame, n: int, width: int, largest: float):
        self.width, self.largest = width, largest
        drawn = vectors.orderBy(F.xxhash64("row"), "row").limit(math.ceil(math.sqrt(n) / ROOT_SHARE)).select("vector").toArrow()
        self.routers = routers = lifted(_matrix(drawn["vector"], width, np.float64), largest)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = lifted(_matrix(batch.column(2), width, np.float64), largest)
                region = _nearest(points, routers)
                apart = _distances(points, routers[region])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region, pa.int32()), pa.array(apart)], ["row", "vec_id", "vector", "region", "apart"])

        placed = saved(vectors.select("row", "vec_id", "vector").mapInArrow(place, "row long, vec_id long, vector array<long>, region int, apart double"), "vector-regions")
        sizes = placed.groupBy("region").agg(F.ceil(F.count("*") / REGION_VECTORS).cast("int").alias("parts"), F.max("apart").alias("radius"))
        #: One row for each region, so a few at any size of the table.
        self.regions = saved(sizes, "vector-region-sizes")
        self.radii = np.full(len(routers), -np.inf)
        for r in self.regions.collect():
            self.radii[r.region] = r.radius

        def build(group: pa.Table) -> pa.Table:
            own = _matrix(group["vector"], width, np.int64)
            root = routers[group["region"][0].as_py()]
            rows, ids = group["row"].to_numpy(), group["vec_id"].to_numpy()
            pages = [
                (group["region"][0].as_py(), group["part"][0].as_py(), p.router, p.radius, float(_distances(p.router, root)), p.from_router, rows[p.members], ids[p.members], own[p.members].ravel())
                for p in build_pages(lifted(own.astype(float), largest))
            ]
            return pa.table([pa.array(column) for column in zip(*pages)], ["region", "part", *StoredPage._fields]).cast(stored)

        numbers, reals = pa.list_(pa.int64()), pa.list_(pa.float64())
        types = [pa.int32(), pa.int32(), reals, pa.float64(), pa.float64(), reals, numbers, numbers, numbers]
        stored = pa.schema(list(zip(["region", "part", *StoredPage._fields], types)))
        members = placed.join(F.broadcast(self.regions), "region").withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int"))
        self.pages = saved(members.groupBy("region", "part").applyInArrow(build, from_arrow_schema(stored)), "vector-pages")

    def visits(self, queries: DataFrame, home: bool) -> DataFrame:
        """``queries`` (row, vec_id, vector, floor) once for each ``region`` to search.

        With ``home`` that is the nearest one; without, all others that may
        hold a vector with a score of ``floor`` or more.
        """
        width, largest, routers, radii = self.width, self.largest, self.routers, self.radii

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = np.pad(_matrix(batch.column(2), width, np.float64), ((0, 0), (0, 1)))
                floor = batch.column(3).to_numpy(zero_copy_only=False)
                limit = reach((points**2).sum(1), largest, floor)
                nearest = _nearest(points, routers)
                for region, router in enumerate(routers):
                    chosen = nearest == region
                    if not home:
                        chosen = ~chosen & (_distances(points, router) - radii[region] <= limit)
                    if chosen.any():
                        rows = batch.filter(pa.array(chosen))
                        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(rows), region), pa.int32())], [*batch.schema.names, "region"])

        return saved(queries.select("row", "vec_id", "vector", "floor").mapInArrow(route, "row long, vec_id long, vector array<long>, floor double, region int"), "vector-visits")

    def search(self, visits: DataFrame, k: int, dtype: type) -> DataFrame:
        """(query_row, query_id, vec_id, score): the ``k`` best of each part of a region for each query that visits it."""
        width, largest, routers = self.width, self.largest, self.routers

        def search(key: tuple, stored: pa.Table, wanted: pa.Table) -> pa.Table:
            found: list[tuple] = []
            if wanted.num_rows:
                columns = [stored[name] for name in StoredPage._fields]
                pages = []
                for router, radius, from_root, *arrays in zip(*columns):
                    from_router, rows, ids, vectors = (a.values.to_numpy() for a in arrays)
                    pages.append(StoredPage(router.values.to_numpy(), radius.as_py(), from_root.as_py(), from_router, rows, ids, vectors.reshape(len(rows), width).astype(dtype)))
                for query, row, vec_id, floor in zip(_matrix(wanted["vector"], width, dtype), *(wanted[c].to_pylist() for c in ("row", "vec_id", "floor"))):
                    scores, ids = best_first(query, row, k, pages, routers[key[0].as_py()], largest, floor)
                    found += ((row, vec_id, i, int(s)) for i, s in zip(ids.tolist(), scores.tolist()))
            return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(4)], names=["query_row", "query_id", "vec_id", "score"])

        blocks = visits.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
        blocks = F.broadcast(blocks.join(self.regions, "region").select("region", "blocks", "parts"))
        pages = self.pages.join(blocks, "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks", "parts")
        asked = visits.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
        asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("blocks", "parts")
        key = ["region", "part", "block"]
        return pages.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_row long, query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner product.

    Both have (row, vec_id, vector): a number for each row, the same in both
    tables for the same row, an id and an array of integers.  A row is no
    result of itself.  Rows (query_row, query_id, rank, vec_id, score); ties go
    to the smaller vec_id.  Vectors of unequal length are compared as if the
    shorter went on with zeros.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    measures = F.count("*"), F.max(F.size("vector")), F.max(squared)
    (n, width, largest), (n_queries, query_width, longest) = vectors.agg(*measures).first(), queries.agg(*measures).first()
    if not n or not n_queries:
        return queries.limit(0).selectExpr("row query_row", "vec_id query_id", "0 rank", "vec_id", "0L score")
    # Products are exact in floating point while they stay below 2^53.
    dtype = np.float64 if max(largest, longest) < 2**53 else np.int64
    tree = Tree(vectors, n, max(width, query_width), largest)
    near = saved(_ranked(tree.search(tree.visits(queries.withColumn("floor", F.lit(float("-inf"))), home=True), k, dtype), k), "vector-matches")
    floors = near.where(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").cast("double").alias("floor"))
    bounded = queries.join(floors, "row", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    far = tree.search(tree.visits(bounded, home=False), k, dtype)
    return _ranked(near.drop("rank").unionByName(far), k).select("query_row", "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest embeddings of every hundredth one, by inner product of components in 1024ths.

    Embeddings that are null or hold a null or infinite component take no part.
    """
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    rows = saved(embeddings.where(whole & F.col("vec_id").isNotNull()).select(F.monotonically_increasing_id().alias("row"), "vec_id", numbers.alias("vector")), "vectors")
    found = top_k(rows, rows.where("vec_id % 100 = 0"), k)
    return found.select("query_id", "rank", "vec_id", "score")
