"""Nearest neighbours by inner product through multiprobe p-stable hashing.

Vectors are scaled into the unit ball and given one more component that puts them on the
unit sphere, so that the largest inner product is the smallest distance. In each of
its hash tables a vector's bucket is made of PROJECTIONS Gaussian projections cut into
cells of width WIDTH. A query visits some buckets of each table, its own first and then those
where few and near cell borders are crossed, in order of estimated success. What it meets
is ranked by the exact inner product. Index rows and queries are dealt into blocks, and
each block holds the tables of its own rows.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.components import stored
from txrisk.session import ship_package

PROJECTIONS, WIDTH = 5, 1.4
#: Hash tables, and buckets that a query visits in each.
TABLES, PROBES = 12, 40
#: Numbers in the index vectors, and queries, that a task holds at a time. Every query meets every block, so few large ones are best.
INDEX_NUMBERS, QUERY_BLOCK = 1 << 22, 1024
#: Queries whose products with a block are held at a time.
PRODUCTS_HELD = 32


class Hashing:
    """Buckets of vectors and the buckets that queries visit; the same in every task."""

    def __init__(self, dimensions: int, tables: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.lines = rng.standard_normal((tables, dimensions, PROJECTIONS))
        self.shifts = rng.random((tables, 1, PROJECTIONS))
        self.steps = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))
        self.factors = rng.integers(1, 1 << 62, PROJECTIONS) | 1

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.lines[table] / WIDTH + self.shifts[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return np.floor(self.cells(vectors, table)).astype(np.int64) @ self.factors

    def probes(self, vectors: np.ndarray, table: int, n: int) -> np.ndarray:
        """For each query its `n` likeliest buckets. The squared distances to the crossed borders add up; a smaller sum is likelier to succeed."""
        cells = self.cells(vectors, table)
        own = np.floor(cells)
        past = cells - own
        borders = np.stack([past, np.zeros_like(past), 1 - past], axis=2) ** 2
        cost = sum(borders[:, i, self.steps[:, i] + 1] for i in range(PROJECTIONS))
        first = np.argsort(cost, axis=1, kind="stable")[:, :n]
        return (own.astype(np.int64) @ self.factors)[:, None] + (self.steps @ self.factors)[first]


def on_sphere(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Queries are scaled to length 1; index vectors by the longest length, with one component more that completes them to 1."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    scaled = vectors / (length if query else longest)
    rest = np.zeros_like(length) if query else np.sqrt(np.maximum(0, 1 - (length / longest) ** 2))
    return np.hstack([scaled, rest])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be searched: an id, no null or non-finite component, not all zero."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null and vector is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, tables: int = TABLES, probes: int | None = PROBES) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) whose id is divisible by `every`: its `k` nearest other rows found.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id. Rows that `usable` leaves out take no part,
    and only vectors of the same dimension are compared. Of rows with the same id, the
    largest vector counts. Queries that meet fewer than `k` rows are compared with all.

    More `tables` and `probes` find more of the true neighbours and take longer. With None
    for `probes` every query is compared with all rows, so that none are missed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(usable(vectors).groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    about = rows.agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("longest"), F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("d")).first()
    n, longest = about.n, (about.longest or 1.0) * (1 + 1e-12)
    blocks, parts = 1 + n * about.d // INDEX_NUMBERS, 1 + n // every // QUERY_BLOCK
    least = min(k, max(n - 1, 0))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(left) and len(right):
            ids, asked = left.column("vec_id").to_numpy(), right.column("query_id").to_numpy()
            base, queries = (np.stack(t.to_numpy()) for t in (left.column("vector"), right.column("query_vector")))
            hashing, lookups = Hashing(base.shape[1] + 1, tables), []
            sphere, points = on_sphere(base, longest, False), on_sphere(queries, longest, True)
            for table in range(tables if probes else 0):
                bucket = hashing.buckets(sphere, table)
                order = np.argsort(bucket, kind="stable")
                visited = hashing.probes(points, table, probes)
                lookups.append((order, np.searchsorted(bucket[order], visited), np.searchsorted(bucket[order], visited, "right")))
            slack = 1e-10 * longest * np.linalg.norm(queries, axis=1)  # far above the rounding errors of a matrix product
            for i, (query_id, query) in enumerate(zip(asked, queries, strict=True)):
                if i % PRODUCTS_HELD == 0:
                    products = queries[i : i + PRODUCTS_HELD] @ base.T
                met = np.full(len(ids), probes is None)
                for order, first, last in lookups:
                    for a, b in zip(first[i], last[i], strict=True):
                        met[order[a:b]] = True
                met = np.flatnonzero(met & (ids != query_id))
                if len(met) < min(least, len(ids) - 1):
                    met = np.flatnonzero(ids != query_id)
                near = products[i % PRODUCTS_HELD][met]
                if len(met) > k:
                    met = met[near >= np.partition(near, len(met) - k)[len(met) - k] - slack[i]]
                score = (base[met] * query).sum(axis=1)
                best = np.lexsort((ids[met], -score))[:k]
                for column, values in zip(found, (np.full(len(best), query_id), ids[met[best]], score[best]), strict=True):
                    column.append(values)
        return pa.table({"query_id": np.concatenate(found[0]), "vec_id": np.concatenate(found[1]), "score": np.concatenate(found[2])})

    dimensions = F.size("vector")
    index = rows.select("vec_id", "vector", dimensions.alias("d"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    queries = rows.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"), dimensions.alias("query_d"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("query_block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("query_part"))
    met = index.groupBy("d", "block", "part").cogroup(queries.groupBy("query_d", "query_block", "query_part")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
