"""Isolation forest (Liu, Ting and Zhou, 2008) trained and applied with Spark.

Sampling: every tree needs its own 256 rows drawn without replacement. One
seeded hash keeps a uniform pool of about trees x 256 x 2 rows (a bound that
does not grow with the data); inside the pool each tree takes the 256 rows
with the smallest tree-specific hash, which is again a uniform draw without
replacement. Trees are grown per tree group with applyInPandas; the node
arrays (at most 511 nodes per tree) are collected as model state and
broadcast for scoring in a vectorised pandas UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.session import ship_package

EULER = 0.5772156649


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


@dataclass
class Forest:
    feature: list[np.ndarray]
    threshold: list[np.ndarray]
    left: list[np.ndarray]
    right: list[np.ndarray]
    size: list[np.ndarray]
    sample_size: int
    offset: float = 0.0

    def to_rows(self) -> list[tuple]:
        out = []
        for t in range(len(self.feature)):
            for i in range(len(self.feature[t])):
                out.append((t, i, int(self.feature[t][i]), float(self.threshold[t][i]), int(self.left[t][i]), int(self.right[t][i]), int(self.size[t][i])))
        return out

    @staticmethod
    def from_rows(rows, sample_size: int, offset: float) -> "Forest":
        by: dict[int, list] = {}
        for r in rows:
            by.setdefault(int(r[0]), []).append(r)
        f, th, le, ri, sz = [], [], [], [], []
        for t in sorted(by):
            nodes = sorted(by[t], key=lambda r: r[1])
            f.append(np.array([r[2] for r in nodes], dtype=np.int64))
            th.append(np.array([r[3] for r in nodes], dtype=np.float64))
            le.append(np.array([r[4] for r in nodes], dtype=np.int64))
            ri.append(np.array([r[5] for r in nodes], dtype=np.int64))
            sz.append(np.array([r[6] for r in nodes], dtype=np.int64))
        return Forest(f, th, le, ri, sz, sample_size, offset)


NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """One isolation tree as (node, feature, threshold, left, right, size) rows."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, int(len(idx))])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[me][1:5] = [f, thr, left, right]
        return me

    build(np.arange(X.shape[0]), 0)
    return [tuple(n) for n in nodes]


def draw_tree_samples(rows: DataFrame, key: list[Column], trees: int, sample_size: int, seed: int) -> DataFrame:
    """(tree, features) rows: each tree gets `sample_size` distinct rows, uniformly without replacement."""
    n = rows.count()
    pool_target = trees * sample_size * 2
    pool_rate = min(1.0, pool_target / max(n, 1))
    unit = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 53)).cast("double")) / float(1 << 53)
    pool = rows.withColumn("_u", unit).filter(F.col("_u") < F.lit(pool_rate)).drop("_u").withColumn("_k", F.xxhash64(*key))
    pool_n = min(n, int(pool_target * 1.2) + 1) if pool_rate < 1.0 else n
    factor = 3.0
    while True:
        keep = min(1.0, factor * sample_size / max(pool_n, 1))
        per_tree = F.transform(
            F.sequence(F.lit(0), F.lit(trees - 1)),
            lambda t: F.struct(t.alias("tree"), F.xxhash64(F.lit(seed + 1), t, F.col("_k")).alias("h")),
        )
        cand = pool.select("features", F.explode(per_tree).alias("c")).select("features", "c.tree", "c.h").filter(
            (F.pmod(F.col("h"), F.lit(1 << 53)).cast("double") / float(1 << 53)) < F.lit(keep)
        )
        w = Window.partitionBy("tree").orderBy("h")
        picked = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample_size).drop("_r", "h")
        short = picked.groupBy("tree").count().filter(F.col("count") < min(sample_size, n)).count()
        if short == 0 or keep >= 1.0:
            return picked
        factor *= 2


def fit_forest(rows: DataFrame, key: list[Column], trees: int = 200, sample_size: int = 256, seed: int = 42) -> Forest:
    ship_package(rows.sparkSession)
    samples = draw_tree_samples(rows, key, trees, sample_size, seed).select("tree", vector_to_array("features").alias("x"))
    max_depth = int(math.ceil(math.log2(sample_size)))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        X = np.stack(pdf["x"].to_numpy())
        rng = np.random.default_rng([seed, t])
        out = grow_tree(X, rng, max_depth)
        return pd.DataFrame([(t, *r) for r in out], columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

    nodes = samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).collect()  # at most trees x 511 rows
    return Forest.from_rows([tuple(r) for r in nodes], sample_size, 0.0)


def path_lengths(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Mean path length over trees, each ending leaf adding c(leaf size)."""
    total = np.zeros(X.shape[0])
    rows = np.arange(X.shape[0]) * X.shape[1]
    values = np.ascontiguousarray(X).reshape(-1)
    for f, th, le, ri, sz in zip(forest.feature, forest.threshold, forest.left, forest.right, forest.size):
        nodes = np.arange(len(f))
        leaf = f < 0
        depth = np.zeros(len(f))
        for parent in np.flatnonzero(~leaf):  # parents stand before their children
            depth[le[parent]] = depth[ri[parent]] = depth[parent] + 1
        length = depth + np.array([c_factor(n) for n in sz])  # once for each node, not for each row
        # Leaves lead to themselves, so that every row takes as many steps as the deepest leaf needs.
        children = np.stack([np.where(leaf, nodes, ri), np.where(leaf, nodes, le)], axis=1).reshape(-1)
        feature = np.where(leaf, 0, f)
        node = np.zeros(X.shape[0], dtype=np.int64)
        for _ in range(int(depth.max())):
            node = children[2 * node + (values[rows + feature[node]] < th[node])]
        total += length[node]
    return total / len(forest.feature)


def isolation_score_column(forest: Forest, features_col: str = "features") -> Column:
    """s = 2^(-E(h) / c(sample_size)) per row, in a vectorised pandas UDF."""
    cn = c_factor(forest.sample_size)

    @F.pandas_udf(T.DoubleType())
    def score(features: pd.Series) -> pd.Series:
        X = np.stack(features.to_numpy()) if len(features) else np.zeros((0, 1))
        return pd.Series(np.power(2.0, -path_lengths(forest, X) / cn) if len(features) else np.zeros(0))

    return score(vector_to_array(features_col))


def anomaly_probability(s: Column, offset: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(s - F.lit(offset))))
