"""Boosted trees grown one after the other over rows that stay in the executors' memory.

Every feature is cut into bins once. Each level of a tree is then one pass over
the rows: tasks add up gradients by node, feature and bin, and the splits are
chosen from these sums, whose size depends on the bins and not on the rows. The
next tree starts from the margins at hand, so growth can go on at any time. A
leaf takes the Newton step of the logistic loss. Gradients are rounded to whole
multiples of a power of two: their sums are exact, and the trees are the same
however the rows are partitioned.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from txrisk.models.trees import Ensemble, Tree

BINS = 64
SKETCH_ROWS = 50_000  # rows from which the bin limits are taken
BLOCK_ROWS = 100_000
PARTITION_ROWS = 1_000_000
LEAF_PENALTY = 1.0  # keeps steps finite where all rows of a leaf are settled


@dataclass
class Block:
    """Some training rows; `codes` has a row for each feature."""

    codes: np.ndarray
    key: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray  # log-odds so far


@dataclass
class BinnedTree:
    """A tree whose splits send bins up to `cut` to the left; children follow their parents."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [-1])
    right: list[int] = field(default_factory=lambda: [-1])
    step: list[float] = field(default_factory=lambda: [0.0])  # log-odds that a node adds
    gain: list[float] = field(default_factory=lambda: [0.0])

    def split(self, node: int, s: "Split") -> tuple[int, int]:
        children = len(self.feature), len(self.feature) + 1
        self.feature[node], self.cut[node], self.gain[node] = s.feature, s.cut, s.gain
        self.left[node], self.right[node] = children
        for step in s.steps:
            for values, first in ((self.feature, -1), (self.cut, 0), (self.left, -1), (self.right, -1), (self.step, step), (self.gain, 0.0)):
                values.append(first)
        return children

    def rows_by_node(self, codes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every node with those of `rows` that reach it."""
        stack = [(0, rows)]
        while stack:
            node, rows = stack.pop()
            yield node, rows
            if self.feature[node] >= 0:
                low = codes[self.feature[node]][rows] <= self.cut[node]
                stack += [(self.left[node], rows[low]), (self.right[node], rows[~low])]


@dataclass
class Split:
    feature: int
    cut: int
    gain: float
    rows: tuple[float, float]  # of the left and the right side
    steps: tuple[float, float]


def bin_limits(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Limits that part the values into at most `BINS` bins of about equal weight."""
    distinct, place = np.unique(values[~np.isnan(values)], return_inverse=True)
    if len(distinct) < 2:
        return np.empty(0)
    between = distinct[:-1] + (distinct[1:] - distinct[:-1]) / 2
    if len(distinct) <= BINS:
        return between
    below = np.cumsum(np.bincount(place, weights=weights[~np.isnan(values)]))
    at = np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS)
    return between[np.unique(np.minimum(at, len(between) - 1))]


def drawn(key: np.ndarray, tree: int, seed: int, share: float) -> np.ndarray:
    """The rows of a tree's sample, which depend on their keys alone."""
    x = key.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.flatnonzero((x ^ (x >> np.uint64(31))) < np.uint64(min(int(share * 2**64), 2**64 - 1)))


def best_split(sums: np.ndarray, features: np.ndarray, least_rows: int) -> Split | None:
    """The split with the largest gain, from (feature, bin, [rows, gradient, curvature])."""
    left = np.cumsum(sums, axis=1)
    total = left[0, -1]
    left = left[:, :-1]
    right = total - left
    score = lambda s: s[..., 1] ** 2 / (s[..., 2] + LEAF_PENALTY)
    gain = np.where(np.minimum(left[..., 0], right[..., 0]) >= least_rows, score(left) + score(right) - score(total), 0.0)
    i, cut = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[i, cut] <= 1e-9:
        return None
    sides = left[i, cut], right[i, cut]
    return Split(int(features[i]), int(cut), float(gain[i, cut]), tuple(s[0] for s in sides), tuple(-s[1] / (s[2] + LEAF_PENALTY) for s in sides))


class Growth:
    """Trees grown so far on a set of training rows (`position`, `label`, `features`, weights)."""

    def __init__(self, train: DataFrame, params, weight_col: str | None):
        self.params, self.trees = params, []
        weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
        rows = train.select(F.col("position").alias("key"), "label", weight.alias("weight"), vector_to_array("features").alias("x"))
        size = rows.agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("w")).first()
        # Sums of that many whole multiples stay below 2^52, where doubles are exact.
        self.unit = 2.0 ** -math.floor(52 - math.log2(max(size.n, 1) * max(size.w or 1.0, 1.0)))
        every = max(1, size.n // SKETCH_ROWS)
        sketch = rows.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("weight", "x").toPandas()
        values = np.stack(sketch["x"].to_numpy())
        self.limits = [bin_limits(column, sketch["weight"].to_numpy()) for column in values.T]
        parts = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(size.n / PARTITION_ROWS))
        packed = rows.repartition(parts, "key").mapInArrow(_packer(self.limits), "codes binary, key binary, label binary, weight binary")
        self.rows: RDD = packed.rdd.map(_unpacked).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def grow_to(self, count: int) -> None:
        while len(self.trees) < count:
            self.trees.append(self._next_tree())

    def _next_tree(self) -> BinnedTree:
        p, number, tree = self.params, len(self.trees), BinnedTree()
        share = max(1, round(p.feature_fraction * len(self.limits)))
        features = np.sort(np.random.default_rng([p.seed, number]).permutation(len(self.limits))[:share])
        before = self.rows
        if self.trees:
            self.rows = before.map(_stepped(self.trees[-1], p.step_size)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            self.rows.localCheckpoint()  # else each tree would make the plan longer
        sums = self._sums(tree, [0], features)
        if self.trees:
            before.unpersist()
        for depth in range(p.max_depth):
            halves = []
            for node, found in sums.items():
                if s := best_split(found, features, p.min_leaf_rows):
                    low, high = tree.split(node, s)
                    halves.append((found, *((low, high) if s.rows[0] <= s.rows[1] else (high, low))))
            if not halves or depth + 1 == p.max_depth:
                break
            # Only the smaller side is added up; the other is what remains of the parent.
            small = self._sums(tree, [few for _, few, _ in halves], features)
            sums = {node: s for whole, few, many in halves for node, s in ((few, small[few]), (many, whole - small[few]))}
        return tree

    def _sums(self, tree: BinnedTree, nodes: list[int], features: np.ndarray) -> dict[int, np.ndarray]:
        add = _adder(tree, nodes, features, len(self.trees), self.params, self.unit)
        return dict(zip(nodes, sum(self.rows.mapPartitions(add).collect())))  # one small array a partition

    def ensemble(self, count: int | None = None, covers: bool = False) -> Ensemble:
        """The first `count` trees with limits for bins and halved steps, as a margin is half the log-odds.

        The weight of the training rows at each node takes a pass over them and is added if asked for.
        """
        trees = self.trees[:count]
        weights = [np.zeros(len(t.feature)) for t in trees]
        if covers:
            found = sum(self.rows.mapPartitions(lambda blocks: [_covers(trees, blocks)]).collect())
            weights = np.split(found, np.cumsum([len(t.feature) for t in trees])[:-1])
        out = []
        for t, cover in zip(trees, weights):
            limit = [self.limits[f][c] if f >= 0 else 0.0 for f, c in zip(t.feature, t.cut)]
            feature, left, right = (np.array(v, dtype=np.int64) for v in (t.feature, t.left, t.right))
            out.append(Tree(feature, np.array(limit), left, right, np.array(t.step) / 2, cover, np.array(t.gain)))
        return Ensemble(out, np.full(len(out), self.params.step_size), len(self.limits))

    def close(self) -> None:
        self.rows.unpersist()


def _packer(limits: list[np.ndarray]):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, rows = [], 0
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(limits))
            codes = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(limits, x.T)]).astype(np.uint8)
            kept.append((codes, *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "label", "weight"))))
            rows += len(x)
            if rows >= BLOCK_ROWS:
                yield joined(kept)
                kept, rows = [], 0
        if rows:
            yield joined(kept)

    def joined(parts) -> pa.RecordBatch:
        columns = [np.concatenate(c, axis=-1).tobytes() for c in zip(*parts)]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["codes", "key", "label", "weight"])

    return pack


def _unpacked(r: Row) -> Block:
    label = np.frombuffer(r.label)
    codes = np.frombuffer(r.codes, np.uint8).reshape(-1, len(label))
    return Block(codes, np.frombuffer(r.key, np.int64), label, np.frombuffer(r.weight), np.zeros(len(label)))


def _stepped(tree: BinnedTree, rate: float):
    def step(b: Block) -> Block:
        margin = b.margin.copy()
        for node, rows in tree.rows_by_node(b.codes, np.arange(len(b.label))):
            if tree.feature[node] < 0:
                margin[rows] += rate * tree.step[node]
        return replace(b, margin=margin)

    return step


def _adder(tree: BinnedTree, nodes: list[int], features: np.ndarray, number: int, params, unit: float):
    """Per partition: (node, feature, bin, [rows, gradient, curvature]) over the tree's sample."""

    def add(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
        if not gc.get_freeze_count():
            gc.freeze()  # workers collect garbage after every task; imported libraries need no look each time
        sums = np.zeros((len(nodes), len(features), 3, BINS))
        for b in blocks:
            for node, rows in tree.rows_by_node(b.codes, drawn(b.key, number, params.seed, params.subsample)):
                if node not in nodes:
                    continue
                p, w = 1.0 / (1.0 + np.exp(-b.margin[rows])), b.weight[rows]
                gradient, curvature = (np.round(v / unit) * unit for v in (w * (p - b.label[rows]), w * p * (1.0 - p)))
                at = sums[nodes.index(node)]
                for i, f in enumerate(features):
                    codes = b.codes[f][rows].astype(np.intp)
                    for k, v in enumerate((None, gradient, curvature)):
                        at[i, k] += np.bincount(codes, weights=v, minlength=BINS)
        yield sums.transpose(0, 1, 3, 2)

    return add


def _covers(trees: list[BinnedTree], blocks: Iterable[Block]) -> np.ndarray:
    covers = [np.zeros(len(t.feature)) for t in trees]
    for b in blocks:
        for t, cover in zip(trees, covers):
            for node, rows in t.rows_by_node(b.codes, np.arange(len(b.label))):
                cover[node] += b.weight[rows].sum()
    return np.concatenate(covers)
