"""Tree ensembles as node arrays: read from saved MLlib models, evaluated
and explained with vectorised NumPy inside pandas UDFs.

A saved tree-ensemble model keeps its nodes in Parquet (`data/`): tree id,
node id, prediction, impurity statistics (the first entry is the weighted
cover), gain, children and split. Trees are small (bounded by depth), so the
whole ensemble is model state that is broadcast once to executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    feature: np.ndarray  # split feature per node, -1 for leaves
    threshold: np.ndarray
    left: np.ndarray  # child index, -1 for leaves
    right: np.ndarray
    value: np.ndarray  # node prediction
    cover: np.ndarray  # weighted training rows reaching the node
    gain: np.ndarray


@dataclass
class Ensemble:
    trees: list[Tree]
    weights: np.ndarray
    n_features: int

    def head(self, k: int) -> "Ensemble":
        return Ensemble(self.trees[:k], self.weights[:k], self.n_features)


def read_mllib_ensemble(spark, model_path: str, weights: list[float], n_features: int) -> Ensemble:
    """Node arrays of a saved GBT/random-forest model, trees in id order."""
    rows = (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr(
            "treeID",
            "nodeData.id AS id",
            "nodeData.prediction AS prediction",
            "get(nodeData.impurityStats, 0) AS cover",
            "nodeData.gain AS gain",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        .collect()
    )
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r.treeID, []).append(r)
    trees = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda r: r.id)
        idx = {r.id: i for i, r in enumerate(nodes)}
        leaf = np.array([r.left < 0 for r in nodes])
        trees.append(
            Tree(
                feature=np.array([-1 if lf else r.feature for r, lf in zip(nodes, leaf)], dtype=np.int64),
                threshold=np.array([0.0 if lf else r.threshold for r, lf in zip(nodes, leaf)], dtype=np.float64),
                left=np.array([-1 if lf else idx[r.left] for r, lf in zip(nodes, leaf)], dtype=np.int64),
                right=np.array([-1 if lf else idx[r.right] for r, lf in zip(nodes, leaf)], dtype=np.int64),
                value=np.array([r.prediction for r in nodes], dtype=np.float64),
                cover=np.array([r.cover for r in nodes], dtype=np.float64),
                gain=np.array([0.0 if lf else max(r.gain, 0.0) for r, lf in zip(nodes, leaf)], dtype=np.float64),
            )
        )
    # Node 0 must be the root: MLlib numbers nodes in preorder from the root.
    return Ensemble(trees, np.asarray(weights[: len(trees)], dtype=np.float64), n_features)


def tree_values(tree: Tree, X: np.ndarray) -> np.ndarray:
    """Leaf value reached by each row (x <= threshold goes left)."""
    node = np.zeros(X.shape[0], dtype=np.int64)
    rows = np.arange(X.shape[0])
    while True:
        f = tree.feature[node]
        inner = f >= 0
        if not inner.any():
            return tree.value[node]
        go_left = X[rows, np.where(inner, f, 0)] <= tree.threshold[node]
        nxt = np.where(go_left, tree.left[node], tree.right[node])
        node = np.where(inner, nxt, node)


def margins(ens: Ensemble, X: np.ndarray) -> np.ndarray:
    """MLlib margin: weighted sum of tree values (probability = sigmoid(2 * margin))."""
    out = np.zeros(X.shape[0])
    for t, w in zip(ens.trees, ens.weights):
        out += w * tree_values(t, X)
    return out


def prefix_margins(ens: Ensemble, X: np.ndarray) -> np.ndarray:
    """(rows, trees) matrix of margins of the first r trees."""
    cols = [w * tree_values(t, X) for t, w in zip(ens.trees, ens.weights)]
    return np.cumsum(np.stack(cols, axis=1), axis=1) if cols else np.zeros((X.shape[0], 0))


def expected_value(ens: Ensemble) -> float:
    """Mean margin over the training cover (log-odds units are twice this)."""
    total = 0.0
    for t, w in zip(ens.trees, ens.weights):
        leaves = t.feature < 0
        total += w * float(np.sum(t.value[leaves] * t.cover[leaves]) / max(t.cover[0], 1e-300))
    return total


@dataclass
class LeafRule:
    """One leaf as the intervals its path sets, with its Shapley values for every way to meet them."""

    features: list[int]  # distinct features on the path
    above: list[float]  # the leaf takes rows with above < x <= upto, for each of the features
    upto: list[float]
    values: np.ndarray  # (2^features, features): row = bit mask of the intervals that a row lies in


def _shapley_table(shares: np.ndarray, value: float) -> np.ndarray:
    """Shapley values of a leaf for every bit mask of met intervals.

    `shares` are the parts of the training rows that follow the path at each feature's splits.
    A feature left out of a coalition counts with its share, one in it with 1 if its interval
    is met, else 0; the polynomial collects these products by coalition size.
    """
    m = len(shares)
    met = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    sizes = np.array([math.factorial(k) * math.factorial(m - 1 - k) / math.factorial(m) for k in range(m)])
    table = np.empty((1 << m, m))
    for i in range(m):
        by_size = np.zeros((1 << m, m))
        by_size[:, 0] = 1.0
        for j in range(m):
            if j != i:
                grown = by_size * shares[j]
                grown[:, 1:] += by_size[:, :-1] * met[:, j : j + 1]
                by_size = grown
        table[:, i] = (by_size @ sizes) * (met[:, i] - shares[i]) * value
    return table


def leaf_rules(ens: Ensemble) -> list[LeafRule]:
    """The leaves of all trees, prepared once for any number of `tree_shap` calls."""
    rules = []
    for tree, weight in zip(ens.trees, ens.weights):
        stack: list[tuple[int, dict]] = [(0, {})]
        while stack:
            node, path = stack.pop()
            f = int(tree.feature[node])
            if f < 0:
                if path:
                    above, upto, shares = (list(x) for x in zip(*path.values()))
                    table = _shapley_table(np.array(shares), weight * tree.value[node])
                    rules.append(LeafRule(list(path), above, upto, table))
                continue
            above, upto, share = path.get(f, (-np.inf, np.inf, 1.0))
            cut, left, right = float(tree.threshold[node]), tree.left[node], tree.right[node]
            cover = tree.cover[node]
            to_left, to_right = (tree.cover[c] / cover if cover > 0 else 0.0 for c in (left, right))
            stack.append((left, {**path, f: (above, min(upto, cut), share * to_left)}))
            stack.append((right, {**path, f: (max(above, cut), upto, share * to_right)}))
    return rules


def tree_shap(rules: list[LeafRule], X: np.ndarray) -> np.ndarray:
    """Exact path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018) of the margin.

    Returns a (rows, features) matrix whose rows sum to margin - expected_value. A row's part
    from a leaf depends only on which of the leaf's intervals it lies in, so it is looked up.
    """
    columns = np.ascontiguousarray(X.T)
    phi = np.zeros_like(columns)
    for rule in rules:
        mask = np.zeros(X.shape[0], dtype=np.int64)
        for bit, (f, above, upto) in enumerate(zip(rule.features, rule.above, rule.upto)):
            mask |= ((columns[f] > above) & (columns[f] <= upto)).astype(np.int64) << bit
        for i, f in enumerate(rule.features):
            phi[f] += rule.values[mask, i]
    return phi.T


def split_importance(ens: Ensemble) -> tuple[np.ndarray, np.ndarray]:
    """Per feature: number of splits and total gain over all trees."""
    counts = np.zeros(ens.n_features, dtype=np.int64)
    gains = np.zeros(ens.n_features)
    for t in ens.trees:
        inner = t.feature >= 0
        np.add.at(counts, t.feature[inner], 1)
        np.add.at(gains, t.feature[inner], t.gain[inner])
    return counts, gains
