"""Tree kernels and model properties on small data the tests build."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from txrisk.models import boosting, isolation, newton
from txrisk.models.trees import Ensemble, Tree, expected_value, leaf_rules, margins, read_mllib_ensemble, tree_shap


def _brute_shap(ens: Ensemble, x: np.ndarray) -> np.ndarray:
    """Shapley values of the path-dependent tree expectation by enumerating subsets."""
    d = ens.n_features

    def cond_exp(tree: Tree, known: set[int]) -> float:
        def walk(node: int) -> float:
            if tree.feature[node] < 0:
                return tree.value[node]
            f = tree.feature[node]
            if f in known:
                return walk(tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node])
            lc, rc = tree.cover[tree.left[node]], tree.cover[tree.right[node]]
            return (lc * walk(tree.left[node]) + rc * walk(tree.right[node])) / tree.cover[node]

        return walk(0)

    def value(s: set[int]) -> float:
        return sum(w * cond_exp(t, s) for t, w in zip(ens.trees, ens.weights))

    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for k in range(len(others) + 1):
            for sub in itertools.combinations(others, k):
                s = set(sub)
                weight = math.factorial(len(s)) * math.factorial(d - len(s) - 1) / math.factorial(d)
                phi[i] += weight * (value(s | {i}) - value(s))
    return phi


def _tree(feature, threshold, left, right, value, cover):
    a = lambda v, t: np.asarray(v, dtype=t)
    return Tree(a(feature, np.int64), a(threshold, float), a(left, np.int64), a(right, np.int64), a(value, float), a(cover, float), np.zeros(len(feature)))


def test_tree_shap_matches_brute_force_and_is_additive():
    # Depth-1 stump and a depth-2 tree reusing a feature.
    t1 = _tree([0, -1, -1], [0.5, 0, 0], [1, -1, -1], [2, -1, -1], [0.0, -1.0, 2.0], [10, 4, 6])
    t2 = _tree([1, 0, -1, -1, -1], [0.0, 1.5, 0, 0, 0], [1, 3, -1, -1, -1], [2, 4, -1, -1, -1], [0, 0.3, -0.7, 1.1, -0.2], [20, 12, 8, 5, 7])
    ens = Ensemble([t1, t2], np.array([1.0, 0.5]), 3)
    rng = np.random.default_rng(0)
    X = rng.normal(size=(25, 3)) * 2
    phi = tree_shap(leaf_rules(ens), X)
    assert np.allclose(phi.sum(axis=1) + expected_value(ens), margins(ens, X), atol=1e-9)
    for x, p in zip(X[:8], phi[:8]):
        assert np.allclose(p, _brute_shap(ens, x), atol=1e-9)
    only_stump = Ensemble([t1], np.array([1.0]), 3)
    assert np.allclose(tree_shap(leaf_rules(only_stump), X[:5]), np.stack([_brute_shap(only_stump, x) for x in X[:5]]), atol=1e-12)


def test_boosting_stops_after_the_first_flat_stretch():
    # Gains at rounds 1 to 5, then 60 flat rounds, then a better one that must not count.
    history = [(r, 0.5 + 0.01 * min(r, 5)) for r in range(1, 66)] + [(66, 0.9)]
    assert boosting.walk_rounds(history, 50) == (5, True)
    assert boosting.walk_rounds(history[:54], 50) == (5, False)
    assert boosting.walk_rounds(history, 70) == (66, False)
    assert boosting.walk_rounds([(1, None), (2, None)], 50) == (1, False)


def test_kept_trees_do_not_depend_on_the_first_budget(spark, toy, tmp_path):
    fits = [
        boosting.fit_with_early_stopping(
            toy, toy, boosting.GBTParams(max_depth=2, max_trees=16, patience=3, first_budget=first), None, str(tmp_path / str(first))
        )
        for first in (2, 16)
    ]
    assert fits[0].best == fits[1].best and fits[0].history == fits[1].history
    assert len(fits[0].history) == min(fits[0].best + 3, 16)


def test_no_tree_is_grown_twice_and_partitions_do_not_matter(spark, toy, tmp_path, monkeypatch):
    grown, plain = [], newton.Growth._next_tree
    monkeypatch.setattr(newton.Growth, "_next_tree", lambda self: grown.append(len(self.trees)) or plain(self))
    p = boosting.GBTParams(max_depth=3, max_trees=30, patience=4, first_budget=3)
    one = boosting.fit_with_early_stopping(toy, toy, p, None, str(tmp_path / "one"))
    assert grown == list(range(len(one.history))) and len(one.history) == min(one.best + 4, 30)
    two = boosting.fit_with_early_stopping(toy.repartition(5, "a"), toy, p, None, str(tmp_path / "two"))
    assert one.history == two.history
    for a, b in zip(one.ensemble.trees, two.ensemble.trees):
        assert all(np.array_equal(getattr(a, f), getattr(b, f)) for f in ("feature", "threshold", "value", "cover"))

    scored = boosting.model_log_odds(one.model, toy).select("features", "raw_margin").collect()
    X = np.array([r.features.toArray() for r in scored])
    assert one.model.getNumTrees == one.best and np.allclose(2.0 * margins(one.ensemble, X), [r.raw_margin for r in scored], atol=1e-9)
    assert all(t.cover[0] == len(X) for t in one.ensemble.trees)


def test_training_rows_are_kept_without_another_encoding(spark, toy):
    growth = newton.Growth(toy, boosting.GBTParams(max_depth=2), None)
    first = growth.rows.getStorageLevel()
    growth.grow_to(2)  # the second tree keeps rows with new margins
    for level in (first, growth.rows.getStorageLevel()):
        assert level.useMemory and level.useDisk and level.deserialized
    growth.close()


def test_auc_of_every_round_counts_all_pairs(spark, toy, tmp_path, monkeypatch):
    ens = boosting.fit_with_early_stopping(toy, toy, boosting.GBTParams(max_depth=2, max_trees=5), None, str(tmp_path / "m")).ensemble
    rows = toy.collect()
    X, y = np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows])
    monkeypatch.setattr(boosting, "RANGE_ROWS", 70)
    found = {r.round: r.validation_auc for r in boosting.prefix_auc(toy, ens, 1).collect()}
    assert set(found) == set(range(2, len(ens.trees) + 1))
    for r, auc in found.items():
        s = margins(ens.head(r), X)
        gap = s[y == 1][:, None] - s[y == 0][None, :]
        assert abs(auc - ((gap > 0).sum() + (gap == 0).sum() / 2) / gap.size) < 1e-12


def test_isolation_path_constants():
    assert isolation.c_factor(1) == 0.0 and isolation.c_factor(2) == 1.0
    assert abs(isolation.c_factor(256) - (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_isolation_constants_are_worked_out_for_nodes_not_rows(monkeypatch):
    X = np.random.default_rng(3).normal(size=(3000, 4))
    f, t, le, ri, sz = (np.array(c) for c in list(zip(*isolation.grow_tree(X[:64], np.random.default_rng(4), 6)))[1:])
    forest = isolation.Forest([f], [t], [le], [ri], [sz], 64)
    calls, plain = [], isolation.c_factor
    monkeypatch.setattr(isolation, "c_factor", lambda n: calls.append(n) or plain(n))
    lengths = isolation.path_lengths(forest, X)
    assert len(calls) <= len(sz) + 1

    def length(x, node=0, depth=0):
        if f[node] < 0:
            return depth + plain(sz[node])
        return length(x, le[node] if x[f[node]] < t[node] else ri[node], depth + 1)

    assert np.array_equal(lengths, [length(x) for x in X])


@pytest.fixture(scope="module")
def toy(spark):
    # Made-up two-feature data: the label follows the first feature, with noise.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        y = int(rng.random() < 0.2)
        rows.append((i, float(rng.normal(2.0 * y, 1.0)), float(rng.normal()), float(y)))
    df = spark.createDataFrame(rows, "position long, a double, b double, label double")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_saved_ensemble_matches_mllib_margins(spark, toy, tmp_path):
    model = GBTClassifier(maxIter=7, maxDepth=3, seed=3).fit(toy)
    ens = boosting.ensemble_of(spark, model, str(tmp_path / "m"))
    scored = boosting.model_log_odds(model, toy).select("features", "raw_margin").collect()
    X = np.array([r.features.toArray() for r in scored])
    assert np.allclose(2.0 * margins(ens, X), [r.raw_margin for r in scored], atol=1e-9)
    reread = read_mllib_ensemble(spark, str(tmp_path / "m"), list(model.treeWeights), 2)
    assert len(reread.trees) == 7


def test_truncated_model_equals_a_shorter_fit(spark, toy, tmp_path):
    long_model = GBTClassifier(maxIter=9, maxDepth=3, seed=5).fit(toy)
    long_model.write().overwrite().save(str(tmp_path / "long"))
    boosting.truncate_saved(spark, str(tmp_path / "long"), str(tmp_path / "short"), 4)
    from pyspark.ml.classification import GBTClassificationModel

    short = GBTClassificationModel.load(str(tmp_path / "short"))
    direct = GBTClassifier(maxIter=4, maxDepth=3, seed=5).fit(toy)
    a = [r.raw_margin for r in boosting.model_log_odds(short, toy).collect()]
    b = [r.raw_margin for r in boosting.model_log_odds(direct, toy).collect()]
    assert short.getNumTrees == 4 and np.allclose(a, b)


def test_platt_calibration_is_monotone(spark, toy):
    model = GBTClassifier(maxIter=5, maxDepth=2, seed=1).fit(toy)
    scored = boosting.model_log_odds(model, toy)
    ab = boosting.fit_platt(scored)
    assert ab is not None and ab[0] < 0
    rows = scored.select("raw_margin", boosting.calibrated(scored["raw_margin"], ab).alias("p")).collect()
    ordered = sorted((r.raw_margin, r.p) for r in rows)
    assert all(0 < p < 1 for _, p in ordered)
    assert all(p1 <= p2 for (_, p1), (_, p2) in zip(ordered, ordered[1:]))


def test_isolation_forest_ranks_planted_outliers_first(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(2)
    rows = [(i, [float(v) for v in rng.normal(size=4)]) for i in range(2000)]
    # Made-up outliers far from the bulk.
    rows += [(2000 + i, [8.0, -8.0, 7.0, 9.0]) for i in range(5)]
    df = spark.createDataFrame(rows, "position long, x array<double>")
    from pyspark.ml.functions import array_to_vector

    df = df.withColumn("features", array_to_vector("x"))
    forest = isolation.fit_forest(df, [F.col("position")], trees=50, sample_size=128, seed=4)
    assert len(forest.feature) == 50
    scored = df.select("position", isolation.isolation_score_column(forest).alias("s")).orderBy(F.col("s").desc()).limit(5).collect()
    assert {r.position for r in scored} == set(range(2000, 2005))
