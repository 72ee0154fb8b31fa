"""Gradient-boosted trees with early stopping by validation AUC, and Platt calibration.

Early stopping grows a first budget of trees and walks its rounds in order: it
stops at the first round that is `patience` rounds past the best one so far.
When the trees end before that, growth goes on from them up to `patience`
rounds past the best, so no tree is grown twice and the result does not depend
on the budget. The kept model is the best prefix of the trees, saved as an
MLlib model.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.models.newton import Growth
from txrisk.models.trees import Ensemble, margins, prefix_margins, read_mllib_ensemble
from txrisk.session import ship_package, work_path


@dataclass(frozen=True)
class GBTParams:
    max_depth: int
    step_size: float = 0.05
    feature_fraction: float = 0.9
    subsample: float = 0.8
    max_trees: int = 1000
    patience: int = 50
    seed: int = 42
    first_budget: int = 150
    min_leaf_rows: int = 20  # smaller leaves let a handful of frauds decide a tree


# LightGBM-style primary model: at most 31 leaves per tree (depth 4 gives at most 16).
PRIMARY = GBTParams(max_depth=4, feature_fraction=0.9)
# XGBoost-style secondary model: depth 6, 80% of features and rows.
SECONDARY = GBTParams(max_depth=6, feature_fraction=0.8)


def ensemble_of(spark: SparkSession, model: GBTClassificationModel, path: str) -> Ensemble:
    """Save the model (needed anyway for the bundle) and read its node arrays."""
    model.write().overwrite().save(path)
    return read_mllib_ensemble(spark, path, list(model.treeWeights), model.numFeatures)


RANGE_ROWS = 500_000


def prefix_auc(valid: DataFrame, ens: Ensemble, after: int = 0) -> DataFrame:
    """(round, validation_auc) for every prefix of more than `after` trees, ties counting half.

    The scores of a round are dealt out by ranges of at most about `RANGE_ROWS` rows. Pairs of a
    fraud and a normal row are counted inside each range, and between ranges from their totals.
    """
    ship_package(valid.sparkSession)
    rows = valid.select("label", vector_to_array("features").alias("x"))
    ranges = math.ceil(max(rows.count(), 1) / RANGE_ROWS)
    limits = np.empty((len(ens.trees) - after, 0))
    if ranges > 1:
        some = np.stack([r.x for r in rows.select("x").limit(100 * ranges).collect()])  # only evens out the ranges
        limits = np.quantile(prefix_margins(ens, some)[:, after:], np.arange(1, ranges) / ranges, axis=0).T

    def scores(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            fraud = batch["label"].to_numpy() == 1
            out = []
            for i, column in enumerate(prefix_margins(ens, np.stack(batch["x"].to_numpy()))[:, after:].T):
                place = np.searchsorted(limits[i], column)
                for k in np.unique(place):
                    out.append((after + i + 1, k, column[fraud & (place == k)].tobytes(), column[~fraud & (place == k)].tobytes()))
            yield pd.DataFrame(out, columns=["round", "range", "fraud", "normal"])

    def pairs(group: pd.DataFrame) -> pd.DataFrame:
        fraud, normal = (np.frombuffer(b"".join(group[c])) for c in ("fraud", "normal"))
        normal = np.sort(normal)
        won = sum(np.searchsorted(normal, fraud, side).sum() for side in ("left", "right")) / 2
        return pd.DataFrame([(group["round"].iloc[0], group["range"].iloc[0], len(fraud), len(normal), won)])

    dealt = rows.mapInPandas(scores, "round int, range int, fraud binary, normal binary")
    counted = dealt.groupBy("round", "range").applyInPandas(pairs, "round int, range int, p long, n long, won double")
    lower = Window.partitionBy("round").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    total = counted.withColumn("below", F.coalesce(F.sum("n").over(lower), F.lit(0))).groupBy("round").agg(
        F.sum(F.col("won") + F.col("p").cast("double") * F.col("below")).alias("s"), F.sum("p").alias("P"), F.sum("n").alias("N")
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("s") / (F.col("P").cast("double") * F.col("N")))
    return total.select("round", auc.alias("validation_auc"))


@dataclass
class BoostResult:
    model: GBTClassificationModel
    ensemble: Ensemble
    best: int
    history: list[tuple[int, float | None]]  # (round, validation AUC) for evaluated rounds


def walk_rounds(history: list[tuple[int, float | None]], patience: int) -> tuple[int, bool]:
    """(best round, whether `patience` rounds in a row brought no gain) of rounds taken in order."""
    best, best_auc = 1, -math.inf
    for r, auc in history:
        if auc is not None and auc > best_auc:
            best, best_auc = r, auc
        if r >= best + patience:
            return best, True
    return best, False


def fit_with_early_stopping(train: DataFrame, valid: DataFrame, p: GBTParams, weight_col: str | None, workdir: str) -> BoostResult:
    ship_package(train.sparkSession)
    growth = Growth(train, p, weight_col)
    history: list[tuple[int, float | None]] = []
    best, stopped, reach = 1, False, min(p.first_budget, p.max_trees)
    while not stopped and len(history) < p.max_trees:
        growth.grow_to(reach)
        history += sorted((r.round, r.validation_auc) for r in prefix_auc(valid, growth.ensemble(), len(history)).collect())
        best, stopped = walk_rounds(history, p.patience)
        reach = min(max(best + p.patience, reach + 1), p.max_trees)
    ens = growth.ensemble(best, covers=True)
    growth.close()
    save_as_mllib(train.sparkSession, ens, p, f"{workdir}/kept")
    return BoostResult(GBTClassificationModel.load(f"{workdir}/kept"), ens, best, history[: best + p.patience])


NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double, "
    "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def save_as_mllib(spark: SparkSession, ens: Ensemble, p: GBTParams, path: str) -> None:
    """Write the trees in the layout of a saved MLlib model, which then scores and reloads like any other."""

    def about(kind: str, estimator, **more) -> str:
        head = {"class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version, "uid": f"gbt_{uuid.uuid4().hex[:12]}"}
        defaults = {k.name: v for k, v in estimator._defaultParamMap.items()}
        given = {k.name: v for k, v in estimator._paramMap.items()}
        return json.dumps({**head, "paramMap": given, "defaultParamMap": defaults, **more})

    settings = {"maxDepth": p.max_depth, "seed": p.seed, "minInstancesPerNode": p.min_leaf_rows}
    whole = GBTClassifier(maxIter=len(ens.trees), stepSize=p.step_size, subsamplingRate=p.subsample, featureSubsetStrategy=str(p.feature_fraction), **settings)
    model = about("classification.GBTClassificationModel", whole, numFeatures=ens.n_features, numTrees=len(ens.trees))
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    tree = about("regression.DecisionTreeRegressionModel", DecisionTreeRegressor(**settings))
    trees = [(i, tree, float(w)) for i, w in enumerate(ens.weights)]
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = []
    for i, t in enumerate(ens.trees):
        columns = (t.feature, t.threshold, t.left, t.right, t.value, t.cover, t.gain)
        for k, (feature, limit, left, right, value, cover, gain) in enumerate(zip(*(c.tolist() for c in columns))):
            inner = feature >= 0
            split = (feature, [limit] if inner else [], -1)
            nodes.append((i, (k, value, 0.0, [cover, cover * value, cover * value**2], round(cover), gain if inner else -1.0, left, right, split)))
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{path}/data")


def truncate_saved(spark: SparkSession, src: str, dst: str, k: int) -> None:
    """Copy a saved GBT model keeping its first k trees.

    MLlib grows tree m from seed + m, so the first k trees of a larger fit
    are exactly the model a k-tree fit would give; rewriting the saved node
    tables is cheaper than fitting again.
    """
    meta = json.loads("\n".join(r.value for r in spark.read.text(f"{src}/metadata").collect()))
    meta["numTrees"] = k
    meta["paramMap"]["maxIter"] = k
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(f"{dst}/metadata")
    # The node table keys trees by `treeID`; the per-tree metadata table is a tuple whose `_1` is the tree id.
    for part, key in (("data", "treeID"), ("treesMetadata", "_1")):
        spark.read.parquet(f"{src}/{part}").filter(F.col(key) < k).coalesce(1).write.mode("overwrite").parquet(f"{dst}/{part}")


def margin_column(ens: Ensemble, features_col: str = "features"):
    """Log-odds margin (twice MLlib's margin) of the ensemble, computed in a pandas UDF."""

    @F.pandas_udf(T.DoubleType())
    def log_odds(features: pd.Series) -> pd.Series:
        X = np.stack(features.to_numpy()) if len(features) else np.zeros((0, ens.n_features))
        return pd.Series(2.0 * margins(ens, X))

    return log_odds(vector_to_array(features_col))


def model_log_odds(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add `raw_margin` (log-odds) and `raw_score` from the MLlib model itself (JVM side)."""
    out = model.transform(df.drop("rawPrediction", "probability", "prediction"))
    raw = vector_to_array("rawPrediction")
    return (
        out.withColumn("raw_margin", raw[1] - raw[0])
        .withColumn("raw_score", vector_to_array("probability")[1])
        .drop("rawPrediction", "probability", "prediction")
    )


def fit_platt(valid_scored: DataFrame) -> tuple[float, float] | None:
    """Platt scaling on (raw_margin, label): returns (a, b) with p = 1 / (1 + exp(a * m + b)).

    Platt's smoothed targets become two weighted rows per validation row, so
    an unregularised weighted logistic regression gives the maximum
    likelihood fit.
    """
    counts = valid_scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    n_pos, n_neg = counts["p"], counts["n"]
    if n_pos == 0 or n_neg == 0:
        return None
    hi, lo = (n_pos + 1.0) / (n_pos + 2.0), 1.0 / (n_neg + 2.0)
    target = F.when(F.col("label") == 1, F.lit(hi)).otherwise(F.lit(lo))
    rows = valid_scored.select(F.col("raw_margin"), target.alias("t"))
    doubled = rows.select("raw_margin", F.explode(F.array(F.struct(F.lit(1.0).alias("y"), F.col("t").alias("w")), F.struct(F.lit(0.0).alias("y"), (1 - F.col("t")).alias("w")))).alias("e")).select(
        "raw_margin", F.col("e.y").alias("y"), F.col("e.w").alias("w")
    )
    data = VectorAssembler(inputCols=["raw_margin"], outputCol="m").transform(doubled)
    try:
        lr = LogisticRegression(featuresCol="m", labelCol="y", weightCol="w", regParam=0.0, standardization=False, maxIter=200, tol=1e-10)
        fitted = lr.fit(data)
    except Exception:  # a failed fit falls back to the raw probability
        return None
    return -float(fitted.coefficients[0]), -float(fitted.intercept)


def calibrated(margin, ab: tuple[float, float] | None):
    """Calibrated probability column from a log-odds margin column."""
    if ab is None:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    a, b = ab
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b)))


def bundle_workdir(spark, name: str) -> str:
    return work_path(spark, "training", name, fresh=True)
