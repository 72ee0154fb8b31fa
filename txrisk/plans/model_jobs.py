"""Model training, scoring, explanation and model-based decision jobs.

Training writes a bundle (see `txrisk.models.bundle`); scoring jobs load the
bundle for a folder, training it first when it does not exist yet. Each job
is a function of (spark, folder) with optional parameters.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions import contributions as contrib
from txrisk.functions import rules
from txrisk.functions.blend import DEFAULT_WEIGHTS, HYBRID_MODEL_WEIGHT, HYBRID_RULE_WEIGHT, weighted_blend
from txrisk.models import boosting, bundle as bundle_io, featurize, isolation
from txrisk.models.trees import expected_value, leaf_rules, split_importance, tree_shap
from txrisk.operators import cards, evaluation, features, sampling, velocity
from txrisk.plans.io_jobs import ingest_decision_requests
from txrisk.schemas import CONTRIBUTION_TYPE, V_COLS
from txrisk.session import compiled_expressions, ship_package, work_path
from txrisk.sources.decision_store import ROWS_PER_FILE, DecisionStore
from txrisk.sources.tables import read_table, read_with_position

SEED = 42
SCORERS = ("rule_based", "ml_service", "ensemble")
LOGISTIC = "logistic"
ADDED_WEIGHTS = {"gbt_primary": 0.35, "gbt_secondary": 0.35, LOGISTIC: 0.1, "isolation_forest": 0.2}


# ---------------------------------------------------------------- training


def _labelled_rows(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    if kind == "card":
        df = read_with_position(spark, folder, "card_txns")
        return cards.valid_rows(df).filter(F.col("class").isNotNull()).withColumn("label", F.col("class").cast("double"))
    df = read_with_position(spark, folder, "merchant_txns")
    return df.filter(F.col("is_fraud").isNotNull()).withColumn("label", F.col("is_fraud").cast("double"))


def split_rows(spark: SparkSession, folder: str, kind: str = "card") -> DataFrame:
    """Labelled rows with a seeded, exact 64/16/20 per-class split."""
    return sampling.stratified_split(_labelled_rows(spark, folder, kind), "label", SEED, [F.col("position")])


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write and re-read: cuts lineage so later fits do not recompute the inputs."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _scored(df: DataFrame, clf_model, prefix: str, ab) -> DataFrame:
    out = boosting.model_log_odds(clf_model, df)
    return (
        out.withColumnRenamed("raw_margin", f"{prefix}_margin")
        .withColumnRenamed("raw_score", f"{prefix}_raw")
        .withColumn(f"{prefix}_prob", boosting.calibrated(F.col(f"{prefix}_margin"), ab))
    )


def _metrics(df: DataFrame, score: str) -> dict:
    r = evaluation.auc_and_ap(df.select(F.col(score).alias("score"), (F.col("label") == 1).alias("label"))).first()
    return {"test_rows": r.rows_used, "roc_auc": r.roc_auc, "average_precision": r.average_precision}


def _training_features(spark: SparkSession, folder: str, kind: str, path: str, refit: bool) -> DataFrame:
    """Labelled rows with split, scaled features and class weights; fits and saves the bundle's feature state.

    Unless `refit`, a state that the bundle already holds is used, so that members
    trained later see the same features as the first ones.
    """
    work = work_path(spark, "training", fresh=True)
    split = _materialise(split_rows(spark, folder, kind), f"{work}/split")
    train = split.filter(F.col("split") == "train")
    if refit or not bundle_io.exists(spark, f"{path}/feature_state"):
        bundle_io.save_state(spark, path, featurize.fit_state(train, kind))
    state = bundle_io.load_state(spark, path)
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}  # two rows
    n0, n1 = counts.get(0.0, 0), counts.get(1.0, 0)
    balanced = {c: (n0 + n1) / (len(counts) * m) for c, m in counts.items()}
    fraud = F.col("label") == 1
    feats = featurize.assemble(split, state).select(
        "position",
        "split",
        "label",
        "features",
        F.when(fraud, F.lit(balanced.get(1.0, 1.0))).otherwise(F.lit(balanced.get(0.0, 1.0))).alias("w_bal"),
        F.when(fraud, F.lit(n0 / n1 if n0 and n1 else 1.0)).otherwise(F.lit(1.0)).alias("w_pos"),
    )
    return _materialise(feats, f"{work}/features")


def _train_classifier(
    spark: SparkSession, feats: DataFrame, kind: str, path: str, name: str, params: boosting.GBTParams, weight: str
) -> None:
    """Fit, calibrate, measure on the test split and save one classifier."""
    train, valid, test = (feats.filter(F.col("split") == s) for s in ("train", "validation", "test"))
    fitted = boosting.fit_with_early_stopping(train, valid, params, weight, work_path(spark, "training", name, fresh=True))
    ab = boosting.fit_platt(boosting.model_log_odds(fitted.model, valid))
    scored = _scored(test, fitted.model, name, ab)
    names = bundle_io.load_state(spark, path).names
    meta = {
        "kind": kind,
        "feature_count": len(names),
        "features": names,
        "trees": fitted.best,
        "calibration": list(ab) if ab else None,
        "history": fitted.history,
        "params": params.__dict__,
        "raw_metrics": _metrics(scored, f"{name}_raw"),
        **_metrics(scored, f"{name}_prob"),
    }
    bundle_io.save_classifier(spark, path, name, fitted.model, meta)


def _train_forest(spark: SparkSession, feats: DataFrame, kind: str, path: str, trees: int) -> None:
    """Grow the isolation forest, set its offset at 2% contamination, measure and save it."""
    train, test = (feats.filter(F.col("split") == s) for s in ("train", "test"))
    forest = isolation.fit_forest(train, [F.col("position")], trees=trees, sample_size=256, seed=SEED)
    scores = _materialise(
        train.select(isolation.isolation_score_column(forest).alias("s")), work_path(spark, "training", "isolation", fresh=True)
    )
    forest.offset = float(scores.agg(F.percentile_approx("s", 0.98, 100000).alias("o")).first()["o"])
    contamination = scores.agg(F.avg((F.col("s") > F.lit(forest.offset)).cast("double"))).first()[0]
    anomaly = isolation.anomaly_probability(isolation.isolation_score_column(forest), forest.offset)
    meta = {
        "kind": kind,
        "feature_count": len(bundle_io.load_state(spark, path).names),
        "trees": trees,
        "sample_size": 256,
        "offset": forest.offset,
        "contamination": contamination,
        **_metrics(test.withColumn("anomaly", anomaly), "anomaly"),
    }
    bundle_io.save_forest(spark, path, forest, meta)


def train_members(
    spark: SparkSession,
    folder: str,
    kind: str,
    path: str,
    members: tuple[str, ...],
    primary: boosting.GBTParams = boosting.PRIMARY,
    secondary: boosting.GBTParams = boosting.SECONDARY,
    forest_trees: int = 200,
    refit: bool = False,
) -> DataFrame:
    """Train and save the named members of a bundle; returns the rows they were trained and measured on."""
    with compiled_expressions(spark):
        feats = _training_features(spark, folder, kind, path, refit)
    jobs = {
        "gbt_primary": lambda: _train_classifier(spark, feats, kind, path, "gbt_primary", primary, "w_bal"),
        "gbt_secondary": lambda: _train_classifier(spark, feats, kind, path, "gbt_secondary", secondary, "w_pos"),
        bundle_io.ANOMALY: lambda: _train_forest(spark, feats, kind, path, forest_trees),
    }
    ship_package(spark)
    # Members do not depend on each other: their many small Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for done in [pool.submit(jobs[name]) for name in members]:
            done.result()
    return feats


def train_bundle(
    spark: SparkSession,
    folder: str,
    kind: str,
    path: str,
    primary: boosting.GBTParams = boosting.PRIMARY,
    secondary: boosting.GBTParams = boosting.SECONDARY,
    forest_trees: int = 200,
) -> DataFrame:
    """Train, calibrate, evaluate and save all members; appends a record of the run to `<path>/runs`."""
    started = time.time()
    feats = train_members(spark, folder, kind, path, bundle_io.MEMBERS, primary, secondary, forest_trees, refit=True)
    b = bundle_io.load(spark, path)
    test = feats.filter(F.col("split") == "test")
    for name, clf in b.classifiers.items():
        test = _scored(test, clf.model, name, clf.calibration)
    both = _metrics(test.withColumn("_mean", (F.col("gbt_primary_prob") + F.col("gbt_secondary_prob")) / 2), "_mean")
    metas = {**{name: clf.meta for name, clf in b.classifiers.items()}, bundle_io.ANOMALY: b.forest_meta, "ensemble": both}
    results = [(name, m["test_rows"], m["roc_auc"], m["average_precision"]) for name, m in metas.items()]
    labelled = feats.agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("fraud_rate")).first()
    parameters = {
        "gbt_primary": primary.__dict__,
        "gbt_secondary": secondary.__dict__,
        bundle_io.ANOMALY: {"trees": forest_trees, "sample_size": 256, "contamination": 0.02},
    }
    settings = {"seed": SEED, "split": "0.64, 0.16, 0.2"} | {f"{member}.{k}": v for member, values in parameters.items() for k, v in values.items()}
    record = {
        "run_id": str(uuid.uuid4()),
        "started_at": started,
        "kind": kind,
        "folder": folder,
        "bundle": path,
        "rows": labelled["rows"],
        "fraud_rate": labelled["fraud_rate"],
        "features": b.state.names,
        "raw_inputs": [*(f"v{i}" for i in range(1, 29)), "time", "amount"] if kind == "card" else None,
        "parameters": parameters,
        "settings": {k: str(v) for k, v in settings.items()},
        "metrics": {m: {"test_rows": t, "roc_auc": a, "average_precision": p} for m, t, a, p in results},
        "seed": SEED,
        "duration_seconds": time.time() - started,
    }
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("append").text(f"{path}/runs")
    return spark.createDataFrame(results, "model string, test_rows bigint, roc_auc double, average_precision double")


def default_bundle_path(spark: SparkSession, folder: str, kind: str = "card") -> str:
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "bundles", f"{kind}-{digest}")


def ensure_bundle(
    spark: SparkSession, folder: str, kind: str = "card", path: str | None = None, members: tuple[str, ...] = bundle_io.MEMBERS
) -> bundle_io.Bundle:
    """Load the named members of a folder's bundle, training those first that it does not hold yet."""
    target = path or default_bundle_path(spark, folder, kind)
    missing = tuple(m for m in members if not bundle_io.exists(spark, f"{target}/{m}/metadata"))
    if missing:
        train_members(spark, folder, kind, target, missing)
    return bundle_io.load(spark, target, members)


def train_card_ensemble(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    """Train the card bundle (always retrains) and report test-split quality per model."""
    return train_bundle(spark, folder, "card", bundle or default_bundle_path(spark, folder, "card"))


def train_merchant_ensemble(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    return train_bundle(spark, folder, "merchant", bundle or default_bundle_path(spark, folder, "merchant"))


def _classifier_summary(spark: SparkSession, folder: str, name: str, bundle: str | None) -> DataFrame:
    b = ensure_bundle(spark, folder, "card", bundle, (name,))
    m = b.classifiers[name].meta
    raw = m["raw_metrics"]
    return spark.createDataFrame(
        [(int(m["trees"]), raw["test_rows"], raw["roc_auc"], raw["average_precision"])],
        "trees int, test_rows bigint, roc_auc double, average_precision double",
    )


def train_gbt_primary(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    return _classifier_summary(spark, folder, "gbt_primary", bundle)


def train_gbt_secondary(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    return _classifier_summary(spark, folder, "gbt_secondary", bundle)


def gbt_early_stopping(spark: SparkSession, folder: str, bundle: str | None = None, model: str = "gbt_primary") -> DataFrame:
    b = ensure_bundle(spark, folder, "card", bundle, (model,))
    m = b.classifiers[model].meta
    rows = [(int(r), a, int(r) == int(m["trees"])) for r, a in m["history"]]
    return spark.createDataFrame(rows, "round int, validation_auc double, best boolean")


def train_isolation_forest(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    b = ensure_bundle(spark, folder, "card", bundle, (bundle_io.ANOMALY,))
    m = b.forest_meta
    return spark.createDataFrame(
        [(int(m["trees"]), int(m["sample_size"]), float(m["offset"]), float(m["contamination"]))],
        "trees int, sample_size int, offset double, contamination double",
    )


# ---------------------------------------------------------------- scoring


def model_scores(b: bundle_io.Bundle, df: DataFrame) -> DataFrame:
    """Add `features` and per-member columns: `<model>_prob` (calibrated), `anomaly`, `iso_s`."""
    out = featurize.assemble(df, b.state)
    for name, clf in b.classifiers.items():
        out = _scored(out, clf.model, name, clf.calibration)
    if b.forest is not None:
        out = out.withColumn("iso_s", isolation.isolation_score_column(b.forest)).withColumn(
            "anomaly", isolation.anomaly_probability(F.col("iso_s"), b.forest.offset)
        )
    for name, model in b.added.items():
        scored = model.transform(out).withColumn(f"{name}_prob", vector_to_array("probability")[1])
        out = scored.select(*out.columns, f"{name}_prob")
    return out


def member_columns(b: bundle_io.Bundle) -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for name in DEFAULT_WEIGHTS:
        if name in b.classifiers:
            cols[name] = F.col(f"{name}_prob")
        elif name == bundle_io.ANOMALY and b.forest is not None:
            cols[name] = F.col("anomaly")
    return cols | {name: F.col(f"{name}_prob") for name in b.added}


def scores_map(members: dict[str, Column]) -> Column:
    pairs = [x for k, c in members.items() for x in (F.lit(k), c)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")


def predict_fraud_probability(spark: SparkSession, folder: str, model: str = "gbt_primary", bundle: str | None = None) -> DataFrame:
    if model not in bundle_io.CLASSIFIERS:
        raise ValueError(f"unknown classifier {model!r}")
    b = ensure_bundle(spark, folder, "card", bundle, (model,))
    rows = cards.valid_rows(read_table(spark, folder, "card_txns"))
    scored = model_scores(bundle_io.Bundle(b.path, b.state, {model: b.classifiers[model]}), rows)
    p = F.col(f"{model}_prob")
    return scored.select("transaction_id", p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def calibrate_scores(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    b = ensure_bundle(spark, folder, "card", bundle, ("gbt_primary",))
    test = split_rows(spark, folder, "card").filter(F.col("split") == "test")
    one = bundle_io.Bundle(b.path, b.state, {"gbt_primary": b.classifiers["gbt_primary"]})
    scored = model_scores(one, test)
    return scored.select(
        "transaction_id", F.col("label").cast("int").alias("label"), F.col("gbt_primary_raw").alias("raw_score"),
        F.col("gbt_primary_prob").alias("calibrated"),
    )


def anomaly_scores(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    b = ensure_bundle(spark, folder, "card", bundle, (bundle_io.ANOMALY,))
    rows = cards.valid_rows(read_table(spark, folder, "card_txns"))
    scored = model_scores(bundle_io.Bundle(b.path, b.state, {}, b.forest, b.forest_meta), rows)
    return scored.select("transaction_id", F.col("anomaly").alias("anomaly_score"), (F.col("iso_s") > F.lit(b.forest.offset)).alias("is_anomaly"))


def score_card_transactions(spark: SparkSession, folder: str, model: str = "ensemble", bundle: str | None = None) -> DataFrame:
    """Score valid card rows with the rules, the model blend or the hybrid of both."""
    if model not in SCORERS:
        raise ValueError(f"unknown scorer {model!r}; expected one of {SCORERS}")
    rows = cards.valid_rows(read_table(spark, folder, "card_txns"))
    if model == "rule_based":
        score = rules.rule_score()
        out = rows.select("transaction_id", score.alias("score"))
    else:
        b = ensure_bundle(spark, folder, "card", bundle)
        scored = model_scores(b, rows)
        ml, _ = weighted_blend(member_columns(b), DEFAULT_WEIGHTS)
        if model == "ml_service":
            score = ml
        else:
            r = rules.rule_score()
            num = F.lit(HYBRID_RULE_WEIGHT) * r + F.when(ml.isNotNull(), F.lit(HYBRID_MODEL_WEIGHT) * ml).otherwise(F.lit(0.0))
            den = F.lit(HYBRID_RULE_WEIGHT) + F.when(ml.isNotNull(), F.lit(HYBRID_MODEL_WEIGHT)).otherwise(F.lit(0.0))
            score = num / den
        out = scored.select("transaction_id", score.alias("score"))
    return out.select(
        "transaction_id", F.lit(model).alias("model"), "score", (F.col("score") > 0.5).cast("int").alias("prediction"),
        F.col("score").alias("probability"),
    )


# ---------------------------------------------------------------- explanations


def shap_column(b: bundle_io.Bundle, name: str = "gbt_primary") -> Column:
    """Log-odds TreeSHAP contributions of a classifier, in feature order (pandas UDF)."""
    ens = b.classifiers[name].ensemble

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def shap(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        leaves = leaf_rules(ens)  # once for all batches of a task
        for features in batches:
            if len(features) == 0:
                yield pd.Series([], dtype=object)
                continue
            phi = 2.0 * tree_shap(leaves, np.stack(features.to_numpy()))  # MLlib probability is sigmoid(2 * margin)
            yield pd.Series(list(phi))

    return shap(vector_to_array("features"))


def contributions_column(b: bundle_io.Bundle, name: str = "gbt_primary") -> Column:
    """(feature, scaled value, |contribution|, contribution) for every feature, strongest first."""
    names = F.array(*[F.lit(n) for n in b.state.names])
    values = vector_to_array("features")
    entries = F.transform(
        F.arrays_zip(names.alias("n"), values.alias("x"), shap_column(b, name).alias("c")),
        lambda e: F.struct(
            e["n"].alias("feature"), e["x"].alias("value"), F.abs(e["c"]).alias("importance"), e["c"].alias("contribution")
        ),
    )
    return contrib.top_contributions(entries, len(b.state.names))


def shap_explanations(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    ship_package(spark)
    b = ensure_bundle(spark, folder, "card", bundle, ("gbt_primary",))
    rows = cards.valid_rows(read_table(spark, folder, "card_txns"))
    feats = featurize.assemble(rows, b.state)
    ev = 2.0 * expected_value(b.classifiers["gbt_primary"].ensemble)
    return feats.select("transaction_id", F.lit(ev).alias("expected_value"), contributions_column(b).alias("contributions"))


def explain_transactions(spark: SparkSession, folder: str, top_n: int = 8, bundle: str | None = None, use_models: bool = True) -> DataFrame:
    """Explain with the primary classifier, else the secondary, else the rules (one choice per run).

    A given bundle is taken as it is; without one, the folder's own is used and trained if need be.
    """
    rows = cards.valid_rows(read_table(spark, folder, "card_txns"))
    b = None
    if use_models:
        b = bundle_io.load(spark, bundle) if bundle else ensure_bundle(spark, folder, members=("gbt_primary",))
    explainer = next((n for n in bundle_io.CLASSIFIERS if b is not None and n in b.classifiers), "rule_based")
    if explainer == "rule_based":
        contribs = rules.rule_explanation()
        base = rows
    else:
        base = featurize.assemble(rows, b.state)
        contribs = contributions_column(b, explainer)
    return base.select(
        "transaction_id",
        F.lit(explainer).alias("explainer"),
        contrib.top_contributions(contribs, top_n).cast(CONTRIBUTION_TYPE).alias("contributions"),
    )


def feature_importance(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    b = ensure_bundle(spark, folder, "card", bundle, ("gbt_primary",))
    counts, gains = split_importance(b.classifiers["gbt_primary"].ensemble)
    total = float(gains.sum())
    rows = [(n, int(c), float(g / total) if total > 0 else 0.0) for n, c, g in zip(b.state.names, counts, gains)]
    return spark.createDataFrame(rows, "feature string, split_count bigint, gain_importance double")


def top_features(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    imp = feature_importance(spark, folder, bundle)
    top = imp.orderBy(F.col("gain_importance").desc(), F.col("feature").asc()).limit(10)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("gain_importance").desc(), F.col("feature").asc())  # ten rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "gain_importance")


def train_logistic(spark: SparkSession, folder: str, bundle: str) -> dict:
    """Fit a class-balanced logistic regression on a bundle's scaled card features and add it to the bundle; returns its test quality."""
    from pyspark.ml.classification import LogisticRegression

    with compiled_expressions(spark):
        feats = _training_features(spark, folder, "card", bundle, refit=False)
    fit = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w_bal", maxIter=200, regParam=1e-4).fit
    model = fit(feats.filter(F.col("split") == "train"))
    test = model.transform(feats.filter(F.col("split") == "test"))
    meta = _metrics(test.withColumn("_score", vector_to_array("probability")[1]), "_score")
    bundle_io.save_added(spark, bundle, LOGISTIC, model, {"kind": "card", "feature_count": model.numFeatures, **meta})
    return meta


def logistic_baseline(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    """Train the logistic regression, save it as a further member of the card bundle, and report its test quality."""
    meta = train_logistic(spark, folder, bundle or default_bundle_path(spark, folder))
    return spark.createDataFrame([tuple(meta.values())], "test_rows bigint, roc_auc double, average_precision double")


def score_with_added_model(
    spark: SparkSession, folder: str, weights: dict[str, float] | None = None, bundle: str | None = None, added: tuple[str, ...] = (LOGISTIC,)
) -> DataFrame:
    """Score card rows with the bundle's members and those added to it by name.

    The logistic regression is trained first if it is asked for and missing. Unlisted
    classifiers weigh 1, an unlisted isolation forest 0.
    """
    ship_package(spark)
    path = ensure_bundle(spark, folder, "card", bundle).path
    if LOGISTIC in added and not bundle_io.exists(spark, f"{path}/{LOGISTIC}/metadata"):
        train_logistic(spark, folder, path)
    b = bundle_io.load(spark, path, (*bundle_io.MEMBERS, *added))
    if missing := set(added) - set(b.added):
        raise ValueError(f"no saved models named {sorted(missing)}")
    members = member_columns(b)
    score, _ = weighted_blend(members, ADDED_WEIGHTS if weights is None else weights)
    scored = model_scores(b, cards.valid_rows(read_table(spark, folder, "card_txns")))
    return scored.select("transaction_id", scores_map(members).alias("model_scores"), score.alias("fraud_score"), (score > 0.5).cast("int").alias("prediction"))


def training_run_history(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    """All recorded training runs of the card bundle; one is made if there is none."""
    path = bundle or default_bundle_path(spark, folder)
    if not bundle_io.exists(spark, f"{path}/runs"):
        train_bundle(spark, folder, "card", path)
    record = F.from_json(
        "value",
        "run_id string, started_at double, duration_seconds double, rows long, fraud_rate double, raw_inputs array<string>, "
        "settings map<string,string>, metrics map<string,struct<roc_auc: double>>",
    )
    runs = spark.read.text(f"{path}/runs").select(record.alias("run")).select("run.*")
    return runs.select(
        "run_id", F.timestamp_seconds("started_at").alias("started_at"), "duration_seconds", F.col("rows").alias("num_samples"), "fraud_rate",
        F.col("raw_inputs").alias("feature_columns"), F.col("settings").alias("parameters"), F.transform_values("metrics", lambda _, m: m["roc_auc"]).alias("test_auc"),
    )


# ---------------------------------------------------------------- decisions


def decide(b: bundle_io.Bundle, rows: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Blend, explain, apply the policy and narrate; `rows` must be valid card rows, with their account fields if there are no `accounts`."""
    scored = model_scores(b, rows)
    members = member_columns(b)
    fraud, _ = weighted_blend(members, DEFAULT_WEIGHTS)
    scored = scored.withColumn("model_scores", scores_map(members)).withColumn("fraud_score", fraud)
    if "gbt_primary" in b.classifiers:
        scored = scored.withColumn("contributions", contributions_column(b).cast(CONTRIBUTION_TYPE))
    else:
        scored = scored.withColumn("contributions", rules.rule_explanation().cast(CONTRIBUTION_TYPE))
    anomaly = F.col("anomaly") if b.forest is not None else F.lit(0.0)
    decided = cards.apply_policy(scored if accounts is None else cards.attach_accounts(scored, accounts), anomaly=anomaly)
    return decided.withColumn(
        "narrative",
        contrib.narrative(F.col("transaction_id"), F.col("action"), F.col("risk_tier"), F.col("reason_codes"), F.col("contributions"), F.col("fraud_score")),
    )


DECISION_COLUMNS = [
    "transaction_id", "fraud_score", "model_scores", "action", "risk_tier", "reason_codes", "credit_limit_current",
    "credit_limit_recommended", "adjustment_pct", "contributions", "narrative",
]


def log_rows(decided: DataFrame, *more: str) -> DataFrame:
    """Decision-log rows with the id from the source position, and the columns `more`."""
    return decided.select(
        F.col("position").alias("id"),
        "transaction_id",
        "created_at",
        "amount",
        "fraud_score",
        "action",
        "risk_tier",
        "reason_codes",
        "model_scores",
        "credit_limit_current",
        "credit_limit_recommended",
        *more,
    )


def decide_card_transactions(
    spark: SparkSession, folder: str, bundle: str | None = None, log_path: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Batch decisions for valid card rows; invalid rows are quarantined; every decision is logged once, however often the job runs."""
    ship_package(spark)
    b = ensure_bundle(spark, folder, "card", bundle)
    txns = read_with_position(spark, folder, "card_txns", keep_source=True)
    valid, invalid = cards.split_valid(txns)
    cards.write_quarantine(invalid, quarantine or work_path(spark, "quarantine", "card_txns", fresh=True))
    decided = decide(b, valid, read_table(spark, folder, "accounts")).withColumn("created_at", cards.decision_time())
    decided = decided.select(*DECISION_COLUMNS, "created_at", "amount", "source_file", "source_row")
    decided = _materialise(decided, work_path(spark, "decisions", fresh=True))
    store = DecisionStore(spark, log_path or work_path(spark, "decision_log", hashlib.sha1(folder.encode()).hexdigest()[:12]))
    store.append(store.not_logged(decided).withColumn("is_actual_fraud", F.lit(None).cast("boolean")))
    return decided.select(*DECISION_COLUMNS)


def backfill_decision_log(
    spark: SparkSession, folder: str, as_of: str = "2024-02-01 00:00:00", bundle: str | None = None, target: str | None = None
) -> DataFrame:
    """Decide labelled history into the log; recent reviews stay pending, older ones get the analyst verdict."""
    ship_package(spark)
    b = ensure_bundle(spark, folder, "card", bundle)
    as_of_s = F.unix_micros(F.to_timestamp(F.lit(as_of + "Z"), "yyyy-MM-dd HH:mm:ssX")) / F.lit(1e6)
    txns = read_with_position(spark, folder, "card_txns")
    rows = cards.valid_rows(txns).filter(F.col("class").isNotNull() & F.col("timestamp").isNotNull()).filter(
        F.unix_micros("timestamp") / F.lit(1e6) < as_of_s
    )
    decided = decide(b, rows, read_table(spark, folder, "accounts")).withColumn("created_at", cards.decision_time())
    base = _materialise(log_rows(decided, "class"), work_path(spark, "decisions", fresh=True))  # scored once for both tables
    review = F.col("action") == "step_up_review"
    pending = review & (F.col("created_at") > as_of_s - F.lit(2 * 86400.0))
    out = base.select(
        "*",
        F.when(pending, F.lit(None).cast("boolean")).otherwise(F.col("class") == 1).alias("is_actual_fraud"),
        F.when(review & ~pending, F.when(F.col("class") == 1, F.lit("decline")).otherwise(F.lit("approve"))).alias("analyst_verdict"),
        F.when(review & ~pending, F.col("created_at") + F.lit(3600.0)).alias("resolved_at"),
    ).drop("class")
    root = target or work_path(spark, "backfill", hashlib.sha1(folder.encode()).hexdigest()[:12])
    out.drop("analyst_verdict", "resolved_at").write.mode("overwrite").parquet(f"{root}/decisions")
    out.filter(F.col("analyst_verdict").isNotNull()).select(
        F.col("id").alias("resolution_seq"), F.col("id").alias("case_id"), F.col("analyst_verdict").alias("verdict"),
        "is_actual_fraud", "resolved_at",
    ).write.mode("overwrite").parquet(f"{root}/resolutions")
    decisions = spark.read.parquet(f"{root}/decisions")
    res = spark.read.parquet(f"{root}/resolutions").select(F.col("case_id").alias("id"), F.col("verdict").alias("analyst_verdict"), "resolved_at")
    return decisions.join(res, "id", "left").select(
        "id", "transaction_id", "created_at", "amount", "fraud_score", "action", "risk_tier", "reason_codes", "model_scores",
        "credit_limit_current", "credit_limit_recommended", "is_actual_fraud", "analyst_verdict", "resolved_at",
    )


def answer_decision_requests(
    spark: SparkSession, folder: str, bundle: str | None = None, log_path: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The answer to every raw decision request: status 200 and the decision, or 400 and the field at fault.

    Rejected requests go to the quarantine. Decisions are logged once, also if the job runs again.
    """
    ship_package(spark)
    b = ensure_bundle(spark, folder, "card", bundle)
    requests = ingest_decision_requests(spark, folder, quarantine)
    received = read_table(spark, folder, "payloads").select("request_id", (F.unix_micros("received_at") / F.lit(1e6)).alias("created_at"))
    accepted = requests.where("status = 'accepted'").join(received, "request_id").select("*", *[F.col("v")[i].alias(c) for i, c in enumerate(V_COLS)])
    decided = decide(b, accepted, None).select("request_id", "created_at", "amount", *DECISION_COLUMNS)
    decided = _materialise(decided, work_path(spark, "answers", fresh=True))

    store = DecisionStore(spark, log_path or work_path(spark, "request_log", hashlib.sha1(folder.encode()).hexdigest()[:12]))
    # Request ids can be larger than the rows of a file, so each range of them counts as a file of its own.
    number = F.shiftright("request_id", ROWS_PER_FILE.bit_length() - 1)
    source = {"source_file": F.concat(F.lit("requests-"), number.cast("string")), "source_row": F.pmod("request_id", F.lit(ROWS_PER_FILE))}
    sourced = decided.withColumns(source | {"is_actual_fraud": F.lit(None).cast("boolean")})
    store.append(store.not_logged(sourced))
    columns = [c for c in DECISION_COLUMNS if c not in ("adjustment_pct", "contributions")]
    answers = decided.select("request_id", F.lit(200).alias("status"), F.lit(None).cast("string").alias("error_field"), *columns)
    rejected = requests.where("status = 'rejected'").select("request_id", F.lit(400).alias("status"), "error_field")
    return answers.unionByName(rejected, allowMissingColumns=True)


def screen_merchant_transactions(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    """Score each merchant transaction with the saved merchant models and list the fraud patterns that it matches."""
    ship_package(spark)
    b = ensure_bundle(spark, folder, "merchant", bundle)
    rows = read_table(spark, folder, "merchant_txns").dropDuplicates(["transaction_id"])
    bursts = velocity.velocity_flags(rows).select(F.col("transaction_id").alias("_id"), F.col("velocity").alias("_velocity"))
    members = member_columns(b)
    score, _ = weighted_blend(members, DEFAULT_WEIGHTS)
    flags = {"velocity": F.coalesce("_velocity", F.lit(False))} | features.pattern_columns()
    patterns = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))
    scored = model_scores(b, rows).join(bursts, F.col("transaction_id") == F.col("_id"), "left")
    return scored.select("transaction_id", "user_id", scores_map(members).alias("model_scores"), score.alias("fraud_score"), (score > 0.5).cast("int").alias("prediction"), patterns.alias("patterns"))
