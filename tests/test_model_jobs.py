"""Model jobs end to end on a bundle trained with a small tree budget.

The budget only shortens the test; the production settings are the defaults
of `train_bundle`.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from txrisk.models import boosting, bundle as bundle_io
from txrisk.operators import cards, features, velocity
from txrisk.plans import model_jobs
from txrisk.sources.tables import read_table

FOLDER = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def bundle_path(spark):
    path = tempfile.mkdtemp(prefix="bundle-")
    small = dict(max_trees=12, first_budget=12, patience=4)
    model_jobs.train_bundle(
        spark, FOLDER, "card", path,
        primary=boosting.GBTParams(max_depth=4, feature_fraction=0.9, **small),
        secondary=boosting.GBTParams(max_depth=6, feature_fraction=0.8, **small),
        forest_trees=40,
    )
    return path


def test_bundle_reloads_to_equal_scores(spark, bundle_path):
    a = model_jobs.predict_fraud_probability(spark, FOLDER, bundle=bundle_path).collect()
    b = model_jobs.predict_fraud_probability(spark, FOLDER, bundle=bundle_path).collect()
    assert [r.probability for r in a] == [r.probability for r in b]
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in a)
    rows = cards.valid_rows(read_table(spark, FOLDER, "card_txns"))
    bund = bundle_io.load(spark, bundle_path)
    one = model_jobs.model_scores(bund, rows.repartition(7)).select("transaction_id", "amount", "gbt_primary_prob").collect()
    two = model_jobs.model_scores(bund, rows.coalesce(1)).select("transaction_id", "amount", "gbt_primary_prob").collect()
    assert sorted(map(repr, one)) == sorted(map(repr, two))


def test_shap_adds_up_to_the_margin(spark, bundle_path):
    bund = bundle_io.load(spark, bundle_path)
    rows = cards.valid_rows(read_table(spark, FOLDER, "card_txns")).limit(200)
    feats = model_jobs.featurize.assemble(rows, bund.state)
    scored = boosting.model_log_odds(bund.classifiers["gbt_primary"].model, feats)
    out = scored.select("raw_margin", model_jobs.contributions_column(bund).alias("c")).collect()
    ev = 2.0 * model_jobs.expected_value(bund.classifiers["gbt_primary"].ensemble)
    for r in out:
        assert abs(ev + sum(e.contribution for e in r.c) - r.raw_margin) < 1e-6
        mags = [e.importance for e in r.c]
        assert mags == sorted(mags, reverse=True) and len(r.c) == 49


def test_scorers(spark, bundle_path):
    with pytest.raises(ValueError):
        model_jobs.score_card_transactions(spark, FOLDER, model="nope")
    rules = model_jobs.score_card_transactions(spark, FOLDER, model="rule_based").collect()
    want = cards.rule_scores(read_table(spark, FOLDER, "card_txns")).collect()
    assert sorted(r.score for r in rules) == sorted(r.rule_score for r in want)
    hybrid = model_jobs.score_card_transactions(spark, FOLDER, bundle=bundle_path).collect()
    assert len(hybrid) == len(rules) and all(0.0 <= r.score <= 1.0 for r in hybrid)
    ex = model_jobs.explain_transactions(spark, FOLDER, bundle=bundle_path).first()
    assert ex.explainer == "gbt_primary" and len(ex.contributions) == 8


def _blend(scores):
    w = {"gbt_primary": 0.4, "gbt_secondary": 0.4, "isolation_forest": 0.2}
    return sum(w[k] * v for k, v in scores.items()) / sum(w[k] for k in scores)


def test_backfill_rules(spark, bundle_path):
    out = model_jobs.backfill_decision_log(spark, FOLDER, bundle=bundle_path, target=tempfile.mkdtemp(prefix="backfill-"))
    rows = out.collect()
    assert len({r.id for r in rows}) == len(rows)
    as_of = 1706745600.0
    for r in rows:
        pending = r.action == "step_up_review" and r.created_at > as_of - 2 * 86400
        if pending:
            assert r.is_actual_fraud is None and r.analyst_verdict is None
        elif r.action == "step_up_review":
            assert r.analyst_verdict == ("decline" if r.is_actual_fraud else "approve") and abs(r.resolved_at - r.created_at - 3600) < 1e-6
        else:
            assert r.analyst_verdict is None and r.is_actual_fraud is not None


def test_catalog_and_early_stopping_rows(spark, bundle_path):
    dirs = [f"{bundle_path}/{n}" for n in ("gbt_primary", "gbt_secondary", "isolation_forest")]
    cat = {r.model: r for r in bundle_io.catalog(spark, dirs + [f"{bundle_path}/missing"]).collect()}
    assert set(cat) == {"gbt_primary", "gbt_secondary", "isolation_forest"} and all(r.ready for r in cat.values())
    hist = model_jobs.gbt_early_stopping(spark, FOLDER, bundle=bundle_path).collect()
    best = [r for r in hist if r.best]
    assert len(best) == 1 and best[0].validation_auc == max(r.validation_auc for r in hist)
    imp = model_jobs.feature_importance(spark, FOLDER, bundle=bundle_path).collect()
    assert len(imp) == 49 and abs(sum(r.gain_importance for r in imp) - 1.0) < 1e-9
    assert np.all([r.gain_importance == 0 for r in imp if r.split_count == 0])


def made_up_decisions(rows):
    """Every row declined, without models."""
    return rows.withColumns({
        "fraud_score": F.lit(0.9), "action": F.lit("decline"), "risk_tier": F.lit("high"), "reason_codes": F.array(F.lit("high_fraud_score")),
        "model_scores": F.create_map(F.lit("gbt_primary"), F.lit(0.9)), "credit_limit_current": F.lit(1000.0), "credit_limit_recommended": F.lit(500.0),
        "is_actual_fraud": F.lit(None).cast("boolean"),
    })


def test_anomaly_scores_and_top_features(spark, bundle_path):
    found = model_jobs.anomaly_scores(spark, FOLDER, bundle_path).collect()
    rows = cards.valid_rows(read_table(spark, FOLDER, "card_txns")).count()
    assert len(found) == rows and all(0 < r.anomaly_score < 1 for r in found)
    flagged = [r.anomaly_score for r in found if r.is_anomaly]
    assert 0.005 < len(flagged) / rows < 0.05 and min(flagged) >= max(r.anomaly_score for r in found if not r.is_anomaly)
    top = model_jobs.top_features(spark, FOLDER, bundle_path).collect()
    ranked = sorted(model_jobs.feature_importance(spark, FOLDER, bundle_path).collect(), key=lambda r: (-r.gain_importance, r.feature))
    assert [(r["rank"], r.feature, r.gain_importance) for r in top] == [(i, r.feature, r.gain_importance) for i, r in enumerate(ranked[:10], 1)]


def test_explanations_fall_back_to_the_next_explainer(spark, bundle_path, tmp_path):
    assert model_jobs.explain_transactions(spark, FOLDER, use_models=False).first().explainer == "rule_based"
    bund, only = bundle_io.load(spark, bundle_path), str(tmp_path / "only-secondary")
    bundle_io.save_state(spark, only, bund.state)
    bundle_io.save_classifier(spark, only, "gbt_secondary", bund.classifiers["gbt_secondary"].model, bund.classifiers["gbt_secondary"].meta)
    assert model_jobs.explain_transactions(spark, FOLDER, bundle=only).first().explainer == "gbt_secondary"


def test_added_member_joins_the_blend_by_name(spark, bundle_path):
    found = model_jobs.score_with_added_model(spark, FOLDER, bundle=bundle_path).collect()
    for r in found[:500]:
        assert set(r.model_scores) == {"gbt_primary", "gbt_secondary", "isolation_forest", "logistic"} and all(0 <= x <= 1 for x in r.model_scores.values())
        assert abs(r.fraud_score - sum(model_jobs.ADDED_WEIGHTS[k] * x for k, x in r.model_scores.items())) < 1e-12
        assert r.prediction == int(r.fraud_score > 0.5)
    before = model_jobs.predict_fraud_probability(spark, FOLDER, bundle=bundle_path).collect()
    assert sorted((str(r.transaction_id), r.probability) for r in before) == sorted((str(r.transaction_id), r.model_scores["gbt_primary"]) for r in found)
    without = model_jobs.score_with_added_model(spark, FOLDER, {"logistic": 0.0}, bundle_path).first()
    assert abs(without.fraud_score - (without.model_scores["gbt_primary"] + without.model_scores["gbt_secondary"]) / 2) < 1e-12
    with pytest.raises(ValueError):
        model_jobs.score_with_added_model(spark, FOLDER, bundle=bundle_path, added=("unknown",))
    quality = model_jobs.logistic_baseline(spark, FOLDER, bundle_path).first()
    assert quality.roc_auc >= 0.8 and quality.test_rows > 0


def test_every_training_run_is_listed(spark, bundle_path):
    (run,) = model_jobs.training_run_history(spark, FOLDER, bundle_path).collect()
    rows = cards.valid_rows(read_table(spark, FOLDER, "card_txns")).where("class is not null")
    assert run.num_samples == rows.count() and abs(run.fraud_rate - rows.agg(F.avg("class")).first()[0]) < 1e-12
    assert set(run.test_auc) == {"gbt_primary", "gbt_secondary", "isolation_forest", "ensemble"} and len(run.feature_columns) == 30
    assert run.parameters["seed"] == "42" and run.parameters["gbt_primary.max_trees"] == "12" and run.duration_seconds > 0


def test_merchant_models_take_values_they_have_not_seen(spark, tmp_path):
    small = dict(max_trees=6, first_budget=6, patience=3)
    primary, secondary = (boosting.GBTParams(max_depth=d, feature_fraction=0.9, **small) for d in (4, 6))
    path = str(tmp_path / "merchant")
    found = model_jobs.train_bundle(spark, FOLDER, "merchant", path, primary, secondary, forest_trees=20).collect()
    assert {r.model for r in found} == {"gbt_primary", "gbt_secondary", "isolation_forest", "ensemble"}
    assert all(r.roc_auc > 0.6 for r in found if r.model != "isolation_forest")
    bund = bundle_io.load(spark, path)
    assert set(bund.state.category_sizes) == {"merchant", "card_type", "location_country", "device_type"}
    rows = read_table(spark, FOLDER, "merchant_txns").limit(50)
    new = rows.withColumn("merchant", F.lit("made-up merchant")).withColumn("location_country", F.lit(None).cast("string"))
    scored = model_jobs.model_scores(bund, rows.unionByName(new)).select("gbt_primary_prob", "anomaly").collect()
    assert len(scored) == 100 and all(0 <= r.gbt_primary_prob <= 1 and 0 < r.anomaly < 1 for r in scored)

    screened = {r.transaction_id: r for r in model_jobs.screen_merchant_transactions(spark, FOLDER, path).collect()}
    txns = read_table(spark, FOLDER, "merchant_txns")
    assert len(screened) == txns.select("transaction_id").distinct().count()
    flags = {r.transaction_id: r for r in features.pattern_flags(txns).collect()}
    bursts = {r.transaction_id for r in velocity.velocity_flags(txns).collect() if r.velocity}
    for i, r in screened.items():
        assert r.patterns == ["velocity"] * (i in bursts) + [p for p in ("amount", "time", "merchant") if flags[i][f"{p}_anomaly"]]
        assert abs(r.fraud_score - _blend(r.model_scores)) < 1e-12 and r.prediction == int(r.fraud_score > 0.5)
