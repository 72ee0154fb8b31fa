"""Decision-log jobs and evaluation metrics against reference SQL, plus small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, odd_dir, rows_equal, sf_dir
from txrisk.operators import evaluation as ev
from txrisk.operators import reports
from txrisk.plans import log_jobs

FOLDERS = [sf_dir("sf0.01"), odd_dir()]


@pytest.mark.parametrize("name", sorted(log_jobs.ORACLE_SQL))
@pytest.mark.parametrize("folder", FOLDERS)
def test_log_jobs_match_reference_sql(spark, name, folder):
    got = getattr(log_jobs, name)(spark, folder).collect()
    want = duck(log_jobs.ORACLE_SQL[name], folder, ["decision_log", "resolutions", "card_txns", "accounts"])
    rows_equal(got, want, places=9)


def _log(spark, rows):
    return spark.createDataFrame(
        rows,
        "id bigint, transaction_id string, created_at double, amount double, fraud_score double, action string, "
        "risk_tier string, reason_codes string, model_scores string, credit_limit_current double, "
        "credit_limit_recommended double, is_actual_fraud boolean",
    )


def test_three_row_log_reports(spark):
    log = _log(
        spark,
        [
            (1, "txn_approved", 1.0, 50.0, 0.1, "approve", "low", '["WITHIN_POLICY"]', "{}", 5000.0, 5000.0, False),
            (2, "txn_declined", 2.0, 4000.0, 0.9, "decline", "high", '["HIGH_FRAUD_SCORE"]', "{}", 5000.0, 3500.0, True),
            (3, "txn_pending_review", 3.0, 800.0, 0.6, "step_up_review", "medium", '["ELEVATED_FRAUD_SCORE"]', "{}", 5000.0, 5000.0, None),
        ],
    )
    funnel = {r.action: (r.pct_of_volume, r.funnel_order) for r in reports.approval_funnel(log).collect()}
    assert funnel == {"approve": (33.33, 1), "step_up_review": (33.33, 2), "decline": (33.33, 3)}
    lab = log.withColumn("label", F.col("is_actual_fraud"))
    dec = {r.score_decile: (r.transaction_count, r.fraud_rate_pct) for r in reports.score_decile_summary(lab).collect()}
    assert dec == {1: (1, 0.0), 9: (1, 100.0)}
    loss = {r.score_decile: r.confirmed_fraud_amount for r in reports.loss_by_decile(lab).collect()}
    assert loss == {1: 0.0, 9: 4000.0}
    for r in reports.threshold_tradeoff(lab).collect():
        assert (r.would_decline_count, r.fraud_caught, r.false_declines) == (1, 1, 0)


def _drift_log(spark, baseline_score, recent_score, as_of=1_700_000_000.0):
    rows = []
    i = 0
    for start, score in ((as_of - 2 * 604800, baseline_score), (as_of - 604800, recent_score)):
        for k in range(20):
            i += 1
            rows.append((i, f"t{i}", start + 60.0 * k, 10.0, score, "approve", "low", "[]", "{}", 1.0, 1.0, None))
    return _log(spark, rows)


def test_drift_cases(spark):
    same = reports.score_drift(spark, _drift_log(spark, 0.1, 0.1), 1_700_000_000.0).first()
    assert (same.psi, same.interpretation) == (0.0, "stable")
    shifted = reports.score_drift(spark, _drift_log(spark, 0.05, 0.95), 1_700_000_000.0).first()
    assert (shifted.psi, shifted.interpretation) == (18.4188, "significant_shift")
    empty = reports.score_drift(spark, _drift_log(spark, 0.1, 0.1).limit(0), 1_700_000_000.0).first()
    assert (empty.psi, empty.interpretation, empty.baseline_count) == (0.0, "insufficient_data", 0)
    shares = reports.drift_decile_shares(spark, _drift_log(spark, 0.1, 0.1).limit(0), 1_700_000_000.0).collect()
    assert len(shares) == 10 and all(r.baseline_pct == 0.0 for r in shares)


def test_auc_laws_with_ties(spark):
    rows = [(0.1, False), (0.4, True), (0.4, False), (0.8, True), (0.8, True), (0.2, False), (0.9, False)]
    df = spark.createDataFrame(rows, "score double, label boolean")
    auc = ev.roc_auc(df).first()
    pairs = [(p, n) for p, lp in rows for n, ln in rows if lp and not ln]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    assert abs(auc.roc_auc - brute) < 1e-12 and (auc.positives, auc.negatives) == (3, 4)
    neg = ev.roc_auc(df.withColumn("score", -F.col("score"))).first().roc_auc
    assert abs(neg - (1 - brute)) < 1e-12
    one_class = ev.roc_auc(df.filter("label")).first()
    assert one_class.roc_auc is None


def test_classification_report_rows(spark):
    df = spark.createDataFrame([(0.9, True), (0.2, True), (0.7, False), (0.1, False), (0.3, False)], "score double, label boolean")
    rep = {r.name: r for r in ev.classification_report(df).collect()}
    assert rep["1"].precision == 0.5 and rep["1"].recall == 0.5 and rep["1"].support == 2
    assert abs(rep["0"].recall - 2 / 3) < 1e-12
    assert rep["accuracy"].precision == 0.6 and rep["accuracy"].support == 5


def test_named_reports_equal_the_dataframe_jobs(spark):
    from txrisk.plans import report_jobs

    folder = sf_dir("sf0.01")
    pairs = {
        "approval_funnel": log_jobs.approval_funnel,
        "loss_rate_by_score_decile": log_jobs.loss_by_decile,
        "threshold_tradeoff": log_jobs.threshold_tradeoff,
    }
    for name, job in pairs.items():
        rows_equal(report_jobs.run_report(spark, folder, name).collect(), job(spark, folder).collect())
    aging = report_jobs.run_report(spark, folder, "review_queue_aging").collect()
    assert [r.id for r in aging] == [r.id for r in sorted(log_jobs.review_queue_aging(spark, folder).collect(), key=lambda r: r.queue_position)]
    with pytest.raises(ValueError):
        report_jobs.run_named_reports(spark, folder, "no_such_report")
    every = report_jobs.run_named_reports(spark, folder)
    assert {r.report for r in every.select("report").distinct().collect()} == set(report_jobs.REPORTS)


def test_null_score_has_no_bucket(spark):
    from pyspark.sql import functions as F

    from txrisk.functions.numeric import score_bucket

    rows = spark.createDataFrame([(None,), (0.3,), (1.0,)], "s double").select(score_bucket(F.col("s")).alias("b")).collect()
    assert [r.b for r in rows] == [None, 3, 9]


def test_day_of_live_counts_is_utc_in_any_session(spark):
    from txrisk.streaming.reports import daily_counts

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        log = spark.createDataFrame([(1706731200.0, "approve", 1.0, 0.2)], "created_at double, action string, amount double, fraud_score double")
        assert [str(r.day) for r in daily_counts(log).collect()] == ["2024-01-31"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
