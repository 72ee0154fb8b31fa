"""Card-row operators: rules, policy, narratives, validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, odd_dir, rows_equal, sf_dir
from txrisk.operators import cards
from txrisk.plans import card_jobs
from txrisk.schemas import CARD_SCHEMA, V_COLS


def _card_rows(spark, rows):
    """Build card rows from (id, time, amount, {v_index: value}, class, account_id)."""
    out = []
    for tid, time, amount, vs, cls, acc in rows:
        v = [0.0] * 28
        for k, x in (vs or {}).items():
            v[k - 1] = x
        out.append((tid, time, *v, amount, cls, None, acc))
    return spark.createDataFrame(out, CARD_SCHEMA)


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), sf_dir("sf0.01"), odd_dir()])
def test_flagship_funnel_matches_reference_sql(spark, folder):
    got = card_jobs.rule_decision_funnel(spark, folder).collect()
    want = duck(cards.RULE_DECISION_FUNNEL_SQL, folder, ["card_txns", "accounts"])
    rows_equal(got, want)


def test_rule_score_examples_and_float_order(spark):
    df = _card_rows(
        spark,
        [
            ("a", 43200.0, 50.0, {}, 0, None),
            ("b", 43200.0, 60000.0, {}, 0, None),
            ("c", 7200.0, 50.0, {}, 0, None),
            # 0.3 + 0.2 + three components: 0.7999999999999999 in doubles
            ("d", 7200.0, 20000.0, {1: 4.0, 2: -5.0, 3: 3.5}, 0, None),
            ("e", 43200.0, 50.0, {1: float("nan"), 2: 3.0}, 0, None),
        ],
    )
    got = {r.transaction_id: (r.rule_score, r.prediction) for r in cards.rule_scores(df).collect()}
    assert got["a"] == (0.0, 0)
    assert got["b"] == (0.7, 1)
    assert got["c"] == (0.2, 0)
    assert got["d"] == (0.3 + 0.2 + 0.1 + 0.1 + 0.1, 1)
    assert got["d"][0] == 0.7999999999999999
    assert got["e"] == (0.0, 0)


def test_rule_explanation_lists_fired_rules_in_order(spark):
    df = _card_rows(spark, [("x", 7200.0, 60000.0, {}, 0, None), ("y", 43200.0, 5.0, {4: 9.0, 14: -7.0}, 0, None)])
    got = {r.transaction_id: r.contributions for r in cards.rule_explanations(df).collect()}
    assert [(c.feature, c.value, c.contribution) for c in got["x"]] == [("amount_high", 60000.0, 0.3), ("unusual_time", 2.0, 0.2)]
    assert [(c.feature, c.value, c.contribution) for c in got["y"]] == [("pca_anomalies", 2.0, 0.2)]


def test_validation_checks_amount_first(spark):
    df = _card_rows(
        spark,
        [
            ("ok", 1000.0, 100.0, {}, 0, None),
            ("zero", 0.0, 0.0, {}, 0, None),
            ("neg_amount", 1000.0, -1.0, {}, 0, None),
            ("neg_time", -1.0, 100.0, {}, 0, None),
            ("both", float("nan"), None, {}, 0, None),
        ],
    )
    got = {r.transaction_id: (r.is_valid, r.error_field) for r in cards.validate(df).collect()}
    assert got == {
        "ok": (True, None),
        "zero": (True, None),
        "neg_amount": (False, "amount"),
        "neg_time": (False, "time"),
        "both": (False, "amount"),
    }


POLICY_CASES = [
    # score, amount, limit, balance, delinquent, anomaly, action, reasons, new limit
    (0.10, 50, 5000, 1000, 0, 0.0, "approve", ["WITHIN_POLICY"], 5000),
    (0.95, 50, 5000, 1000, 0, 0.0, "decline", ["HIGH_FRAUD_SCORE"], 3500),
    (0.60, 50, 5000, 1000, 0, 0.0, "step_up_review", ["ELEVATED_FRAUD_SCORE"], 5000),
    (0.35, 100, 5000, 1000, 0, 0.0, "approve", ["WITHIN_POLICY"], 5000),
    (0.35, 5000, 5000, 1000, 0, 0.0, "step_up_review", ["LARGE_TRANSACTION_AMOUNT", "ELEVATED_FRAUD_SCORE"], 5000),
    (0.75, 50, 5000, 1000, 0, 0.0, "step_up_review", ["ELEVATED_FRAUD_SCORE"], 5000),
    (0.75, 50, 5000, 1000, 2, 0.0, "decline", ["RECENT_DELINQUENCY", "HIGH_FRAUD_SCORE"], 3500),
    (0.10, 50, 5000, 1000, 0, 0.9, "approve", ["ANOMALY_DETECTED"], 5000),
    (0.05, 50, 1000, 900, 0, 0.0, "approve", ["HIGH_UTILIZATION"], 1150),
    (0.90, 50, 0, 0, 0, 0.0, "decline", ["HIGH_FRAUD_SCORE"], 0),
    # 0.45 - 0.15 is 0.30000000000000004 in doubles, so 0.3 stays approved
    (0.30, 3000, 5000, 1000, 0, 0.0, "approve", ["LARGE_TRANSACTION_AMOUNT"], 5000),
]


def test_policy_cases(spark):
    rows = [(float(s), float(a), float(lim), float(b), int(d), float(an)) for s, a, lim, b, d, an, *_ in POLICY_CASES]
    df = spark.createDataFrame(
        rows, "fraud_score double, amount double, credit_limit double, current_balance double, delinquent_payments_count int, anomaly double"
    ).withColumn("i", F.monotonically_increasing_id())
    out = cards.apply_policy(df, anomaly=F.col("anomaly")).orderBy("i").collect()
    for r, case in zip(out, POLICY_CASES):
        assert (r.action, list(r.reason_codes), r.credit_limit_recommended) == (case[6], case[7], float(case[8])), case


def test_attach_accounts_keeps_every_row(spark):
    folder = odd_dir()
    out = card_jobs.attach_accounts(spark, folder)
    n = spark.read.parquet(f"{folder}/card_txns.parquet").count()
    assert out.count() == n
    assert out.filter(~F.col("account_found") & (F.col("credit_limit") != 0)).count() == 0


def test_v_columns_listed_in_order():
    assert V_COLS[0] == "v1" and V_COLS[-1] == "v28" and len(V_COLS) == 28
