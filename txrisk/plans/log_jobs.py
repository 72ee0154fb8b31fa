"""Jobs over the decision log and analyst resolutions, each a function of (spark, folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.blend import DEFAULT_WEIGHTS, ANOMALY_MEMBERS, map_blend, scores_map, weighted_blend
from txrisk.operators import decision_log as dl
from txrisk.operators import evaluation as ev
from txrisk.operators import reports
from txrisk.session import work_path
from txrisk.sources.decision_store import decisions_between
from txrisk.sources.tables import read_table

# Default evaluation time for the log reports: 2024-02-01 00:00:00 UTC.
DEFAULT_AS_OF = 1706745600.0
# Default histogram range: January 2024 (UTC), half-open.
DEFAULT_RANGE = (1704067200.0, 1706745600.0)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "decision_log")


def _two_weeks(spark: SparkSession, folder: str, as_of: float) -> DataFrame:
    """The decisions that drift compares: those of the last week and of the one before."""
    return decisions_between(spark, folder, as_of - 14 * 86400, as_of)


def _res(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "resolutions")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return dl.current_labels(_log(spark, folder), _res(spark, folder))


def _logged_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """(score, label) of log rows whose logged outcome is known."""
    return _log(spark, folder).filter(F.col("is_actual_fraud").isNotNull()).select(
        F.col("fraud_score").alias("score"), F.col("is_actual_fraud").alias("label")
    )


def decode_decision_log(spark: SparkSession, folder: str) -> DataFrame:
    return dl.decode(_log(spark, folder))


def apply_case_resolutions(spark: SparkSession, folder: str, as_of: float = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Merge verdicts into the current state, write it as a table, and return it.

    Rejected resolutions are set aside with their reason. The state table is
    overwritten as a whole, so re-running with the same inputs is idempotent.
    """
    log, res = _log(spark, folder), _res(spark, folder)
    base = target or work_path(spark, "case_state", hashlib.sha1(folder.encode()).hexdigest()[:12])
    dl.rejected_resolutions(res, log).write.mode("overwrite").parquet(f"{base}/rejected_resolutions")
    dl.apply_resolutions(log, res, as_of).write.mode("overwrite").parquet(f"{base}/current")
    return spark.read.parquet(f"{base}/current")


def rejected_resolutions(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    out = dl.rejected_resolutions(_res(spark, folder), _log(spark, folder))
    path = quarantine or work_path(spark, "quarantine", "resolutions", fresh=True)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def verdict_labels(spark: SparkSession, folder: str) -> DataFrame:
    return dl.verdict_labels(_res(spark, folder))


def pending_cases(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return dl.pending_cases(_log(spark, folder), _res(spark, folder), n)


def review_queue_aging(spark: SparkSession, folder: str, as_of: float = DEFAULT_AS_OF) -> DataFrame:
    return dl.review_queue_aging(_log(spark, folder), _res(spark, folder), as_of)


def approval_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approval_funnel(_log(spark, folder))


def score_decile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_decile_summary(_labelled(spark, folder))


def loss_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loss_by_decile(_labelled(spark, folder))


def threshold_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.threshold_tradeoff(_labelled(spark, folder))


def score_histogram(spark: SparkSession, folder: str, start: float = DEFAULT_RANGE[0], end: float = DEFAULT_RANGE[1]) -> DataFrame:
    return reports.score_histogram(decisions_between(spark, folder, start, end), start, end)


def score_drift(spark: SparkSession, folder: str, as_of: float = DEFAULT_AS_OF) -> DataFrame:
    return reports.score_drift(spark, _two_weeks(spark, folder, as_of), as_of)


def drift_decile_shares(spark: SparkSession, folder: str, as_of: float = DEFAULT_AS_OF) -> DataFrame:
    return reports.drift_decile_shares(spark, _two_weeks(spark, folder, as_of), as_of)


def decision_log_summary(spark: SparkSession, folder: str, as_of: float = DEFAULT_AS_OF) -> DataFrame:
    log = _log(spark, folder)
    return reports.decision_log_summary(spark, log, dl.current_labels(log, _res(spark, folder)), as_of)


def model_drift_by_member(spark: SparkSession, folder: str, as_of: float = DEFAULT_AS_OF) -> DataFrame:
    """Population Stability Index of each member's stored scores, last week against the week before."""
    return reports.member_drift(spark, _two_weeks(spark, folder, as_of), [*DEFAULT_WEIGHTS], as_of)


def policy_change_impact(spark: SparkSession, folder: str, review_bar: float = 0.40, decline_bar: float = 0.75) -> DataFrame:
    """Replay the log under proposed score bars: what would move between approve, review and decline."""
    return reports.policy_change_impact(_log(spark, folder), _res(spark, folder), review_bar, decline_bar)


def account_risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions, declines, open reviews and confirmed fraud money of each account, next to its credit limit."""
    cards, accounts = read_table(spark, folder, "card_txns"), read_table(spark, folder, "accounts")
    return reports.account_risk_rollup(_log(spark, folder), _res(spark, folder), cards, accounts)


def model_blend(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    m = scores_map(F.col("model_scores"))
    score, cnt = weighted_blend({k: F.try_element_at(m, F.lit(k)) for k in DEFAULT_WEIGHTS}, DEFAULT_WEIGHTS)
    return log.select("id", score.alias("blended_score"), cnt.alias("member_count"))


def custom_scorer_blend(
    spark: SparkSession,
    folder: str,
    weights: dict[str, float] | None = None,
    anomaly_members: tuple[str, ...] = ANOMALY_MEMBERS,
) -> DataFrame:
    w = DEFAULT_WEIGHTS if weights is None else weights
    return _log(spark, folder).select("id", map_blend(scores_map(F.col("model_scores")), w, anomaly_members).alias("score"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(_logged_outcomes(spark, folder))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return ev.average_precision(_logged_outcomes(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(_logged_outcomes(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classification_report(_logged_outcomes(spark, folder))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.pr_curve(_logged_outcomes(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_curve(_logged_outcomes(spark, folder))


def anomaly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination, mean and outcome AUC of the stored anomaly scores."""
    log = _log(spark, folder)
    a = F.try_element_at(scores_map(F.col("model_scores")), F.lit("isolation_forest"))
    scored = log.select(a.alias("score"), F.col("is_actual_fraud").alias("label")).filter(
        F.col("score").isNotNull() & ~F.isnan("score")
    )
    head = scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg((F.col("score") > 0.5).cast("double")).alias("contamination"),
        F.avg("score").alias("mean_score"),
    )
    auc = ev.roc_auc(scored.filter(F.col("label").isNotNull())).select("roc_auc")
    return head.crossJoin(auc)  # both sides are single aggregate rows


def ensemble_metrics(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder).filter(F.col("is_actual_fraud").isNotNull())
    m = scores_map(F.col("model_scores"))
    p, q = F.try_element_at(m, F.lit("gbt_primary")), F.try_element_at(m, F.lit("gbt_secondary"))
    rows = log.select(((p + q) / 2).alias("score"), F.col("is_actual_fraud").alias("label")).filter(
        F.col("score").isNotNull() & ~F.isnan("score")
    )
    return ev.auc_and_ap(rows)


# Reference SQL (DuckDB dialect) for the log jobs, used by tests. Parameters
# are the defaults above.
_LABELLED_CTE = """
last_label AS (
  SELECT case_id AS id, arg_max(is_actual_fraud, resolution_seq) AS lbl
  FROM resolutions
  WHERE verdict IN ('approve', 'decline') AND is_actual_fraud IS NOT NULL
  GROUP BY case_id
), labelled AS (
  SELECT d.*, coalesce(l.lbl, d.is_actual_fraud) AS label,
         floor(least(d.fraud_score * 10.0::DOUBLE, 9.0::DOUBLE))::INT AS score_decile
  FROM decision_log d LEFT JOIN last_label l USING (id)
)"""

APPROVAL_FUNNEL_SQL = """
SELECT action,
  CASE action WHEN 'approve' THEN 1 WHEN 'step_up_review' THEN 2 WHEN 'decline' THEN 3 ELSE 4 END AS funnel_order,
  count(*) AS transaction_count,
  round(count(*) * 100.0::DOUBLE / (SELECT count(*) FROM decision_log), 2) AS pct_of_volume,
  round(sum(amount::DECIMAL(38,10)), 2)::DOUBLE AS total_amount,
  round(avg(fraud_score), 4) AS avg_fraud_score
FROM decision_log GROUP BY action
"""

SCORE_DECILE_SUMMARY_SQL = f"""
WITH {_LABELLED_CTE}
SELECT score_decile, count(*) AS transaction_count, count(*) FILTER (WHERE label) AS confirmed_fraud_count,
  round(count(*) FILTER (WHERE label) * 100.0::DOUBLE / count(*), 2) AS fraud_rate_pct
FROM labelled WHERE label IS NOT NULL GROUP BY score_decile
"""

LOSS_BY_DECILE_SQL = f"""
WITH {_LABELLED_CTE}
SELECT score_decile, count(*) AS transaction_count, count(*) FILTER (WHERE label) AS confirmed_fraud_count,
  round(count(*) FILTER (WHERE label) * 100.0::DOUBLE / count(*), 2) AS fraud_rate_pct,
  round(sum(amount::DECIMAL(38,10)), 2)::DOUBLE AS total_amount,
  round(coalesce(sum(CASE WHEN label THEN amount::DECIMAL(38,10) END), 0), 2)::DOUBLE AS confirmed_fraud_amount
FROM labelled WHERE label IS NOT NULL GROUP BY score_decile
"""

THRESHOLD_TRADEOFF_SQL = f"""
WITH {_LABELLED_CTE}, t(threshold) AS (
  VALUES (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE), (0.6::DOUBLE), (0.7::DOUBLE), (0.8::DOUBLE), (0.9::DOUBLE)
)
SELECT threshold,
  count(*) FILTER (WHERE fraud_score >= threshold) AS would_decline_count,
  count(*) FILTER (WHERE fraud_score >= threshold AND label) AS fraud_caught,
  count(*) FILTER (WHERE fraud_score < threshold AND label) AS fraud_missed,
  count(*) FILTER (WHERE fraud_score >= threshold AND NOT label) AS false_declines,
  round(coalesce(sum(amount::DECIMAL(38,10)) FILTER (WHERE fraud_score >= threshold AND NOT label), 0), 2)::DOUBLE
    AS false_decline_amount
FROM t JOIN labelled ON labelled.label IS NOT NULL
GROUP BY threshold
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT floor(least(fraud_score * 10.0::DOUBLE, 9.0::DOUBLE))::INT AS score_decile, count(*) AS transaction_count
FROM decision_log WHERE created_at >= {DEFAULT_RANGE[0]} AND created_at < {DEFAULT_RANGE[1]}
GROUP BY 1
"""

_DRIFT_CTE = f"""
spine AS (SELECT range::INT AS score_decile FROM range(10)),
w AS (
  SELECT floor(least(fraud_score * 10.0::DOUBLE, 9.0::DOUBLE))::INT AS score_decile,
    CASE WHEN created_at >= {DEFAULT_AS_OF} - 604800 AND created_at < {DEFAULT_AS_OF} THEN 'r'
         WHEN created_at >= {DEFAULT_AS_OF} - 1209600 AND created_at < {DEFAULT_AS_OF} - 604800 THEN 'b' END AS win
  FROM decision_log
), c AS (
  SELECT s.score_decile,
    (SELECT count(*) FROM w WHERE w.win = 'b' AND w.score_decile = s.score_decile) AS b,
    (SELECT count(*) FROM w WHERE w.win = 'r' AND w.score_decile = s.score_decile) AS r
  FROM spine s
), t AS (SELECT *, sum(b) OVER () AS tb, sum(r) OVER () AS tr FROM c)"""

DRIFT_DECILE_SHARES_SQL = f"""
WITH {_DRIFT_CTE}
SELECT score_decile,
  CASE WHEN tb > 0 THEN round(b * 100.0::DOUBLE / tb, 2) ELSE 0.0 END AS baseline_pct,
  CASE WHEN tr > 0 THEN round(r * 100.0::DOUBLE / tr, 2) ELSE 0.0 END AS recent_pct
FROM t
"""

SCORE_DRIFT_SQL = f"""
WITH {_DRIFT_CTE}, p AS (
  SELECT sum((greatest(CASE WHEN tr > 0 THEN r / tr ELSE 0 END, 0.0001) - greatest(CASE WHEN tb > 0 THEN b / tb ELSE 0 END, 0.0001))
         * ln(greatest(CASE WHEN tr > 0 THEN r / tr ELSE 0 END, 0.0001) / greatest(CASE WHEN tb > 0 THEN b / tb ELSE 0 END, 0.0001))) AS psi,
    max(tb)::BIGINT AS baseline_count, max(tr)::BIGINT AS recent_count
  FROM t
)
SELECT round(psi, 4) AS psi,
  CASE WHEN baseline_count = 0 OR recent_count = 0 THEN 'insufficient_data'
       WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' ELSE 'significant_shift' END AS interpretation,
  baseline_count, recent_count
FROM p
"""

PENDING_CASES_SQL = """
SELECT id, transaction_id, created_at, amount, fraud_score,
  reason_codes::JSON::VARCHAR[] AS reason_codes, model_scores::JSON::MAP(VARCHAR, DOUBLE) AS model_scores
FROM decision_log d
WHERE action = 'step_up_review'
  AND NOT EXISTS (SELECT 1 FROM resolutions r WHERE r.case_id = d.id AND r.verdict IN ('approve', 'decline'))
ORDER BY created_at DESC, id ASC LIMIT 50
"""

REVIEW_QUEUE_AGING_SQL = f"""
SELECT id, transaction_id, row_number() OVER (ORDER BY created_at, id) AS queue_position,
  round(({DEFAULT_AS_OF} - created_at) / 3600.0, 1) AS hours_pending, amount, fraud_score, reason_codes
FROM decision_log d
WHERE action = 'step_up_review'
  AND NOT EXISTS (SELECT 1 FROM resolutions r WHERE r.case_id = d.id AND r.verdict IN ('approve', 'decline'))
"""

REJECTED_RESOLUTIONS_SQL = """
SELECT resolution_seq, case_id, verdict,
  CASE WHEN verdict IS NULL OR verdict NOT IN ('approve', 'decline') THEN 'invalid_verdict' ELSE 'unknown_case' END AS reason
FROM resolutions r
WHERE verdict IS NULL OR verdict NOT IN ('approve', 'decline')
   OR NOT EXISTS (SELECT 1 FROM decision_log d WHERE d.id = r.case_id)
"""

VERDICT_LABELS_SQL = """
SELECT resolution_seq, case_id, verdict, verdict = 'decline' AS derived_label, is_actual_fraud AS sent_label,
  coalesce(is_actual_fraud, verdict = 'decline') AS label
FROM resolutions WHERE verdict IN ('approve', 'decline')
"""

APPLY_CASE_RESOLUTIONS_SQL = f"""
WITH acc AS (SELECT * FROM resolutions WHERE verdict IN ('approve', 'decline')),
lastv AS (SELECT case_id AS id, arg_max(verdict, resolution_seq) AS v, arg_max_null(resolved_at, resolution_seq) AS ra
          FROM acc GROUP BY case_id),
lastl AS (SELECT case_id AS id, arg_max(is_actual_fraud, resolution_seq) AS l
          FROM acc WHERE is_actual_fraud IS NOT NULL GROUP BY case_id)
SELECT d.id, d.action, v AS analyst_verdict,
  CASE WHEN v IS NOT NULL THEN coalesce(ra, {DEFAULT_AS_OF}) END AS resolved_at,
  coalesce(l, d.is_actual_fraud) AS is_actual_fraud,
  d.action = 'step_up_review' AND v IS NULL AS pending
FROM decision_log d LEFT JOIN lastv USING (id) LEFT JOIN lastl USING (id)
"""

MODEL_BLEND_SQL = """
WITH m AS (
  SELECT id, TRY_CAST(model_scores::JSON->>'gbt_primary' AS DOUBLE) AS a,
    TRY_CAST(model_scores::JSON->>'gbt_secondary' AS DOUBLE) AS b,
    TRY_CAST(model_scores::JSON->>'isolation_forest' AS DOUBLE) AS c
  FROM decision_log
)
SELECT id,
  (coalesce(0.4::DOUBLE * a, 0) + coalesce(0.4::DOUBLE * b, 0) + coalesce(0.2::DOUBLE * c, 0))
    / nullif((CASE WHEN a IS NOT NULL THEN 0.4::DOUBLE ELSE 0 END) + (CASE WHEN b IS NOT NULL THEN 0.4::DOUBLE ELSE 0 END)
             + (CASE WHEN c IS NOT NULL THEN 0.2::DOUBLE ELSE 0 END), 0) AS blended_score,
  ((a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT) AS member_count
FROM m
"""

_OUTCOME_CTE = """
o AS (SELECT fraud_score AS s, is_actual_fraud AS y FROM decision_log WHERE is_actual_fraud IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM o GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)"""

ROC_AUC_SQL = f"""
WITH {_OUTCOME_CTE}
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + 0.5 * pos)) / (max(P) * max(N)) END AS roc_auc,
  coalesce(max(P), 0)::BIGINT AS positives, coalesce(max(N), 0)::BIGINT AS negatives
FROM c
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_OUTCOME_CTE}
SELECT CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision FROM c
"""

CONFUSION_MATRIX_SQL = """
SELECT count(*) FILTER (WHERE NOT is_actual_fraud AND NOT fraud_score > 0.5) AS tn,
  count(*) FILTER (WHERE NOT is_actual_fraud AND fraud_score > 0.5) AS fp,
  count(*) FILTER (WHERE is_actual_fraud AND NOT fraud_score > 0.5) AS fn,
  count(*) FILTER (WHERE is_actual_fraud AND fraud_score > 0.5) AS tp
FROM decision_log WHERE is_actual_fraud IS NOT NULL
"""

PR_CURVE_SQL = f"""
WITH {_OUTCOME_CTE}
SELECT s AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P ELSE 1.0 END AS recall FROM c
UNION ALL SELECT NULL, 1.0, 0.0
"""

ROC_CURVE_SQL = f"""
WITH {_OUTCOME_CTE}, k AS (SELECT *, row_number() OVER (ORDER BY s DESC) AS k, count(*) OVER () AS m FROM c),
n AS (SELECT *, lag(tp) OVER (ORDER BY k) AS tp0, lead(tp) OVER (ORDER BY k) AS tp2,
             lag(fp) OVER (ORDER BY k) AS fp0, lead(fp) OVER (ORDER BY k) AS fp2 FROM k)
SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT s, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM n
WHERE NOT (k > 1 AND k < m AND fp0 - 2 * fp + fp2 = 0 AND tp0 - 2 * tp + tp2 = 0)
"""

ENSEMBLE_METRICS_SQL = """
WITH o AS (
  SELECT (TRY_CAST(model_scores::JSON->>'gbt_primary' AS DOUBLE) + TRY_CAST(model_scores::JSON->>'gbt_secondary' AS DOUBLE)) / 2 AS s,
         is_actual_fraud AS y
  FROM decision_log WHERE is_actual_fraud IS NOT NULL
), o2 AS (SELECT * FROM o WHERE s IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM o2 GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)
SELECT (SELECT count(*) FROM o2) AS rows_used,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + 0.5 * pos)) / (max(P) * max(N)) END AS roc_auc,
  CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision
FROM c
"""

MODEL_DRIFT_BY_MEMBER_SQL = """
WITH members AS (SELECT unnest(['gbt_primary', 'gbt_secondary', 'isolation_forest']) AS member),
v AS (SELECT member, created_at >= 1706745600 - 604800 AS recent, try_cast(json_extract(model_scores, '$.' || member) AS DOUBLE) AS x
      FROM decision_log, members WHERE created_at >= 1706745600 - 1209600 AND created_at < 1706745600),
c AS (SELECT member, d, count(x) FILTER (WHERE recent AND floor(least(x * 10, 9)) = d) AS r, count(x) FILTER (WHERE NOT recent AND floor(least(x * 10, 9)) = d) AS b
      FROM v, range(10) AS s(d) WHERE x BETWEEN 0 AND 1 GROUP BY ALL),
s AS (SELECT *, sum(r) OVER (PARTITION BY member) AS nr, sum(b) OVER (PARTITION BY member) AS nb FROM c),
p AS (SELECT member, nb, nr, greatest(coalesce(r / nullif(nr, 0), 0), 0.0001) AS sr, greatest(coalesce(b / nullif(nb, 0), 0), 0.0001) AS sb FROM s),
t AS (SELECT member, sum((sr - sb) * ln(sr / sb)) AS psi, any_value(nb) AS nb, any_value(nr) AS nr FROM p GROUP BY member)
SELECT member, round(coalesce(psi, 0), 4) AS psi,
  CASE WHEN coalesce(nb, 0) = 0 OR coalesce(nr, 0) = 0 THEN 'insufficient_data' WHEN psi < 0.1 THEN 'stable'
       WHEN psi < 0.25 THEN 'moderate_shift' ELSE 'significant_shift' END AS interpretation,
  coalesce(nb, 0)::BIGINT AS baseline_count, coalesce(nr, 0)::BIGINT AS recent_count
FROM members LEFT JOIN t USING (member)
"""

POLICY_CHANGE_IMPACT_SQL = f"""
WITH {_LABELLED_CTE},
d AS (SELECT *, CASE WHEN amount >= 3000 THEN 0.15::DOUBLE ELSE 0::DOUBLE END AS large,
      CASE WHEN list_contains(from_json(reason_codes, '["VARCHAR"]'), 'RECENT_DELINQUENCY') THEN 0.15::DOUBLE ELSE 0::DOUBLE END AS late FROM labelled)
SELECT action AS current_action,
  CASE WHEN fraud_score >= 0.75::DOUBLE - late THEN 'decline' WHEN fraud_score >= 0.4::DOUBLE - large - late THEN 'step_up_review' ELSE 'approve' END AS proposed_action,
  count(*) AS decision_count, round(sum(amount::DECIMAL(38, 10)), 2)::DOUBLE AS total_amount,
  count(*) FILTER (WHERE label) AS known_fraud_count, count(*) FILTER (WHERE NOT label) AS known_good_count,
  round(coalesce(sum(amount::DECIMAL(38, 10)) FILTER (WHERE label), 0), 2)::DOUBLE AS known_fraud_amount
FROM d GROUP BY 1, 2
"""

ACCOUNT_RISK_ROLLUP_SQL = """
WITH owner AS (SELECT transaction_id, min(account_id) AS account_id FROM card_txns WHERE account_id IS NOT NULL AND transaction_id IS NOT NULL
               GROUP BY transaction_id HAVING count(DISTINCT account_id) = 1),
verdict AS (SELECT DISTINCT case_id AS id FROM resolutions WHERE verdict IN ('approve', 'decline')),
label AS (SELECT case_id AS id, arg_max(is_actual_fraud, resolution_seq) AS label FROM resolutions
          WHERE verdict IN ('approve', 'decline') AND is_actual_fraud IS NOT NULL GROUP BY case_id)
SELECT o.account_id, any_value(a.credit_limit) AS credit_limit, count(*) AS decision_count, count(*) FILTER (WHERE d.action = 'decline') AS decline_count,
  count(*) FILTER (WHERE d.action = 'step_up_review' AND v.id IS NULL) AS pending_count,
  round(coalesce(sum(d.amount::DECIMAL(38, 10)) FILTER (WHERE coalesce(l.label, d.is_actual_fraud)), 0), 2)::DOUBLE AS confirmed_fraud_amount
FROM decision_log d LEFT JOIN owner o USING (transaction_id) LEFT JOIN verdict v ON v.id = d.id LEFT JOIN label l ON l.id = d.id
LEFT JOIN accounts a ON a.account_id = o.account_id
GROUP BY o.account_id
"""

ORACLE_SQL = {
    "model_drift_by_member": MODEL_DRIFT_BY_MEMBER_SQL,
    "account_risk_rollup": ACCOUNT_RISK_ROLLUP_SQL,
    "policy_change_impact": POLICY_CHANGE_IMPACT_SQL,
    "approval_funnel": APPROVAL_FUNNEL_SQL,
    "score_decile_summary": SCORE_DECILE_SUMMARY_SQL,
    "loss_by_decile": LOSS_BY_DECILE_SQL,
    "threshold_tradeoff": THRESHOLD_TRADEOFF_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "drift_decile_shares": DRIFT_DECILE_SHARES_SQL,
    "score_drift": SCORE_DRIFT_SQL,
    "pending_cases": PENDING_CASES_SQL,
    "review_queue_aging": REVIEW_QUEUE_AGING_SQL,
    "rejected_resolutions": REJECTED_RESOLUTIONS_SQL,
    "verdict_labels": VERDICT_LABELS_SQL,
    "apply_case_resolutions": APPLY_CASE_RESOLUTIONS_SQL,
    "model_blend": MODEL_BLEND_SQL,
    "roc_auc": ROC_AUC_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "pr_curve": PR_CURVE_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "ensemble_metrics": ENSEMBLE_METRICS_SQL,
}
