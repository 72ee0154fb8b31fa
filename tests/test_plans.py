"""Plan shape: pruned scans, no Python evaluation in row-level jobs, no cartesian products."""

from __future__ import annotations

import pytest

from tests.conftest import sf_dir
from txrisk.plans import card_jobs, feature_jobs, log_jobs, monitoring_jobs

FOLDER = sf_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        card_jobs.rule_scores,
        card_jobs.credit_policy_decisions,
        card_jobs.decision_narratives,
        log_jobs.approval_funnel,
        log_jobs.threshold_tradeoff,
        log_jobs.score_drift,
        monitoring_jobs.request_rate,
        feature_jobs.card_derived_features,
    ],
)
def test_no_python_and_no_cartesian(spark, job):
    plan = _plan(job(spark, FOLDER))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(log_jobs.approval_funnel(spark, FOLDER))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(read_schema)
    assert "model_scores" not in text and "reason_codes" not in text


def test_histogram_range_filter_reaches_the_scan(spark):
    plan = _plan(log_jobs.score_histogram(spark, FOLDER))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
