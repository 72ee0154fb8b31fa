"""Jobs against plain Python over the same rows."""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter
from datetime import datetime, timezone

import pytest

from tests.conftest import _norm, odd_dir, sf_dir
from txrisk.operators import features
from txrisk.plans import card_jobs, feature_jobs, log_jobs
from txrisk.schemas import V_COLS
from txrisk.sources.tables import read_table

pytestmark = pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])


def same(found, want):
    assert Counter(repr(_norm(tuple(r))) for r in found) == Counter(repr(_norm(tuple(r))) for r in want)


def zero(x):
    return 0.0 if x is None else x


def test_card_inputs(spark, folder):
    rows = read_table(spark, folder, "card_txns").collect()
    same(card_jobs.normalize_card_fields(spark, folder).collect(), [(r.transaction_id or "", zero(r.time), [zero(r[c]) for c in V_COLS], zero(r.amount)) for r in rows])
    labelled = [r for r in rows if r["class"] is not None]
    vs = {id(r): [r[c] for c in V_COLS] for r in labelled}
    same(card_jobs.card_feature_projection(spark, folder).collect(), [(r.transaction_id, [*vs[id(r)], r.time, r.amount], [r.time, *vs[id(r)], r.amount], r["class"]) for r in labelled])
    fraud = sum(r["class"] == 1 for r in labelled)
    same(card_jobs.class_balance(spark, folder).collect(), [(len(labelled), fraud, sum(r["class"] == 0 for r in labelled), fraud / len(labelled))])


def test_merchant_features(spark, folder):
    def features_of(r):
        h, d, a = 2 * math.pi * r.hour / 24, 2 * math.pi * r.day_of_week / 7, r.amount
        return (
            r.transaction_id, math.log1p(a), math.sqrt(a), a / (r.avg_amount + 1), a / (r.max_amount + 1), math.sin(h), math.cos(h), math.sin(d), math.cos(d),
            r.hour < 6 or r.hour > 22, 9 <= r.hour <= 17, a * r.hour, a if r.is_weekend else 0.0, r.avg_amount * r.hour, r.previous_transactions / 100,
        )

    same(feature_jobs.merchant_derived_features(spark, folder).collect(), map(features_of, read_table(spark, folder, "merchant_txns").collect()))


def test_card_matrix_and_scaling(spark, folder):
    def usable(x):
        return x is not None and not math.isnan(x) and x >= 0

    rows = [r for r in read_table(spark, folder, "card_txns").collect() if usable(r.amount) and usable(r.time)]
    amounts = sorted(r.amount for r in rows)
    first = {a: i for i, a in reversed([*enumerate(amounts)])}
    ties, mean, spread = Counter(amounts), statistics.fmean(amounts), statistics.stdev(amounts)

    def features_of(r):
        vs = [x for c in V_COLS if (x := r[c]) is not None and not math.isnan(x)]
        hour, day = r.time / 3600 % 24, r.time / 86400
        total = sum(vs)
        average = total / len(vs) if vs else 0.0
        angles = [2 * math.pi * hour / 24, 2 * math.pi * day / 7]
        values = [
            *(r[c] for c in V_COLS), r.time, r.amount, math.log1p(r.amount), math.sqrt(r.amount), (first[r.amount] + (ties[r.amount] + 1) / 2) / len(rows), hour, day,
            math.sin(angles[0]), math.cos(angles[0]), math.sin(angles[1]), math.cos(angles[1]), float(hour < 6 or hour > 22), float(9 <= hour <= 17),
            total, average, statistics.stdev(vs) if len(vs) > 1 else 0.0, max(vs, default=0.0), min(vs, default=0.0), r.amount * total, r.amount * average, (r.amount - mean) / spread,
        ]
        return [0.0 if x is None or math.isnan(x) else x for x in values]

    def in_order(pairs):
        return sorted(((str(i), *values) for i, values in pairs), key=lambda x: [x[0], *(round(v, 5) for v in x[1:])])

    want = in_order((r.transaction_id, features_of(r)) for r in rows)
    matrix = in_order(feature_jobs.card_feature_matrix(spark, folder).collect())
    assert len(matrix) == len(want) and len(matrix[0]) == 1 + len(features.CARD_FEATURES)
    for got, expected in zip(matrix, want, strict=True):
        assert got[0] == expected[0] and got[1:] == pytest.approx(expected[1:], rel=1e-9, abs=1e-7)
    scaled = feature_jobs.standard_scale(spark, folder).collect()
    for column, raw in zip(zip(*(r.scaled for r in scaled), strict=True), zip(*(x[1:] for x in want), strict=True), strict=True):
        constant = max(raw) == min(raw)
        assert statistics.fmean(column) == pytest.approx(0, abs=1e-8) and statistics.pstdev(column) == pytest.approx(0 if constant else 1, abs=1e-6)


def test_summary_holds_the_single_reports(spark, folder):
    (found,) = log_jobs.decision_log_summary(spark, folder).collect()
    funnel = sorted(log_jobs.approval_funnel(spark, folder).collect(), key=lambda r: (r.funnel_order, r.action))
    assert [tuple(r) for r in found.funnel] == [tuple(r[c] for c in ("action", "transaction_count", "pct_of_volume", "total_amount", "avg_fraud_score")) for r in funnel]
    deciles = sorted(log_jobs.score_decile_summary(spark, folder).collect(), key=lambda r: r.score_decile)
    assert [tuple(r) for r in found.deciles] == [tuple(r[c] for c in ("score_decile", "transaction_count", "confirmed_fraud_count", "fraud_rate_pct")) for r in deciles]
    (drift,) = log_jobs.score_drift(spark, folder).collect()
    shares = sorted(map(tuple, log_jobs.drift_decile_shares(spark, folder).collect()))
    assert tuple(found.drift)[:4] == tuple(drift) and [tuple(r) for r in found.drift.deciles] == shares
