"""Monitoring windows, quantiles and alert episodes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, odd_dir, rows_equal, sf_dir
from txrisk.operators import monitoring
from txrisk.plans import monitoring_jobs

FOLDERS = [sf_dir("sf0.01"), odd_dir()]


@pytest.mark.parametrize("name", sorted(monitoring_jobs.ORACLE_SQL))
@pytest.mark.parametrize("folder", FOLDERS)
def test_monitoring_jobs_match_reference_sql(spark, name, folder):
    got = getattr(monitoring_jobs, name)(spark, folder).collect()
    want = duck(monitoring_jobs.ORACLE_SQL[name], folder, ["request_events", "probes"])
    rows_equal(got, want, places=9)


def test_tumbling_windows_count_every_row_once(spark):
    folder = sf_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/request_events.parquet")
    total = monitoring.request_rate(events, 300, 300).agg(F.sum("request_count")).first()[0]
    assert total == events.count()


def _brute_quantile(q, durations):
    n = len(durations)
    r = q * n
    prev = 0
    lower = 0.0
    for b in monitoring.LATENCY_BOUNDS:
        c = sum(1 for d in durations if d <= b)
        if c >= r:
            return lower + (b - lower) * (r - prev) / (c - prev)
        prev, lower = c, b
    return monitoring.LATENCY_BOUNDS[-1]


def test_latency_quantiles_against_brute_force(spark):
    folder = odd_dir()
    events = spark.read.parquet(f"{folder}/request_events.parquet")
    got = monitoring.latency_quantiles(events).collect()
    rows = events.filter("status = 200").select("ts", "endpoint", "duration_seconds").collect()
    checked = 0
    for g in got[:200]:
        ws = g.window_start.timestamp()
        durs = [r.duration_seconds for r in rows if r.endpoint == g.endpoint and ws <= r.ts.timestamp() < ws + 300]
        assert len(durs) == g.request_count
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert math.isclose(v, _brute_quantile(q, durs), rel_tol=1e-9, abs_tol=1e-12)
        checked += 1
    assert checked > 10


def test_approx_quantiles_within_rank_bounds(spark):
    folder = sf_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/request_events.parquet")
    got = monitoring.latency_quantiles_approx(events).collect()
    rows = events.filter("status = 200").select("ts", "endpoint", "duration_seconds").collect()
    for g in got[:150]:
        ws = g.window_start.timestamp()
        durs = sorted(r.duration_seconds for r in rows if r.endpoint == g.endpoint and ws <= r.ts.timestamp() < ws + 300)
        n = len(durs)
        assert n == g.request_count
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            rank = sum(1 for d in durs if d <= v)
            assert v in durs
            assert math.floor(n * (q - 0.01)) <= rank <= math.ceil(n * (q + 0.01)) or n < 3


def test_sustained_alert_needs_the_whole_hold(spark):
    # Made-up request events: 5xx from 10:00 to 10:20, then healthy.
    base = 1704103200  # 2024-01-01 10:00 UTC
    rows = [(base + 10 * i, "score", 500 if i < 120 else 200, 0.01, "ensemble", 0) for i in range(240)]
    df = spark.createDataFrame(rows, "s long, endpoint string, status int, duration_seconds double, model string, prediction int").withColumn(
        "ts", F.timestamp_seconds("s")
    )
    got = [r for r in monitoring.sustained_alerts(df).collect() if r.alert == "high_error_rate"]
    assert len(got) == 1
    # First true point is 10:01 (window 09:56-10:01); it fires 5 minutes later.
    assert got[0].first_fired.timestamp() == base + 60 + 300
