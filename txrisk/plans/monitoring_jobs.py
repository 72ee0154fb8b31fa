"""Request and probe monitoring jobs, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import monitoring
from txrisk.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_events")


def request_rate(spark: SparkSession, folder: str, length: int = 300, slide: int = 60) -> DataFrame:
    return monitoring.request_rate(_events(spark, folder), length, slide)


def error_rate(spark: SparkSession, folder: str, length: int = 300, slide: int = 60) -> DataFrame:
    return monitoring.error_rate(_events(spark, folder), length, slide)


def latency_quantiles(spark: SparkSession, folder: str, length: int = 300, slide: int = 60) -> DataFrame:
    return monitoring.latency_quantiles(_events(spark, folder), length, slide)


def latency_quantiles_approx(spark: SparkSession, folder: str, length: int = 300, slide: int = 60) -> DataFrame:
    return monitoring.latency_quantiles_approx(_events(spark, folder), length, slide)


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.prediction_counts(_events(spark, folder))


def predicted_fraud_rate(spark: SparkSession, folder: str, length: int = 300, slide: int = 60) -> DataFrame:
    return monitoring.predicted_fraud_rate(_events(spark, folder), length, slide)


def sustained_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.sustained_alerts(_events(spark, folder))


def outage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.outage_alerts(read_table(spark, folder, "probes"))


_WINDOWS = "SELECT DISTINCT (epoch(ts)::BIGINT // 60) * 60 - 60 * j AS ws FROM request_events, range(0, 6) AS r(j)"

# Reference SQL (DuckDB dialect) for the monitoring jobs, used by tests.
REQUEST_RATE_SQL = f"""
WITH w AS ({_WINDOWS})
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, endpoint, count(*) AS request_count,
  count(*) / 300.0 AS requests_per_second
FROM w JOIN request_events e ON epoch(e.ts) >= ws AND epoch(e.ts) < ws + 300
GROUP BY ws, endpoint
"""

ERROR_RATE_SQL = f"""
WITH w AS ({_WINDOWS})
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, count(*) AS total_count,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS error_count,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / 300.0 AS errors_per_second,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share
FROM w JOIN request_events e ON epoch(e.ts) >= ws AND epoch(e.ts) < ws + 300
GROUP BY ws
"""

PREDICTED_FRAUD_RATE_SQL = f"""
WITH w AS ({_WINDOWS})
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end, count(*) AS prediction_count,
  count(*) FILTER (WHERE prediction = 1) AS positive_count,
  count(*) FILTER (WHERE prediction = 1) / 300.0 AS positives_per_second,
  count(*) FILTER (WHERE prediction = 1) / count(*) AS positive_share
FROM w JOIN request_events e ON epoch(e.ts) >= ws AND epoch(e.ts) < ws + 300
WHERE prediction IS NOT NULL
GROUP BY ws
"""

PREDICTION_COUNTS_SQL = """
SELECT model, prediction, count(*) AS prediction_count FROM request_events WHERE prediction IS NOT NULL GROUP BY ALL
"""

OUTAGE_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT instance, ts, up FROM probes WHERE up IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> up THEN 1 ELSE 0 END) OVER (PARTITION BY instance ORDER BY ts) AS run
      FROM (SELECT *, lag(up) OVER (PARTITION BY instance ORDER BY ts) AS prev FROM p)),
d AS (SELECT instance, run, min(ts) AS down_start FROM r WHERE NOT up GROUP BY ALL),
f AS (SELECT d.instance, d.run, d.down_start, min(r.ts) AS fired_at FROM d JOIN r ON r.instance = d.instance AND r.run = d.run
      WHERE epoch_us(r.ts) >= epoch_us(d.down_start) + 60000000 GROUP BY ALL),
u AS (SELECT instance, run - 1 AS run, min(ts) AS down_end FROM r WHERE up GROUP BY ALL)
SELECT f.instance, f.down_start, f.fired_at, u.down_end FROM f LEFT JOIN u USING (instance, run)
"""

SERVICE_METRICS_SQL = f"""
WITH w AS ({_WINDOWS}),
e AS (SELECT ws, r.* FROM w JOIN request_events r ON epoch(r.ts) >= ws AND epoch(r.ts) < ws + 300),
b AS (SELECT unnest([0, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5]::DOUBLE[]) AS low,
      unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]::DOUBLE[]) AS high),
h AS (SELECT ws, endpoint, low, high, count(*) AS n, count(*) FILTER (WHERE duration_seconds <= high) AS c,
      count(*) FILTER (WHERE low > 0 AND duration_seconds <= low) AS before
      FROM e, b WHERE status = 200 GROUP BY ALL),
q AS (SELECT ws, endpoint, q, coalesce(min_by(low + (high - low) * (q * n - before) / (c - before), high) FILTER (WHERE c >= q * n), 10) AS v
      FROM h, (SELECT unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q) GROUP BY ALL),
p AS (SELECT ws, endpoint, max(v) FILTER (WHERE q = 0.5) AS p50, max(v) FILTER (WHERE q = 0.95) AS p95, max(v) FILTER (WHERE q = 0.99) AS p99
      FROM q GROUP BY ALL),
m AS (SELECT ws, endpoint, count(*) AS request_count, count(*) / 300.0 AS requests_per_second,
      count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share,
      count(*) FILTER (WHERE prediction = 1) / nullif(count(prediction), 0) AS positive_share FROM e GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start, endpoint, request_count, requests_per_second, error_share, p50, p95, p99, positive_share
FROM m LEFT JOIN p USING (ws, endpoint)
"""

ORACLE_SQL = {
    "request_rate": REQUEST_RATE_SQL,
    "error_rate": ERROR_RATE_SQL,
    "predicted_fraud_rate": PREDICTED_FRAUD_RATE_SQL,
    "prediction_counts": PREDICTION_COUNTS_SQL,
    "outage_alerts": OUTAGE_ALERTS_SQL,
}
