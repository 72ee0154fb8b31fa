"""Request monitoring over sliding event-time windows.

Windows are half-open [start, start + L) with starts on multiples of the
slide S since the epoch. Rather than copying every event into each of the
L/S windows that contain it, events are first aggregated into panes of
g = gcd(L, S) seconds (each event counted once), and only the pane
aggregates are fanned out to their windows and summed. Sums, counts,
histogram bucket counts and KLL sketches all merge this way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]
QUANTILES = (0.5, 0.95, 0.99)


def _pane_start(ts: Column, pane: int) -> Column:
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    return (F.floor(secs / F.lit(pane)) * F.lit(pane)).cast("long")


def pane_aggregate(df: DataFrame, keys: list[str], aggs: list[Column], length: int, slide: int, ts: str = "ts") -> DataFrame:
    """Aggregate events into panes of gcd(length, slide) seconds."""
    pane = math.gcd(int(length), int(slide))
    return df.groupBy(_pane_start(F.col(ts), pane).alias("_pane"), *keys).agg(*aggs)


def panes_to_windows(panes: DataFrame, length: int, slide: int) -> DataFrame:
    """Fan each pane out to the windows containing it: adds `_wstart` (epoch seconds)."""
    m = -(-int(length) // int(slide))
    first = F.floor(F.col("_pane") / F.lit(slide)) * F.lit(slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(m)), lambda j: (first - j * F.lit(slide)).cast("long"))
    pane = math.gcd(int(length), int(slide))
    return (
        panes.withColumn("_wstart", F.explode(starts))
        .filter((F.col("_wstart") <= F.col("_pane")) & (F.col("_wstart") + F.lit(length) >= F.col("_pane") + F.lit(pane)))
    )


def _window_cols(length: int) -> list[Column]:
    return [
        F.timestamp_seconds(F.col("_wstart")).alias("window_start"),
        F.timestamp_seconds(F.col("_wstart") + F.lit(length)).alias("window_end"),
    ]


def request_rate(events: DataFrame, length: int = 300, slide: int = 60) -> DataFrame:
    panes = pane_aggregate(events, ["endpoint"], [F.count(F.lit(1)).alias("n")], length, slide)
    win = panes_to_windows(panes, length, slide).groupBy("_wstart", "endpoint").agg(F.sum("n").alias("request_count"))
    return win.select(*_window_cols(length), "endpoint", "request_count", (F.col("request_count") / F.lit(float(length))).alias("requests_per_second"))


def error_rate(events: DataFrame, length: int = 300, slide: int = 60) -> DataFrame:
    err = F.col("status").between(500, 599)
    panes = pane_aggregate(events, [], [F.count(F.lit(1)).alias("n"), F.count_if(err).alias("e")], length, slide)
    win = panes_to_windows(panes, length, slide).groupBy("_wstart").agg(F.sum("n").alias("total_count"), F.sum("e").alias("error_count"))
    return win.select(
        *_window_cols(length),
        "total_count",
        "error_count",
        (F.col("error_count") / F.lit(float(length))).alias("errors_per_second"),
        (F.col("error_count") / F.col("total_count")).alias("error_share"),
    )


def predicted_fraud_rate(events: DataFrame, length: int = 300, slide: int = 60) -> DataFrame:
    rows = events.filter(F.col("prediction").isNotNull())
    panes = pane_aggregate(rows, [], [F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("p")], length, slide)
    win = panes_to_windows(panes, length, slide).groupBy("_wstart").agg(F.sum("n").alias("prediction_count"), F.sum("p").alias("positive_count"))
    return win.select(
        *_window_cols(length),
        "prediction_count",
        "positive_count",
        (F.col("positive_count") / F.lit(float(length))).alias("positives_per_second"),
        (F.col("positive_count") / F.col("prediction_count")).alias("positive_share"),
    )


def prediction_counts(events: DataFrame) -> DataFrame:
    return events.filter(F.col("prediction").isNotNull()).groupBy("model", "prediction").agg(F.count(F.lit(1)).alias("prediction_count"))


def histogram_quantile(q: float, n: Column, cum: list[Column], bounds: list[float] = LATENCY_BOUNDS) -> Column:
    """Quantile interpolated within cumulative bucket counts (the infinity bucket gives the last bound)."""
    r = F.lit(q) * n
    out = F.lit(bounds[-1])
    # Build from the last finite bucket back so the first matching bucket wins.
    for i in range(len(bounds) - 1, -1, -1):
        lower = F.lit(0.0 if i == 0 else bounds[i - 1])
        upper = F.lit(bounds[i])
        prev = F.lit(0).cast("long") if i == 0 else cum[i - 1]
        interp = lower + (upper - lower) * (r - prev) / (cum[i] - prev)
        out = F.when(cum[i] >= r, interp).otherwise(out)
    return out


def _histogram_windows(events: DataFrame, keys: list[str], length: int, slide: int) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.count_if(F.col("duration_seconds") <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(LATENCY_BOUNDS)
    ]
    panes = pane_aggregate(events, keys, aggs, length, slide)
    return panes_to_windows(panes, length, slide).groupBy("_wstart", *keys).agg(
        F.sum("n").alias("n"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(LATENCY_BOUNDS))]
    )


def latency_quantiles(events: DataFrame, length: int = 300, slide: int = 60) -> DataFrame:
    ok = events.filter(F.col("status") == 200)
    win = _histogram_windows(ok, ["endpoint"], length, slide)
    cum = [F.col(f"c{i}") for i in range(len(LATENCY_BOUNDS))]
    return win.select(
        F.timestamp_seconds(F.col("_wstart")).alias("window_start"),
        "endpoint",
        F.col("n").alias("request_count"),
        *[histogram_quantile(q, F.col("n"), cum).alias(f"p{int(round(q * 100))}") for q in QUANTILES],
    )


def service_metrics(events: DataFrame, length: int = 300, slide: int = 60) -> DataFrame:
    """Request rate, error share, latency quantiles and share of positive predictions for each sliding window and endpoint.

    `events` may be a stream. Latencies are those of rows with status 200; quantiles are
    null without such rows, and the positive share without predictions.
    """
    ok, bounds = F.col("status") == 200, range(len(LATENCY_BOUNDS))
    windows = events.groupBy(F.window("ts", f"{length} seconds", f"{slide} seconds").alias("_window"), "endpoint").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("status").between(500, 599)).alias("_errors"),
        F.count_if(ok).alias("_ok"),
        *[F.count_if(ok & (F.col("duration_seconds") <= LATENCY_BOUNDS[i])).alias(f"_c{i}") for i in bounds],
        F.count("prediction").alias("_predictions"),
        F.count_if(F.col("prediction") == 1).alias("_positive"),
    )
    cum = [F.col(f"_c{i}") for i in bounds]
    return windows.select(
        F.col("_window.start").alias("window_start"),
        "endpoint",
        "request_count",
        (F.col("request_count") / F.lit(float(length))).alias("requests_per_second"),
        (F.col("_errors") / F.col("request_count")).alias("error_share"),
        *[F.when(F.col("_ok") > 0, histogram_quantile(q, F.col("_ok"), cum)).alias(f"p{int(round(q * 100))}") for q in QUANTILES],
        F.when(F.col("_predictions") > 0, F.col("_positive") / F.col("_predictions")).alias("positive_share"),
    )


def latency_quantiles_approx(events: DataFrame, length: int = 300, slide: int = 60) -> DataFrame:
    """KLL quantile sketches per pane, merged per window; exact counts."""
    ok = events.filter(F.col("status") == 200)
    panes = pane_aggregate(
        ok, ["endpoint"], [F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("duration_seconds", 400).alias("sk")], length, slide
    )
    win = panes_to_windows(panes, length, slide).groupBy("_wstart", "endpoint").agg(
        F.sum("n").alias("request_count"), F.kll_merge_agg_double("sk", 400).alias("sk")
    )
    return win.select(
        F.timestamp_seconds(F.col("_wstart")).alias("window_start"),
        "endpoint",
        "request_count",
        *[F.kll_sketch_get_quantile_double("sk", F.lit(q)).alias(f"p{int(round(q * 100))}") for q in QUANTILES],
    )


#: For each alert: seconds before an evaluation point that its condition looks at, and that it must hold before it fires.
LOOKS_BACK = {"high_error_rate": 300, "high_scoring_latency": 300, "fraud_rate_spike": 900}
FOR_SECONDS = {"high_error_rate": 300, "high_scoring_latency": 300, "fraud_rate_spike": 600}


def alert_points(events: DataFrame, step: int = 60) -> DataFrame:
    """One row (alert, t) for each evaluation point at which an alert's condition holds.

    Events are read once and summed into panes with the counts of all conditions. Each
    pane then adds to the evaluation points that look back on it.
    """
    is_score = (F.col("endpoint") == "score") & (F.col("status") == 200)
    counts = {
        "n": F.lit(True), "errors": F.col("status").between(500, 599), "scored": is_score,
        **{f"c{i}": is_score & (F.col("duration_seconds") <= b) for i, b in enumerate(LATENCY_BOUNDS)},
        "predicted": F.col("prediction").isNotNull(), "positive": F.col("prediction") == 1,
    }
    pane = math.gcd(step, *LOOKS_BACK.values())
    panes = pane_aggregate(events, [], [F.count_if(x).alias(name) for name, x in counts.items()], pane, pane)

    def points(alert: str, length: int) -> Column:
        first, last = F.ceil((F.col("_pane") + pane) / step) * step, F.floor((F.col("_pane") + length) / step) * step
        return F.transform(F.sequence(first, last, F.lit(step).cast("long")), lambda t: F.struct(F.lit(alert).alias("alert"), t.alias("t")))

    seen = panes.withColumn("_at", F.explode(F.concat(*[points(alert, length) for alert, length in LOOKS_BACK.items()])))
    sums = seen.groupBy("_at.alert", "_at.t").agg(*[F.sum(name).alias(name) for name in counts])
    cum = [F.col(f"c{i}") for i in range(len(LATENCY_BOUNDS))]
    holds = {
        "high_error_rate": F.col("errors") > F.lit(0.05) * F.col("n"),
        "high_scoring_latency": F.when(F.col("scored") > 0, histogram_quantile(0.95, F.col("scored"), cum) > 0.2),
        "fraud_rate_spike": F.col("positive") > F.lit(0.20) * F.col("predicted"),
    }
    return sums.where(F.coalesce(*[F.when(F.col("alert") == alert, x) for alert, x in holds.items()])).select("alert", "t")


def sustained_alerts(events: DataFrame, step: int = 60, hold: dict[str, int] | None = None) -> DataFrame:
    """Episodes of consecutive firing points; an alert fires when its condition held for its whole hold time.

    True points become runs of consecutive steps (gaps and islands). A run
    [a, b] fires from a + hold to b. The evaluation points are bounded by the
    time span (one per step per alert), not by the number of events.
    """
    hold = hold or FOR_SECONDS
    pts = alert_points(events, step)
    w = Window.partitionBy("alert").orderBy("t")
    runs = (
        pts.withColumn("_grp", F.col("t") / F.lit(step) - F.row_number().over(w))
        .groupBy("alert", "_grp")
        .agg(F.min("t").alias("a"), F.max("t").alias("b"))
    )
    hold_col = F.coalesce(*[F.when(F.col("alert") == k, F.lit(v)) for k, v in hold.items()])
    fired = runs.filter(F.col("b") - F.col("a") >= hold_col)
    return fired.select(
        "alert",
        F.timestamp_seconds(F.col("a") + hold_col).alias("first_fired"),
        F.timestamp_seconds(F.col("b")).alias("last_fired"),
    )


def outage_alerts(probes: DataFrame, hold_seconds: int = 60) -> DataFrame:
    """Runs of failed probes per instance that lasted at least `hold_seconds`.

    A probe stream is bounded per instance by time and probe spacing, so the
    per-instance ordering window stays small however many instances exist.
    """
    p = probes.filter(F.col("up").isNotNull()).dropDuplicates(["instance", "ts", "up"])
    w = Window.partitionBy("instance").orderBy("ts")
    # Runs of equal `up` values: a new run starts wherever the value changes.
    change = F.coalesce(F.lag("up").over(w) != F.col("up"), F.lit(True)).cast("int")
    runs = p.withColumn("_run", F.sum(change).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    down = runs.filter(~F.col("up"))
    per_run = down.groupBy("instance", "_run").agg(F.min("ts").alias("down_start"))
    fired = (
        down.join(per_run, ["instance", "_run"])
        .filter(F.unix_micros("ts") >= F.unix_micros("down_start") + F.lit(hold_seconds * 1_000_000))
        .groupBy("instance", "_run", "down_start")
        .agg(F.min("ts").alias("fired_at"))
    )
    ups = runs.filter(F.col("up")).groupBy("instance", "_run").agg(F.min("ts").alias("down_end"))
    nxt = ups.withColumn("_run", F.col("_run") - 1)
    return fired.join(nxt, ["instance", "_run"], "left").select("instance", "down_start", "fired_at", "down_end")
