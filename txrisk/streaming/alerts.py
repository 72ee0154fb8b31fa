"""Alerts that are raised, changed and withdrawn as events stream in.

Both kinds of alerts come from runs: of evaluation points at which a condition holds, or
of failed probes. State keeps what runs are made of. New rows, however late, can only
change the runs that they touch. These are worked out from the state before and after the
rows, and the differences go to the alert table. So the table always equals what the batch
jobs find in all rows so far.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from txrisk.operators.monitoring import FOR_SECONDS, LATENCY_BOUNDS, LOOKS_BACK

STEP = 60
HOUR = 3600
STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries that are started within keep their state in RocksDB, which map states need."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def quantile_above(q: float, counts: list[int], limit: float) -> bool:
    """Whether a latency quantile, interpolated within histogram buckets, exceeds `limit`. `counts` are all rows and those up to each bound."""
    rank, lower, before = q * counts[0], 0.0, 0
    for upper, count in zip(LATENCY_BOUNDS, counts[1:], strict=True):
        if count >= rank:
            return lower + (upper - lower) * (rank - before) / (count - before) > limit
        lower, before = upper, count
    return LATENCY_BOUNDS[-1] > limit


#: Whether an alert's condition holds for the summed counts of a window with rows.
HOLDS: dict[str, Callable[[list[int]], bool]] = {
    "high_error_rate": lambda c: c[1] > 0.05 * c[0],
    "high_scoring_latency": lambda c: quantile_above(0.95, c, 0.2),
    "fraud_rate_spike": lambda c: c[1] > 0.20 * c[0],
}


def minute_counts(events: DataFrame) -> DataFrame:
    """For each alert and minute: counts of the rows that its condition looks at.

    Rows are summed within each Arrow batch, so that few of them reach the state of an
    alert, which one task keeps.
    """
    is_score = (F.col("endpoint") == "score") & (F.col("status") == 200)
    flags = {
        "high_error_rate": [F.lit(True), F.col("status").between(500, 599)],
        "high_scoring_latency": [is_score, *[is_score & (F.col("duration_seconds") <= b) for b in LATENCY_BOUNDS]],
        "fraud_rate_spike": [F.col("prediction").isNotNull(), F.col("prediction") == 1],
    }
    minute = (F.floor(F.unix_micros("ts") / (STEP * 1_000_000)) * STEP).cast("long")
    columns = [F.coalesce(x, F.lit(False)).cast("int").alias(f"{alert}_{i}") for alert, xs in flags.items() for i, x in enumerate(xs)]

    def sums(batches):
        for batch in batches:
            table = batch.to_pandas().groupby("minute").sum()
            for alert, xs in flags_by_alert.items():
                part = table[[f"{alert}_{i}" for i in range(xs)]]
                part = part[part.iloc[:, 0] > 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([alert] * len(part), pa.string()), pa.array(part.index.to_numpy(), pa.int64()), pa.array(part.to_numpy().tolist(), pa.list_(pa.int64()))], ["alert", "minute", "counts"]
                )

    flags_by_alert = {alert: len(xs) for alert, xs in flags.items()}
    return events.where("ts is not null").select(minute.alias("minute"), *columns).mapInArrow(sums, "alert string, minute long, counts array<long>")


class RequestAlerts(StatefulProcessor):
    """Keeps the minute counts of one alert, by hour, and gives the episodes that new counts change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getMapState("hours", "hour long", "minutes array<long>, counts array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        (alert,) = key
        back, hold, new = LOOKS_BACK[alert], FOR_SECONDS[alert], {}
        for part in rows:
            for minute, counts in zip(part["minute"].tolist(), part["counts"], strict=True):
                new[minute] = [a + b for a, b in zip(new[minute], counts, strict=True)] if minute in new else [int(x) for x in counts]
        loaded: dict[int, dict[int, list[int]]] = {}

        def old(minute: int) -> list[int] | None:
            hour = minute // HOUR
            if hour not in loaded:
                kept = self.hours.getValue((hour,)) if self.hours.containsKey((hour,)) else None
                width = len(kept[1]) // len(kept[0]) if kept else 0
                loaded[hour] = {int(m): [int(x) for x in kept[1][i * width : (i + 1) * width]] for i, m in enumerate(kept[0])} if kept else {}
            return loaded[hour].get(minute)

        def both(minute: int) -> list[int] | None:
            a, b = old(minute), new.get(minute)
            return [x + y for x, y in zip(a, b, strict=True)] if a and b else a or b

        def holds(counts, point: int) -> bool:
            held = [c for m in range(point - back, point, STEP) if (c := counts(m))]
            return bool(held) and HOLDS[alert]([sum(x) for x in zip(*held, strict=True)])

        def episodes(points: list[int], true: list[bool]) -> dict[int, int]:
            found, first = {}, None
            for point, is_true in zip([*points, None], [*true, False], strict=True):
                if is_true:
                    first, last = point if first is None else first, point
                elif first is not None:
                    if last - first >= hold:
                        found[first + hold] = last
                    first = None
            return found

        changes, done = {}, None
        for start in sorted({m + i for m in new for i in range(STEP, back + STEP, STEP)}):
            if done is not None and start <= done:
                continue
            points = [start]
            while holds(old, points[0] - STEP) or holds(both, points[0] - STEP):
                points.insert(0, points[0] - STEP)
            while any(m in new for m in range(points[-1] + STEP - back, points[-1] + STEP, STEP)) or holds(old, points[-1] + STEP):
                points.append(points[-1] + STEP)
            done = points[-1]
            was, now = (episodes(points, [holds(counts, p) for p in points]) for counts in (old, both))
            changes |= {k: None for k in was if k not in now} | {k: v for k, v in now.items() if was.get(k) != v}
        for hour in {m // HOUR for m in new}:
            old(hour * HOUR)
            minutes = sorted({*loaded[hour], *(m for m in new if m // HOUR == hour)})
            self.hours.updateValue((hour,), (minutes, [x for m in minutes for x in both(m)]))
        yield pd.DataFrame({"alert": pd.Series([alert] * len(changes), dtype=object), "first": pd.array([*changes], "Int64"), "last": pd.array([*changes.values()], "Int64")})


class OutageAlerts(StatefulProcessor):
    """Keeps the probes of one instance, by hour, and gives the outages that new probes change."""

    def __init__(self, hold_seconds: int = 60):
        self.hold = hold_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.hours = handle.getMapState("hours", "hour long", "times array<long>, up array<boolean>")
        self.span = handle.getValueState("span", "first long, last long")

    def outages(self, probes: list[tuple[int, bool]]) -> dict[int, tuple[int, int | None]]:
        """When each outage that lasts long enough began, and when it fired and ended."""
        found, start, fired = {}, None, None
        for at, up in probes:
            if up:
                if fired is not None:
                    found[start] = fired, at
                start = fired = None
            elif start is None:
                start = at
            elif fired is None and at >= start + self.hold:
                fired = at
        if fired is not None:
            found[start] = fired, None
        return found

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = sorted({(int(at), bool(up)) for part in rows for at, up in zip(part["us"].tolist(), part["up"].tolist(), strict=True)})
        hour_us, loaded, added = HOUR * 1_000_000, {}, {}
        for probe in new:
            added.setdefault(probe[0] // hour_us, set()).add(probe)
        kept_span = self.span.get() if self.span.exists() else (min(added), max(added))
        first, last = min(*added, kept_span[0]), max(*added, kept_span[1])

        def old(hour: int) -> list[tuple[int, bool]]:
            if hour not in loaded:
                kept = self.hours.getValue((hour,)) if self.hours.containsKey((hour,)) else None
                loaded[hour] = [(int(a), bool(b)) for a, b in zip(*kept, strict=True)] if kept else []
            return loaded[hour]

        changes, done = {}, first - 1
        for begin in sorted(added):
            if begin <= done:
                continue
            # Runs that can change lie between a healthy probe before the new ones and one after them.
            end = begin
            while begin > first and not (end > begin and any(up for _, up in old(begin))):
                begin -= 1
            while end < last and (end in added or not any(up for _, up in old(end))):
                end += 1
            done, hours = end, range(begin, end + 1)
            before = [p for h in hours for p in old(h)]
            was, now = self.outages(before), self.outages(sorted({*before, *(p for h in hours for p in added.get(h, ()))}))
            changes |= {k: (None, None) for k in was if k not in now} | {k: v for k, v in now.items() if was.get(k) != v}
        for hour, probes in added.items():
            kept = sorted({*old(hour), *probes})
            self.hours.updateValue((hour,), ([a for a, _ in kept], [b for _, b in kept]))
        self.span.update((first, last))
        fired, ended = zip(*changes.values(), strict=True) if changes else ((), ())
        yield pd.DataFrame({"instance": pd.Series([key[0]] * len(changes), dtype=object), "start": pd.array([*changes], "Int64"), "fired": pd.array(fired, "Int64"), "ended": pd.array(ended, "Int64")})


def request_alerts(events: DataFrame) -> DataFrame:
    """Changed episodes (alert, first_fired, last_fired) of a stream of request events; last_fired is null for one that is withdrawn."""
    keyed = minute_counts(events).groupBy("alert").transformWithStateInPandas(RequestAlerts(), "alert string, first long, last long", "update", "none")
    return keyed.select("alert", F.timestamp_seconds("first").alias("first_fired"), F.timestamp_seconds("last").alias("last_fired"))


def outage_alerts(probes: DataFrame, hold_seconds: int = 60) -> DataFrame:
    """Changed outages (instance, down_start, fired_at, down_end) of a stream of probes; fired_at is null for one that is withdrawn."""
    known = probes.where("up is not null and ts is not null").select("instance", F.unix_micros("ts").alias("us"), "up")
    keyed = known.groupBy("instance").transformWithStateInPandas(OutageAlerts(hold_seconds), "instance string, start long, fired long, ended long", "update", "none")
    return keyed.select("instance", *[F.timestamp_micros(a).alias(b) for a, b in (("start", "down_start"), ("fired", "fired_at"), ("ended", "down_end"))])
