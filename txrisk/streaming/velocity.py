"""Burst flags on a stream, with each user's transaction times as state.

A row's flag depends on the user's rows just before it in event time. New rows, however
late, can therefore change their own flags and those of the next few rows. These are
worked out again from the stored times, so the flag table always equals the batch result
over all rows so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

FLAGS = "transaction_id string, user_id string, velocity boolean, burst_span_seconds double"
#: Microseconds of a user's rows that are stored together.
PART = 86_400_000_000


class UserBursts(StatefulProcessor):
    """Keeps the times and ids of one user's transactions, by day, and gives the flags that new ones change."""

    def __init__(self, count: int, span_seconds: float):
        self.before, self.span_us = count - 1, span_seconds * 1e6

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", "days array<long>")
        self.rows = handle.getMapState("rows", "day long", "times array<long>, ids array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = [int(d) for d in self.days.get()[0]] if self.days.exists() else []
        known, loaded = set(stored), {}

        def on(day: int) -> list[tuple[int, str]]:
            if day not in loaded:
                loaded[day] = [(int(t), i) for t, i in zip(*self.rows.getValue((day,)), strict=True)] if day in known else []
            return loaded[day]

        given = {(int(t), i) for part in rows for t, i in zip(part["us"].tolist(), part["transaction_id"].tolist(), strict=True)}
        new = given - {row for day in {t // PART for t, _ in given} for row in on(day)}
        if not new:
            return
        touched = {t // PART for t, _ in new}
        for day in touched:
            loaded[day] = sorted({*on(day), *(r for r in new if r[0] // PART == day)})
            self.rows.updateValue((day,), ([t for t, _ in loaded[day]], [i for _, i in loaded[day]]))
        days = sorted(known | touched)
        if len(days) > len(stored):
            self.days.update((days,))
        first, last = days.index(min(touched)), days.index(max(touched))
        near, rest = [r for d in days[first : last + 1] for r in on(d)], self.before
        while first and rest > 0:  # the rows before the new ones, and those after them
            first -= 1
            near, rest = on(days[first]) + near, rest - len(on(days[first]))
        rest = self.before
        while last < len(days) - 1 and rest > 0:
            last += 1
            near, rest = near + on(days[last]), rest - len(on(days[last]))
        flags, since_new = [], self.before + 1
        for i, row in enumerate(near):
            since_new = 0 if row in new else since_new + 1
            if since_new <= self.before:
                span = row[0] - near[i - self.before][0] if i >= self.before else None
                flags.append((row[1], key[0], span is not None and span < self.span_us, None if span is None else span / 1e6))
        yield pd.DataFrame(flags, columns=["transaction_id", "user_id", "velocity", "burst_span_seconds"]).astype({"transaction_id": object, "user_id": object})


def velocity_changes(events: DataFrame, count: int = 5, span_seconds: float = 300.0) -> DataFrame:
    """Changed flags of a stream with transaction_id, user_id and timestamp. Repeated rows count once."""
    keyed = events.where("user_id is not null and timestamp is not null").select("user_id", "transaction_id", F.unix_micros("timestamp").alias("us"))
    return keyed.groupBy("user_id").transformWithStateInPandas(UserBursts(count, span_seconds), FLAGS, "update", "none")
