"""Live metrics and alerts equal the batch results, for any batches, arrival order and restarts."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import duck, odd_dir, rows_equal, sf_dir
from txrisk.operators import monitoring
from txrisk.plans import monitoring_jobs
from txrisk.sources.tables import read_table
from txrisk.streaming.results import ResultTable


@pytest.mark.parametrize("folder", [sf_dir("sf0.01"), odd_dir()])
def test_service_metrics_match_reference_sql(spark, folder):
    got = monitoring.service_metrics(read_table(spark, folder, "request_events")).collect()
    rows_equal(got, duck(monitoring_jobs.SERVICE_METRICS_SQL, folder, ["request_events"]))


def test_result_table_keeps_the_newest_rows(spark, monkeypatch):
    monkeypatch.setattr("txrisk.streaming.results.WHOLE_EVERY", 3)
    table = ResultTable(spark, f"{tempfile.mkdtemp(prefix='results-')}/t", "k long, v long", ["k"], gone_if_null="v")
    assert table.rows().collect() == []
    want = {}
    for batch_id in range(8):
        changes = {batch_id: batch_id, batch_id // 2: -batch_id, 1: None if batch_id % 2 else 5}
        for _ in range(2):  # each batch is repeated, as after a stop
            table.write(spark.createDataFrame([*changes.items()], "k long, v long"), batch_id)
        want |= changes
        assert {r.k: r.v for r in table.rows().collect()} == {k: v for k, v in want.items() if v is not None}
