"""Feature, encoding, velocity and sampling jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, odd_dir, rows_equal, sf_dir
from txrisk.operators import features, sampling, velocity
from txrisk.plans import feature_jobs
from txrisk.sources.tables import read_table

FOLDERS = [sf_dir("sf0.01"), odd_dir()]
TABLES = ["card_txns", "merchant_txns"]


@pytest.mark.parametrize("name", sorted(feature_jobs.ORACLE_SQL))
@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_jobs_match_reference_sql(spark, name, folder):
    got = getattr(feature_jobs, name)(spark, folder).collect()
    want = duck(feature_jobs.ORACLE_SQL[name], folder, TABLES)
    rows_equal(got, want, places=9)


def test_sequence_ids_follow_file_order(spark):
    folder = sf_dir("sf0.001")
    got = feature_jobs.sequence_ids(spark, folder).select("position", "replay_id", "transaction_id").collect()
    want = duck(
        feature_jobs.SEQUENCE_IDS_SQL.format(folder=folder).replace("* EXCLUDE (file_row_number)", "transaction_id"),
        folder,
        [],
    )
    rows_equal(got, [(p, r, t) for p, r, _ts, t in want])


def test_card_row_features_against_python(spark):
    folder = odd_dir()
    rows = feature_jobs.card_derived_features(spark, folder).collect()
    raw = spark.read.parquet(f"{folder}/card_txns.parquet").filter("transaction_id is not null")
    unique = raw.groupBy("transaction_id").count().filter("count = 1").select("transaction_id")
    src = {r.transaction_id: r for r in raw.join(unique, "transaction_id").collect()}
    checked = 0
    for r in rows:
        s = src.get(r.transaction_id)
        if s is None:
            continue
        vs = [getattr(s, f"v{i}") for i in range(1, 29)]
        vs = [v for v in vs if v is not None and not math.isnan(v)]
        hour = (s.time / 3600.0) % 24
        assert abs(r.hour - hour) < 1e-9
        assert r.is_night == (hour < 6 or hour > 22)
        assert abs(r.pca_sum - sum(vs)) < 1e-9
        if len(vs) > 1:
            m = sum(vs) / len(vs)
            sd = math.sqrt(sum((v - m) ** 2 for v in vs) / (len(vs) - 1))
            assert abs(r.pca_std - sd) < 1e-9 and r.pca_max == max(vs) and r.pca_min == min(vs)
        elif not vs:
            assert r.pca_mean is None and r.pca_std is None
        checked += 1
    assert checked > 100


def test_percentile_examples(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 5.0), ("e", None), ("f", float("nan"))], "transaction_id string, amount double")
    got = {r.transaction_id: r.amount_percentile for r in features.amount_percentile(df).collect()}
    assert got == {"a": 1 / 4, "b": (1 + 1.5) / 4, "c": (1 + 1.5) / 4, "d": 1.0}


def test_velocity_across_time_buckets(spark):
    # Bursts straddle the hour boundary used to split users, so the carry list is exercised.
    base = 1704067200 + 3600 - 120
    rows = [(f"t{i}", "u1", base + 30 * i) for i in range(8)] + [(f"s{i}", "u2", base + 400 * i) for i in range(6)]
    rows.append(("t3", "u1", base + 90))  # a copy of t3
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, s long").withColumn("timestamp", F.timestamp_seconds("s"))
    for bucket in (60, 3600, 86400):
        got = {r.transaction_id: (r.velocity, r.burst_span_seconds) for r in velocity.velocity_flags(df, bucket_seconds=bucket).collect()}
        assert got["t3"] == (False, None)
        assert got["t4"] == (True, 120.0) and got["t7"] == (True, 120.0)
        assert got["s4"] == (False, 1600.0)
        assert len(got) == 14


def test_sampling_sizes_and_partition_independence(spark):
    folder = sf_dir("sf0.01")
    a = feature_jobs.sample_n(spark, folder, n=500, seed=7)
    b = feature_jobs.sample_n(spark, folder, n=500, seed=7)
    assert a.count() == 500
    key = lambda df: sorted(map(repr, df.select("transaction_id", "time", "amount").collect()))
    assert key(a) == key(b.repartition(3))
    assert key(a) != key(feature_jobs.sample_n(spark, folder, n=500, seed=8))
    total = spark.read.parquet(f"{folder}/card_txns.parquet").count()
    assert feature_jobs.sample_n(spark, folder, n=total + 10).count() == total
    assert feature_jobs.sample_fraction(spark, folder, fraction=0.25).count() == round(0.25 * total)
    sh = feature_jobs.shuffle_head(spark, folder, seed=3)
    assert sorted(r.position for r in sh.select("position").collect()) == list(range(total))
    assert feature_jobs.shuffle_head(spark, folder, seed=3, n=10).count() == 10


def test_stratified_split_sizes(spark):
    folder = sf_dir("sf0.01")
    out = feature_jobs.stratified_split(spark, folder)
    counts = {(r["class"], r.split): r["count"] for r in out.groupBy("class", "split").count().collect()}
    for c in (0, 1):
        n = sum(v for (k, _), v in counts.items() if k == c)
        t = math.ceil(0.2 * n)
        v = math.ceil(0.2 * (n - t))
        assert counts[(c, "test")] == t and counts[(c, "validation")] == v and counts[(c, "train")] == n - t - v


def test_resize_table(spark):
    folder = sf_dir("sf0.001")
    total = spark.read.parquet(f"{folder}/card_txns.parquet").count()
    out = feature_jobs.resize_table(spark, folder, n=2 * total + 7)
    assert out.count() == 2 * total + 7
    assert {r.copy: r["count"] for r in out.groupBy("copy").count().collect()} == {0: total, 1: total, 2: 7}
    assert feature_jobs.resize_table(spark, folder, n=5).count() == 5


def test_take_first_is_a_sub_multiset(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(100)], "x int").withColumn("pos", F.monotonically_increasing_id())
    got = sampling.take_first(df, 40, 1, [F.col("pos")], buckets=16)
    assert got.count() == 40 and got.select("pos").distinct().count() == 40


def test_merchant_matrix_keeps_rows_without_an_amount(spark):
    rows = read_table(spark, sf_dir("sf0.001"), "merchant_txns").limit(6)
    unset = rows.limit(1).withColumn("transaction_id", F.lit("no_amount")).withColumn("amount", F.lit(None).cast("double"))
    out = {r.transaction_id: r.features for r in features.merchant_feature_matrix(rows.unionByName(unset)).collect()}
    assert len(out) == 7
    assert out["no_amount"][features.MERCHANT_FEATURES.index("amount_percentile")] == 0.0


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_frozen_percentile_is_searched_without_a_join(spark):
    from txrisk.models.featurize import _with_percentile

    inf = math.inf
    given = [-1.0, -0.0, 0.0, 1.0, 2.5, 4.0, 9.0, inf, math.nan, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(given)], "i int, x double")
    for points, probs, want in (
        ([0.0, 1.0, 4.0], [0.2, 0.5, 1.0], [0.0, 0.2, 0.2, 0.5, 0.75, 1.0, 1.0, 1.0, None, None]),
        ([0.0, 4.0, inf], [0.2, 0.6, 1.0], [0.0, 0.2, 0.2, 0.3, 0.45, 0.6, 0.6, 1.0, None, None]),
        ([2.5], [1.0], [0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, None, None]),
        ([], [], [0.5] * 8 + [None, None]),
    ):
        out = _with_percentile(rows, "x", points, probs, "p")
        found = [r.p for r in out.orderBy("i").collect()]
        assert all(a == b or a is not None and b is not None and abs(a - b) < 1e-12 for a, b in zip(found, want)), found
        assert "Join" not in _plan(out)


def test_wide_expressions_are_compiled_only_while_asked_for(spark):
    from txrisk.session import METHOD_CONF, compiled_expressions

    before = spark.conf.get(METHOD_CONF)
    with compiled_expressions(spark):
        assert int(spark.conf.get(METHOD_CONF)) == 8000
    assert spark.conf.get(METHOD_CONF) == before
