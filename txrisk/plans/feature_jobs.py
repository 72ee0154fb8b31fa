"""Feature, encoding, velocity and sampling jobs, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import cards, features, sampling, velocity
from txrisk.schemas import CARD_COLUMNS
from txrisk.sources.tables import read_table, read_with_position

DEFAULT_SEED = 42
# Fit/apply boundary for the vocabulary drift check: 2024-01-22 00:00 UTC.
DEFAULT_CUTOFF = "2024-01-22 00:00:00"


def _card(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def _merchant(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merchant_txns")


def card_derived_features(spark: SparkSession, folder: str) -> DataFrame:
    f = features.card_row_features(cards.valid_rows(_card(spark, folder)))
    return f.select(
        "transaction_id", "amount_log", "amount_sqrt", "hour", "day", "hour_sin", "hour_cos", "day_sin", "day_cos",
        "is_night", "is_business_hours", "pca_sum", "pca_mean", "pca_std", "pca_max", "pca_min",
        "amount_x_pca_sum", "amount_x_pca_mean",
    )


def merchant_derived_features(spark: SparkSession, folder: str) -> DataFrame:
    f = features.merchant_row_features(_merchant(spark, folder))
    return f.select(
        "transaction_id", "amount_log", "amount_sqrt", "amount_to_avg_ratio", "amount_to_max_ratio", "hour_sin", "hour_cos",
        "day_sin", "day_cos", "is_night", "is_business_hours", "amount_x_hour", "amount_x_weekend", "avg_amount_x_hour",
        "previous_txn_rate",
    )


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(_merchant(spark, folder))


def merchant_pattern_flags(spark: SparkSession, folder: str) -> DataFrame:
    return features.pattern_flags(_merchant(spark, folder))


def amount_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return features.amount_percentile(_card(spark, folder)).select("transaction_id", "amount", "amount_percentile")


def amount_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return features.amount_zscore(_card(spark, folder)).select("transaction_id", "amount", "amount_zscore")


def label_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return features.label_encode(_merchant(spark, folder))


def unseen_categories(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    cutoff_ts = F.to_timestamp(F.lit(cutoff + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return features.unseen_categories(_merchant(spark, folder), cutoff_ts)


def fraud_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.fraud_type_counts(_merchant(spark, folder))


def card_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return features.card_feature_matrix(cards.valid_rows(_card(spark, folder)))


def merchant_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return features.merchant_feature_matrix(_merchant(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    cols = features.card_feature_columns(cards.valid_rows(_card(spark, folder)))
    filled = cols.select("transaction_id", *[features.zero_fill(F.col(c)).alias(c) for c in features.CARD_FEATURES])
    scaled = features.standard_scale(filled, features.CARD_FEATURES)
    return scaled.select("transaction_id", F.array(*features.CARD_FEATURES).alias("scaled"))


def velocity_flags(spark: SparkSession, folder: str, count: int = 5, span_seconds: float = 300.0) -> DataFrame:
    return velocity.velocity_flags(_merchant(spark, folder), count, span_seconds)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights n / (k * n_c) and the positive weight n0 / n1."""
    from pyspark.sql import Window

    rows = cards.valid_rows(_card(spark, folder)).filter(F.col("class").isNotNull())
    per = rows.groupBy(F.col("class").alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per class value: the totals are windows over the aggregated rows.
    everything = Window.partitionBy()
    n = F.sum("row_count").over(everything)
    k = F.count(F.lit(1)).over(everything)
    n0 = F.sum(F.when(F.col("label") == 0, F.col("row_count"))).over(everything)
    n1 = F.sum(F.when(F.col("label") == 1, F.col("row_count"))).over(everything)
    return per.select(
        "label",
        "row_count",
        (n / (k * F.col("row_count"))).cast("double").alias("balanced_weight"),
        F.when((F.coalesce(n0, F.lit(0)) > 0) & (F.coalesce(n1, F.lit(0)) > 0), n0 / n1).cast("double").alias("positive_weight"),
    )


def _positioned(spark: SparkSession, folder: str) -> DataFrame:
    return read_with_position(spark, folder, "card_txns")


def sample_n(spark: SparkSession, folder: str, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    df = _positioned(spark, folder)
    return sampling.sample_n(df, n, seed, [F.col("position")]).select(*CARD_COLUMNS)


def sample_fraction(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    df = _positioned(spark, folder)
    return sampling.sample_fraction(df, fraction, seed, [F.col("position")]).select(*CARD_COLUMNS)


def shuffle_head(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, n: int | None = None) -> DataFrame:
    df = _positioned(spark, folder).withColumnRenamed("position", "_file_pos")
    out = sampling.shuffle_head(df, seed, [F.col("_file_pos")], n)
    return out.select("position", *CARD_COLUMNS)


def stratified_split(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    df = read_with_position(spark, folder, "card_txns")
    rows = cards.valid_rows(df).filter(F.col("class").isNotNull())
    return sampling.stratified_split(rows, "class", seed, [F.col("position")]).select(*CARD_COLUMNS, "split")


def resize_table(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Grow or cut card_txns to n rows (default: two and a half copies)."""
    df = _positioned(spark, folder)
    target = n if n is not None else (5 * df.count()) // 2
    return sampling.resize(df, target, seed, [F.col("position")]).select(*CARD_COLUMNS, "copy")


def sequence_ids(spark: SparkSession, folder: str, start: str = "2024-01-01 00:00:00") -> DataFrame:
    df = _positioned(spark, folder)
    start_us = F.unix_micros(F.to_timestamp(F.lit(start + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    return df.select(
        "position",
        F.format_string("cc_txn_%08d", F.col("position")).alias("replay_id"),
        F.timestamp_micros(start_us + F.col("position") * F.lit(1_000_000)).alias("replay_ts"),
        *CARD_COLUMNS,
    )


# Reference SQL (DuckDB dialect) for the feature jobs, used by tests.
_USABLE_AMOUNT = "amount IS NOT NULL AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%'"

AMOUNT_PERCENTILE_SQL = f"""
WITH r AS (SELECT transaction_id, amount FROM card_txns WHERE {_USABLE_AMOUNT}),
c AS (SELECT amount, count(*) AS ties FROM r GROUP BY amount),
p AS (SELECT amount,
        (coalesce(sum(ties) OVER (ORDER BY amount ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + (ties + 1) / 2.0)
        / sum(ties) OVER () AS amount_percentile
      FROM c)
SELECT r.transaction_id, r.amount, p.amount_percentile FROM r JOIN p USING (amount)
"""

AMOUNT_ZSCORE_SQL = f"""
WITH r AS (SELECT transaction_id, amount FROM card_txns WHERE {_USABLE_AMOUNT}),
s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM r)
SELECT transaction_id, amount, CASE WHEN sd > 0 THEN (amount - m) / sd END AS amount_zscore FROM r, s
"""

CALENDAR_FEATURES_SQL = """
SELECT transaction_id, hour(timestamp) AS ts_hour, isodow(timestamp) - 1 AS ts_day_of_week,
  isodow(timestamp) >= 6 AS ts_is_weekend,
  coalesce(hour(timestamp) = hour AND isodow(timestamp) - 1 = day_of_week AND (isodow(timestamp) >= 6) = is_weekend, false)
    AS consistent
FROM merchant_txns
"""

MERCHANT_PATTERN_FLAGS_SQL = """
SELECT transaction_id, coalesce(amount > avg_amount * 10, false) AS amount_anomaly,
  coalesce(hour < 6 OR hour > 23, false) AS time_anomaly,
  coalesce(merchant IN ('crypto_exchange', 'offshore_bank', 'gambling_site', 'prepaid_cards', 'money_transfer',
                        'high_risk_merchant'), false) AS merchant_anomaly
FROM merchant_txns
"""

LABEL_ENCODE_CATEGORIES_SQL = """
SELECT transaction_id,
  (dense_rank() OVER (ORDER BY coalesce(merchant, 'None')) - 1)::INT AS merchant_encoded,
  (dense_rank() OVER (ORDER BY coalesce(card_type, 'None')) - 1)::INT AS card_type_encoded,
  (dense_rank() OVER (ORDER BY coalesce(location_country, 'None')) - 1)::INT AS location_country_encoded,
  (dense_rank() OVER (ORDER BY coalesce(device_type, 'None')) - 1)::INT AS device_type_encoded
FROM merchant_txns
"""

UNSEEN_CATEGORIES_SQL = f"""
WITH long AS (
  SELECT timestamp < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00' AS fit, 'merchant' AS column_name, coalesce(merchant, 'None') AS value FROM merchant_txns
  UNION ALL SELECT timestamp < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00', 'card_type', coalesce(card_type, 'None') FROM merchant_txns
  UNION ALL SELECT timestamp < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00', 'location_country', coalesce(location_country, 'None') FROM merchant_txns
  UNION ALL SELECT timestamp < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00', 'device_type', coalesce(device_type, 'None') FROM merchant_txns
)
SELECT column_name, value, count(*) AS apply_rows FROM long a WHERE NOT fit
  AND NOT EXISTS (SELECT 1 FROM long f WHERE f.fit AND f.column_name = a.column_name AND f.value = a.value)
GROUP BY column_name, value
"""

FRAUD_TYPE_COUNTS_SQL = """
SELECT fraud_type, count(*) AS fraud_count, count(*) / sum(count(*)) OVER () AS share
FROM merchant_txns WHERE is_fraud GROUP BY fraud_type
"""

VELOCITY_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT ON (transaction_id) * FROM merchant_txns),
l AS (SELECT transaction_id, user_id, timestamp,
        lag(timestamp, 4) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id) AS p FROM d)
SELECT transaction_id, user_id, coalesce((epoch_us(timestamp) - epoch_us(p)) / 1e6 < 300, false) AS velocity,
  (epoch_us(timestamp) - epoch_us(p)) / 1e6 AS burst_span_seconds
FROM l
"""

CLASS_WEIGHTS_SQL = """
WITH r AS (
  SELECT class FROM card_txns
  WHERE class IS NOT NULL AND amount IS NOT NULL AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%' AND amount >= 0
    AND time IS NOT NULL AND lower(CAST(time AS VARCHAR)) NOT LIKE '%nan%' AND time >= 0
), c AS (SELECT class AS label, count(*) AS row_count FROM r GROUP BY class)
SELECT label, row_count, (SELECT count(*) FROM r) / ((SELECT count(*) FROM c) * row_count) AS balanced_weight,
  (SELECT sum(row_count) FILTER (WHERE label = 0) / sum(row_count) FILTER (WHERE label = 1) FROM c) AS positive_weight
FROM c
"""

SEQUENCE_IDS_SQL = """
SELECT file_row_number AS position, printf('cc_txn_%08d', file_row_number) AS replay_id,
  TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_seconds(file_row_number) AS replay_ts,
  * EXCLUDE (file_row_number)
FROM read_parquet('{folder}/card_txns.parquet', file_row_number = true)
"""

ORACLE_SQL = {
    "amount_percentile": AMOUNT_PERCENTILE_SQL,
    "amount_zscore": AMOUNT_ZSCORE_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "merchant_pattern_flags": MERCHANT_PATTERN_FLAGS_SQL,
    "label_encode_categories": LABEL_ENCODE_CATEGORIES_SQL,
    "unseen_categories": UNSEEN_CATEGORIES_SQL,
    "fraud_type_counts": FRAUD_TYPE_COUNTS_SQL,
    "velocity_flags": VELOCITY_FLAGS_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
}
