"""Feature engineering for the card and merchant models.

Row-local features are plain column arithmetic. The two input-relative
features, the amount percentile (average rank of ties over n) and the
amount z-score, are computed against statistics of the whole input: the
percentile through running totals over distinct amounts, the z-score
through one aggregate row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numeric import usable
from txrisk.operators.ranking import range_bucket, running_totals
from txrisk.schemas import MERCHANT_CATEGORICALS, V_COLS

TWO_PI = 2.0 * math.pi

CARD_FEATURES = [
    *V_COLS,
    "time",
    "amount",
    "amount_log",
    "amount_sqrt",
    "amount_percentile",
    "hour",
    "day",
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "is_night",
    "is_business_hours",
    "pca_sum",
    "pca_mean",
    "pca_std",
    "pca_max",
    "pca_min",
    "amount_x_pca_sum",
    "amount_x_pca_mean",
    "amount_zscore",
]

MERCHANT_FEATURES = [
    "amount",
    "amount_log",
    "amount_sqrt",
    "amount_to_avg_ratio",
    "amount_to_max_ratio",
    "amount_percentile",
    "hour",
    "hour_sin",
    "hour_cos",
    "day_of_week",
    "day_sin",
    "day_cos",
    "is_weekend",
    "is_night",
    "is_business_hours",
    "previous_transactions",
    "avg_amount",
    "max_amount",
    "amount_x_hour",
    "amount_x_weekend",
    "avg_amount_x_hour",
    "amount_zscore",
    "previous_txn_rate",
    "merchant_encoded",
    "card_type_encoded",
    "location_country_encoded",
    "device_type_encoded",
]

WATCH_LIST = ["crypto_exchange", "offshore_bank", "gambling_site", "prepaid_cards", "money_transfer", "high_risk_merchant"]


def _clean(c: Column) -> Column:
    """NaN as null, so aggregates across columns skip it."""
    return F.when(~F.isnan(c), c)


def card_row_features(df: DataFrame) -> DataFrame:
    """Row-local card features (everything except percentile and z-score)."""
    amount, time = F.col("amount"), F.col("time")
    hour = F.pmod(time / F.lit(3600.0), F.lit(24.0))
    day = time / F.lit(86400.0)
    vs = [_clean(F.col(c)) for c in V_COLS]
    n = sum((v.isNotNull().cast("int") for v in vs), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vs), F.lit(0.0))
    squares = sum((F.coalesce(v * v, F.lit(0.0)) for v in vs), F.lit(0.0))
    out = df.select(
        "*",
        F.log1p(amount).alias("amount_log"),
        F.sqrt(amount).alias("amount_sqrt"),
        hour.alias("hour"),
        day.alias("day"),
        n.alias("_pca_n"),
        total.alias("pca_sum"),
        squares.alias("_pca_sq"),
        F.greatest(*vs).alias("pca_max"),
        F.least(*vs).alias("pca_min"),
    )
    mean = F.col("pca_sum") / F.col("_pca_n")
    # Sample variance from the sums; clamped at 0 against rounding.
    var = F.greatest((F.col("_pca_sq") - F.col("_pca_n") * mean * mean) / (F.col("_pca_n") - 1), F.lit(0.0))
    return (
        out.withColumn("pca_mean", F.when(F.col("_pca_n") > 0, mean))
        .withColumn("pca_std", F.when(F.col("_pca_n") > 1, F.sqrt(var)))
        .withColumn("hour_sin", F.sin(F.lit(TWO_PI) * F.col("hour") / 24.0))
        .withColumn("hour_cos", F.cos(F.lit(TWO_PI) * F.col("hour") / 24.0))
        .withColumn("day_sin", F.sin(F.lit(TWO_PI) * F.col("day") / 7.0))
        .withColumn("day_cos", F.cos(F.lit(TWO_PI) * F.col("day") / 7.0))
        .withColumn("is_night", (F.col("hour") < 6) | (F.col("hour") > 22))
        .withColumn("is_business_hours", (F.col("hour") >= 9) & (F.col("hour") <= 17))
        .withColumn("amount_x_pca_sum", amount * F.col("pca_sum"))
        .withColumn("amount_x_pca_mean", amount * F.col("pca_mean"))
        .drop("_pca_n", "_pca_sq")
    )


def amount_percentile(
    df: DataFrame, amount: str = "amount", out: str = "amount_percentile", keep_unusable: bool = False
) -> DataFrame:
    """(below + (ties + 1) / 2) / n over rows whose amount is neither null nor NaN.

    Other rows are left out, or kept with a null percentile if `keep_unusable`.

    Rows collapse to distinct amounts first (a partial aggregate), running
    totals are taken over the distinct amounts, and the result joins back on
    the amount. A hot amount is one row in the running totals; its join-back
    is split by adaptive skew-join handling.
    """
    rows = df.filter(usable(F.col(amount)))
    counts = rows.groupBy(F.col(amount).alias("_a")).agg(F.count(F.lit(1)).alias("_ties"))
    cum = running_totals(counts, range_bucket(counts, "_a"), [F.col("_a").asc()], {"_below": F.col("_ties")}, inclusive=False)
    n = counts.agg(F.sum("_ties").alias("_n"))
    pct = cum.crossJoin(n).select(  # n is a single aggregate row
        "_a", ((F.col("_below") + (F.col("_ties") + 1) / 2.0) / F.col("_n")).alias(out)
    )
    if keep_unusable:
        return df.join(pct, df[amount] == pct["_a"], "left").drop("_a")
    return rows.join(pct, rows[amount] == pct["_a"], "inner").drop("_a")


def amount_zscore(df: DataFrame, amount: str = "amount", out: str = "amount_zscore", keep_unusable: bool = False) -> DataFrame:
    """(amount - mean) / sample deviation over rows with a usable amount; null when undefined.

    Other rows are left out, or kept without a usable score if `keep_unusable`.
    """
    rows = df.filter(usable(F.col(amount)))
    stats = rows.agg(F.avg(amount).alias("_m"), F.stddev_samp(amount).alias("_s"))
    return (df if keep_unusable else rows).crossJoin(stats).withColumn(  # stats is a single aggregate row
        out, F.when(F.col("_s") > 0, (F.col(amount) - F.col("_m")) / F.col("_s"))
    ).drop("_m", "_s")


def zero_fill(c: Column) -> Column:
    """Booleans to 1.0/0.0; null and NaN to 0.0."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def card_feature_columns(df: DataFrame) -> DataFrame:
    """All 49 card features as columns (unfilled) over valid rows, relative stats over this row set."""
    return amount_zscore(card_row_features(amount_percentile(df)))  # the percentile needs a shuffle, so it comes while rows are narrow


def card_feature_matrix(df: DataFrame) -> DataFrame:
    feats = card_feature_columns(df)
    return feats.select("transaction_id", F.array(*[zero_fill(F.col(c)) for c in CARD_FEATURES]).alias("features"))


def standard_scale(df: DataFrame, names: list[str]) -> DataFrame:
    """Centre each column and divide by its population deviation (1 for a constant column)."""
    stats = df.agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(names)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(names)],
    )
    j = df.crossJoin(stats)  # stats is a single aggregate row
    scaled = []
    for i, c in enumerate(names):
        s = F.col(f"_s{i}")
        scaled.append(((F.col(c) - F.col(f"_m{i}")) / F.when(s > 0, s).otherwise(F.lit(1.0))).alias(c))
    keep = [c for c in df.columns if c not in names]
    return j.select(*keep, *scaled)


def merchant_row_features(df: DataFrame) -> DataFrame:
    amount, hour, dow = F.col("amount"), F.col("hour").cast("double"), F.col("day_of_week").cast("double")
    return df.select(
        "*",
        F.log1p(amount).alias("amount_log"),
        F.sqrt(amount).alias("amount_sqrt"),
        F.try_divide(amount, F.col("avg_amount") + 1.0).alias("amount_to_avg_ratio"),
        F.try_divide(amount, F.col("max_amount") + 1.0).alias("amount_to_max_ratio"),
        F.sin(F.lit(TWO_PI) * hour / 24.0).alias("hour_sin"),
        F.cos(F.lit(TWO_PI) * hour / 24.0).alias("hour_cos"),
        F.sin(F.lit(TWO_PI) * dow / 7.0).alias("day_sin"),
        F.cos(F.lit(TWO_PI) * dow / 7.0).alias("day_cos"),
        ((F.col("hour") < 6) | (F.col("hour") > 22)).alias("is_night"),
        ((F.col("hour") >= 9) & (F.col("hour") <= 17)).alias("is_business_hours"),
        (amount * hour).alias("amount_x_hour"),
        F.when(F.col("is_weekend"), amount).otherwise(F.lit(0.0)).alias("amount_x_weekend"),
        (F.col("avg_amount") * hour).alias("avg_amount_x_hour"),
        (F.col("previous_transactions") / 100.0).alias("previous_txn_rate"),
    )


def utc_hour(ts: Column) -> Column:
    """Hour of day in UTC, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Weekday in UTC with Monday 0 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)) + 3, F.lit(7)).cast("int")


def calendar_features(df: DataFrame) -> DataFrame:
    h, d = utc_hour(F.col("timestamp")), utc_weekday(F.col("timestamp"))
    return df.select(
        "transaction_id",
        h.alias("ts_hour"),
        d.alias("ts_day_of_week"),
        d.isin(5, 6).alias("ts_is_weekend"),
        F.coalesce(
            (h == F.col("hour")) & (d == F.col("day_of_week")) & (d.isin(5, 6) == F.col("is_weekend")), F.lit(False)
        ).alias("consistent"),
    )


def pattern_columns() -> dict[str, Column]:
    """Whether a merchant transaction matches the amount, time and watch-list fraud patterns."""
    found = {
        "amount": F.col("amount") > F.col("avg_amount") * 10.0,
        "time": (F.col("hour") < 6) | (F.col("hour") > 23),
        "merchant": F.col("merchant").isin(*WATCH_LIST),
    }
    return {name: F.coalesce(flag, F.lit(False)) for name, flag in found.items()}


def pattern_flags(df: DataFrame) -> DataFrame:
    return df.select("transaction_id", *[flag.alias(f"{name}_anomaly") for name, flag in pattern_columns().items()])


def category_text(c: str) -> Column:
    """Categorical value as text; null is the text None."""
    return F.coalesce(F.col(c), F.lit("None"))


def fit_category_codes(df: DataFrame, cols: list[str] = MERCHANT_CATEGORICALS) -> DataFrame:
    """The dictionary (column_name, value, code): each column's values by code point, numbered from 0.

    Values are numbered in ranges of their first bytes, so none reach the driver.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), category_text(c).alias("value")) for c in cols])
    values = df.select(F.explode(pairs).alias("_kv")).select("_kv.*").distinct()
    start = F.hex(F.substring(F.encode("value", "UTF-8"), 1, 6))
    keyed = values.withColumn("_key", F.conv(F.rpad(start, 12, "0"), 16, 10).cast("double"))
    numbered = running_totals(keyed, range_bucket(keyed, "_key"), [F.col("value")], {"code": F.lit(1).cast("long")}, partition_cols=["column_name"])
    return numbered.select("column_name", "value", (F.col("code") - 1).cast("int").alias("code"))


def apply_category_codes(df: DataFrame, codes: DataFrame, cols: list[str] = MERCHANT_CATEGORICALS, unseen: dict[str, int] | None = None) -> DataFrame:
    """`df` with `<column>_encoded` for each column. Values that the dictionary lacks get the column's code in `unseen`, or null."""
    for c in cols:
        own = codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        code = F.col("_code") if unseen is None else F.coalesce("_code", F.lit(unseen.get(c, 0)))
        df = df.join(own, category_text(c) == F.col("_value"), "left").withColumn(f"{c}_encoded", code).drop("_value", "_code")
    return df


def label_encode(df: DataFrame) -> DataFrame:
    return apply_category_codes(df, fit_category_codes(df)).select("transaction_id", *[f"{c}_encoded" for c in MERCHANT_CATEGORICALS])


def unseen_categories(df: DataFrame, cutoff_ts: Column, cols: list[str] = MERCHANT_CATEGORICALS) -> DataFrame:
    """Values present at or after the cutoff that never occur before it, with their row counts."""
    long = df.select(
        (F.col("timestamp") < cutoff_ts).alias("_fit"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), category_text(c).alias("value")) for c in cols])).alias("_kv"),
    ).select("_fit", "_kv.column_name", "_kv.value")
    fit = long.filter("_fit").select("column_name", "value").distinct()
    apply = long.filter(~F.col("_fit")).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("apply_rows"))
    return apply.join(fit, ["column_name", "value"], "left_anti")


def fraud_type_counts(df: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    per = df.filter(F.col("is_fraud")).groupBy("fraud_type").agg(F.count(F.lit(1)).alias("fraud_count"))
    # One row per fraud type: the total is a window over the aggregated rows.
    return per.withColumn("share", F.col("fraud_count") / F.sum("fraud_count").over(Window.partitionBy()))


def merchant_feature_columns(df: DataFrame) -> DataFrame:
    """All 27 merchant features as columns; rows without an amount stay, with null amount features."""
    feats = merchant_row_features(amount_percentile(df, keep_unusable=True))
    feats = amount_zscore(feats, keep_unusable=True)
    return apply_category_codes(feats, fit_category_codes(df))


def merchant_feature_matrix(df: DataFrame) -> DataFrame:
    feats = merchant_feature_columns(df)
    return feats.select("transaction_id", F.array(*[zero_fill(F.col(c)) for c in MERCHANT_FEATURES]).alias("features"))
