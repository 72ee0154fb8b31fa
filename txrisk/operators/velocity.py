"""Burst detection: does a transaction complete `count` payments by the same
user within `span` seconds?

The (count-1)-th predecessor of each transaction in the user's event-time
order is found without putting a whole user in one task: rows are grouped
by (user, time bucket); inside a bucket the predecessor comes from a lag;
the first rows of a bucket take it from a short carry list, the last
count-1 event times before the bucket, built from per-bucket tails (at most
count-1 values per bucket) over the user's previous count-1 non-empty
buckets. A hot user is therefore spread over its time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def predecessor_times(
    df: DataFrame, user: str, ts: str, tiebreak: str, k: int, bucket_seconds: int = 3600
) -> DataFrame:
    """Add `_pred_us`: event time (micros) of the k-th predecessor of each row, null if fewer."""
    us = F.unix_micros(F.col(ts))
    rows = df.withColumn("_us", us).withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(user, "_b").orderBy("_us", tiebreak)
    rows = rows.withColumn("_i", F.row_number().over(in_bucket)).withColumn("_lag", F.lag("_us", k).over(in_bucket))
    # Last k event times of each (user, bucket), ascending.
    rev = Window.partitionBy(user, "_b").orderBy(F.col("_us").desc(), F.col(tiebreak).desc())
    tails = (
        rows.select(user, "_b", "_us", tiebreak, F.row_number().over(rev).alias("_r"))
        .filter(F.col("_r") <= k)
        .groupBy(user, "_b")
        .agg(F.sort_array(F.collect_list(F.struct("_us", tiebreak))).alias("_tail"))
    )
    # The previous k non-empty buckets hold at least k rows, enough to cover the carry.
    prev = Window.partitionBy(user).orderBy("_b").rowsBetween(-k, -1)
    carry = tails.select(
        user,
        "_b",
        F.transform(F.flatten(F.collect_list("_tail").over(prev)), lambda x: x["_us"]).alias("_carry"),
    )
    j = rows.join(carry, [user, "_b"], "left")
    # Row i (1-based) of a bucket needs the (k - i + 1)-th last time before the bucket.
    from_carry = F.try_element_at(F.col("_carry"), -(F.lit(k) - F.col("_i") + 1))
    pred = F.when(F.col("_i") > k, F.col("_lag")).otherwise(from_carry)
    return j.withColumn("_pred_us", pred).drop("_b", "_i", "_lag", "_carry")


def velocity_flags(df: DataFrame, count: int = 5, span_seconds: float = 300.0, bucket_seconds: int = 3600) -> DataFrame:
    """One row per distinct transaction: velocity flag and span to the (count-1)-th predecessor."""
    one = df.dropDuplicates(["transaction_id"])
    pred = predecessor_times(one, "user_id", "timestamp", "transaction_id", count - 1, bucket_seconds)
    span = (F.col("_us") - F.col("_pred_us")) / F.lit(1e6)
    return pred.select(
        "transaction_id",
        "user_id",
        F.coalesce(span < F.lit(float(span_seconds)), F.lit(False)).alias("velocity"),
        span.alias("burst_span_seconds"),
    )
