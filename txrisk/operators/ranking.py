"""Global order without a single-task window.

A window with no partition key sends every row to one task. Instead, rows
are cut into contiguous ranges of the ordering key (split points from an
approximate quantile sketch, or uniform hash ranges), each range is ordered
by an ordinary partitioned window, and each range adds the totals of the
ranges before it. The per-range totals are one row per range, so they are
safely broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def _bucket_tree(key: Column, splits: list[float], lo: int, hi: int) -> Column:
    """Balanced CASE tree: index of the range holding `key` among splits[lo:hi]."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < F.lit(splits[mid]), _bucket_tree(key, splits, lo, mid)).otherwise(
        _bucket_tree(key, splits, mid + 1, hi)
    )


def range_bucket(df: DataFrame, key: str, buckets: int | None = None, rel_error: float = 0.001) -> Column:
    """Range index of a numeric key: ascending ranges, nulls in range -1, NaN in the last.

    Equal keys always share a range. Split points come from one approximate
    quantile pass; only those split points reach the driver.
    """
    b = buckets or default_buckets(df)
    splits: list[float] = []
    if b > 1:
        probs = [i / b for i in range(1, b)]
        qs = df.select(F.col(key).cast("double").alias("k")).filter(F.col("k").isNotNull() & ~F.isnan("k")).approxQuantile(
            "k", probs, rel_error
        )
        splits = sorted(set(qs))
    k = F.col(key).cast("double")
    return F.when(k.isNull(), F.lit(-1)).otherwise(_bucket_tree(k, splits, 0, len(splits)))


def hash_bucket(h: Column, buckets: int) -> Column:
    """Range index for a uniform 64-bit hash: equal-width ranges of the signed space."""
    # Map the signed 64-bit value to [0, 1) through a double, keeping order.
    unit = (h.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.least(F.floor(unit * F.lit(float(buckets))).cast("int"), F.lit(buckets - 1))


def _offsets(df: DataFrame, bucket: str, totals: dict[str, Column], descending: bool, partition_cols: list[str]) -> DataFrame:
    per = df.groupBy(*partition_cols, bucket).agg(*[t.alias(f"_t_{n}") for n, t in totals.items()])
    order = F.col(bucket).desc() if descending else F.col(bucket).asc()
    w = Window.partitionBy(*partition_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        *partition_cols,
        bucket,
        *[F.coalesce(F.sum(f"_t_{n}").over(w), F.lit(0)).alias(f"_o_{n}") for n in totals],
    )


def running_totals(
    df: DataFrame,
    bucket: Column,
    order: list[Column],
    values: dict[str, Column],
    descending_buckets: bool = False,
    partition_cols: list[str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running totals of `values` in the global order `order`.

    `bucket` must be monotone in `order` (every row of a lower range sorts
    before every row of a higher one; reversed when `descending_buckets`).
    Within each optional partition group the totals restart.
    """
    parts = partition_cols or []
    tagged = df.withColumn("_bucket", bucket)
    offsets = _offsets(tagged, "_bucket", {n: F.sum(v) for n, v in values.items()}, descending_buckets, parts)
    w = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    within = tagged.select("*", *[F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_w_{n}") for n, v in values.items()])
    # One row per (group, range): bounded by groups x ranges.
    joined = within.join(F.broadcast(offsets), [*parts, "_bucket"], "left")
    for n in values:
        joined = joined.withColumn(n, F.col(f"_o_{n}") + F.col(f"_w_{n}"))
    return joined.drop("_bucket", *[f"_o_{n}" for n in values], *[f"_w_{n}" for n in values])


def global_row_number(df: DataFrame, key: str, tiebreak: list[str], name: str = "rn", descending: bool = False,
                      buckets: int | None = None) -> DataFrame:
    """1-based row number in the order (key, *tiebreak), ascending or descending."""
    b = range_bucket(df, key, buckets)
    if descending:
        order = [F.col(key).desc_nulls_last(), *[F.col(c).desc() for c in tiebreak]]
    else:
        order = [F.col(key).asc_nulls_first(), *[F.col(c).asc() for c in tiebreak]]
    return running_totals(df, b, order, {name: F.lit(1).cast("long")}, descending_buckets=descending)
