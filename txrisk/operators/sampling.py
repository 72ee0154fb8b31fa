"""Seeded sampling, shuffling and splitting with exact sizes.

Each row gets a seeded 64-bit hash of (seed, row key). Sizes are exact:
rows are counted per uniform hash range (one small aggregate), ranges wholly
inside the cut are taken as they are, and only the boundary range is ranked.
The chosen rows depend on the seed and the row key, never on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.ranking import hash_bucket, running_totals

DEFAULT_HASH_BUCKETS = 4096


def seeded_hash(seed: int, key: list[Column]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *key)


def _bucketed(df: DataFrame, seed: int, key: list[Column], buckets: int) -> DataFrame:
    return df.withColumn("_h", seeded_hash(seed, key)).withColumn("_hb", hash_bucket(F.col("_h"), buckets))


def take_first(df: DataFrame, n: int, seed: int, key: list[Column], buckets: int = DEFAULT_HASH_BUCKETS) -> DataFrame:
    """Exactly min(n, rows) rows: those first in (hash, key) order."""
    if n <= 0:
        return df.limit(0)
    tagged = _bucketed(df, seed, key, buckets)
    counts = sorted(tagged.groupBy("_hb").count().collect())  # at most `buckets` small rows
    taken, boundary, need = 0, None, 0
    for b, c in counts:
        if taken + c >= n:
            boundary, need = b, n - taken
            break
        taken += c
    if boundary is None:
        return df
    from pyspark.sql import Window

    w = Window.partitionBy("_hb").orderBy("_h", *key)
    edge = tagged.filter(F.col("_hb") == boundary).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= need).drop("_r")
    return tagged.filter(F.col("_hb") < boundary).unionByName(edge).drop("_h", "_hb")


def sample_n(df: DataFrame, n: int, seed: int, key: list[Column]) -> DataFrame:
    return take_first(df, n, seed, key)


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: list[Column]) -> DataFrame:
    """round(fraction * N) rows (halves to even), N counted once."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction >= 1.0:
        return df
    n = round(fraction * df.count())
    return take_first(df, n, seed, key)


def seeded_positions(df: DataFrame, seed: int, key: list[Column], name: str = "position",
                     buckets: int = DEFAULT_HASH_BUCKETS, partition_cols: list[str] | None = None) -> DataFrame:
    """0-based position of every row in seeded hash order (within optional groups)."""
    tagged = df.withColumn("_h", seeded_hash(seed, key))
    numbered = running_totals(
        tagged,
        hash_bucket(F.col("_h"), buckets),
        [F.col("_h"), *key],
        {name: F.lit(1).cast("long")},
        partition_cols=partition_cols,
    )
    return numbered.withColumn(name, F.col(name) - 1).drop("_h")


def shuffle_head(df: DataFrame, seed: int, key: list[Column], n: int | None = None) -> DataFrame:
    """Seeded permutation with dense positions from 0, optionally cut to the first n."""
    base = take_first(df, n, seed, key) if n is not None else df
    return seeded_positions(base, seed, key)


def stratified_split(df: DataFrame, label: str, seed: int, key: list[Column], test: float = 0.2, validation: float = 0.2) -> DataFrame:
    """Per class: ceil(test*n) rows test, ceil(validation*rest) validation, the rest train."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    ranked = seeded_positions(df, seed, key, name="_pos", partition_cols=[label])
    t = F.ceil(F.col("_n") * F.lit(test))
    v = F.ceil((F.col("_n") - t) * F.lit(validation))
    split = F.when(F.col("_pos") < t, F.lit("test")).when(F.col("_pos") < t + v, F.lit("validation")).otherwise(F.lit("train"))
    # One row per class value: broadcast.
    return ranked.join(F.broadcast(counts), label, "left").withColumn("split", split).drop("_pos", "_n")


def resize(df: DataFrame, n: int, seed: int, key: list[Column]) -> DataFrame:
    """Exactly n rows: whole copies of the table plus part of one more, or a sample when smaller."""
    total = df.count()
    if n < total or total == 0:
        return take_first(df, n, seed, key).withColumn("copy", F.lit(0).cast("long"))
    k, rest = divmod(n, total)
    full = df.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long"))))
    if rest == 0:
        return full
    part = take_first(df, rest, seed, key).withColumn("copy", F.lit(k).cast("long"))
    return full.unionByName(part)


def ceil_share(n: int, share: float) -> int:
    return int(math.ceil(n * share))
