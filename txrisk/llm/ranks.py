"""Numbering the rows of each group without bringing a large group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task numbers on average, if the group holds the whole table.
ROWS_PER_SALT = 100_000


def ranked(rows: DataFrame, group: str, order: list[Column], n_rows: int, part: Column | None = None) -> DataFrame:
    """`rows` with rank: 0, 1, 2 ... within each value of `group`, null being a value too.

    Each group is split by a hash of the ordering columns. Rows are numbered inside each
    part, and the sizes of the parts before it are added. Rows that are equal in all
    ordering columns get different ranks in no set order.

    Ranks follow `order` within a part only. If they are to follow it throughout, `part`
    gives the parts: a number that never falls along that order. `n_rows` then has no effect.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(1 + n_rows // ROWS_PER_SALT)) if part is None else part)
    counted = salted.groupBy(F.col(group).alias("_group"), F.col("_salt").alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counted.select("_group", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    placed = salted.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)) - 1)
    joined = placed.join(offsets, placed[group].eqNullSafe(offsets["_group"]) & (placed["_salt"] == offsets["_part"]))
    return joined.withColumn("rank", F.col("_before") + F.col("_row")).drop("_salt", "_group", "_part", "_row", "_before")
