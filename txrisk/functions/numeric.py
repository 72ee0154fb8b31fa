"""Small numeric column helpers shared by reports and features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so totals are exact and independent of
# partitioning or row order; 38 digits leave room for ~1e17 in the
# integer part at 10 fractional digits.
MONEY = "decimal(38,10)"


def round_half_up(col: Column, places: int) -> Column:
    """Round to `places` decimals, ties away from zero, as a double."""
    return F.round(col, places).cast("double")


def exact_sum(col: Column) -> Column:
    """Order-independent sum of a double column through a decimal accumulator."""
    return F.sum(col.cast(MONEY))


def money_round(sum_col: Column, places: int = 2) -> Column:
    """Round an exact decimal sum half away from zero and return a double."""
    return F.round(sum_col, places).cast("double")


def usable(col: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def unit_hash(*cols: Column, seed: int = 42) -> Column:
    """A seeded hash mapped to [0, 1); deterministic across clusters and partitionings."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def score_bucket(score: Column) -> Column:
    """Fixed-width score bucket 0..9 with 1.0 in bucket 9 (computed in doubles); null without a score."""
    return F.when(score.isNotNull(), F.floor(F.least(score * F.lit(10.0), F.lit(9.0))).cast("int"))
