"""Live decision counts: a stateful streaming aggregate per (day, action, score bucket).

Sums are exact decimals, so the totals are independent of batch boundaries.
Each micro-batch gives the counts that it changed; the state is one row per day, action
and bucket, which grows with calendar days, not with decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numeric import MONEY, score_bucket


def daily_counts(log: DataFrame) -> DataFrame:
    """Batch or streaming aggregate of decisions by UTC day, action and score bucket."""
    day = F.date_from_unix_date(F.floor(F.col("created_at") / 86400).cast("int"))
    return log.groupBy(day.alias("day"), F.col("action"), score_bucket(F.col("fraud_score")).alias("score_decile")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col("amount").cast(MONEY)).alias("_amount"),
        F.sum(F.col("fraud_score").cast(MONEY)).alias("_score"),
    )


def finish(counts: DataFrame) -> DataFrame:
    return counts.select(
        "day",
        "action",
        "score_decile",
        "transaction_count",
        F.col("_amount").cast("double").alias("total_amount"),
        F.col("_score").cast("double").alias("fraud_score_sum"),
    )
