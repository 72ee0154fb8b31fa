"""Reports over the decision log: funnel, score buckets, losses, threshold
trade-offs, histograms and score drift.

Each report is a single scan with a partial aggregate; small results (ten
buckets, seven thresholds) are laid out after aggregation, never by
multiplying rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.numeric import MONEY, exact_sum, money_round, round_half_up, score_bucket
from txrisk.operators import decision_log as dl

FUNNEL_ORDER = {"approve": 1, "step_up_review": 2, "decline": 3}
THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
WEEK_SECONDS = 604800.0
PSI_FLOOR = 1e-4
PSI_STABLE = 0.1
PSI_MODERATE = 0.25


def funnel_order(action: Column) -> Column:
    return (
        F.when(action == "approve", F.lit(1)).when(action == "step_up_review", F.lit(2)).when(action == "decline", F.lit(3)).otherwise(F.lit(4))
    )


def approval_funnel(log: DataFrame) -> DataFrame:
    per = log.groupBy("action").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum(F.col("amount")).alias("_amount"),
        F.avg("fraud_score").alias("_avg"),
    )
    # One row per action: the total is a window over the aggregated rows only.
    total = F.sum("transaction_count").over(Window.partitionBy())
    return per.select(
        "action",
        funnel_order(F.col("action")).alias("funnel_order"),
        "transaction_count",
        round_half_up(F.col("transaction_count") * F.lit(100.0) / total, 2).alias("pct_of_volume"),
        money_round(F.col("_amount")).alias("total_amount"),
        round_half_up(F.col("_avg"), 4).alias("avg_fraud_score"),
    )


def score_decile_summary(labelled: DataFrame) -> DataFrame:
    """`labelled` carries fraud_score and a non-null boolean `label`."""
    return (
        labelled.filter(F.col("label").isNotNull())
        .groupBy(score_bucket(F.col("fraud_score")).alias("score_decile"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.count_if(F.col("label")).alias("confirmed_fraud_count"))
        .withColumn(
            "fraud_rate_pct",
            round_half_up(F.col("confirmed_fraud_count") * F.lit(100.0) / F.col("transaction_count"), 2),
        )
    )


def loss_by_decile(labelled: DataFrame) -> DataFrame:
    return (
        labelled.filter(F.col("label").isNotNull())
        .groupBy(score_bucket(F.col("fraud_score")).alias("score_decile"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_if(F.col("label")).alias("confirmed_fraud_count"),
            exact_sum(F.col("amount")).alias("_total"),
            exact_sum(F.when(F.col("label"), F.col("amount")).otherwise(F.lit(0.0))).alias("_fraud"),
        )
        .select(
            "score_decile",
            "transaction_count",
            "confirmed_fraud_count",
            round_half_up(F.col("confirmed_fraud_count") * F.lit(100.0) / F.col("transaction_count"), 2).alias("fraud_rate_pct"),
            money_round(F.col("_total")).alias("total_amount"),
            money_round(F.coalesce(F.col("_fraud"), F.lit(0))).alias("confirmed_fraud_amount"),
        )
    )


def threshold_tradeoff(labelled: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """What declining at each threshold would catch, miss and wrongly decline.

    One pass computes every threshold's counts as separate conditional
    aggregates; the per-threshold rows are then unpacked from that one row.
    """
    lab = labelled.filter(F.col("label").isNotNull())
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col("fraud_score") >= F.lit(t)
        aggs += [
            F.count_if(hit).alias(f"d{i}"),
            F.count_if(hit & F.col("label")).alias(f"c{i}"),
            F.count_if(~hit & F.col("label")).alias(f"m{i}"),
            F.count_if(hit & ~F.col("label")).alias(f"f{i}"),
            exact_sum(F.when(hit & ~F.col("label"), F.col("amount"))).alias(f"a{i}"),
        ]
    one = lab.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.col(f"d{i}").alias("would_decline_count"),
                F.col(f"c{i}").alias("fraud_caught"),
                F.col(f"m{i}").alias("fraud_missed"),
                F.col(f"f{i}").alias("false_declines"),
                money_round(F.coalesce(F.col(f"a{i}"), F.lit(0))).alias("false_decline_amount"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return one.filter(F.col("_n") > 0).select(F.inline(rows))


def score_histogram(log: DataFrame, start: float, end: float) -> DataFrame:
    return (
        log.filter((F.col("created_at") >= F.lit(float(start))) & (F.col("created_at") < F.lit(float(end))))
        .groupBy(score_bucket(F.col("fraud_score")).alias("score_decile"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )


def _window_counts(log: DataFrame, as_of: float, days: float = 7.0) -> DataFrame:
    """Counts per (window, bucket) for the recent and baseline windows in one scan."""
    span = days * 86400.0
    t = F.col("created_at")
    window = F.when((t >= F.lit(as_of - span)) & (t < F.lit(as_of)), F.lit("recent")).when(
        (t >= F.lit(as_of - 2 * span)) & (t < F.lit(as_of - span)), F.lit("baseline")
    )
    return (
        log.filter((t >= F.lit(as_of - 2 * span)) & (t < F.lit(as_of)))
        .groupBy(score_bucket(F.col("fraud_score")).alias("score_decile"))
        .agg(F.count_if(window == "baseline").alias("b"), F.count_if(window == "recent").alias("r"))
    )


def _drift_buckets(spark: SparkSession, log: DataFrame, as_of: float, days: float = 7.0) -> DataFrame:
    """Ten rows: bucket, baseline and recent counts and window totals (zeros where empty)."""
    counts = _window_counts(log, float(as_of), days)
    spine = spark.range(10).select(F.col("id").cast("int").alias("score_decile"))
    j = spine.join(counts, "score_decile", "left").fillna(0, subset=["b", "r"])
    tot = Window.partitionBy()  # ten rows
    return j.withColumn("tot_b", F.sum("b").over(tot)).withColumn("tot_r", F.sum("r").over(tot))


def drift_decile_shares(spark: SparkSession, log: DataFrame, as_of: float, days: float = 7.0) -> DataFrame:
    j = _drift_buckets(spark, log, as_of, days)

    def pct(c: str, total: str) -> Column:
        return F.when(F.col(total) > 0, round_half_up(F.col(c) * F.lit(100.0) / F.col(total), 2)).otherwise(F.lit(0.0))

    return j.select("score_decile", pct("b", "tot_b").alias("baseline_pct"), pct("r", "tot_r").alias("recent_pct"))


def score_drift(spark: SparkSession, log: DataFrame, as_of: float, days: float = 7.0, with_shares: bool = False) -> DataFrame:
    """Population Stability Index of the recent window against the baseline window."""
    j = _drift_buckets(spark, log, as_of, days)
    share_b = F.greatest(F.when(F.col("tot_b") > 0, F.col("b") / F.col("tot_b")).otherwise(F.lit(0.0)), F.lit(PSI_FLOOR))
    share_r = F.greatest(F.when(F.col("tot_r") > 0, F.col("r") / F.col("tot_r")).otherwise(F.lit(0.0)), F.lit(PSI_FLOOR))
    term = (share_r - share_b) * F.log(share_r / share_b)
    shares = F.struct(
        F.col("score_decile"),
        F.when(F.col("tot_b") > 0, round_half_up(F.col("b") * F.lit(100.0) / F.col("tot_b"), 2)).otherwise(F.lit(0.0)).alias("baseline_pct"),
        F.when(F.col("tot_r") > 0, round_half_up(F.col("r") * F.lit(100.0) / F.col("tot_r"), 2)).otherwise(F.lit(0.0)).alias("recent_pct"),
    )
    agg = j.agg(
        F.sum(term).alias("_psi"),
        F.max("tot_b").cast("long").alias("baseline_count"),
        F.max("tot_r").cast("long").alias("recent_count"),
        F.sort_array(F.collect_list(shares)).alias("deciles"),
    )
    interp = (
        F.when((F.col("baseline_count") == 0) | (F.col("recent_count") == 0), F.lit("insufficient_data"))
        .when(F.col("_psi") < PSI_STABLE, F.lit("stable"))
        .when(F.col("_psi") < PSI_MODERATE, F.lit("moderate_shift"))
        .otherwise(F.lit("significant_shift"))
    )
    cols = [round_half_up(F.col("_psi"), 4).alias("psi"), interp.alias("interpretation"), "baseline_count", "recent_count"]
    if with_shares:
        cols.append("deciles")
    return agg.select(*cols)


def member_drift(spark: SparkSession, log: DataFrame, members: list[str], as_of: float) -> DataFrame:
    """`score_drift` of each member's scores in the log's JSON objects, one row per member.

    Scores that are absent, no numbers or outside 0 to 1 don't count.
    """
    scores = F.from_json("model_scores", ", ".join(f"`{m}` double" for m in members))
    found = None
    for member in members:
        value = log.select("created_at", scores[member].alias("fraud_score")).where("fraud_score between 0 and 1")
        drift = score_drift(spark, value, as_of)
        row = drift.select(F.lit(member).alias("member"), F.coalesce("psi", F.lit(0.0)).alias("psi"), "interpretation", "baseline_count", "recent_count")
        found = row if found is None else found.unionByName(row)
    return found


def account_risk_rollup(log: DataFrame, resolutions: DataFrame, cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decisions, declines, open reviews and confirmed fraud money per account, with its credit limit.

    A decision belongs to the one account that its transaction names; decisions without
    one share a row with a null account. Decisions are summed per transaction before the
    account is looked up, so that a transaction logged often is no burden.
    """
    named = cards.where("transaction_id is not null and account_id is not null").groupBy("transaction_id")
    owner = named.agg(F.min("account_id").alias("account_id"), F.max("account_id").alias("_other")).where("account_id = _other").drop("_other")
    resolved = resolutions.where(dl.accepted_verdict()).select(F.col("case_id").alias("id"), F.lit(True).alias("_resolved")).distinct()
    labelled = dl.current_labels(log, resolutions).join(resolved, "id", "left")
    review = (F.col("action") == dl.REVIEW_ACTION) & F.col("_resolved").isNull()
    counts = ["decision_count", "decline_count", "pending_count"]
    sums = labelled.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias(counts[0]),
        F.count_if(F.col("action") == "decline").alias(counts[1]),
        F.count_if(review).alias(counts[2]),
        F.sum(F.when(F.col("label"), F.col("amount")).cast(MONEY)).alias("_fraud"),
    )
    per_account = sums.join(owner, "transaction_id", "left").groupBy("account_id").agg(*[F.sum(c).alias(c) for c in counts], F.sum("_fraud").alias("_fraud"))
    money = round_half_up(F.coalesce("_fraud", F.lit(0).cast(MONEY)), 2).alias("confirmed_fraud_amount")
    return per_account.join(accounts.select("account_id", "credit_limit"), "account_id", "left").select("account_id", "credit_limit", *counts, money)


def policy_change_impact(log: DataFrame, resolutions: DataFrame, review_bar: float = 0.40, decline_bar: float = 0.75) -> DataFrame:
    """How decisions, money and known outcomes would move between actions under other score bars.

    A large amount lowers the bar for a review, and a recent delinquency lowers both.
    """
    large = F.when(F.col("amount") >= 3000.0, 0.15).otherwise(0.0)
    delinquent = F.when(F.array_contains(F.from_json("reason_codes", "array<string>"), "RECENT_DELINQUENCY"), 0.15).otherwise(0.0)
    score = F.col("fraud_score")
    proposed = F.when(score >= F.lit(decline_bar) - delinquent, "decline").when(score >= F.lit(review_bar) - large - delinquent, "step_up_review").otherwise("approve")
    amount = F.col("amount").cast(MONEY)
    moved = dl.current_labels(log, resolutions).groupBy(F.col("action").alias("current_action"), proposed.alias("proposed_action"))
    return moved.agg(
        F.count(F.lit(1)).alias("decision_count"),
        round_half_up(F.sum(amount), 2).alias("total_amount"),
        F.count_if(F.col("label")).alias("known_fraud_count"),
        F.count_if(~F.col("label")).alias("known_good_count"),
        round_half_up(F.coalesce(F.sum(F.when(F.col("label"), amount)), F.lit(0).cast(MONEY)), 2).alias("known_fraud_amount"),
    )


def psi_reference(baseline: list[int], recent: list[int]) -> float:
    """Plain-Python PSI over ten bucket counts (used to check the Spark job)."""
    b_tot, r_tot = sum(baseline), sum(recent)
    s = 0.0
    for b, r in zip(baseline, recent):
        pb = max(b / b_tot if b_tot else 0.0, PSI_FLOOR)
        pr = max(r / r_tot if r_tot else 0.0, PSI_FLOOR)
        s += (pr - pb) * math.log(pr / pb)
    return s


def decision_log_summary(spark: SparkSession, log: DataFrame, labelled: DataFrame, as_of: float) -> DataFrame:
    """One row: funnel, deciles and drift, each exactly as its own report."""
    funnel = approval_funnel(log).agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("funnel_order").alias("o"),
                        F.col("action").alias("a"),
                        F.struct("action", "transaction_count", "pct_of_volume", "total_amount", "avg_fraud_score").alias("row"),
                    )
                )
            ),
            lambda x: x["row"],
        ).alias("funnel")
    )
    deciles = score_decile_summary(labelled).agg(
        F.sort_array(F.collect_list(F.struct("score_decile", "transaction_count", "confirmed_fraud_count", "fraud_rate_pct"))).alias(
            "deciles"
        )
    )
    drift = score_drift(spark, log, as_of, with_shares=True).select(
        F.struct("psi", "interpretation", "baseline_count", "recent_count", "deciles").alias("drift")
    )
    # Each side is a single aggregate row.
    return funnel.crossJoin(deciles).crossJoin(drift)
