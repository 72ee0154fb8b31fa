"""Row-level operators on card transactions: validation, normalisation,
projection, account context, rule scoring, explanation and policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import contributions as contrib
from txrisk.functions import rules
from txrisk.functions.numeric import exact_sum, money_round, round_half_up, usable
from txrisk.functions.policy import DEFAULT_POLICY, PolicyConfig, decide_columns
from txrisk.schemas import ACCOUNT_FIELDS, V_COLS


def _bad(c: Column) -> Column:
    return c.isNull() | F.isnan(c) | (c < 0)


def validation_error(amount: str = "amount", time: str = "time") -> Column:
    """Name of the first failing field (amount before time), or null when usable.

    Zero is valid; null, NaN and negatives are not.
    """
    return F.when(_bad(F.col(amount)), F.lit("amount")).when(_bad(F.col(time)), F.lit("time"))


def is_valid(amount: str = "amount", time: str = "time") -> Column:
    return validation_error(amount, time).isNull()


def validate(df: DataFrame) -> DataFrame:
    """Add `error_field` and `is_valid`; keeps every row."""
    return df.withColumn("error_field", validation_error()).withColumn("is_valid", F.col("error_field").isNull())


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows usable for scoring (amount and time present, not NaN, not negative)."""
    return df.filter(is_valid())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with error_field) from one validation expression."""
    checked = validate(df)
    return checked.filter("is_valid").drop("error_field", "is_valid"), checked.filter(~F.col("is_valid")).drop("is_valid")


def write_quarantine(invalid: DataFrame, path: str) -> None:
    """Append rejected rows, with the failing field, to a quarantine table."""
    invalid.write.mode("append").parquet(path)


def normalize(df: DataFrame) -> DataFrame:
    """Model input columns: empty id for null, absent numbers as 0.0, NaN kept."""
    return df.select(
        F.coalesce(F.col("transaction_id"), F.lit("")).alias("transaction_id"),
        F.coalesce(F.col("time"), F.lit(0.0)).alias("time"),
        F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in V_COLS]).alias("v"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
    )


def feature_projection(df: DataFrame) -> DataFrame:
    """The 30 raw inputs (v1..v28, time, amount) with the label, and the
    service's raw vector order (time, v1..v28, amount)."""
    return df.filter(F.col("class").isNotNull()).select(
        "transaction_id",
        F.array(*[F.col(c) for c in V_COLS], F.col("time"), F.col("amount")).alias("features"),
        F.array(F.col("time"), *[F.col(c) for c in V_COLS], F.col("amount")).alias("raw_vector"),
        F.col("class").alias("label"),
    )


def attach_accounts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left-join account context by account_id; unmatched or null fields become 0.

    No broadcast hint: the accounts table grows with the data, so the join
    strategy is left to adaptive execution, which broadcasts it only when its
    measured size is under the session's threshold and otherwise sort-merges
    (splitting hot accounts with skew-join handling).
    """
    acc = accounts.select(
        F.col("account_id").alias("_acc_id"),
        F.lit(True).alias("account_found"),
        *[F.col(c) for c in ACCOUNT_FIELDS],
    )
    joined = txns.join(acc, txns["account_id"] == acc["_acc_id"], "left").drop("_acc_id")
    return (
        joined.withColumn("account_found", F.coalesce(F.col("account_found"), F.lit(False)))
        .withColumn("credit_limit", F.coalesce(F.col("credit_limit"), F.lit(0.0)))
        .withColumn("current_balance", F.coalesce(F.col("current_balance"), F.lit(0.0)))
        .withColumn("account_age_days", F.coalesce(F.col("account_age_days"), F.lit(0)))
        .withColumn("delinquent_payments_count", F.coalesce(F.col("delinquent_payments_count"), F.lit(0)))
        .withColumn("avg_monthly_spend", F.coalesce(F.col("avg_monthly_spend"), F.lit(0.0)))
    )


def with_rule_score(df: DataFrame, col: str = "rule_score") -> DataFrame:
    return df.withColumn(col, rules.rule_score())


def rule_scores(df: DataFrame) -> DataFrame:
    return valid_rows(df).select(
        "transaction_id",
        rules.rule_score().alias("rule_score"),
    ).withColumn("prediction", (F.col("rule_score") > 0.5).cast("int"))


def rule_explanations(df: DataFrame) -> DataFrame:
    return valid_rows(df).select("transaction_id", rules.rule_explanation().alias("contributions"))


def apply_policy(
    df: DataFrame,
    score: str = "fraud_score",
    anomaly: Column | None = None,
    cfg: PolicyConfig = DEFAULT_POLICY,
) -> DataFrame:
    """Add the policy columns to rows carrying a score, amount and account fields."""
    cols = decide_columns(
        F.col(score),
        F.col("amount"),
        F.col("credit_limit"),
        F.col("current_balance"),
        F.col("delinquent_payments_count"),
        anomaly,
        cfg,
    )
    for name, c in cols.items():
        df = df.withColumn(name, c)
    return df


def credit_policy_decisions(txns: DataFrame, accounts: DataFrame, anomaly: float = 0.0) -> DataFrame:
    scored = valid_rows(txns).withColumn("fraud_score", rules.rule_score())
    decided = apply_policy(attach_accounts(scored, accounts), anomaly=F.lit(float(anomaly)))
    return decided.select(
        "transaction_id",
        "fraud_score",
        "utilization",
        "action",
        "risk_tier",
        "reason_codes",
        "credit_limit_current",
        "credit_limit_recommended",
        "adjustment_pct",
    )


def decision_narratives(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    scored = valid_rows(txns).withColumn("fraud_score", rules.rule_score()).withColumn(
        "contributions", rules.rule_explanation()
    )
    decided = apply_policy(attach_accounts(scored, accounts))
    return decided.select(
        "transaction_id",
        contrib.narrative(
            F.col("transaction_id"),
            F.col("action"),
            F.col("risk_tier"),
            F.col("reason_codes"),
            F.col("contributions"),
            F.col("fraud_score"),
        ).alias("narrative"),
    )


def top_rule_contributions(txns: DataFrame, n: int = 3) -> DataFrame:
    return rule_explanations(txns).select("transaction_id", contrib.top_contributions(F.col("contributions"), n).alias("top"))


def class_balance(df: DataFrame) -> DataFrame:
    return df.filter(F.col("class").isNotNull()).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("class") == 1).alias("fraud_count"),
        F.count_if(F.col("class") == 0).alias("normal_count"),
    ).withColumn("fraud_rate", F.try_divide(F.col("fraud_count").cast("double"), F.col("total_count").cast("double")))


def action_funnel(decided: DataFrame, score: str = "fraud_score") -> DataFrame:
    """Per action: count, share of volume, exact money and mean score.

    The share divides by the total count over all rows via a window over the
    already-aggregated rows (one row per action), not over raw rows.
    """
    per_action = decided.groupBy("action").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum(F.col("amount")).alias("_amount"),
        F.avg(score).alias("_avg_score"),
    )
    total = F.sum("transaction_count").over(Window.partitionBy())
    return per_action.select(
        "action",
        "transaction_count",
        round_half_up(F.col("transaction_count") * F.lit(100.0) / total, 2).alias("pct_of_volume"),
        money_round(F.col("_amount")).alias("total_amount"),
        round_half_up(F.col("_avg_score"), 4).alias("avg_fraud_score"),
    )


def rule_decision_funnel(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flagship report: how the rule-scored policy splits volume and money."""
    scored = valid_rows(txns).select("transaction_id", "amount", "account_id", rules.rule_score().alias("fraud_score"))
    acc = accounts.select("account_id", "delinquent_payments_count")
    joined = scored.join(acc, "account_id", "left").withColumn(
        "delinquent_payments_count", F.coalesce(F.col("delinquent_payments_count"), F.lit(0))
    )
    cols = decide_columns(F.col("fraud_score"), F.col("amount"), F.lit(0.0), F.lit(0.0), F.col("delinquent_payments_count"))
    return action_funnel(joined.withColumn("action", cols["action"]))


# Reference SQL (DuckDB dialect) for the flagship funnel, used by tests.
RULE_DECISION_FUNNEL_SQL = f"""
WITH scored AS (
  SELECT t.amount, {rules.rule_score_sql()} AS s, coalesce(a.delinquent_payments_count, 0) AS d
  FROM card_txns t LEFT JOIN accounts a ON t.account_id = a.account_id
  WHERE {rules.VALID_CARD_SQL}
), decided AS (
  SELECT amount, s,
    CASE WHEN s >= 0.85::DOUBLE - (CASE WHEN d > 0 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END) THEN 'decline'
         WHEN s >= 0.45::DOUBLE - (CASE WHEN amount >= 3000 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
                               - (CASE WHEN d > 0 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END) THEN 'step_up_review'
         ELSE 'approve' END AS action
  FROM scored
)
SELECT action, count(*) AS transaction_count,
  round(count(*) * 100.0 / (SELECT count(*) FROM decided), 2) AS pct_of_volume,
  round(sum(amount::DECIMAL(38,10)), 2)::DOUBLE AS total_amount,
  round(avg(s), 4) AS avg_fraud_score
FROM decided GROUP BY action
"""


def decision_time() -> Column:
    """Creation time of a decision in epoch seconds: the event time, or now where the event has none."""
    return F.unix_micros(F.coalesce(F.col("timestamp"), F.current_timestamp())) / F.lit(1e6)
