"""Jobs over card transactions and accounts, each a function of (spark, folder).

`folder` holds the tables as `<name>.parquet`. Every job reads whole tables
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import cards
from txrisk.session import work_path
from txrisk.sources.tables import read_table


def _card(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def validate_card_transactions(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per row: is it usable for scoring, and which field fails first.

    Invalid rows are appended, with the failing field, to a quarantine table
    (under the session's shared folder unless a path is given).
    """
    checked = cards.validate(_card(spark, folder))
    target = quarantine or work_path(spark, "quarantine", "card_txns", fresh=True)
    cards.write_quarantine(checked.filter(~F.col("is_valid")).drop("is_valid"), target)
    return checked.select("transaction_id", "amount", "time", "is_valid", "error_field")


def normalize_card_fields(spark: SparkSession, folder: str) -> DataFrame:
    return cards.normalize(_card(spark, folder))


def card_feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    return cards.feature_projection(_card(spark, folder))


def attach_accounts(spark: SparkSession, folder: str) -> DataFrame:
    from txrisk.functions.policy import utilization

    out = cards.attach_accounts(_card(spark, folder), _accounts(spark, folder))
    return out.select(
        "transaction_id",
        "account_id",
        "account_found",
        "credit_limit",
        "current_balance",
        "account_age_days",
        "delinquent_payments_count",
        "avg_monthly_spend",
        utilization(F.col("credit_limit"), F.col("current_balance")).alias("utilization"),
    )


def rule_scores(spark: SparkSession, folder: str) -> DataFrame:
    return cards.rule_scores(_card(spark, folder))


def rule_explanations(spark: SparkSession, folder: str) -> DataFrame:
    return cards.rule_explanations(_card(spark, folder))


def credit_policy_decisions(spark: SparkSession, folder: str, anomaly: float = 0.0) -> DataFrame:
    return cards.credit_policy_decisions(_card(spark, folder), _accounts(spark, folder), anomaly)


def decision_narratives(spark: SparkSession, folder: str) -> DataFrame:
    return cards.decision_narratives(_card(spark, folder), _accounts(spark, folder))


def top_contributions(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return cards.top_rule_contributions(_card(spark, folder), n)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return cards.class_balance(_card(spark, folder))


def rule_decision_funnel(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Flagship report: rule score + delinquency policy, split by action.

    Invalid rows are set aside in a quarantine table first.
    """
    txns = _card(spark, folder)
    valid, invalid = cards.split_valid(txns)
    cards.write_quarantine(invalid, quarantine or work_path(spark, "quarantine", "card_txns", fresh=True))
    return cards.rule_decision_funnel(valid, _accounts(spark, folder))
