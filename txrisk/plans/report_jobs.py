"""Named SQL reports over the decision log.

Each report is a Spark SQL file in `sql/` run against the `decisions` view:
the logged decisions with the accepted analyst resolutions merged in (last
verdict, last non-null label, pending flag). Parameters are bound as named
SQL parameters, never pasted into the text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import decision_log as dl
from txrisk.plans.log_jobs import DEFAULT_AS_OF
from txrisk.sources.tables import read_table

REPORTS = ("approval_funnel", "loss_rate_by_score_decile", "threshold_tradeoff", "review_queue_aging")


def report_text(name: str) -> str:
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; available: {', '.join(REPORTS)}")
    return resources.files("txrisk.plans").joinpath("sql", f"{name}.sql").read_text()


def register_decisions(spark: SparkSession, folder: str, as_of: float = DEFAULT_AS_OF) -> None:
    log, res = read_table(spark, folder, "decision_log"), read_table(spark, folder, "resolutions")
    state = dl.apply_resolutions(log, res, as_of).select("id", "analyst_verdict", "resolved_at", F.col("is_actual_fraud").alias("_label"), "pending")
    decisions = log.join(state, "id").drop("is_actual_fraud").withColumnRenamed("_label", "is_actual_fraud")
    decisions.createOrReplaceTempView("decisions")


def run_report(spark: SparkSession, folder: str, name: str, as_of: float = DEFAULT_AS_OF) -> DataFrame:
    text = report_text(name)
    register_decisions(spark, folder, as_of)
    args = {"as_of": float(as_of)} if ":as_of" in text else None
    return spark.sql(text, args=args) if args else spark.sql(text)


def run_named_reports(spark: SparkSession, folder: str, name: str | None = None, as_of: float = DEFAULT_AS_OF) -> DataFrame:
    """One report by name, or all of them as (report, row as JSON) when no name is given."""
    if name is not None:
        return run_report(spark, folder, name, as_of)
    out = None
    for n in REPORTS:
        df = run_report(spark, folder, n, as_of)
        rows = df.select(F.lit(n).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
