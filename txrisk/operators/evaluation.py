"""Binary classifier evaluation over any (score, label) table.

All metrics first collapse rows to one row per distinct score with positive
and negative counts (a partial aggregate), then take running totals over the
distinct scores in descending order with range-bucketed windows, so no step
funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.ranking import range_bucket, running_totals


def score_counts(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(score, pos, neg) per distinct score; label is boolean or 0/1."""
    lab = F.col(label).cast("boolean")
    return df.groupBy(F.col(score).alias("score")).agg(
        F.count_if(lab).cast("long").alias("pos"), F.count_if(~lab).cast("long").alias("neg")
    )


def cumulative_counts(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score t: tp and fp = positives and negatives scoring >= t, plus class totals."""
    counts = score_counts(df, score, label)
    cum = running_totals(
        counts,
        range_bucket(counts, "score"),
        [F.col("score").desc()],
        {"tp": F.col("pos"), "fp": F.col("neg")},
        descending_buckets=True,
    )
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.crossJoin(totals)  # one-row totals


def _totals_row(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(F.col("label")).alias("P"), F.count_if(~F.col("label")).alias("N"))


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half."""
    cum = cumulative_counts(df, score, label)
    agg = cum.agg(
        F.sum(F.col("neg").cast("double") * ((F.col("tp") - F.col("pos")).cast("double") + F.col("pos") * F.lit(0.5))).alias("s"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return _finish_auc(agg)


def _finish_auc(agg: DataFrame) -> DataFrame:
    p = F.coalesce(F.col("P"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("N"), F.lit(0)).cast("long")
    return agg.select(
        F.when((p > 0) & (n > 0), F.col("s") / (p.cast("double") * n.cast("double"))).alias("roc_auc"),
        p.alias("positives"),
        n.alias("negatives"),
    )


def average_precision(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Step-wise average precision: sum of recall steps times precision."""
    cum = cumulative_counts(df, score, label)
    agg = cum.agg(
        F.sum(F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("s"),
        F.first("P").alias("P"),
    )
    return agg.select(F.when(F.coalesce(F.col("P"), F.lit(0)) > 0, F.col("s") / F.col("P")).alias("average_precision"))


def auc_and_ap(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """rows_used, roc_auc and average_precision in one pass over the cumulative counts."""
    cum = cumulative_counts(df, score, label)
    agg = cum.agg(
        F.sum(F.col("neg").cast("double") * ((F.col("tp") - F.col("pos")).cast("double") + F.col("pos") * F.lit(0.5))).alias("s"),
        F.sum(F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("ap"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    p = F.coalesce(F.col("P"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("N"), F.lit(0)).cast("long")
    return agg.select(
        (p + n).alias("rows_used"),
        F.when((p > 0) & (n > 0), F.col("s") / (p.cast("double") * n.cast("double"))).alias("roc_auc"),
        F.when(p > 0, F.col("ap") / p.cast("double")).alias("average_precision"),
    )


def confusion_matrix(df: DataFrame, score: str = "score", label: str = "label", cut: float = 0.5) -> DataFrame:
    pred = F.col(score) > F.lit(cut)
    lab = F.col(label).cast("boolean")
    return df.agg(
        F.count_if(~lab & ~pred).alias("tn"),
        F.count_if(~lab & pred).alias("fp"),
        F.count_if(lab & ~pred).alias("fn"),
        F.count_if(lab & pred).alias("tp"),
    )


def classification_report(df: DataFrame, score: str = "score", label: str = "label", cut: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    cm = confusion_matrix(df, score, label, cut)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = tn + fp + fn + tp
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    acc = ratio(tn + tp, total)
    staged = cm.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.cast("long").alias("s0"), s1.cast("long").alias("s1"), acc.alias("acc"), total.cast("long").alias("n"),
    ).select("*", f1(F.col("p0"), F.col("r0")).alias("f0"), f1(F.col("p1"), F.col("r1")).alias("f1_"))

    def wavg(a: str, b: str) -> Column:
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name: str, p: Column, r: Column, f: Column, n: Column) -> Column:
        return F.struct(
            F.lit(name).alias("name"), p.alias("precision"), r.alias("recall"), f.alias("f1"), n.alias("support")
        )

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1_"), F.col("n")),
    )
    return staged.select(F.inline(rows))


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score, plus the closing (null, 1, 0) point."""
    cum = cumulative_counts(df, score, label)
    pts = cum.select(
        F.col("score").alias("threshold"),
        (F.col("tp").cast("double") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp").cast("double") / F.col("P")).otherwise(F.lit(1.0)).alias("recall"),
    )
    closing = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(closing)


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points from (0, 0); points on a straight equal step between neighbours are dropped."""
    cum = cumulative_counts(df, score, label)
    numbered = running_totals(
        cum, range_bucket(cum, "score"), [F.col("score").desc()], {"k": F.lit(1).cast("long")}, descending_buckets=True
    )
    m = numbered.agg(F.max("k").alias("m"))
    prev = numbered.select((F.col("k") + 1).alias("k"), F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = numbered.select((F.col("k") - 1).alias("k"), F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    j = numbered.join(prev, "k", "left").join(nxt, "k", "left").crossJoin(m)  # m is one row
    drop = (
        (F.col("k") > 1)
        & (F.col("k") < F.col("m"))
        & ((F.col("fp_prev") - 2 * F.col("fp") + F.col("fp_next")) == 0)
        & ((F.col("tp_prev") - 2 * F.col("tp") + F.col("tp_next")) == 0)
    )
    kept = j.filter(~drop).select(
        F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp").cast("double") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp").cast("double") / F.col("P")).alias("tpr"),
    )
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(kept)
