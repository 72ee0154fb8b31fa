"""Model inputs with statistics frozen at fit time.

The percentile and z-score of the amount and the scaler are fitted on the
training split once; applying the state to any row set gives each row the
same features however the rows are batched or partitioned. The percentile
uses a bounded quantile table (interpolated), not the training rows.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numeric import usable
from txrisk.operators import features as feat
from txrisk.session import work_path

QUANTILE_POINTS = 256


def _with_percentile(df: DataFrame, x: str, qs: list[float], ps: list[float], out: str) -> DataFrame:
    """Piecewise-linear percentile from the (value, probability) table; 0 below it, 1 above it.

    The table is bounded by the number of quantile points, not by the data. Each row finds its
    interval there by binary search.
    """
    value = F.col(x)
    if not qs:
        return df.withColumn(out, F.when(usable(value), F.lit(0.5)))
    limits = [-math.inf, *(q + 0.0 for q in qs if math.isfinite(q)), math.inf]  # 0.0 is added as -0.0 would sort below 0.0
    searched = df.withColumn("_px", F.when(usable(value), value + F.lit(0.0)).otherwise(F.lit(0.0)))
    placed = Bucketizer(splits=limits, inputCol="_px", outputCol="_pi").transform(searched)
    i = F.col("_pi").cast("int") + F.lit(qs.count(-math.inf))  # number of table points <= x
    values, probs = F.lit(qs), F.lit(ps)
    low, high, p_low, p_high = F.get(values, i - 1), F.get(values, i), F.get(probs, i - 1), F.get(probs, i)
    inner = F.when(high > low, p_low + (value - low) / (high - low) * (p_high - p_low)).otherwise(p_high)
    pct = F.when((i >= len(qs)) | (value == F.lit(math.inf)), F.lit(1.0)).when(i == 0, F.lit(0.0)).otherwise(inner)
    return placed.withColumn(out, F.when(usable(value), pct)).drop("_px", "_pi")


@dataclass
class FeatureState:
    """Frozen feature statistics: amount quantile table, amount mean/deviation, scaler."""

    kind: str
    names: list[str]
    quantile_values: list[float] = field(default_factory=list)
    quantile_probs: list[float] = field(default_factory=list)
    amount_mean: float | None = None
    amount_std: float | None = None
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)
    #: Where the dictionary of category codes is stored, and how many values it has for each column.
    category_codes: str | None = None
    category_sizes: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureState":
        return FeatureState(**json.loads(text))


def _relative(df: DataFrame, st: FeatureState) -> DataFrame:
    a = F.col("amount")
    z = F.lit(None).cast("double") if not st.amount_std else (a - F.lit(st.amount_mean)) / F.lit(st.amount_std)
    with_pct = _with_percentile(df, "amount", st.quantile_values, st.quantile_probs, "amount_percentile")
    return with_pct.withColumn("amount_zscore", F.when(usable(a), z))


def _raw_features(df: DataFrame, kind: str, st: FeatureState | None) -> DataFrame:
    if kind == "card":
        base = feat.card_row_features(df)
    else:
        base = feat.merchant_row_features(df)
        if st is not None and st.category_codes:
            base = feat.apply_category_codes(base, df.sparkSession.read.parquet(st.category_codes), unseen=st.category_sizes)
    return base


def fit_state(train: DataFrame, kind: str = "card") -> FeatureState:
    """Fit the frozen statistics on the training rows (one quantile pass, two aggregates)."""
    names = feat.CARD_FEATURES if kind == "card" else feat.MERCHANT_FEATURES
    st = FeatureState(kind=kind, names=list(names))
    amounts = train.select(F.col("amount").alias("a")).filter(usable(F.col("a")))
    probs = [i / (QUANTILE_POINTS - 1) for i in range(QUANTILE_POINTS)]
    qs = amounts.approxQuantile("a", probs, 1e-4)
    pts: dict[float, float] = {}
    for q, p in zip(qs, probs):
        pts[q] = p  # the last probability for a repeated value
    st.quantile_values = sorted(pts)
    st.quantile_probs = [pts[q] for q in st.quantile_values]
    m = amounts.agg(F.avg("a").alias("m"), F.stddev_samp("a").alias("s")).first()
    st.amount_mean, st.amount_std = m["m"], m["s"]
    if kind != "card":
        st.category_codes = work_path(train.sparkSession, "category_codes", fresh=True)
        feat.fit_category_codes(train).write.parquet(st.category_codes)
        sizes = train.sparkSession.read.parquet(st.category_codes).groupBy("column_name").count().collect()  # a row for each column
        st.category_sizes = {r.column_name: r["count"] for r in sizes}
    filled = _filled(train, st)
    n = len(names)
    stats = filled.agg(*[F.avg(f"_f{i}").alias(f"m{i}") for i in range(n)], *[F.stddev_pop(f"_f{i}").alias(f"s{i}") for i in range(n)]).first()
    st.means = [float(stats[f"m{i}"] or 0.0) for i in range(n)]
    st.stds = [float(stats[f"s{i}"] or 0.0) for i in range(n)]
    return st


def _filled(df: DataFrame, st: FeatureState) -> DataFrame:
    """Input columns unchanged plus the filled (unscaled) features as `_f0`, `_f1`, ..."""
    raw = _relative(_raw_features(df, st.kind, st), st)
    return raw.select(*[F.col(c) for c in df.columns], *[feat.zero_fill(F.col(c)).alias(f"_f{i}") for i, c in enumerate(st.names)])


def scaled_columns(df: DataFrame, st: FeatureState) -> DataFrame:
    """Input columns plus the scaled model features as `_f0`, `_f1`, ... in feature order."""
    filled = _filled(df, st)
    out = []
    for i in range(len(st.names)):
        sd = st.stds[i] if st.stds[i] > 0 else 1.0
        out.append(((F.col(f"_f{i}") - F.lit(st.means[i])) / F.lit(sd)).alias(f"_f{i}"))
    return filled.select(*[F.col(c) for c in df.columns], *out)


def assemble(df: DataFrame, st: FeatureState, output: str = "features") -> DataFrame:
    """Input columns plus the scaled feature vector."""
    cols = [f"_f{i}" for i in range(len(st.names))]
    scaled = scaled_columns(df, st)
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="keep").transform(scaled).drop(*cols)
