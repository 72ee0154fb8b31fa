"""Model bundles: feature state, classifiers, calibration, forest and metadata.

Layout under a bundle folder (any shared file system Spark can write):
  feature_state/           one-line text: the frozen feature statistics as JSON
  category_codes/          dictionary of category codes, for merchant models
  <model>/model/           MLlib model (classifiers) or node table (forest)
  <model>/metadata/        one-line JSON: type, feature count, metrics, settings
Everything is written and read with Spark, so the bundle works on any
storage the cluster can reach.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.featurize import FeatureState
from txrisk.models.isolation import NODE_SCHEMA, Forest
from txrisk.models.trees import Ensemble, read_mllib_ensemble

CLASSIFIERS = ["gbt_primary", "gbt_secondary"]
ANOMALY = "isolation_forest"
MEMBERS = (*CLASSIFIERS, ANOMALY)


@dataclass
class LoadedClassifier:
    name: str
    model: GBTClassificationModel
    ensemble: Ensemble
    meta: dict

    @property
    def calibration(self) -> tuple[float, float] | None:
        """Slope and intercept of the fitted sigmoid; none where the fit failed."""
        ab = self.meta.get("calibration")
        return tuple(ab) if ab else None


@dataclass
class Bundle:
    path: str
    state: FeatureState
    classifiers: dict[str, LoadedClassifier] = field(default_factory=dict)
    forest: Forest | None = None
    forest_meta: dict = field(default_factory=dict)
    #: Further classifiers by name; see `save_added`.
    added: dict[str, PipelineModel] = field(default_factory=dict)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def save_classifier(spark: SparkSession, path: str, name: str, model: GBTClassificationModel, meta: dict) -> None:
    model.write().overwrite().save(f"{path}/{name}/model")
    write_text(spark, f"{path}/{name}/metadata", json.dumps({"model": name, "model_type": "classifier", **meta}))


def save_added(spark: SparkSession, path: str, name: str, model: Model, meta: dict) -> None:
    """Save any MLlib classifier of `features` beside the members of a bundle, which stay as they are."""
    if name in MEMBERS:
        raise ValueError(f"{name!r} is a member of every bundle")
    PipelineModel([model]).write().overwrite().save(f"{path}/{name}/model")
    write_text(spark, f"{path}/{name}/metadata", json.dumps({"model": name, "model_type": "classifier", **meta}))


def save_forest(spark: SparkSession, path: str, forest: Forest, meta: dict) -> None:
    spark.createDataFrame(forest.to_rows(), NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/{ANOMALY}/model")
    write_text(spark, f"{path}/{ANOMALY}/metadata", json.dumps({"model": ANOMALY, "model_type": "anomaly", **meta}))


def save_state(spark: SparkSession, path: str, state: FeatureState) -> None:
    if state.category_codes:
        spark.read.parquet(state.category_codes).write.mode("overwrite").parquet(f"{path}/category_codes")
        state = replace(state, category_codes=f"{path}/category_codes")
    write_text(spark, f"{path}/feature_state", state.to_json())


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def load_state(spark: SparkSession, path: str) -> FeatureState:
    return FeatureState.from_json(read_text(spark, f"{path}/feature_state"))


def load(spark: SparkSession, path: str, members: tuple[str, ...] = MEMBERS) -> Bundle:
    """The feature state and those of `members` that the bundle holds, added ones too."""
    b = Bundle(path, load_state(spark, path))
    for name in CLASSIFIERS:
        if name not in members or not exists(spark, f"{path}/{name}/metadata"):
            continue
        meta = json.loads(read_text(spark, f"{path}/{name}/metadata"))
        model = GBTClassificationModel.load(f"{path}/{name}/model")
        ens = read_mllib_ensemble(spark, f"{path}/{name}/model", list(model.treeWeights), model.numFeatures)
        b.classifiers[name] = LoadedClassifier(name, model, ens, meta)
    if ANOMALY in members and exists(spark, f"{path}/{ANOMALY}/metadata"):
        meta = json.loads(read_text(spark, f"{path}/{ANOMALY}/metadata"))
        rows = spark.read.parquet(f"{path}/{ANOMALY}/model").collect()  # bounded: trees x 511 nodes
        b.forest = Forest.from_rows([tuple(r) for r in rows], meta["sample_size"], meta["offset"])
        b.forest_meta = meta
    for name in members:
        if name not in MEMBERS and exists(spark, f"{path}/{name}/metadata"):
            b.added[name] = PipelineModel.load(f"{path}/{name}/model")
    return b


def catalog(spark: SparkSession, model_dirs: list[str]) -> DataFrame:
    """One row per model folder whose metadata parses and whose model files exist.

    Metadata is read with a declared schema in permissive mode, so a broken
    file yields a corrupt record instead of an error; the model files are
    listed with the binary-file source.
    """
    schema = "model string, model_type string, feature_count int, roc_auc double, _corrupt_record string"
    metas = []
    for d in model_dirs:
        try:
            m = spark.read.schema(schema).option("mode", "PERMISSIVE").json(f"{d}/metadata").withColumn("dir", F.lit(d))
            metas.append(m)
        except Exception:  # metadata folder missing entirely
            continue
    if not metas:
        return spark.createDataFrame([], "model string, model_type string, feature_count int, roc_auc double, ready boolean")
    meta = metas[0]
    for m in metas[1:]:
        meta = meta.unionByName(m)
    meta = meta.filter(F.col("_corrupt_record").isNull() & F.col("model").isNotNull()).drop("_corrupt_record")
    present = []
    for d in model_dirs:
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{d}/model").select("path")
            present.append(files.agg(F.count(F.lit(1)).alias("n")).withColumn("dir", F.lit(d)))
        except Exception:  # no model files
            continue
    if present:
        have = present[0]
        for p in present[1:]:
            have = have.unionByName(p)
        usable = meta.join(have.filter(F.col("n") > 0).select("dir"), "dir", "left_semi")
    else:
        usable = meta.limit(0)
    ready = usable.agg(F.max((F.col("model_type") == "classifier").cast("int")).alias("_r"))
    return usable.crossJoin(ready).select(  # ready is one aggregate row
        "model", "model_type", "feature_count", "roc_auc", F.coalesce(F.col("_r") == 1, F.lit(False)).alias("ready")
    )
