"""From a document table to packed training sequences, stage by stage.

Each stage works on all documents that the one before kept. `run` writes every result to
the shared work folder and reads it again for the next, so a lost executor costs a stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import mixing, ngram_join, packing, quality_model, quality_rules
from txrisk.llm.components import stored
from txrisk.llm.jobs import table, tokenizer_path


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. It is trained on labelled documents of `docs`."""
    network = quality_model.fit_quality(docs, table(spark, folder, "labels"))
    scored = quality_model.score_quality(docs.withColumn("_kept", F.lit(True)), network)
    return scored.where("predicted = 1").select(docs.columns)


def pass_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality_rules.apply_rules(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest doc_id if any has one.

    Rows are told apart by doc_id and text together, so that different documents may share
    a doc_id or have none. Of rows that are equal in both, one is kept.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = ngram_join.similar_documents(keyed.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(keyed.select("_row", "doc_id").distinct(), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its place in an order that keeps each source to its target weight. A column named place is replaced."""
    docs = docs.drop("place")
    place = F.col("mix_slot") * mixing.BLOCK_SIZE + F.col("mix_place")
    return mixing.mixed(docs).select(*docs.columns, place.alias("place"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 1024, numbered in the order of the source mix."""
    return packing.packed_documents(docs, tokenizer_path("byte_bpe_50k.json"), order="place")


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", pass_rules),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
