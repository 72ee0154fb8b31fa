"""Connected components of a graph kept as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts the lineage and survives lost executors."""
    path = work_path(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of longs: one row (node, root) per node, root being the smallest node of its component.

    Alternates two steps until nothing changes. First every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both only need a
    minimum per node, which Spark combines before it shuffles, so a node with very
    many neighbours is no burden. Without edges the result is empty.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
