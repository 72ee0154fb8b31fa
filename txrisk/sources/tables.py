"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, projecting onto the declared columns and types.

    Only the declared columns are selected, so Parquet column pruning and
    filter pushdown still apply to whatever the caller selects later.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None, keep_source: bool = False) -> DataFrame:
    """`read_table` as a stream that takes the table's own files as they come, oldest first.

    `files_per_trigger` bounds a micro-batch; the files of one are read in parallel.
    `keep_source` adds `source_file` and `source_row`, as for `read_with_position`.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    schema = TABLE_SCHEMAS.get(name)
    df = reader.parquet(f"{path[:-1]}[{path[-1]}]")  # streams take a single file only by a pattern
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] if schema else [F.col(c) for c in df.columns]
    source = [F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.row_index").alias("source_row")]
    return df.select(*columns, *source * keep_source)


def read_with_position(spark: SparkSession, folder: str, name: str, keep_source: bool = False) -> DataFrame:
    """Read a table with `position`: the zero-based row index in stored file order.

    Uses the Parquet row index of each file plus the row counts of the files
    before it (ordered by path). Only one small per-file count aggregate is
    computed; rows are never funnelled through one task. Positions shift when
    files are added; `keep_source` adds `source_file` and `source_row`, which
    name a row for good.
    """
    raw = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] if schema else [F.col(c) for c in raw.columns]
    df = raw.select(*cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    placed = df.join(offsets, "_file").withColumn("position", (F.col("_offset") + F.col("_row")).cast("long")).drop("_offset")
    if keep_source:
        return placed.withColumnsRenamed({"_file": "source_file", "_row": "source_row"})
    return placed.drop("_file", "_row")
