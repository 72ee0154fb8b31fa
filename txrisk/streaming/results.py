"""Result tables that a stream keeps current.

Each micro-batch writes the rows that it changed to a folder of its own, named for the
batch. A batch that is repeated after a stop writes the same folder again, so nothing is
lost or doubled. The current table is the newest row of each key. Every so often a folder
holds the whole table, so that readers need none of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every so many micro-batches the whole table is written.
WHOLE_EVERY = 100


class ResultTable:
    """Rows with unique `keys`. A changed row whose `gone_if_null` column is null takes its key out of the table."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], gone_if_null: str | None = None):
        self.spark, self.path, self.schema, self.keys, self.gone_if_null = spark, path, schema, keys, gone_if_null
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/batch_id=-1")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the changes of one micro-batch, at most one row for each key. Fits `foreachBatch`."""
        if (batch_id + 1) % WHOLE_EVERY == 0:
            changes = self._newest(self._stored(batch_id).unionByName(changes.withColumn("batch_id", F.lit(batch_id).cast("long"))))
        changes.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def rows(self) -> DataFrame:
        """The table after the last micro-batch."""
        found = self._newest(self._stored())
        return found.where(F.col(self.gone_if_null).isNotNull()) if self.gone_if_null else found

    def _stored(self, before: int | None = None) -> DataFrame:
        stored = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(self.path)
        stored = stored if before is None else stored.where(F.col("batch_id") < before)
        last = stored.agg(F.max("batch_id")).first()[0]
        return stored if last is None else stored.where(F.col("batch_id") >= (last + 1) // WHOLE_EVERY * WHOLE_EVERY - 1)

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c != "batch_id"]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*[c for c in columns if c not in self.keys]), "batch_id").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*columns)
