"""An order of documents in which each source keeps to its target weight throughout.

Each source is cut into blocks of equal size. Its k-th block may not come before slot
(k - 1) / weight and must come by slot k / weight. Of the blocks that may come, the one
due first takes the next slot, so that no source is ever a whole block off its target.
When a source has had its due, the weights of the others are scaled up: slots are counted
on a clock that runs faster the less weight is left, and weights stay as they are.

The driver only needs the number of blocks of each source to work out their slots, one
step for each block. Spark places all documents by them with plain column functions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.ranks import ranked
from txrisk.session import work_path

#: Blocks of a source in one row of the timetable.
RUN = 64
#: Slots that the driver holds at a time.
SLOTS_HELD = 1 << 20
#: Documents in a block.
BLOCK_SIZE = 16


def interleave(blocks: list[int], weights: list[float]) -> Iterator[int]:
    """The source of each slot, earliest deadline first among the blocks released by then."""
    ends = sorted((n / weights[k], k) for k, n in enumerate(blocks) if n)
    left = [*accumulate(weights[k] for _, k in reversed(ends))][::-1]  # weight of the sources that end then or later
    waiting, ready = [(0.0, k, 1) for _, k in sorted(ends, key=lambda x: x[1])], []
    ended, since, start = 0, 0.0, 0.0
    for slot in range(1, sum(blocks) + 1):
        while ended < len(ends) - 1 and (until := start + (ends[ended][0] - since) * left[ended]) <= slot:
            since, start, ended = ends[ended][0], until, ended + 1
        clock = since + (slot - start) / left[ended]
        while waiting and (waiting[0][0] < clock or not ready):
            _, k, nth = heapq.heappop(waiting)
            heapq.heappush(ready, (nth / weights[k], k, nth))
        _, k, nth = heapq.heappop(ready)
        yield k
        if nth < blocks[k]:
            heapq.heappush(waiting, (nth / weights[k], k, nth + 1))


def source_weights(sizes: dict[str | None, int], targets: dict[str, float] | None) -> dict[str | None, float]:
    """The weight of each source; see `mixed`."""
    lifted = {k: n**0.5 for k, n in sizes.items()}
    if not targets:
        return lifted
    wanted = {k: w for k, w in targets.items() if w > 0}
    others = sum(x for k, x in lifted.items() if k not in wanted)
    return {k: wanted[k] if k in wanted else min(wanted.values(), default=1.0) * x / others for k, x in lifted.items()}


def timetable(spark: SparkSession, names: list[str | None], blocks: list[int], weights: list[float]) -> DataFrame:
    """Stored rows (_of, _run, _slots): a source, the number of a run of RUN of its blocks, and their slots."""
    path = work_path(spark, "llm", "timetable", fresh=True)
    runs, slots, rows = [0] * len(blocks), [[] for _ in blocks], []
    schema = pa.schema({"_of": pa.string(), "_run": pa.int64(), "_slots": pa.list_(pa.int64())})

    def write() -> None:
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        part = pa.table([pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)
        spark.createDataFrame(part).write.mode("append").parquet(path)

    for slot, k in enumerate(interleave(blocks, weights)):
        slots[k].append(slot)
        if len(slots[k]) == RUN:
            rows.append((names[k], runs[k], slots[k]))
            runs[k], slots[k] = runs[k] + 1, []
            if len(rows) * RUN == SLOTS_HELD:
                write()
                rows = []
    rows += [(names[k], runs[k], x) for k, x in enumerate(slots) if x]
    write()
    return spark.read.schema("_of string, _run long, _slots array<long>").parquet(path)


def mixed(docs: DataFrame, targets: dict[str, float] | None = None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """`docs` (doc_id, source, any others) with mix_block, mix_slot and mix_place.

    Sorted by mix_slot and mix_place, each source keeps its target weight for as long as
    it has documents. Without `targets` a source weighs the square root of its size,
    which lifts small sources; a null source is one too. With them, the sources without
    a positive target share the smallest one in the same way. Every row is kept, repeated
    ones too. Columns named mix_block, mix_slot or mix_place are replaced.
    """
    docs = docs.drop("mix_block", "mix_slot", "mix_place")
    numbered = docs.select(F.struct("*").alias("_doc"), "doc_id", F.col("source").cast("string").alias("_source"))
    sizes = {r[0]: r[1] for r in numbered.groupBy("_source").agg(F.count("*")).orderBy("_source").collect()}
    weights = source_weights(sizes, targets)
    table = timetable(docs.sparkSession, [*sizes], [-(-n // block_size) for n in sizes.values()], [weights[k] for k in sizes])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    placed = ranked(numbered, "_source", order, sum(sizes.values())).withColumn("mix_block", F.floor(F.col("rank") / block_size))
    placed = placed.join(table, F.col("_source").eqNullSafe(F.col("_of")) & (F.floor(F.col("mix_block") / RUN) == F.col("_run")))
    slot = F.get("_slots", (F.col("mix_block") % RUN).cast("int"))
    return placed.select("_doc.*", "mix_block", slot.alias("mix_slot"), (F.col("rank") % block_size).alias("mix_place"))
