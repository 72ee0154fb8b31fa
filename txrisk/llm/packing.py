"""Packing tokenised documents into sequences of bounded length with the least slack per sequence.

Only the number of pieces of each length matters for the plan, so the driver plans over
that short table. For each sequence it takes the longest piece left and finds the
fullest combination of other lengths that still fits, with a subset-sum over bits. The
combination is then used as often as the stock allows. Spark numbers the pieces of each
length and looks up their places in the plan.

Documents can come with an order to be read in. Each combination is then spread over the
whole plan, pieces of equal length are used in that order, and sequences are numbered by it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.components import stored
from txrisk.llm.ranks import ranked
from txrisk.llm.tokens import ByteLevelEncoder
from txrisk.session import ship_package

#: Stretches of ordered documents that each combination of lengths is spread over.
LAYERS = 16
#: Places of ordered documents that one task numbers at a time.
PLACES_PER_PART = 4096


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool = True, order: str | None = None) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most `capacity` tokens.

    Each document ends with `end_id`; a null text is that alone. Longer documents are cut
    so that all pieces but the first are full. Returns doc_id, piece, start, length,
    ids_crc32, the column that `order` names as place, and ids (little-endian unsigned
    32-bit numbers) unless turned off.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["place"] * bool(order), *["ids"] * with_ids]

    def cut(batches):
        encoder = ByteLevelEncoder(tokenizer.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, text, *place in zip(part.column(0).to_pylist(), part.column(1), *(x.to_pylist() for x in part.columns[2:]), strict=True):
                    ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                    first = (len(ids) - 1) % capacity + 1
                    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                        start = max(0, end - capacity) if piece else 0
                        raw = ids[start:end].tobytes()
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(raw), *place, raw)[: len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=False)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.int64()] * bool(order), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", place long" * bool(order) + ", ids binary" * with_ids
    places = [F.col(order).cast("long")] if order else []
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *places).mapInArrow(cut, schema)


def fullest(stock: dict[int, int], capacity: int) -> dict[int, int]:
    """The longest length in stock and the others that fill `capacity` best with it: copies by length."""
    longest = max(stock)
    room = capacity - longest
    reach, steps = 1, []
    for length in sorted(stock, reverse=True):
        for _ in range(min(stock[length] - (length == longest), room // length)):
            more = (reach | reach << length) & ((2 << room) - 1)
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan(stock: dict[int, int], capacity: int, layers: int = 1) -> np.ndarray:
    """Rows (length, first rank, copies in a sequence, first sequence, offset), sorted by length and rank.

    The copies of each combination are spread evenly over `layers` stretches of sequences,
    so that pieces of all lengths are used up at the same pace.
    """
    stock, combinations = {k: n for k, n in stock.items() if n}, []
    used, sequence, rows = dict.fromkeys(stock, 0), 0, []
    while stock:
        chosen = fullest(stock, capacity)
        times = min(stock[k] // n for k, n in chosen.items())
        combinations.append((chosen, times))
        for length, n in chosen.items():
            stock[length] -= n * times
            if not stock[length]:
                del stock[length]
    for layer in range(layers):
        for i, (chosen, times) in enumerate(combinations):
            shift, offset = i * 7 % layers, 0  # deals out combinations that are used only a few times
            copies = (times * (layer + 1) + shift) // layers - (times * layer + shift) // layers
            if not copies:
                continue
            for length, n in chosen.items():
                rows.append((length, used[length], n, sequence, offset))
                offset += n * length
                used[length] += n * copies
            sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, ordered: bool = False) -> DataFrame:
    """`pieces` (doc_id, piece, length from 1 to `capacity`, any others) with sequence_id and offset.

    Sequences are filled without gaps from offset 0. Every row gets its own place,
    repeated rows too. An empty table stays empty. If `ordered`, sequences follow the
    column place of their longest piece, and the other pieces come from about the same stretch;
    each document needs a place of its own.
    """
    stock = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # `capacity` rows at most
    places = plan(stock, capacity, LAYERS if ordered else 1)
    keys = places[:, 0] << 44 | places[:, 1]
    order = [F.col("place" if ordered else "doc_id"), F.col("piece")]
    part = F.floor(F.col("place") / PLACES_PER_PART) if ordered else None

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = places[np.searchsorted(keys, length << 44 | rank, "right") - 1] if len(batch) else places[:0]
            nth = rank - row[:, 1]
            names = [c for c in batch.schema.names if c != "rank"]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(row[:, 3] + nth // np.maximum(row[:, 2], 1)), pa.array(row[:, 4] + nth % np.maximum(row[:, 2], 1) * length)], [*names, "sequence_id", "offset"])

    def placed(rows: DataFrame) -> DataFrame:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        return ranked(rows, "length", order, sum(stock.values()), part).mapInArrow(place, f"{fields}, sequence_id long, offset long")

    if not ordered:
        return placed(pieces)
    short = placed(pieces.select("length", "place", "piece"))  # token ids are shuffled only once, at the end
    longest = short.where("offset = 0").withColumn("_all", F.lit(0))
    numbers = ranked(longest, "_all", order, 0, part).select("sequence_id", "rank")
    found = short.join(numbers, "sequence_id").select("place", "piece", F.col("rank").alias("sequence_id"), "offset")
    return pieces.join(found, ["place", "piece"]).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = True, order: str | None = None) -> DataFrame:
    """All documents (doc_id, text) as packed pieces, read in the order of the column `order` if given; see `tokenized_pieces` and `pack`."""
    return pack(stored(tokenized_pieces(docs, tokenizer_file, end_id, capacity, with_ids, order), "pieces"), capacity, bool(order))
