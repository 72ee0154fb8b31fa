"""Packing tokenised documents into full sequences by multiway differencing.

A task takes its documents in blocks. The pieces of a block are split over the fewest
windows that could hold them: partial partitions are merged, largest imbalance first, so
that the fullest window of one meets the emptiest of the other. That gives windows of
nearly equal length. While one exceeds the capacity, the number of windows rises.
The little room that is left is filled with pieces of the emptiest windows, cut to fit,
and what remains of those goes on to the next block. So only the last sequence of a task
has padding, and about one document is cut for each sequence.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.tokens import WordEncoder
from txrisk.session import ship_package

#: Full windows' worth of tokens that are split at a time.
WINDOWS_PER_BLOCK = 256
#: Sequences are numbered from the task's number times this.
SEQUENCES_PER_TASK = 1 << 36

#: Number of a document in its task, first token and length.
Piece = tuple[int, int, int]


def split_evenly(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by Karmarkar-Karp differencing.

    A partial partition is a row of window sums, highest first, less the lowest. At first
    each holds one piece. The two with the largest imbalance are merged until one is left.
    """
    partitions = [np.array([n] + [0] * (windows - 1), np.int64) for n in lengths.tolist()]
    heap = [(-int(n), i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = partitions[a] + partitions[b][::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(merged[-1] - merged[0]), len(partitions)))
        partitions.append(merged - merged[-1])
        partitions[a] = partitions[b] = merged[:0]
    window_of = {len(partitions) - 1: np.arange(windows)}
    for i, (a, b, order) in reversed([*enumerate(merges, len(lengths))]):
        places = np.empty(windows, np.int64)
        places[order] = window_of.pop(i)
        window_of[a], window_of[b] = places, places[::-1]
    return np.array([window_of[i][0] for i in range(len(lengths))], np.int64)


def full_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of exactly `capacity` tokens, and the pieces that remain, with fewer tokens than that."""
    lengths = np.array([n for _, _, n in pieces], np.int64)
    count = max(-(-int(lengths.sum()) // capacity), int((lengths > capacity // 2).sum()))  # no two such pieces share a window
    while (sums := np.bincount(window := split_evenly(lengths, count), lengths, count)).max() > capacity:
        count += 1 + count // 32
    windows: list[list[Piece]] = [[] for _ in range(count)]
    for piece, k in zip(pieces, window.tolist(), strict=True):
        windows[k].append(piece)
    left = [(windows[k], capacity - int(sums[k])) for k in np.argsort(sums, kind="stable")]  # fullest last
    full, loose = [], []
    while left:
        chosen, room = left.pop()
        while room and (loose or left):
            if not loose:
                loose, left = left[0][0], left[1:]
                continue
            doc, start, length = loose.pop()
            chosen.append((doc, start, min(length, room)))
            if length > room:
                loose.append((doc, start + room, length - room))
            room -= min(length, room)
        if room:
            return full, chosen
        full.append(chosen)
    return full, loose


def packed_rows(docs: Iterator[tuple[int | None, np.ndarray]], capacity: int) -> Iterator[tuple]:
    """For each piece: doc_id, start, length, ids_crc32, doc_tokens, sequence, offset, ids."""
    held: dict[int, tuple[int | None, np.ndarray]] = {}
    pieces: list[Piece] = []
    waiting = sequence = 0

    def rows(window: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, length in window:
            doc_id, ids = held[doc]
            raw = ids[start : start + length].tobytes()
            yield doc_id, start, length, zlib.crc32(raw), len(ids), sequence, offset, raw
            offset += length

    for n, (doc_id, ids) in enumerate(docs):
        held[n] = doc_id, ids
        whole = len(ids) - len(ids) % capacity
        for start in range(0, whole, capacity):
            yield from rows([(n, start, capacity)])
            sequence += 1
        if len(ids) > whole:
            pieces.append((n, whole, len(ids) - whole))
            waiting += len(ids) - whole
        if waiting >= WINDOWS_PER_BLOCK * capacity:
            full, pieces = full_windows(pieces, capacity)
            for window in full:
                yield from rows(window)
                sequence += 1
            waiting = sum(x[2] for x in pieces)
            held = {doc: held[doc] for doc, _, _ in pieces}
        elif len(ids) == whole:
            del held[n]
    if pieces:
        full, pieces = full_windows(pieces, capacity)
        for window in [*full, *[pieces] * bool(pieces)]:
            yield from rows(window)
            sequence += 1


def pack_evenly(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """All documents (doc_id, text) as pieces in sequences of at most `capacity` tokens.

    Each document ends with `end_id`; a null or empty text is that alone. Every token is
    in exactly one piece. Returns doc_id, start (the document's tokens before the piece),
    length, ids_crc32, doc_tokens, sequence_id, offset (the piece's place in its sequence)
    and ids (little-endian unsigned 32-bit numbers) unless turned off. Repeated rows are
    packed each for itself and other columns ignored; an empty table gives no rows.

    Each task packs its own part of the table and has one sequence with padding at most,
    so parts should hold many sequences. Nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    types = [pa.int64()] * 7 + [pa.binary()] * with_ids

    def pack(batches):
        encoder = WordEncoder(tokenizer.value)
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def encoded():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    yield doc_id, np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))[: len(names)]
            columns[5] = np.array(columns[5], np.int64) + first
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

        ready = []
        for row in packed_rows(encoded(), capacity):
            ready.append(row)
            if len(ready) == 4096:
                yield batch_of(ready)
                ready = []
        if ready:
            yield batch_of(ready)

    schema = ", ".join(f"{n} long" for n in names[:7]) + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)
