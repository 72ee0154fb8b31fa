"""Aligning the tokens that two tokenizers make of the same texts.

Each token points to the token of the other tokenizer that overlaps it and reaches
farthest right. One that nothing outreaches points to itself. Replacing all pointers by
the pointers of their targets, again and again, takes every token to the last token of
its group in a few passes. Groups are thus the shortest stretches of text that both
tokenizers end with a token.

Overlapping tokens are links. How often two ids are linked is counted over all documents.
For that, documents are put in blocks, each with a list of its different id pairs. Only
these lists meet the corpus-wide counts, and each block gets back the counts of its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.components import stored
from txrisk.llm.tokens import ByteLevelEncoder
from txrisk.session import ship_package

#: Links of the documents in one block; the last document may exceed it.
LINKS_PER_BLOCK = 1 << 21
#: Blocks are numbered from the task's number times this.
BLOCKS_PER_TASK = 1 << 32

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class PieceEncoder:
    """Ids by a sentencepiece model with byte fallback, which puts a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        #: The bytes of each piece.
        self.token_bytes = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of a, then of b: the last token of its group, by pointer jumping.

    Tokens are given by their ascending ends and cover the same bytes. Tokens of b are
    numbered after those of a.
    """
    reach_a, reach_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    itself = np.arange(len(ends_b)) + len(ends_a)
    outreached = ends_a[reach_b] > ends_b if len(ends_a) else np.zeros(0, bool)
    target = np.concatenate([reach_a + len(ends_a), np.where(outreached, reach_b, itself)])
    while not np.array_equal(further := target[target], target):
        target = further
    return target


def digits_table(size: int) -> np.ndarray:
    """The decimal digits of each number as a row of bytes, with zeros where there are none and one more at the end."""
    numbers, width = np.arange(size), len(str(size))
    table = np.zeros((size, width + 1), np.uint8)
    for i in range(width):
        table[:, width - 1 - i] = np.where((numbers >= 10**i) | (i == 0), numbers // 10**i % 10 + ord("0"), 0)
    return table


class Aligner:
    """Aligns the tokens of some texts at a time."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.a, self.b = ByteLevelEncoder(tokenizer_json), PieceEncoder(model)
        most = max(*self.a.token_bytes, *self.b.token_bytes) + 1
        self.digits = digits_table(most)
        self.lengths = [np.array([len(x.token_bytes.get(i, b"")) for i in range(most)], np.int64) for x in (self.a, self.b)]

    def encoded(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both tokenizers; none for texts that either doesn't give back."""
        both: tuple[list, list] = ([], [])
        for text, b in zip(texts, self.b.encode([t or "" for t in texts]), strict=True):
            a, whole = self.a.encode(" " + (text or ""), special=False), (" " + (text or "")).encode()
            same = text and b"".join(map(self.b.token_bytes.__getitem__, b)) == whole == b"".join(map(self.a.token_bytes.__getitem__, a.tolist()))
            both[0].append(a.astype(np.int64) if same else np.zeros(0, np.int64))
            both[1].append(np.array(b if same else [], np.int64))
        return both

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, list[str]]:
        """For each text: its numbers of a tokens, b tokens, groups and links; the id pairs of all links; hashes of the groups."""
        both = self.encoded(texts)
        sizes = [np.array([len(x) for x in ids], np.int64) for ids in both]
        ids_a, ids_b = (np.concatenate(ids) for ids in both)
        ends_a, ends_b = np.cumsum(self.lengths[0][ids_a]), np.cumsum(self.lengths[1][ids_b])
        last = last_tokens(ends_a, ends_b)
        is_last = last[len(ids_a) :] == np.arange(len(ids_b)) + len(ids_a)
        group = (np.cumsum(is_last) - 1)[last - len(ids_a)]

        cuts = np.union1d(ends_a, ends_b)  # each link ends where its shorter token does
        pairs = ids_a[np.searchsorted(ends_a, cuts)] << 32 | ids_b[np.searchsorted(ends_b, cuts)]
        doc_ends = np.append(0, ends_a)[np.cumsum(sizes[0])]
        n_links = np.diff(np.searchsorted(cuts, doc_ends, "right"), prepend=0)
        n_groups = np.diff(np.append(0, np.cumsum(is_last))[np.cumsum(sizes[1])], prepend=0)
        return [*sizes, n_groups, n_links], pairs, self.hashes(ids_a, ids_b, group, sizes[0] + sizes[1])

    def hashes(self, ids_a: np.ndarray, ids_b: np.ndarray, group: np.ndarray, sizes: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; an empty string for texts without tokens."""
        side = group * 2 + np.repeat([0, 1], [len(ids_a), len(ids_b)])
        order = np.argsort(side, kind="stable")
        side, digits = side[order], self.digits[np.concatenate([ids_a, ids_b])[order]]
        step = np.diff(side, append=-1)
        digits[:, -1] = np.where(step == 0, ord(","), np.where(side % 2 == 0, ord("|"), ord(";")))
        ends = np.cumsum(sizes)
        digits[ends[sizes > 0] - 1, -1] = 0
        used = digits != 0
        at = np.append(0, np.cumsum(used.sum(1)))[np.append(0, ends)].tolist()
        written = digits[used].tobytes()
        return [hashlib.sha256(written[a:b]).hexdigest() if b > a else "" for a, b in zip(at[:-1], at[1:], strict=True)]


def aligned_blocks(docs: DataFrame, tokenizer_file: str, model_file: str, links_per_block: int = LINKS_PER_BLOCK) -> DataFrame:
    """Each document aligned, with the places of its links in the pair list of its block.

    The first row of a block also has that list: pairs (the id of a times 2^32, plus that
    of b) and times (how many links of the block they have).
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    names = [x.split()[0] for x in ALIGNED.split(", ")] + ["block", "links", "pairs", "times"]

    def align(batches):
        aligner = Aligner(*files.value)
        block = TaskContext.get().partitionId() * BLOCKS_PER_TASK

        def parts() -> Iterator[tuple[pa.Array, list, np.ndarray, list[str]]]:
            for batch in batches:
                for at in range(0, len(batch), 64):
                    part = batch.slice(at, 64)
                    yield part.column(0), *aligner.align(part.column(1).to_pylist())

        def finished(held: list) -> pa.RecordBatch:
            pairs, place, times = np.unique(np.concatenate([x[2] for x in held]), return_inverse=True, return_counts=True)
            ids, counts = pa.concat_arrays([x[0] for x in held]), [np.concatenate(x) for x in zip(*(x[1] for x in held), strict=True)]
            links = [x.tobytes() for x in np.split(place.astype("<i4"), np.cumsum(counts[3])[:-1])]
            rest = [None] * (len(ids) - 1)
            lists = [pa.array([x, *rest], pa.list_(pa.int64())) for x in (pairs, times)]
            columns = [ids, *map(pa.array, counts), pa.array([h for x in held for h in x[3]]), pa.array([block] * len(ids), pa.int64()), pa.array(links, pa.binary()), *lists]
            return pa.RecordBatch.from_arrays(columns, names)

        held, n = [], 0
        for part in parts():
            held.append(part)
            n += len(part[2])
            if n >= links_per_block:
                yield finished(held)
                held, n, block = [], 0, block + 1
        if held:
            yield finished(held)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, f"{ALIGNED}, block long, links binary, pairs array<long>, times array<long>")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """For rows (pair, times): each pair with count, its total, and is_best, whether no other a id is linked with its b id more often."""
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("_b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("_b").agg(F.max("count").alias("_most"))  # a row for each id of the second vocabulary at most
    return totals.join(F.broadcast(highest), "_b").select("pair", "count", (F.col("count") == F.col("_most")).alias("is_best"))


def add_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with n_best and count_sum, from the counts of its pairs."""
    count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    place = counts.column("place").to_numpy()
    count[place], best[place] = counts.column("count").to_numpy(), counts.column("is_best").to_numpy()
    links = [np.frombuffer(x, "<i4") for x in docs.column("links").to_pylist()]
    sums = {name: pa.array([int(values[x].sum()) for x in links], pa.int64()) for name, values in (("n_best", best), ("count_sum", count))}
    return pa.table({c: docs.column(c) for c in docs.column_names if c not in ("block", "links")} | sums)


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, links_per_block: int = LINKS_PER_BLOCK) -> DataFrame:
    """Aligns the tokens of each document (doc_id, text) by a byte-level BPE file (a) and a sentencepiece model (b).

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best (links whose pair
    no other a id exceeds for the same b id) and count_sum (the links of all documents
    with the same pair, summed over the document's links). Special strings are plain text.
    Texts that are null, empty or not given back byte by byte have no tokens. Repeated
    rows count each for itself and other columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    aligned = stored(aligned_blocks(docs, tokenizer_file, model_file, links_per_block), "aligned")
    lists = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "_of"))
    pairs = lists.select("block", "place", F.col("_of.pairs").alias("pair"), F.col("_of.times").alias("times"))
    counts = pairs.select("block", "place", "pair").join(pair_counts(pairs.select("pair", "times")), "pair")
    counts = counts.select(F.col("block").alias("of_block"), "place", "count", "is_best")
    blocks = aligned.drop("pairs", "times").groupBy("block").cogroup(counts.groupBy("of_block"))
    return blocks.applyInArrow(add_counts, f"{ALIGNED}, n_best long, count_sum long")
