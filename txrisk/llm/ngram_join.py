"""Documents grouped by the Jaccard similarity of their word n-grams, exactly and without comparing all pairs.

Every document becomes the set of its distinct word shingles. All sets are ordered
alike: rare shingles first, then the frequent ones.

* Two similar sets that share any rare shingle share one within their first few
  (the prefix). Rare shingles are therefore indexed singly. A rare one occurs in
  fewer than `FREQUENT` documents, so its bucket can hold few pairs.
* Two similar sets that share frequent shingles only are both made up of them for
  the most part. They differ in few shingles, so if frequent shingles fall into
  enough classes, some class holds the same combination in both. Those combinations
  are indexed in place of single shingles. Passages that many documents share
  thus never bring the documents together, while families of near copies meet.

Sets that share combinations form a family, which may hold any share of the corpus.
Its members are compared with a few of their own number, which joins nearly all of
them, and only those still apart are then compared with the rest, block by block.
All comparisons use the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.components import connected_components, stored
from txrisk.llm.words import mix, shingle_sets
from txrisk.session import ship_package

#: Shingles in this many documents or more count as frequent.
FREQUENT = 32
#: Size of the table of frequent shingles and of that of wanted sets, as a power of two bits (8 MB).
FILTER_BITS = 26
#: Documents for each range of shingle hashes that one task handles at a time.
DOCUMENTS_PER_RANGE = 2048
#: Shingles that a task gathers before it deals them out.
CHUNK = 1_000_000
#: Texts or pairs of sets that a worker receives at a time.
TEXTS_PER_BATCH = 256
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Members of each family that all others are compared with first.
HUBS = 8
#: Shingles of a family's sets that one task holds at a time, on average.
BLOCK = 1 << 20


class Threshold:
    """Integer arithmetic for Jaccard similarity >= part / whole."""

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole

    def least_overlap(self, n):
        """What a set of n must share with any similar set."""
        return -(-n * self.part // self.whole)

    def prefix(self, n):
        return n - self.least_overlap(n) + 1

    def most_difference(self, total):
        """Shingles that two similar sets of this total size don't share."""
        return total * (self.whole - self.part) / (self.whole + self.part)

    def linked(self, shared, total):
        return shared * self.whole >= (total - shared) * self.part

    def bands(self, n: int) -> tuple[int, list[int]]:
        """The size band of n, and the first sizes of the bands up to the one after the next; similar sizes are at most one band apart."""
        edges = [1, 2]
        while edges[-1] <= n:
            edges.append(max(edges[-1] + 1, -(-edges[-1] * self.whole // self.part)))
        band = len(edges) - 2
        edges.append(max(edges[-1] + 1, -(-edges[-1] * self.whole // self.part)))
        return band, edges


def set_key(tokens: np.ndarray) -> int:
    """A 64-bit name of a shingle set, equal for equal sets."""
    return int(mix(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(tokens)))[0].astype(np.int64))


def packed(tokens: np.ndarray) -> bytes:
    """The first 48 bits of each sorted shingle hash, enough to compare two sets by."""
    return (tokens >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(cell: pa.BinaryScalar) -> np.ndarray:
    raw = np.frombuffer(cell.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (0, 2))).view("<u8")[:, 0]


def parities(tokens: np.ndarray) -> np.ndarray:
    """A sketch of a set: for each class of shingles, whether the set has an odd number of them.

    Each shingle that only one of two sets has changes one bit, so that two sets differ
    in at least as many shingles as their bits do. There are about as many classes as
    shingles, and always a power of two, so a sketch folds to half its length.
    """
    classes = max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def deal(range_bits: int, hashes: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each range of sorted hashes: its number, the next 32 bits of the hashes, and the other columns, as bytes."""
    low = (hashes >> np.uint64(32 - range_bits)).astype(np.uint32)
    edges = np.searchsorted(hashes, np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)) if range_bits else np.zeros(1, np.int64)
    edges = np.append(edges, len(hashes))
    full = np.flatnonzero(edges[1:] > edges[:-1])
    cells = [[x[edges[i] : edges[i + 1]].tobytes() for i in full] for x in (low, *columns)]
    yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), *(pa.array(x, pa.binary()) for x in cells)], ["range", "low", *(f"c{i}" for i in range(len(columns)))])


def gathered(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(column)])


def frequent_shingles(texts: DataFrame, width: int, range_bits: int) -> np.ndarray:
    """A bit table of the shingles in at least FREQUENT documents, counted over all of them.

    A rare shingle may share its bit with a frequent one. It then counts as frequent
    everywhere, which costs time but no result.
    """
    slots = FILTER_BITS - range_bits

    def count(batches):
        held, size = [], 0

        def flush():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return deal(range_bits, found, np.minimum(n, 65535).astype(np.uint16))

        for batch in batches:
            for tokens in shingle_sets(batch.column(0), width):
                held.append(tokens)
                size += len(tokens)
                if size >= CHUNK:
                    yield from flush()
                    held, size = [], 0
        if size:
            yield from flush()

    def mark(table: pa.Table) -> pa.Table:
        low, n = gathered(table, "low", np.uint32), gathered(table, "c0", np.uint16)
        order = np.argsort(low, kind="stable")
        low, n = low[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        often = low[first][np.add.reduceat(n, first) >= FREQUENT]
        marked = np.zeros(1 << slots, bool)
        marked[often >> np.uint32(32 - slots)] = True
        return pa.table({"range": table.column("range")[:1], "bits": pa.array([np.packbits(marked).tobytes()], pa.binary())})

    counted = texts.select("text").mapInArrow(count, "range long, low binary, c0 binary")
    marked = counted.groupBy("range").applyInArrow(mark, "range long, bits binary")
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    piece = 1 << (slots - 3)
    for row in marked.collect():  # FILTER_BITS in all
        table[row.range * piece : (row.range + 1) * piece] = np.frombuffer(row.bits, np.uint8)
    return table


def combinations(tokens: np.ndarray, n: int, limit: Threshold) -> np.ndarray:
    """Signatures of a set of n that is made up of these frequent shingles for the most part.

    For each pair of size bands that the set can be similar in, its shingles fall into
    more classes than two similar sets can differ in. Each class that isn't empty gives
    its combination. If too few classes have any, the shingles of the prefix are added.
    """
    band, edges = limit.bands(n)
    scrambled, found, sure = mix(tokens + np.uint64(1)), [], True
    for low, high in ((band - 1, band), (band, band), (band, band + 1)):
        if low < 0:
            continue
        apart = int(limit.most_difference(edges[low + 1] + edges[high + 1] - 2))
        classes = 2 * apart + 2
        of = (scrambled % np.uint64(classes)).astype(np.int64)
        sums = np.zeros(classes, np.uint64)
        np.add.at(sums, of, scrambled)
        full = np.unique(of)
        sure &= len(full) > apart
        found.append(mix(sums[full] ^ mix(full.astype(np.uint64) + np.uint64(1 + 1000003 * (low + 1) + 7919 * (high - low)))))
    if not sure:
        found.append(tokens[: limit.prefix(n)])
    return np.unique(np.concatenate(found))


def describe_sets(texts: DataFrame, width: int, limit: Threshold, frequent) -> DataFrame:
    """For each document: id, size, key and sketch of its set, and the combinations of frequent shingles that it is indexed by."""

    def describe(batches):
        for batch in batches:
            sizes, keys, sketches, signs = [], [], [], []
            for tokens in shingle_sets(batch.column(1), width):
                sizes.append(len(tokens))
                keys.append(set_key(tokens) if len(tokens) else None)
                sketches.append(parities(tokens))
                often = tokens[in_filter(frequent.value, tokens)]
                enough = len(tokens) and len(often) >= limit.least_overlap(len(tokens))
                signs.append(combinations(often, len(tokens), limit).astype(np.int64) if enough else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, longs), pa.array(signs, longs)], ["doc_id", "n_shingles", "key", "sketch", "signs"])

    return texts.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, key long, sketch array<long>, signs array<long>")


def pairs_by_rare_shingle(texts: DataFrame, width: int, limit: Threshold, range_bits: int, frequent) -> DataFrame:
    """Candidate pairs (a, b) of set keys that share a rare shingle within both prefixes."""

    def index(batches):
        held, size, seen = [], 0, set()

        def flush():
            found, keys, sizes, places = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(found)
            return deal(range_bits, found[order], keys[order], sizes[order], places[order])

        for batch in batches:
            for tokens in shingle_sets(batch.column(0), width):
                if not len(tokens) or (key := set_key(tokens)) in seen:
                    continue
                seen.add(key)
                rare = tokens[~in_filter(frequent.value, tokens)][: limit.prefix(len(tokens))]
                held.append((rare, np.full(len(rare), key, np.int64), np.full(len(rare), len(tokens), np.int32), np.minimum(np.arange(len(rare)), 65535).astype(np.uint16)))
                size += len(rare)
                if size >= CHUNK:
                    yield from flush()
                    held, size, seen = [], 0, set()
        if size:
            yield from flush()

    def meet(table: pa.Table) -> pa.Table:
        low, key = gathered(table, "low", np.uint32), gathered(table, "c0", np.int64)
        n, place = gathered(table, "c1", np.int32).astype(np.int64), gathered(table, "c2", np.uint16).astype(np.int64)
        order = np.lexsort((key, low))
        low, key, n, place = low[order], key[order], n[order], place[order]
        pairs, step = [np.zeros((0, 2), np.int64)], 1
        while len(near := np.flatnonzero(low[step:] == low[:-step])):  # ends at the largest bucket
            far = near + step
            total = n[near] + n[far]
            shared = np.minimum(n[near] - place[near], n[far] - place[far])  # at most, if this is the first shingle they share
            good = (key[near] != key[far]) & limit.linked(np.minimum(shared, np.minimum(n[near], n[far])), total)
            pairs.append(np.stack([key[near[good]], key[far[good]]], axis=1))
            step += 1
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = texts.select("text").mapInArrow(index, "range long, low binary, c0 binary, c1 binary, c2 binary")
    return dealt.groupBy("range").applyInArrow(meet, "a long, b long").distinct()


def sifted(pairs: DataFrame, described: DataFrame, limit: Threshold) -> DataFrame:
    """The pairs (a, b) that their sketches don't prove to differ too much."""
    known = described.join(pairs.select(F.explode(F.array("a", "b")).alias("key")), "key", "left_semi").dropDuplicates(["key"])
    left, right = (known.select(F.col("key").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(f"sketch_{k}")) for k in "ab")
    size = F.least(F.size("sketch_a"), F.size("sketch_b"))
    longer = F.greatest(F.size("sketch_a"), F.size("sketch_b"))

    def fitted(name: str):
        halves = F.slice(name, F.lit(1), size), F.slice(name, size + 1, size)
        return F.when(F.size(name) > size, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(name))

    bits = F.zip_with(fitted("sketch_a"), fitted("sketch_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda n, m: n + m)
    near = apart <= limit.most_difference(F.col("n_a") + F.col("n_b"))
    return pairs.join(right, "b").join(left, "a").where((longer > 2 * size) | near).select("a", "b")


def wanted_filter(keys: DataFrame, described: DataFrame) -> np.ndarray:
    """A bit table of fixed size over one document for each of `keys`; it may let others pass.

    The first bits of the key, changed by the last ones of the doc_id, name a document.
    """
    documents = described.join(keys.distinct(), "key", "left_semi").groupBy("key").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("doc_id"))
    keys = documents.select(F.col("key").bitwiseXOR(F.shiftleft("doc_id", 64 - FILTER_BITS)).alias("key"))
    word = F.shiftrightunsigned("key", 64 - FILTER_BITS + 6).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(63 - (shiftrightunsigned(key, {64 - FILTER_BITS}) & 63) as int))")
    found = keys.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table.byteswap().view(np.uint8)


def sets_of(texts: DataFrame, width: int, wanted) -> DataFrame:
    """(key, tokens) of the documents that pass the filter. Repeated rows may give a set twice."""

    def gather(batches):
        for batch in batches:
            keys, sets = [], []
            for doc_id, tokens in zip(batch.column(0).fill_null(-1).to_pylist(), shingle_sets(batch.column(1), width), strict=True):
                key = set_key(tokens)
                name = np.array([key]).view(np.uint64) ^ np.array([doc_id]).view(np.uint64) << np.uint64(64 - FILTER_BITS)
                if len(tokens) and in_filter(wanted.value, name)[0]:
                    keys.append(key)
                    sets.append(packed(tokens))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], ["key", "tokens"])

    return texts.select("doc_id", "text").mapInArrow(gather, "key long, tokens binary")


def verified(pairs: DataFrame, sets: DataFrame, limit: Threshold) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""

    def compare(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                both = np.sort(np.concatenate((unpacked(x), unpacked(y))))
                good.append(limit.linked(int((both[1:] == both[:-1]).sum()), len(both)))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    left, right = (sets.select(F.col("key").alias(k), F.col("tokens").alias(f"tokens_{k}")) for k in "ab")
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "tokens_a", "tokens_b")
    return both.mapInArrow(compare, "a long, b long")


def overlaps(members: list[np.ndarray], queries: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each query set, how many shingles it shares with each member."""
    tokens = np.concatenate(members)
    owner = np.repeat(np.arange(len(members)), [len(x) for x in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    for query in queries:
        first, last = np.searchsorted(tokens, query), np.searchsorted(tokens, query, "right")
        n = last - first
        place = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        yield np.bincount(owner[place], minlength=len(members))


def links_in_blocks(members: DataFrame, queries: DataFrame, limit: Threshold) -> DataFrame:
    """Links (a, b) between `queries` and `members` of the same family, both (family, blocks, parts, key, root, tokens).

    A family's members are split into `blocks` and its queries into `parts`, so that both
    fit in memory. Each block meets each part. A query gives one link for each component
    that it reaches in a block.
    """

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(left) and len(right):
            sets, asked = ([unpacked(x) for x in t] for t in (left.column("tokens"), right.column("query_tokens")))
            keys, roots, sizes = left.column("key").to_numpy(), left.column("root").to_numpy(), np.array([len(x) for x in sets])
            for key, root, tokens, shared in zip(right.column("query_key").to_numpy(), right.column("query_root").to_numpy(), asked, overlaps(sets, asked), strict=True):
                found = np.flatnonzero(limit.linked(shared, sizes + len(tokens)) & (roots != root))
                found = found[np.unique(roots[found], return_index=True)[1]]
                a.append(np.full(len(found), key))
                b.append(keys[found])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    def each(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = members.withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).withColumn("part", each("parts"))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("key"), "parts")).withColumn("block", each("blocks"))
    columns = ["family", "block", "part", "key", "root", "tokens"]
    left = members.select(columns).groupBy("family", "block", "part")
    right = queries.select([F.col(c).alias(f"query_{c}") for c in columns]).groupBy("query_family", "query_block", "query_part")
    return left.cogroup(right).applyInArrow(meet, "a long, b long")


def join_families(indexed: DataFrame, sets: DataFrame, links: DataFrame, limit: Threshold) -> DataFrame:
    """Components (node, root) over `links` and over those among `indexed` sets (key, n_shingles, signs) that share any sign.

    Sets that share signs, directly or through others, form a family. All of a family
    are first compared with HUBS of its members, which joins most of them. Then the
    sets outside its largest component are compared with the whole family. Links
    inside that component can't change the result.
    """
    signs = indexed.select("key", F.explode("signs").alias("sign"))
    first = signs.groupBy("sign").agg(F.min("key").alias("b"), F.max("key").alias("most")).where("b <> most").select("sign", "b")
    met = signs.join(first, "sign").select(F.col("key").alias("a"), "b").distinct()
    families = connected_components(met).select(F.col("node").alias("key"), F.col("root").alias("family"))
    families = stored(families.join(indexed.select("key", "n_shingles"), "key"), "families")
    hubs = [F.min(F.struct(F.xxhash64("key", F.lit(i)).alias("h"), F.col("key"))).alias(f"h{i}") for i in range(HUBS)]
    about = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"), *hubs)
    members = families.join(about.select("family", "blocks", F.lit(1).cast("long").alias("parts")), "family").join(sets, "key").withColumn("root", F.col("key"))
    chosen = about.select(F.explode(F.array_distinct(F.array(*[F.col(f"h{i}.key") for i in range(HUBS)]))).alias("key"))
    links = links.union(links_in_blocks(members, members.join(chosen, "key", "left_semi"), limit))
    components = stored(connected_components(links), "components")

    placed = families.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    placed = stored(placed, "placed")
    sizes = placed.groupBy("family", "root").agg(F.sum("n_shingles").alias("n")).groupBy("family").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("components"))
    blocks, parts = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("most.n")) / BLOCK)
    apart = placed.join(sizes.where("components > 1").select("family", blocks.alias("blocks"), parts.alias("parts"), F.col("most.root").alias("main")), "family")
    members = apart.join(sets, "key")
    more = stored(links_in_blocks(members, members.where("root <> main"), limit), "links")
    if more.isEmpty():
        return components
    return stored(connected_components(components.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)), "components")


def similar_documents(docs: DataFrame, width: int = 5, part: int = 3, whole: int = 4) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id.

    Documents link when the Jaccard similarity of their sets of `width`-word shingles
    is at least part / whole. component_id is the smallest doc_id that a document can
    reach over links, its own included. Null and blank texts have no shingles and
    are on their own. Rows without doc_id join groups like others but name none, so a
    group of only such rows has a null component_id. Repeated rows are kept. Other
    columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    batch_rows = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, min(TEXTS_PER_BATCH, int(batch_rows)) if int(batch_rows) > 0 else TEXTS_PER_BATCH)
    try:
        described, roots = grouped(docs, width, Threshold(part, whole))
    finally:
        spark.conf.set(_BATCH_ROWS, batch_rows)
    placed = described.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "root", "left").select("doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def grouped(docs: DataFrame, width: int, limit: Threshold) -> tuple[DataFrame, DataFrame]:
    """Stored tables: (doc_id, n_shingles, key) of all documents, and (node, root) of the keys that have links."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    range_bits = min(FILTER_BITS - 3, max(4, (docs.count() // DOCUMENTS_PER_RANGE).bit_length()))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, width, range_bits))
    described = stored(describe_sets(texts, width, limit, frequent), "sets")
    pairs = stored(pairs_by_rare_shingle(texts, width, limit, range_bits, frequent), "pairs")
    pairs = stored(sifted(pairs, described, limit), "pairs")
    families = described.where("signs is not null").dropDuplicates(["key"])
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(families.select("key"))
    wanted = spark.sparkContext.broadcast(wanted_filter(keys, described))
    sets = stored(sets_of(texts, width, wanted), "tokens")
    links = verified(pairs, sets, limit)
    roots = join_families(families, sets, links, limit)
    return described.drop("sketch", "signs"), roots
