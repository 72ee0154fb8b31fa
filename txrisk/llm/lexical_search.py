"""The best documents for each query by weighted shared terms, ranked exactly.

Only terms of the queries matter, so each document is first reduced to its counts of
those. What a term adds to a document's score is its impact. The impacts of a document
fold into a short sketch: each term has a coordinate by its hash, which keeps the largest
impact. The sum of a query's coordinates can't be less than the document's score. Each
task goes through its documents by falling bounds, scores them exactly, and stops for a
query once no bound reaches the last of the best scores it has.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.components import stored
from txrisk.llm.words import ALPHANUMERIC, hash_words, text_bytes
from txrisk.session import ship_package

#: Coordinates of a document's sketch.
SKETCH_WIDTH = 512
#: Documents whose sketches a task holds at a time.
DOCUMENTS_HELD = 2048
#: Documents that are scored exactly at a time.
SCORED_AT_ONCE = 32
#: Characters of queries that are searched in one pass over the documents.
QUERY_CHARS = 1 << 24


def query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted hashes of all terms, and for each text the places of its own among them, once each."""
    words, first = hash_words(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
    terms = np.unique(words)
    places = np.searchsorted(terms, words)
    return terms, [np.unique(places[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def count_query_terms(docs: DataFrame, terms) -> DataFrame:
    """For each document (doc_id, text): doc_id, n_terms, and which of `terms` it holds how often (32-bit numbers)."""
    names = ["doc_id", "n_terms", "terms", "counts"]

    def count(batches):
        wanted = terms.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                words, first = hash_words(*text_bytes(part.column(1)), ALPHANUMERIC)
                place = np.searchsorted(wanted, words)
                hit = np.flatnonzero(np.append(wanted, np.uint64(0))[place] == words) if len(wanted) else place[:0]
                doc = np.searchsorted(first, hit, "right") - 1
                key, n = np.unique(doc * len(wanted) + place[hit], return_counts=True)
                ends = np.searchsorted(key, np.arange(1, len(part)) * len(wanted))
                columns = [np.split((key % max(1, len(wanted))).astype("<i4"), ends), np.split(n.astype("<i4"), ends)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first), pa.int64()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_terms long, terms binary, counts binary")


def term_weights(counted: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """The weight of each query term: the rarer among documents, the more."""

    def frequencies(batches):
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_terms)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    rows = counted.select("terms").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect()  # a row for each query term at most
    held = np.zeros(n_terms, np.int64)
    for term, n in rows:
        held[term] = n
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


class Best:
    """The `k` highest-scoring documents of one query so far, equal scores by ascending doc_id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """What a document must reach to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.append(self.scores, scores[scores > 0]), np.append(self.docs, docs[scores > 0])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


def search_part(docs: np.ndarray, n_terms: np.ndarray, terms: list[bytes], counts: list[bytes], queries: list[np.ndarray], weights: np.ndarray, corpus: tuple[int, int], best: list[Best], width: int = SKETCH_WIDTH) -> int:
    """Take the documents of one part into `best`, given the numbers of documents and terms in all. Returns how many were scored exactly."""
    ends = np.cumsum([0, *(len(x) // 4 for x in terms)])
    term, tf = (np.frombuffer(b"".join(x), "<i4").astype(np.int64) for x in (terms, counts))
    doc = np.repeat(np.arange(len(docs)), np.diff(ends))
    n_docs, total = corpus
    length = 10 + 90 * n_terms * n_docs // max(1, total)
    impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
    sketch = np.zeros(width * len(docs), np.int64)
    np.maximum.at(sketch, term % width * len(docs) + doc, impact)  # terms are numbered by their hashes
    sketch = sketch.reshape(width, len(docs))
    wanted, scored = np.zeros(len(weights), np.int64), 0
    for query, found in zip(queries, best, strict=True):
        bound = sketch[query % width].sum(0)
        order = np.flatnonzero(bound >= found.least())
        order = order[np.argsort(-bound[order], kind="stable")]
        wanted[query] = 1
        for at in range(0, len(order), SCORED_AT_ONCE):
            if bound[order[at]] < found.least():
                break
            some = order[at : at + SCORED_AT_ONCE]
            scores = np.array([impact[a:b] @ wanted[term[a:b]] for a, b in zip(ends[some].tolist(), ends[some + 1].tolist(), strict=True)], np.int64)
            found.add(scores, docs[some])
            scored += len(some)
        wanted[query] = 0
    return scored


def search(docs: DataFrame, queries: DataFrame, k: int = 10, width: int = SKETCH_WIDTH, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The `k` documents (doc_id, text) with the highest scores above 0 for each of `queries` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, A to Z lower-cased,
    and are told apart by 64-bit hashes. Returns item_id, rank (from 1), doc_id, score.

    Rows of `queries` with the same item_id are one query with the terms of all. Null
    texts have no terms. Documents without doc_id count in the statistics but are not
    returned; repeated documents rank each for itself. Without queries or documents the
    result is empty. A wider sketch needs more memory and fewer exact scores. Queries are
    searched in groups of about `query_chars` characters, each
    group against all documents.
    """
    ship_package(docs.sparkSession)
    size = queries.agg(F.sum(F.length(F.col("text").cast("string")) + 100)).first()[0] or 0
    groups = 1 + size // query_chars
    found = [search_group(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == i), k, width) for i in range(groups)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def search_group(docs: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """`search` for queries that fit in memory."""
    spark = docs.sparkSession
    items: dict[int | None, list[str]] = {}
    for item_id, text in queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).collect():
        items.setdefault(item_id, []).append(text or "")
    terms, own = query_terms([" ".join(x) for x in items.values()])
    counted = stored(count_query_terms(docs, spark.sparkContext.broadcast(terms)), "query-terms")
    n_docs, total = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    shared = spark.sparkContext.broadcast((own, term_weights(counted, len(terms), n_docs)))
    item_ids = [*items]

    def rank(batches):
        queries, weights = shared.value
        best = [Best(k) for _ in queries]
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_HELD):
                part = batch.slice(at, DOCUMENTS_HELD)
                search_part(part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(2).to_pylist(), part.column(3).to_pylist(), queries, weights, (n_docs, total), best, width)
        items = [i for i, x in zip(item_ids, best, strict=True) for _ in x.docs]
        scores, docs = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ([b.scores for b in best], [b.docs for b in best]))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = counted.where("doc_id is not null and length(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
