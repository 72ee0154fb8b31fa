"""A quality classifier that reads bytes: learned filters, max-pooled over chunks of the whole text.

Filters of WIDTH bytes slide over the text in steps of STRIDE. Their strongest answers in
each chunk are averaged over all chunks and combined into one probability. Chunks overlap,
as a filter at the end of one reads on into the next. The network is trained with numpy on
a bounded sample of labelled documents; Spark scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.words import text_bytes
from txrisk.session import ship_package

WIDTH, STRIDE, FILTERS, EMBEDDING = 8, 4, 16, 8
#: Filter places in a chunk.
PLACES = 256
CHUNK_BYTES = PLACES * STRIDE
#: Labelled documents used for training.
TRAINING_DOCUMENTS = 3000


@dataclass
class ByteNetwork:
    """embedding (256, EMBEDDING), filters (WIDTH * EMBEDDING, FILTERS), and the weights of the last layer."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of good quality for each text."""
        data, offsets = text_bytes(column)
        tables = (self.embedding @ self.filters.reshape(WIDTH, EMBEDDING, FILTERS)).astype(np.float32)
        sizes = np.maximum(1, -(-np.diff(offsets) // CHUNK_BYTES))
        total = np.zeros((len(column), FILTERS), np.float32)
        owner = np.repeat(np.arange(len(column)), sizes)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = offsets[owner] + nth * CHUNK_BYTES
        for at in range(0, len(owner), 256):
            own, start = owner[at : at + 256], starts[at : at + 256]
            place = start[:, None] + np.arange(CHUNK_BYTES + WIDTH)
            inside = place < offsets[own + 1][:, None]
            chunk = np.where(inside, data[np.minimum(place, len(data) - 1)], 0) if len(data) else np.zeros(place.shape, np.uint8)
            answer = np.zeros((len(own), PLACES, FILTERS), np.float32)
            for i in range(WIDTH):
                answer += tables[i][chunk[:, i : i + CHUNK_BYTES : STRIDE]]
            answer[:, 1:][~inside[:, STRIDE:CHUNK_BYTES:STRIDE]] = -np.inf  # places after the end of the text
            np.add.at(total, own, np.maximum(answer.max(axis=1) + self.bias, 0))
        return 1 / (1 + np.exp(-np.clip(total / sizes[:, None] @ self.weights + self.offset, -30, 30).astype(np.float64)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 3, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on the logistic loss, with all chunks of all texts in random order.

    The chunks of a text together weigh as much as those of any other.

    With one class only, the network gives its share of the labels, smoothed, for every text.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    parts = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING)), "filters": rng.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)), "bias": np.zeros(FILTERS),
        "weights": rng.normal(0, 0.2, FILTERS), "offset": np.array(np.log(share / (1 - share))),
    }
    if len(np.unique(labels)) < 2:
        parts["weights"][:] = 0
        return ByteNetwork(**parts | {"offset": float(parts["offset"])})
    parts = {k: v.astype(np.float32) for k, v in parts.items()}
    mean, spread, step = {k: np.zeros_like(v) for k, v in parts.items()}, {k: np.zeros_like(v) for k, v in parts.items()}, 0
    chunks = [(row, start) for row, text in enumerate(texts) for start in range(0, max(1, len(text)), CHUNK_BYTES)]
    owner = np.array([row for row, _ in chunks])
    share_of_text = len(chunks) / len(texts) / np.bincount(owner)
    for _ in range(epochs):
        order = rng.permutation(len(chunks))
        for at in range(0, len(order), batch):
            picked = order[at : at + batch]
            rows = owner[picked]
            chunk = np.zeros((len(rows), CHUNK_BYTES + WIDTH), np.uint8)
            places = np.zeros(len(rows), np.int64)
            for i, k in enumerate(picked.tolist()):
                row, start = chunks[k]
                part = texts[row][start : start + CHUNK_BYTES + WIDTH]
                chunk[i, : len(part)] = np.frombuffer(part, np.uint8)
                places[i] = max(1, min(PLACES, -(-len(part) // STRIDE)))
            windows = np.lib.stride_tricks.sliding_window_view(chunk, WIDTH, axis=1)[:, :CHUNK_BYTES:STRIDE]
            seen = parts["embedding"][windows].reshape(len(rows), PLACES, -1)
            answer = seen @ parts["filters"] + parts["bias"]
            answer[np.arange(PLACES)[None] >= places[:, None]] = -np.inf
            best = answer.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(answer, best[:, None], 1)[:, 0], 0)
            error = (1 / (1 + np.exp(-(pooled @ parts["weights"] + parts["offset"]))) - labels[rows]) * share_of_text[rows] / len(rows)
            back = error[:, None] * parts["weights"] * (pooled > 0)
            at_best = np.take_along_axis(seen, best[:, :, None], 1)  # row, filter, input
            slopes = {"weights": pooled.T @ error, "offset": error.sum(), "bias": back.sum(0), "filters": np.einsum("rfi,rf->if", at_best, back), "embedding": np.zeros_like(parts["embedding"])}
            to_input = (back[:, :, None] * parts["filters"].T).reshape(len(rows), FILTERS, WIDTH, EMBEDDING)
            np.add.at(slopes["embedding"], np.take_along_axis(windows, best[:, :, None], 1), to_input)
            step += 1
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope**2
                parts[k] = parts[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(**parts | {"offset": float(parts["offset"])})


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; none of these is used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Train on at most `size` documents (doc_id, text) that `labels` (doc_id, quality) marks and that aren't held out.

    Their whole texts are used. If a document has several labels, or several rows share its
    id, the lowest label and the first text in sorting order count. Null labels and ids are
    left out.
    """
    marked = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    chosen = marked.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality")).collect()  # `size` rows at most
    rows.sort(key=lambda r: r.doc_id)
    return train([r.text.encode() for r in rows], np.array([float(r.quality > 0) for r in rows]))


def score_quality(docs: DataFrame, network: ByteNetwork, threshold: float = 0.3) -> DataFrame:
    """`docs` with score (0 to 1) and predicted (1 from `threshold` on), from the whole of each text.

    A null text counts as empty. Repeated rows and other columns are kept; columns named
    score or predicted are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score", "predicted")

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        column = pa.array(texts, pa.large_string(), from_pandas=True)
        return pd.Series(np.concatenate([network.scores(column.slice(at, 256)) for at in range(0, len(column), 256)]) if len(column) else np.zeros(0))

    return docs.withColumn("score", score(F.col("text").cast("string"))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
