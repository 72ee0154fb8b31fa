"""Jobs over stored tables: each applies one operator to a whole table and returns one row per input row or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import alignment, balanced_packing, html_text, lexical_search, licenses, mixing, neighbors, ngram_join, packing, quality_model, quality_rules, token_counts, warc
from txrisk.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared five-word shingles at a Jaccard similarity of 0.75 or more."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    index = warc.write_archives(table(spark, folder, "pages"), warc.archive_folder(spark))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), with_ids=False).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources by target weight."""
    return mixing.mixed(table(spark, folder, "documents").select("doc_id", "source"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    found = quality_rules.apply_rules(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def vector_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbors.nearest(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    network = quality_model.fit_quality(docs, table(spark, folder, "labels"))
    scored = quality_model.score_quality(docs.withColumn("held_out", quality_model.held_out(F.col("doc_id"))), network)
    return scored.select("doc_id", "held_out", "score", "predicted")


def even_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in full sequences of 2048."""
    return balanced_packing.pack_evenly(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), with_ids=False)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document by two tokenizers overlap."""
    return alignment.align_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
