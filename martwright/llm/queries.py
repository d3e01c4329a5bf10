"""Predefined queries that run each corpus operator on full tables with production settings.

The data directory holds `documents`, `embeddings`, `benchmark` and `labels` as Parquet. Models are trained on
a subset of the document folds, and the remaining documents are flagged as `held_out` for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from martwright.llm import (
    context_mixing,
    decontamination,
    embedding_dedup,
    jaccard_join,
    packing,
    quality,
)
from martwright.llm.fuzzy_passages import fuzzy_passages
from martwright.llm.licences import scan_licences
from martwright.llm.suffix_dedup import remove_repeated_substrings
from martwright.llm.toxicity import train_toxicity_model
from martwright.llm.unigrams import compute_unigram_scores
from martwright.sources.tables import TableFolder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's context-mixing log10 probability and bits per byte, along with a unigram baseline."""
    documents = TableFolder(spark, data_dir).read("documents")
    held_out = _in_fold(2, of=7)
    train_documents = documents.filter(~held_out)
    model = context_mixing.train_context_model(train_documents)
    scores = context_mixing.context_mixing_scores(documents, model).select(
        "doc_id", "score", "bits_per_byte"
    )
    joined = compute_unigram_scores(documents, train_documents).join(scores, "doc_id")
    return joined.select("doc_id", held_out.alias("held_out"), *joined.columns[1:])


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and return per-document counts and a hash of the remainder."""
    deduplicated = remove_repeated_substrings(
        TableFolder(spark, data_dir).read("documents").select("doc_id", "text"), 100
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    return pack_documents(TableFolder(spark, data_dir).read("documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its connected component, and whether to keep it."""
    return embedding_dedup.find_embedding_near_duplicates(
        TableFolder(spark, data_dir).read("embeddings"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 words or more that match an earlier document with at most one edit per five words."""
    return fuzzy_passages(
        TableFolder(spark, data_dir).read("documents"), min_words=50, min_identity=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's calibrated probability of being toxic."""
    tables = TableFolder(spark, data_dir)
    held_out = _in_fold(0, of=5)
    documents = tables.read("documents")
    model = train_toxicity_model(
        documents, select_labels(tables, "toxic").filter(~held_out)
    )
    return _predictions(model.score(documents), held_out, TOXICITY_THRESHOLD)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and classify their reuse terms."""
    return scan_licences(TableFolder(spark, data_dir).read("documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document contains the item."""
    tables = TableFolder(spark, data_dir)
    return decontamination.find_benchmark_leaks(
        tables.read("documents"), tables.read("benchmark"), threshold=0.8
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matches at word 5-gram Jaccard similarity >= 0.8, and its near-duplicate cluster."""
    return jaccard_join.ngram_jaccard_join(
        TableFolder(spark, data_dir).read("documents"), ngram_words=5, threshold=0.8
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality from its nearest labelled neighbours."""
    tables = TableFolder(spark, data_dir)
    held_out = _in_fold(2, of=4)
    documents = tables.read("documents")
    model = quality.train_quality_model(
        documents, select_labels(tables, "quality").filter(~held_out)
    )
    return _predictions(
        quality.quality_scores(documents, model), held_out, QUALITY_THRESHOLD
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return piece positions without token ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.tokenize_into_pieces(
        documents, str(tokenizer_file), SEQUENCE_TOKENS, end_id=1
    )
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def select_labels(tables: TableFolder, column: str) -> DataFrame:
    """Select `doc_id` and the given column, aliased as `label`, from the `labels` table."""
    return tables.read("labels").select("doc_id", col(column).alias("label"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
