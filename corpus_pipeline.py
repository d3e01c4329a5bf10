"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last
return documents with their input columns. As in every corpus operator, rows with a null `doc_id` are
dropped, rows are deduplicated by id, and null text is treated as empty. Empty texts are kept, other columns
never affect filtering, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length, size, when

from martwright.llm.corpus import materialized, deduplicate_by_key
from martwright.llm.decontamination import find_benchmark_leaks
from martwright.llm.jaccard_join import ngram_jaccard_join
from martwright.llm.queries import TOXICITY_THRESHOLD, select_labels, pack_documents
from martwright.llm.suffix_dedup import remove_repeated_substrings
from martwright.llm.toxicity import train_toxicity_model
from martwright.sources.tables import TableFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data in `sf_dir` and drop documents scoring at or above the threshold."""
    tables = TableFolder(spark, sf_dir)
    model = train_toxicity_model(
        tables.read("documents"), select_labels(tables, "toxic")
    )
    return (
        model.score(docs).filter(col("score") < TOXICITY_THRESHOLD).select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return _exclude_documents(docs, ngram_jaccard_join(docs).filter(~col("kept")))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that duplicate 100 earlier bytes, update `n_chars`, and drop documents that lose all their text."""
    has_duplicate_spans = size("spans") > 0
    updated_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_fully_duplicated = exists(
        "spans", lambda span: span["end"] - span["start"] == col("n_bytes")
    )
    cleaned = remove_repeated_substrings(docs).filter(~is_fully_duplicated)
    return cleaned.select(
        when(has_duplicate_spans, updated_doc)
        .otherwise(col("document"))
        .alias("document")
    ).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_documents(
        docs, find_benchmark_leaks(docs, TableFolder(spark, sf_dir).read("benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = TableFolder(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    docs = deduplicate_by_key(docs)
    rejected = materialized(rejected.select("doc_id"))
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "anti")
