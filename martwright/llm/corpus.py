"""DataFrame helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from martwright.session import configure, overridden
from martwright.sources.scratch import staged

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null `key_col` and keep the row with the greatest `content_col` for each key.

    Checks for duplicate keys first, to avoid shuffling the content when the keys are already unique.
    """
    configure(df.sparkSession)
    keyed_df = df.filter(col(key_col).isNotNull())
    if keyed_df.select(key_col).groupBy(key_col).count().filter("count > 1").isEmpty():
        return keyed_df
    row_struct = struct("*")
    ranked_df = keyed_df.select(
        key_col,
        row_struct.alias("row"),
        struct(content_col, to_json(row_struct)).alias("rank"),
    )
    return (
        ranked_df.groupBy(key_col)
        .agg(max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def document_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text`, and the input row as a `document` struct."""
    return deduplicate_by_key(documents).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        struct("*").alias("document"),
    )


def plain_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with only `doc_id` and a non-null `text`."""
    return document_texts(documents.select("doc_id", "text")).drop("document")


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by id hash, returning `doc_id`, `text` and `label`.

    `labels` must have `doc_id` and `label`. Labels other than 0 and 1 are ignored, and a document with both gets 1.
    """
    valid_labels_df = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return materialized(
        plain_texts(documents).join(broadcast(sampled_labels_df), "doc_id")
    )


def materialized(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return staged(df)
