"""A unigram model with add-one (Laplace) smoothing, used as the baseline for language model scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    log10,
    log2,
    octet_length,
    when,
)

from martwright.llm.batches import MEGABYTE, text_chunks
from martwright.llm.corpus import materialized, plain_texts
from martwright.llm.words import DictionaryEncodedWords

CHUNK_BYTES = 8 * MEGABYTE
MAX_BROADCAST_WORD_LENGTH = 64


def compute_unigram_scores(
    documents: DataFrame, train_df: DataFrame, max_broadcast_words: int = 500_000
) -> DataFrame:
    """Score each document using word counts from all documents in `train_df`.

    Each text is tokenized into ASCII-lowercased words plus an end token; null or empty text has only
    the end token. Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` and `base_score`, the sum of log10((count + 1) / (train_tokens + distinct tokens + 1)).

    Counts for up to `max_broadcast_words` frequent, short words are broadcast. The rest are looked up with
    a join, so vocabulary size is unbounded. If the training set is empty, all tokens are out of vocabulary.
    Rows with a null id are dropped, and duplicate ids are counted once.
    Other columns are ignored. Empty input returns an empty result.
    """
    counts = materialized(
        plain_texts(train_df)
        .mapInArrow(_count_tokens, "word string, occurrences long")
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    is_end_token = col("word").isNull()
    totals = counts.agg(
        F.sum("occurrences"), count("*"), F.sum(when(is_end_token, col("occurrences")))
    ).first()
    train_tokens, vocabulary_size, end_token_count = (total or 0 for total in totals)

    words = counts.filter(~is_end_token)
    is_short = octet_length("word") <= MAX_BROADCAST_WORD_LENGTH
    is_frequent = is_short & (
        col("occurrences") > find_frequency_cutoff(words, max_broadcast_words)
    )
    frequent_words = documents.sparkSession.sparkContext.broadcast(
        words.filter(is_frequent).toArrow().combine_chunks()
    )

    def look_up_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            yield _sum_frequent_word_log_counts(chunk, frequent_words.value)

    schema = "doc_id long, n_words long, n_known long, log_counts double, other_words array<string>"
    partial_scores = materialized(
        plain_texts(documents).mapInArrow(look_up_frequent_words, schema)
    )
    rare_word_scores = (
        partial_scores.select("doc_id", explode("other_words").alias("word"))
        .join(words.filter(~is_frequent), "word")
        .select(
            "doc_id",
            lit(1).alias("n_known"),
            log10(col("occurrences") + 1).alias("log_counts"),
        )
    )
    n_tokens = F.sum("n_words") + 1
    log_counts = F.sum("log_counts") + log10(lit(end_token_count + 1))
    return (
        partial_scores.drop("other_words")
        .unionByName(rare_word_scores, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            (F.sum("n_known") + int(end_token_count > 0)).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (
                log_counts - n_tokens * log10(lit(train_tokens + vocabulary_size + 1))
            ).alias("base_score"),
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts for each chunk. A null word represents the end token."""
    for chunk in text_chunks(batches, CHUNK_BYTES):
        words = DictionaryEncodedWords.of(pc.ascii_lower(chunk["text"]))
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.nulls(1, words.vocabulary.type)]
        )
        yield pa.record_batch(
            {
                "word": tokens,
                "occurrences": np.append(np.bincount(words.codes), chunk.num_rows),
            }
        )


def find_frequency_cutoff(word_counts: DataFrame, max_words: int) -> int:
    """Return a count threshold exceeded by at most `max_words` words, using a power-of-two histogram."""
    bucket = F.pow(2, ceil(log2("occurrences"))).cast("long")
    cumulative_words = 0
    for upper_bound, bucket_size in sorted(
        word_counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_words += bucket_size
        if cumulative_words > max_words:
            return upper_bound
    return 0


def _sum_frequent_word_log_counts(
    chunk: pa.RecordBatch, frequent_words: pa.Table
) -> pa.RecordBatch:
    words = DictionaryEncodedWords.of(pc.ascii_lower(chunk["text"]))
    lookup_indices = pc.index_in(words.vocabulary, frequent_words["word"])
    occurrences = (
        frequent_words["occurrences"].take(lookup_indices).fill_null(0).to_numpy()
    )
    is_miss = (occurrences == 0)[words.codes]
    miss_offsets = np.searchsorted(
        words.rows[is_miss], np.arange(chunk.num_rows + 1)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.sizes(),
            "n_known": words.sizes() - np.diff(miss_offsets),
            "log_counts": words.totals(np.log10(occurrences + 1)),
            "other_words": pa.ListArray.from_arrays(
                miss_offsets, words.vocabulary.take(words.codes[is_miss])
            ),
        }
    )
