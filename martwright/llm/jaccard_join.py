"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH banding.

Documents with identical n-gram sets are deduplicated first. The rest are shuffled on the hash of each band of their
MinHash signature. Each bucket is keyed by its smallest member id (its owner), and buckets with the same owner are
verified together, so a text is shuffled about once rather than once per band. Each pair is verified on its full
n-gram sets under the owner of its first shared bucket. In large groups of near-duplicates, documents that provably
all meet the threshold are verified once each instead of pairwise (see `find_ngram_cliques`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_values,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from martwright.llm.arrays import is_run_start, mix64
from martwright.llm.batches import (
    MEGABYTE,
    matrix_to_list_column,
    list_column_to_matrix,
    text_chunks,
)
from martwright.llm.corpus import materialized, plain_texts
from martwright.llm.links import (
    summarise_cliques,
    assign_components,
    summarise_links,
    candidate_pair_mask,
)
from martwright.llm.ngram_cliques import find_ngram_cliques
from martwright.llm.words import build_ngram_sets

MAX_PERMUTATIONS = 128
NGRAM_BATCH_SIZE = 1024
BLOCK_NGRAMS = 400_000


def ngram_jaccard_join(
    documents: DataFrame,
    ngram_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_documents: int = 512,
) -> DataFrame:
    """Link documents whose sets of lowercased word n-grams have a Jaccard similarity of at least `threshold`.

    Returns one row per document: `doc_id`, `n_links` (number of directly linked documents), `component_id`
    (smallest id in its connected component) and `kept` (whether that equals `doc_id`). Pairs exactly at the threshold
    are found with probability `recall`, more similar pairs with higher probability, and pairs below it never link.

    A text shorter than an n-gram counts as a single n-gram. Null or blank texts have no n-grams and no links.
    Rows with a null id are dropped and duplicate ids count once. Each task compares two blocks of at most
    about `block_documents` documents at a time, or fewer if the documents are long.
    Other columns are ignored, and empty input returns an empty result.
    """
    num_bands, rows_per_band = choose_banding(threshold, recall)
    texts = plain_texts(documents)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _minhash_signatures(chunk, ngram_words, num_bands, rows_per_band)
            for chunk in text_chunks(batches, MEGABYTE // 4)
        )

    def verify_pairs(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        is_candidate = candidate_pair_mask(tile, left, right) & _is_first_shared_bucket(
            tile, left, right
        )
        if not is_candidate.any():
            return is_candidate
        return is_candidate & (
            _jaccard_similarities(
                build_ngram_sets(tile["text"], ngram_words), left, right
            )
            >= threshold
        )

    signatures = materialized(
        texts.mapInArrow(
            compute_signatures,
            "doc_id long, fingerprint binary, ngrams long, bands array<long>",
        )
    )
    representatives = materialized(
        signatures.filter("ngrams > 0")
        .groupBy("fingerprint", "ngrams", "bands")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
    )
    candidates = materialized(
        _with_bucket_owners(representatives, num_bands)
        .withColumn("group", _most_frequent(col("shared_with"), among=col("owners")))
        .withColumn(
            "share_of_block",
            greatest(col("ngrams") / BLOCK_NGRAMS, lit(1 / block_documents)),
        )
        .join(texts.withColumnRenamed("doc_id", "id"), "id")
    )
    cliques = find_ngram_cliques(candidates, ngram_words, threshold)
    members = candidates.join(cliques.drop("copies"), "id", "left").select(
        "id",
        "copies",
        "clique",
        "share_of_block",
        "owners",
        "text",
        explode("shared_with").alias("owner"),
    )
    link_summaries = summarise_links(
        members, ["owner"], col("share_of_block"), verify_pairs
    )
    summaries = link_summaries.unionByName(summarise_cliques(cliques))

    copy_counts = representatives.select("fingerprint", "id", "copies")
    return assign_components(
        signatures.join(copy_counts, "fingerprint", "left"), "doc_id", summaries
    )


def choose_banding(threshold: float, recall: float) -> tuple[int, int]:
    """Return the band count and rows per band that achieve `recall` at `threshold` with the fewest false positives.

    More rows make a band more selective, so use the most rows that fit within `MAX_PERMUTATIONS`.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    def required_bands(rows_per_band: int) -> int:
        return (
            1
            if threshold == 1
            else math.ceil(
                math.log1p(-recall) / math.log1p(-(threshold**rows_per_band))
            )
        )

    rows_per_band = 1
    while (rows_per_band + 1) * required_bands(rows_per_band + 1) <= MAX_PERMUTATIONS:
        rows_per_band += 1
    return required_bands(rows_per_band), rows_per_band


def _minhash_signatures(
    chunk: pa.RecordBatch, ngram_words: int, num_bands: int, rows_per_band: int
) -> pa.RecordBatch:
    ngram_sets = build_ngram_sets(chunk["text"], ngram_words)
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)) | 1
    )
    permutations = multipliers.astype(np.uint32)[:, None]
    signatures = np.full(
        (len(ngram_sets), num_bands * rows_per_band), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, ngrams in zip(signatures, ngram_sets):
        for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
            permuted = permutations * ngrams[start : start + NGRAM_BATCH_SIZE].astype(
                np.uint32
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "fingerprint": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
            "ngrams": [len(ngrams) for ngrams in ngram_sets],
            "bands": matrix_to_list_column(
                (signatures * multipliers)
                .reshape(-1, num_bands, rows_per_band)
                .sum(axis=2)
                .view(np.int64)
            ),
        }
    )


def _with_bucket_owners(representatives: DataFrame, num_bands: int) -> DataFrame:
    """Return representatives that share a bucket, with per-band `owners` and shared-bucket owners (`shared_with`)."""
    entries = representatives.select("id", posexplode("bands").alias("band", "hash"))
    buckets = entries.groupBy("band", "hash").agg(
        F.min("id").alias("owner"), count("*").alias("size")
    )
    band_owners = (
        entries.join(buckets.filter("size > 1"), ["band", "hash"])
        .groupBy("id")
        .agg(map_from_entries(collect_list(struct("band", "owner"))).alias("by_band"))
    )
    all_bands = sequence(lit(0), lit(num_bands - 1))
    return representatives.join(band_owners, "id").select(
        "id",
        "copies",
        "ngrams",
        transform(
            all_bands, lambda band: coalesce(try_element_at("by_band", band), "id")
        ).alias("owners"),
        array_distinct(map_values("by_band")).alias("shared_with"),
    )


def _most_frequent(values: Column, among: Column) -> Column:
    """Return the element of `values` that occurs most often in the array `among`, breaking ties by smallest value."""
    ranked = transform(
        values, lambda value: array(size(array_remove(among, value)), value)
    )
    return array_min(ranked)[1]


def _is_first_shared_bucket(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first shared bucket belongs to this tile's owner."""
    owners = list_column_to_matrix(tile["owners"])
    same_bucket = owners[left, None] == owners[None, right]
    first_owners = np.take_along_axis(owners[left], same_bucket.argmax(axis=2), axis=1)
    return same_bucket.any(axis=2) & (first_owners == tile["owner"][0].as_py())


def _jaccard_similarities(
    ngram_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left x right Jaccard similarities by multiplying indicator matrices of the shared n-grams."""
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams, kind="stable")
    is_first = is_run_start(ngrams[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(ngram_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)))
    batch_starts = np.flatnonzero(is_run_start(columns // NGRAM_BATCH_SIZE)).tolist()
    for start, end in pairwise([*batch_starts, len(columns)]):
        indicators = np.zeros((len(ngram_sets), NGRAM_BATCH_SIZE), np.float32)
        indicators[rows[start:end], columns[start:end] % NGRAM_BATCH_SIZE] = 1
        intersection_sizes += indicators[left] @ indicators[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
