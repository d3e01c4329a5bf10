"""Find cliques of near-duplicates in large groups without pairwise comparison.

Suppose a set is missing `m` n-grams of a centre C and has `x` extra ones. Two such sets have an intersection of at
least |C| - m1 - m2 and a union of at most |C| + x1 + x2, so all sets with m + t * x < (1 - t) * |C| / 2 have
pairwise Jaccard similarity above t. This holds for any centre: a poor one only leaves more pairs to compare.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64

from martwright.llm.batches import MEGABYTE, text_chunks
from martwright.llm.corpus import materialized
from martwright.llm.words import build_ngram_sets
from martwright.operators.joins import salted_join

CENTRE_SAMPLE_SIZE = 16
ROUNDING_MARGIN = 1e-6


def find_ngram_cliques(
    members: DataFrame, ngram_words: int, threshold: float
) -> DataFrame:
    """Return `id`, `copies` and `clique` for members close enough to their group's centre to form a clique.

    `members` has `id`, `copies`, `text`, a candidate `group` and `share_of_block`. Groups that fit in one
    block are cheap to compare and are skipped. A larger group's centre is the set of n-grams found in the
    majority of about `CENTRE_SAMPLE_SIZE` sampled members. Each member's full set is then checked against it.
    """

    def compute_centre(group_sample: pa.Table) -> pa.Table:
        centre = majority_ngrams(build_ngram_sets(group_sample["text"], ngram_words))
        return pa.table(
            {"group": group_sample["group"][:1], "centre": [centre.tobytes()]}
        )

    def filter_clique_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, MEGABYTE // 4):
            centres = (
                np.frombuffer(centre, np.uint64)
                for centre in chunk["centre"].to_pylist()
            )
            ngram_sets = build_ngram_sets(chunk["text"], ngram_words)
            in_clique = [
                is_in_clique(ngrams, centre, threshold)
                for ngrams, centre in zip(ngram_sets, centres)
            ]
            yield chunk.select(["id", "copies", "group"]).filter(in_clique)

    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), F.sum("share_of_block").alias("blocks")
    )
    large_groups = materialized(group_sizes.filter("blocks > 1 AND size > 2"))
    sample = (
        members.select("id", "group")
        .join(large_groups, "group")
        .filter(pmod(xxhash64("id"), "size") < CENTRE_SAMPLE_SIZE)
    )
    centres = materialized(
        members.join(materialized(sample.select("id")), "id")
        .select("group", "text")
        .groupBy("group")
        .applyInArrow(compute_centre, "group long, centre binary")
    )
    members_with_centre = salted_join(
        members.select("id", "copies", "group", "text"), centres, "group"
    )
    clique_members = members_with_centre.mapInArrow(
        filter_clique_members, "id long, copies long, group long"
    )
    return materialized(clique_members.withColumnRenamed("group", "clique"))


def majority_ngrams(ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the n-grams that occur in more than half of the sets."""
    ngrams, counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    return ngrams[2 * counts > len(ngram_sets)]


def is_in_clique(ngrams: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Check whether the set is guaranteed to meet `threshold` with every other set that passes for this centre."""
    common = len(np.intersect1d(ngrams, centre, assume_unique=True))
    missing = len(centre) - common
    extra = len(ngrams) - common
    return (
        missing + threshold * extra
        < (1 - threshold) * len(centre) / 2 - ROUNDING_MARGIN
    )
