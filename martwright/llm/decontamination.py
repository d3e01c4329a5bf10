"""Benchmark contamination detection using only built-in Spark functions.

Benchmark items are grouped into size classes. Each class has a bigram window that is guaranteed to fit inside
any copy of the item, even though document windows are taken at a stride of several words. Every item window is
indexed by its SimHash. A document window within the Hamming radius of an indexed window gives a candidate start
position for the item, and the item-sized span at that position is verified exactly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.corpus import materialized, deduplicate_by_key, plain_texts
from martwright.llm.simhash import block_keys, multiprobe_masks, window_fingerprints
from martwright.operators.frames import union_all


class _SizeClass(NamedTuple):
    window: int
    shortest_item: int
    longest_item: float


# An item belongs to the classes covering its length, plus one whose window fits the unedited run in any near copy.
SIZE_CLASSES = (
    _SizeClass(window=3, shortest_item=5, longest_item=10),
    _SizeClass(window=7, shortest_item=11, longest_item=46),
    _SizeClass(window=15, shortest_item=23, longest_item=94),
    _SizeClass(window=31, shortest_item=47, longest_item=float("inf")),
    _SizeClass(window=63, shortest_item=95, longest_item=float("inf")),
)
SHINGLE_WORDS = 5
SLACK_PER_WORD = 0.15


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    radius: int = 7,
    max_broadcast_keys: int = 2_000_000,
) -> DataFrame:
    """Find exact and near matches of the `benchmark` items (`item_id`, `text`) in each document.

    Words are lowercased runs of letters and digits. `similarity` is the fraction of an item's five-word shingles
    found in a span of roughly the item's length. Shingles are weighted by inverse item frequency to downweight
    shared templates. Returns `doc_id`, `item_id`, `similarity` and `start_word` (the position of the first shared
    shingle) for the best span of each document-item pair that reaches `threshold`. Ties go to the earliest span.

    Null or empty texts and items shorter than five words never match. In both inputs, rows with a null id are
    dropped and the rest are deduplicated by id. The index is broadcast if it has at most `max_broadcast_keys`
    keys, so that only candidate spans are shuffled. A larger index uses a shuffle join, with the same result.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    items_df = (
        deduplicate_by_key(benchmark.select("item_id", "text"), "item_id")
        .select("item_id", _tokenize(col("text")).alias("words"))
        .filter(F.size("words") >= SHINGLE_WORDS)
    )
    weights_df = materialized(_shingle_weights(items_df))
    items_df = items_df.join(weights_df, "item_id").select(
        "item_id", "words", _min_unedited_run_length(threshold).alias("intact")
    )
    spans_df = _find_candidate_spans(
        plain_texts(documents), materialized(items_df), radius, max_broadcast_keys
    )
    shared_shingles = array_intersect("shingles", map_keys("weights"))
    start_word = (
        col("first_word") + array_position("shingles", get(shared_shingles, 0)) - 1
    )
    shared_weight = aggregate(
        shared_shingles, lit(0.0), lambda acc, shingle: acc + col("weights")[shingle]
    )
    return (
        spans_df.withColumn("shingles", _shingles(col("stretch")))
        .join(weights_df, "item_id")
        .withColumns(
            {
                "similarity": shared_weight / col("total_weight"),
                "earliness": -start_word,
            }
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max(struct("similarity", "earliness")).alias("best"))
        .filter(col("best.similarity") >= threshold)
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            (-col("best.earliness")).alias("start_word"),
        )
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - SHINGLE_WORDS + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, SHINGLE_WORDS), " ")
    )


def _bigram_hashes(words: Column) -> Column:
    """Hash each word bigram. With unigrams, one frequent word could dominate a fingerprint."""
    hashes = transform(
        words, lambda word, position: xxhash64(get(words, position - 1), word)
    )
    return F.slice(hashes, 2, F.size(words)).alias("hashes")


def _min_unedited_run_length(threshold: float) -> Column:
    """Return the number of consecutive item words guaranteed to be unedited in any copy that reaches `threshold`.

    In the worst case the copy loses the lowest-weight shingles, and each internal break removes at least
    `SHINGLE_WORDS - 1` shingles.
    """

    def drop_shingle(acc: Column, weight: Column) -> Column:
        remaining_budget = acc["left"] - weight
        return struct(
            remaining_budget.alias("left"),
            (acc["lost"] + (remaining_budget > -1e-9).cast("int")).alias("lost"),
        )

    initial_state = struct(
        (col("total_weight") * (1 - threshold)).alias("left"), lit(0).alias("lost")
    )
    max_dropped = aggregate(
        sort_array(map_values("weights")), initial_state, drop_shingle
    )["lost"]
    min_retained = greatest(F.size("weights") - max_dropped, lit(1))
    max_breaks = floor(
        (F.size("words") - SHINGLE_WORDS + 1 - min_retained) / (SHINGLE_WORDS - 1)
    )
    return ceil(min_retained / (max_breaks + 1)) + SHINGLE_WORDS - 1


def _find_candidate_spans(
    texts_df: DataFrame, items_df: DataFrame, radius: int, max_broadcast_keys: int
) -> DataFrame:
    """Return candidate matches as `doc_id`, `item_id`, the span's offset (`first_word`) and its words (`stretch`)."""
    hashes = col("hashes")
    join_key = explode(block_keys(col("size"), col("fingerprint")))
    item_words = col("item_words")
    unedited_length = col("intact")
    min_window, default_window = (size_class.window for size_class in SIZE_CLASSES[:2])
    guaranteed_window = when(
        unedited_length > default_window + 1, default_window
    ).otherwise(min_window)
    hashed_items_df = items_df.select(
        "item_id",
        "intact",
        F.size("words").alias("item_words"),
        _bigram_hashes(col("words")),
    )
    item_windows_df = materialized(
        union_all(
            hashed_items_df.filter(
                item_words.between(size_class.shortest_item, size_class.longest_item)
                | (guaranteed_window == size_class.window)
            ).select(
                "item_id",
                "item_words",
                "intact",
                inline(window_fingerprints(hashes, size_class.window, 1)),
            )
            for size_class in SIZE_CLASSES
        ).withColumn("key", join_key)
    )
    match_length = when(guaranteed_window == col("size"), unedited_length).otherwise(
        item_words
    )
    class_stats = (
        item_windows_df.groupBy("size").agg(F.count("*"), F.min(match_length)).collect()
    )
    probe_masks = multiprobe_masks(radius)
    index_df = item_windows_df.withColumn("flipped", explode(lit(probe_masks))).select(
        col("key").bitwiseXOR(col("flipped")).alias("key"),
        col("fingerprint").alias("item_fingerprint"),
        col("position").alias("item_position"),
        "item_id",
        "item_words",
    )

    # Use the largest stride that still places a full window inside the shortest span the class must detect.
    strides = {
        size: min(min_length - size, size) for size, _, min_length in class_stats
    } or {SIZE_CLASSES[-1].window: 2**30}
    windows = concat(
        *(window_fingerprints(hashes, size, stride) for size, stride in strides.items())
    )
    words_df = texts_df.select("doc_id", _tokenize(col("text")).alias("words"))
    # Use `inline_outer`: with `inline`, Spark infers a filter that computes every fingerprint a second time.
    probes_df = (
        words_df.select("doc_id", "words", _bigram_hashes(col("words")))
        .select("doc_id", "words", windows.alias("windows"))
        .select("doc_id", "words", inline_outer("windows"))
        .withColumn("key", join_key)
    )
    is_within_radius = (
        bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))) <= radius
    )
    if (
        sum(count for _, count, _ in class_stats) * len(probe_masks)
        <= max_broadcast_keys
    ):
        matches_df = probes_df.join(broadcast(index_df), "key").filter(is_within_radius)
    else:
        matches_df = (
            probes_df.drop("words")
            .join(index_df, "key")
            .filter(is_within_radius)
            .join(words_df, "doc_id")
        )

    item_start = col("position") - col("item_position")
    padding = ceil(col("item_words") * SLACK_PER_WORD)
    span_start = greatest(item_start - padding, lit(0))
    span_end = item_start + col("item_words") + padding
    span = F.slice("words", span_start + 1, span_end - span_start)
    return matches_df.select(
        "doc_id", "item_id", span_start.alias("first_word"), span.alias("stretch")
    ).distinct()


def _shingle_weights(items_df: DataFrame) -> DataFrame:
    """Return each item's shingle `weights` (1 / number of items containing the shingle) and their `total_weight`."""
    shingles_df = items_df.select(
        "item_id", explode(array_distinct(_shingles(col("words")))).alias("shingle")
    )
    weights_df = shingles_df.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    return (
        shingles_df.join(weights_df, "shingle")
        .groupBy("item_id")
        .agg(
            map_from_entries(
                sort_array(collect_list(struct("shingle", "weight")))
            ).alias("weights")
        )
        .withColumn(
            "total_weight",
            aggregate(
                map_values("weights"), lit(0.0), lambda acc, weight: acc + weight
            ),
        )
    )
