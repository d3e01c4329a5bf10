"""Test fingerprints against a bitwise majority vote, and leak detection on benchmark items inserted at varying offsets."""

import random

import pytest
from pyspark.sql.functions import col, concat, inline, lit

from martwright.llm import queries, simhash
from martwright.llm.decontamination import SIZE_CLASSES, find_benchmark_leaks
from tests.llm.support import (
    documents,
    replace_every_nth_word,
    make_messy_documents,
    generate_text,
    uses_python_workers,
    read_shared_column,
)
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    get_shared_tables_dir,
)


def benchmark(spark, items):
    return create_dataframe(spark, items, "item_id long, text string, doc_id long")


def test_fingerprints_match_bitwise_majority_vote(spark):
    rng = random.Random(0)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(100)] + [-1] * 70
    strides = {
        size_class.window: size_class.shortest_item - size_class.window
        for size_class in SIZE_CLASSES
    }
    windows = concat(
        *(
            simhash.window_fingerprints(col("hashes"), *size_and_stride)
            for size_and_stride in strides.items()
        )
    )

    def majority_vote(window):
        return sum(
            1 << bit
            for bit in range(simhash.FINGERPRINT_BITS)
            if 2 * sum(value >> bit & 1 for value in window) > len(window)
        )

    assert_same_rows(
        create_dataframe(spark, [(hashes,), ([1, 2],)], "hashes array<long>").select(
            inline(windows)
        ),
        [
            (size, start, majority_vote(hashes[start : start + size]))
            for size, stride in strides.items()
            for start in range(0, len(hashes) - size + 1, stride)
        ],
    )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(simhash.FINGERPRINT_BITS) for _ in range(500)]
    pairs = [
        (
            fingerprint,
            fingerprint
            ^ sum(
                1 << bit for bit in rng.sample(range(simhash.FINGERPRINT_BITS), radius)
            ),
        )
        for fingerprint in fingerprints
    ]
    keys_df = create_dataframe(spark, pairs, "a long, b long").select(
        *(simhash.block_keys(lit(7), col(side)) for side in "ab")
    )
    masks = simhash.multiprobe_masks(radius)
    for index_keys, probe_keys in keys_df.collect():
        assert {key ^ mask for key in index_keys for mask in masks} & set(probe_keys)


@pytest.mark.parametrize("max_broadcast_keys", [0, 10**6])
def test_finds_items_of_every_size_at_every_offset(
    spark, no_broadcasts, max_broadcast_keys
):
    items = {
        size: generate_text(-size, size)
        for size in (5, 10, 11, 22, 23, 46, 47, 94, 95, 300)
    }
    cases = {
        1000 * size + offset: (size, offset) for size in items for offset in range(17)
    }
    texts = {
        doc_id: f"{generate_text(doc_id, offset)} {items[size]} {generate_text(doc_id + 500, offset % 3)}"
        for doc_id, (size, offset) in cases.items()
    }
    input_dfs = documents(spark, texts), benchmark(spark, items.items())
    leaks_df = find_benchmark_leaks(*input_dfs, max_broadcast_keys=max_broadcast_keys)
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, size, 1.0, offset) for doc_id, (size, offset) in cases.items()
    ]


def test_handles_edits_templates_and_edge_cases(spark):
    item = generate_text(1, 54)
    template = generate_text(2, 34)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, "too few words"),
        (None, generate_text(3, 30)),
    ]
    items += [(10 + n, f"{template} {generate_text(10 + n, 6)}") for n in range(10)]
    texts = {
        1: item.upper().replace(" ", ",\n"),
        2: replace_every_nth_word(item, 100, start=25),
        3: replace_every_nth_word(item, 8),
        4: f"{' '.join(item.split()[:30])} {generate_text(4, 200)} {' '.join(item.split()[24:])}",
        5: f"{template} {generate_text(5, 30)}",
        6: f"{generate_text(6, 40_000)} {item} {item}",
        7: f"too few words {generate_text(3, 30)}",
        8: None,
        9: "",
    }
    leaks_df = find_benchmark_leaks(
        make_messy_documents(spark, texts), benchmark(spark, items)
    )
    assert_same_rows(leaks_df, [(1, 1, 1.0, 0), (2, 1, 0.9, 0), (6, 1, 1.0, 40_000)])


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert find_benchmark_leaks(
        documents(spark, {}), benchmark(spark, [(1, generate_text(1, 30))])
    ).isEmpty()
    assert find_benchmark_leaks(
        documents(spark, {1: generate_text(1, 99)}), benchmark(spark, [])
    ).isEmpty()


def test_finds_leaks_in_shared_corpus_without_python_workers(spark):
    texts, items = (
        read_shared_column("sf0.01", table, "text")
        for table in ("documents", "benchmark")
    )
    leaks_df = queries.benchmark_leaks(spark, get_shared_tables_dir("sf0.01"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)
    assert not uses_python_workers(leaks_df)


def test_finds_near_duplicates_meeting_threshold_at_every_offset(spark):
    # The items and the edits to their copies are synthetic.
    items = {size: generate_text(size, size) for size in (11, 12, 13, 14, 29)}
    copies = [
        (size, replace_every_nth_word(item, 100, start=position))
        for size, item in items.items()
        for position in (0, size - 1)
    ]
    copies += [(size, item.split(maxsplit=1)[1]) for size, item in items.items()]
    copies += [
        (14, items[14].split(maxsplit=2)[2]),
        (29, replace_every_nth_word(items[29], 100, start=14)),
    ]
    cases = dict(
        enumerate((size, copy, offset) for size, copy in copies for offset in range(8))
    )
    texts = {
        doc_id: f"{generate_text(1000 + doc_id, offset)} {copy}"
        for doc_id, (_, copy, offset) in cases.items()
    }
    leaks_df = find_benchmark_leaks(
        documents(spark, texts), benchmark(spark, items.items())
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(doc_id, size) for doc_id, (size, _, _) in cases.items()],
    )
