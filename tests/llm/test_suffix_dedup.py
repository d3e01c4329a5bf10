"""Test suffix-array deduplication against a brute-force reference that tracks previously seen substrings."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries, suffix_dedup
from martwright.llm.multikey import multikey_quicksort
from martwright.llm.parcels import group_sizes
from martwright.llm.suffix_dedup import remove_repeated_substrings
from martwright.llm.suffixes import AnchoredSuffixes
from tests.llm.support import (
    collect_by_id,
    documents,
    replace_every_nth_word,
    make_messy_documents,
    generate_text,
    read_shared_column,
)
from tests.support import assert_same_rows, get_shared_tables_dir


def expected_removal_masks(texts, length):
    """Return a mask for each text, flagging the bytes that belong to a previously seen substring."""
    seen, masks = set(), {}
    for doc_id, data in sorted(texts.items()):
        masks[doc_id] = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                masks[doc_id][start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
    return masks


def expected_removed_spans(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    for doc_id, mask in expected_removal_masks(encoded, length).items():
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(encoded[doc_id], mask) if not is_removed
        )
        yield doc_id, len(mask), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_removed_spans(result_df, texts, length):
    actual = sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept_bytes)
        for row in result_df.collect()
    )
    assert actual == list(expected_removed_spans(texts, length))


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\0" * 5, b"\xff", b"ab" * 6, b"b"]), max_size=40),
    st.integers(8, 27),
)
def test_multikey_quicksort_is_a_stable_sort(parts, length):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - length + 1, 0))
    keys = [(start % 2, data[start : start + length]) for start in starts]
    order, is_new_key = multikey_quicksort(data, starts, length, starts % 2)
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert [keys[index] for index in order[is_new_key]] == sorted(set(keys))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a" * 9, b"abc", b"\0", b"0123456789xyz"]), min_size=40
        ),
        min_size=1,
    ),
    st.integers(8, 40),
)
def test_sparse_suffixes_detect_all_repeated_substrings(parts, length):
    texts = dict(enumerate(map(b"".join, parts)))
    masks = {doc_id: bytearray(len(data)) for doc_id, data in texts.items()}
    for doc_id, start, end in AnchoredSuffixes.of(
        [(text_id, 0, data) for text_id, data in texts.items()], length
    ).repeated_spans():
        masks[doc_id][start:end] = b"\1" * (end - start)
    assert masks == expected_removal_masks(texts, length)


def test_handles_edge_cases_duplicates_and_overlaps(spark):
    passage = generate_text(0, 60)
    texts = {
        -5: f"{generate_text(1, 30)} {passage}",
        1: passage,
        2: None,
        3: "",
        4: "a" * 500,
        5: "a" * 99,
        6: replace_every_nth_word(generate_text(2, 400), 30),
        7: generate_text(2, 400),
        8: f"{generate_text(3, 40)}|{generate_text(3, 40)}",
        9: generate_text(4, 30)[:60],
        10: generate_text(4, 30)[60:],
        11: generate_text(4, 30),
        2**40: passage.encode()[:100].decode(errors="ignore"),
    }
    assert_removed_spans(
        remove_repeated_substrings(make_messy_documents(spark, texts)), texts, 100
    )
    assert remove_repeated_substrings(documents(spark, {})).isEmpty()


@pytest.mark.parametrize("max_ranges", [3, 100])
def test_deduplicates_substring_spanning_multiple_buckets(spark, max_ranges):
    rng = random.Random(1)
    texts = {
        n: f"{rng.choice(['', generate_text(n, 2)])}the same twenty bytes{'!' * (n % 2)}"
        for n in range(300)
    }
    result_df = remove_repeated_substrings(
        documents(spark, texts), 20, bucket_bytes=200, max_ranges=max_ranges
    )
    assert_removed_spans(result_df, texts, 20)


@pytest.mark.parametrize(
    "buckets, sizes",
    [(1, [1]), (1024, [1]), (1025, [33, 1]), (12_000_000, [229 * 229, 229, 1])],
)
def test_group_sizes_cover_all_buckets_with_fewest_shuffles(buckets, sizes):
    assert group_sizes(buckets, fan_out=1024) == sizes


@pytest.mark.parametrize("fan_out, max_ranges", [(6, 1000), (20, 7)])
def test_multi_stage_shuffle_matches_reference(spark, monkeypatch, fan_out, max_ranges):
    monkeypatch.setattr(suffix_dedup, "REPACKED_BYTES", 2000)
    texts = {
        n: f"{generate_text(n, 9)} {replace_every_nth_word(generate_text(n % 7, 30), 5 + n % 9)} {'ab' * (n % 40)}"
        for n in range(150)
    }
    partition_options = {
        "bucket_bytes": 300,
        "max_ranges": max_ranges,
        "fan_out": fan_out,
    }
    assert_removed_spans(
        remove_repeated_substrings(
            documents(spark, texts).repartition(5), 30, **partition_options
        ),
        texts,
        30,
    )


def test_substring_in_every_document_does_not_skew_buckets(spark):
    texts = {
        n: f"{n:05}{generate_text(0, 40).encode()[:98].decode(errors='ignore')}{n:05}"
        for n in range(4000)
    }
    splitters = suffix_dedup._sample_splitters(
        documents(spark, texts), 100, bucket_bytes=10**9, max_ranges=8
    )
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    bucket_sizes = np.zeros(splitters.buckets)
    for row in pa.Table.from_batches(
        suffix_dedup._partition_suffixes([batch], splitters)
    ).to_pylist():
        if row["bytes"]:
            bucket_sizes[row["bucket"]] += AnchoredSuffixes.unpacked(
                [(row["columns"], row["bytes"])], 100
            ).windows.sum()
    balanced_size = sum(len(text.encode()) - 99 for text in texts.values()) / len(
        bucket_sizes
    )
    assert bucket_sizes.max() < 1.5 * balanced_size


def test_handles_texts_exceeding_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 5000)
    texts = {
        1: generate_text(1, 9000),
        2: replace_every_nth_word(generate_text(1, 9000), 50) + generate_text(1, 100),
    }
    assert_removed_spans(
        remove_repeated_substrings(documents(spark, texts)), texts, 100
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    rows_by_id = collect_by_id(
        remove_repeated_substrings(
            documents(spark, {1: "ä0123456789é", 2: "xŤ0123456789èy"}), 10
        )
    )
    assert (rows_by_id[2].kept_bytes, rows_by_id[2].kept_text) == (b"x\xc5\xa8y", "xy")


def test_suffix_dedup_matches_reference_on_shared_documents(spark):
    expected = expected_removed_spans(
        read_shared_column("sf0.001", "documents", "text"), 100
    )
    assert_same_rows(
        queries.suffix_array_dedup(spark, get_shared_tables_dir("sf0.001")),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for doc_id, n_bytes, spans, kept_bytes in expected
        ],
    )
