"""Test that packing round-trips token IDs exactly and that its plan reaches the lower bound on sequence count."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import queries, tokenization
from martwright.llm.packing import pack_pieces, packed_sequences, tokenize_into_pieces
from martwright.llm.packing_plan import (
    fit_patterns,
    non_negative_least_squares,
    plan_packing,
)
from tests.llm.support import (
    documents,
    make_messy_documents,
    generate_text,
    read_shared_column,
)
from tests.support import create_dataframe, get_shared_tables_dir

WORD_TOKENIZER = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def expected_pieces(texts, max_tokens):
    tokenizer = Tokenizer.from_file(str(WORD_TOKENIZER))
    for doc_id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece = token_ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece), zlib.crc32(
                struct.pack(f"<{len(piece)}I", *piece)
            ), piece


def sequence_sizes(rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


@pytest.mark.parametrize(
    "file", [WORD_TOKENIZER, WORD_TOKENIZER.with_name("byte_bpe_50k.json")]
)
def test_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 300)
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 \0`'sİΣς\u0301e1.😀漢",
        "<|endoftext|>",
        "'ll",
        "Kalo",
        "  ",
    ]
    tokenizer = Tokenizer.from_file(str(file))
    encoder = tokenization.TextEncoder(file.read_text())
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    for _ in range(20):
        matrix = rng.random((8, 15))
        target = rng.normal(1, 1, 8)
        solution = non_negative_least_squares(matrix, target)
        gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and gradient.max() < 1e-7
            and np.abs(gradient[solution > 0]).max() < 1e-7
        )


def test_patterns_find_a_perfect_packing_that_best_fit_alone_misses():
    histogram = np.bincount([44] * 60 + [30] * 60 + [26] * 60, minlength=101)
    assert fit_patterns(histogram) == [((44, 30, 26), 60)]
    assert sum(layout.repeats for layout in plan_packing(histogram)) == 60


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([1, 7, 128, 300]),
    st.lists(st.tuples(st.integers(0, 299), st.sampled_from([1, 2, 9, 10**9]))),
)
def test_plan_assigns_every_piece_exactly_once(capacity, counts):
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts:
        histogram[length % capacity + 1] += count
    assigned_counts = Counter()
    for runs, repeats in plan_packing(histogram):
        assert 0 < sum(length * count for length, count in runs) <= capacity
        for length, count in runs:
            assigned_counts[length] += count * repeats
    assert [
        assigned_counts[length] for length in range(capacity + 1)
    ] == histogram.tolist()


def test_packing_round_trips_token_ids_for_edge_case_documents(spark):
    texts = {n: generate_text(n, n % 23) for n in range(60)} | {
        n: "a tie" for n in range(60, 200)
    }
    texts |= {-1: None, 200: generate_text(0, 3000), 201: "a " * 63, 202: "a " * 64}
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_messy_documents(spark, texts), str(WORD_TOKENIZER), 64
        ),
        64,
    )
    rows = sorted(packed_df.collect())
    assert [row[:6] for row in rows] == list(expected_pieces(texts, 64))
    assert max(sequence_sizes(rows)) == 64
    sequences = dict(packed_sequences(packed_df).select("sequence_id", "ids").collect())
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in rows
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert queries.pack_documents(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            create_dataframe(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            8,
        )


def test_shared_corpus_packs_into_minimum_number_of_sequences(spark):
    rows = sorted(
        queries.pattern_packing(spark, get_shared_tables_dir("sf0.001")).collect()
    )
    expected = expected_pieces(read_shared_column("sf0.001", "documents", "text"), 4096)
    assert [row[:5] for row in rows] == [piece[:5] for piece in expected]
    sizes = sequence_sizes(rows)
    assert max(sizes) <= 4096 and len(sizes) == -(-sum(sizes) // 4096)
