"""Test word hashing against whitespace tokenization, and encoded blocks against their source texts."""

import re

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.arrays import GOLDEN_RATIO_64, mix64
from martwright.llm.word_blocks import (
    decode_block_doc_ids,
    decode_block_words,
    coded_block,
)
from martwright.llm.words import HashedWords, hash_ngrams
from tests.llm.support import generate_text


def test_hashes_match_only_for_equal_words_of_any_length():
    # Synthetic words that differ in their last byte, using values adjacent to the ASCII whitespace range.
    text = b" \t\r\n".join(
        b"a" * size + last_byte
        for size in range(30)
        for last_byte in (b"\x08", b"\x0e", b"\x08")
    )
    words, sizes = HashedWords.with_sizes([b"", text])
    assert list(zip(words.byte_offsets, words.byte_offsets + sizes)) == [
        m.span() for m in re.finditer(rb"\S+", text)
    ]
    assert (
        len(set(zip(words.hashes, text.split())))
        == len(set(words.hashes))
        == len(set(text.split()))
    )


@pytest.mark.parametrize("size", [1, 2, 5, 6, 50, 60, 61, 200])
def test_ngram_hash_matches_polynomial_hash_of_words(size):
    word_hashes = HashedWords.of([generate_text(0, 60).encode()]).hashes
    ngrams = [word_hashes[start : start + size].tolist() for start in range(61 - size)]
    sums = [
        sum(
            word_hash * GOLDEN_RATIO_64**power
            for power, word_hash in enumerate(reversed(ngram))
        )
        % 2**64
        for ngram in ngrams
    ]
    assert (
        hash_ngrams(word_hashes, size).tolist()
        == mix64(np.array(sums, np.uint64)).tolist()
    )


@pytest.mark.parametrize(
    "texts",
    [
        {0: ""},
        {
            2**63 - 1: " ",
            7: generate_text(0, 70_000),
            0: "",
            -(2**63): f"Ka{' ' * 70_000}lo",
            9: f" {generate_text(1, 9)}",
        },
    ],
)
def test_block_encoding_round_trips_doc_ids_and_words(texts):
    block = coded_block(
        (pa.scalar(3),), pa.table({"doc_id": list(texts), "text": list(texts.values())})
    )
    expected = HashedWords.of(
        [texts[doc_id].encode().lower() for doc_id in sorted(texts)]
    )
    chunks = list(decode_block_words(block))
    assert decode_block_doc_ids(block).tolist() == sorted(texts)
    assert np.array_equal(
        np.concatenate([chunk.hashes for chunk in chunks]), expected.hashes
    )
    assert np.array_equal(
        np.concatenate([chunk.byte_offsets for chunk in chunks]), expected.byte_offsets
    )
    assert np.array_equal(
        np.concatenate([np.diff(chunk.bounds) for chunk in chunks]),
        np.diff(expected.bounds),
    )
