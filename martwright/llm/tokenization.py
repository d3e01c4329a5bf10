"""Batch tokenization of texts using a `tokenizers` vocabulary file."""

from __future__ import annotations

from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martwright.llm.arrays import sizes_to_offsets
from martwright.llm.words import DictionaryEncodedWords

PROBE_TEXT = "It's  a\tPROBE:\r\n 12,5 % naïve\x0bcafés\x0c(x_y) 'll . . Ünd"
SEPARATOR = "`"
WORDS_PER_CALL = 256
REMEMBERED_WORDS = 1_000_000


class TextEncoder:
    """Encodes texts without special tokens.

    If a probe shows that the tokenizer drops whitespace and encodes words independently, each distinct
    word is encoded only once and stored in a bounded cache. This is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, self._separator, *per_word_ids = self._encode(
            [PROBE_TEXT, SEPARATOR, *PROBE_TEXT.split()]
        )
        self._is_word_local = (
            full_text_ids == list(chain(*per_word_ids)) and len(self._separator) == 1
        )
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text within it."""
        if not self._is_word_local:
            encoded = pa.array(self._encode(texts.to_pylist()), self._known_ids.type)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = DictionaryEncodedWords.of(texts)
        encoded = self._ids_of_words(words.vocabulary.cast(pa.large_string())).take(
            words.codes
        )
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[sizes_to_offsets(words.sizes())],
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        # Probing the small hash table of this chunk's words with the cached words is faster than the reverse.
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )

        new_ids = map(
            self._encode_words,
            batched(new_words.to_numpy(zero_copy_only=False), WORDS_PER_CALL),
        )
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :REMEMBERED_WORDS
        ]
        self._known_ids = ids[:REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        """Encode the words as one delimited string, or individually if any word produces the separator token."""
        ids = np.array(
            self._encode([f" {SEPARATOR} ".join([*words, ""])])[0], np.uint32
        )
        is_separator = ids == self._separator[0]
        if is_separator.sum() != len(words):
            return pa.array(self._encode(list(words)), self._known_ids.type)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids[~is_separator])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
