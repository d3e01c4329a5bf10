"""Toxicity lexicons: a static list of abusive English words, and stems learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from martwright.llm.arrays import is_run_start
from martwright.llm.batches import MEGABYTE, text_chunks
from martwright.llm.words import DictionaryEncodedWords

# Common English insults and profanity.
ABUSIVE_WORDS = """
    arsehole asshole bastard bitch bullshit clown creep cretin dickhead disgusting douchebag dumb dumbass fuck fucker
    fucking idiot idiotic idiots imbecile jackass jerk loser losers moron moronic morons pathetic prick scum scumbag
    shit shitty slut stupid trash twat vermin wanker whore worthless
""".split()

# Second-person pronouns in English, German, French and Spanish, excluding those with other meanings.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves you're u ur dich dir dein deine euch tu toi vous votre usted ustedes vosotros
""".split()

# Characters substituted for letters to evade filters.
LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
    "7": "t",
}

LEADING_PUNCTUATION = "\"'([{<*_~#¿¡«“‘„"
TRAILING_PUNCTUATION = "\"')]}>*_~#.,;:!?$%&|»”’…"
OBFUSCATED_WORD_PATTERN = r"\pL[0-9!@$*._-]+\pL|^[0-9@$]\pL\pL"

# A stem is a prefix of a word with a space appended; the longest length effectively matches the whole word.
STEM_LENGTHS = (3, 4, 5, 6, 7, 64)
MAX_HITS_PER_DOCUMENT = 3
CREDITED_HITS_PER_DOCUMENT = 6
MAX_CANDIDATE_STEMS = 4000
MIN_PRECISION = 0.4
MIN_NEW_DOCUMENTS = 2
MIN_EVIDENCE = 8.0


@dataclass(frozen=True)
class NormalisedWords:
    """Words that have been lowercased, stripped of surrounding punctuation and deobfuscated."""

    words: pa.Array
    is_disguised: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> NormalisedWords:
        stripped = pc.utf8_ltrim(
            pc.utf8_rtrim(pc.utf8_lower(words), TRAILING_PUNCTUATION),
            LEADING_PUNCTUATION,
        )
        has_symbols = pc.invert(pc.utf8_is_alpha(stripped))
        candidates = stripped.filter(has_symbols)
        is_obfuscated = pc.replace_with_mask(
            has_symbols,
            has_symbols,
            pc.match_substring_regex(candidates, OBFUSCATED_WORD_PATTERN),
        )
        deobfuscated = pc.replace_substring_regex(
            stripped.filter(is_obfuscated), "[._-]", ""
        )
        for symbol, letter in LEETSPEAK_SUBSTITUTIONS.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        return cls(
            pc.replace_with_mask(stripped, is_obfuscated, deobfuscated),
            _to_numpy_mask(is_obfuscated),
        )

    def is_in(self, word_list: Sequence[str]) -> np.ndarray:
        return _to_numpy_mask(
            pc.is_in(self.words, pa.array(word_list, self.words.type))
        )

    def has_stem(self, stems: Sequence[str]) -> np.ndarray:
        stems = pa.array(stems, self.words.type)
        prefixes = _extract_stems(stems, STEM_LENGTHS[:1])
        mask = _to_numpy_mask(
            pc.is_in(_extract_stems(self.words, STEM_LENGTHS[:1]), prefixes)
        )
        matches = _to_numpy_mask(
            pc.is_in(_extract_stems(self.words.filter(mask), STEM_LENGTHS), stems)
        )
        mask[np.flatnonzero(mask)] = matches.reshape(len(STEM_LENGTHS), -1).any(axis=0)
        return mask


@dataclass(frozen=True)
class StemOccurrences:
    """Occurrences of the top candidate stems in a bounded sample, with one entry per (stem, document) pair."""

    stems: list[str]
    stem_numbers: np.ndarray
    documents: np.ndarray
    folds: np.ndarray
    is_toxic: np.ndarray
    hits: np.ndarray
    toxic_share: float

    @classmethod
    def gather(cls, sample: DataFrame, toxic_share: float) -> StemOccurrences:
        """Count stems in a sample (`doc_id`, `text`, `label`, `fold`) and locate those that predict toxicity."""
        counts = sample.select("text", "label").mapInArrow(
            _stem_counts, "stem string, toxic long, hits long"
        )
        totals = counts.groupBy("stem").agg(
            F.sum("toxic").alias("toxic"), F.sum("hits").alias("hits")
        )
        toxic_hits = col("toxic")
        precision = col("toxic") / col("hits")
        candidates = totals.filter(
            (toxic_hits > MAX_HITS_PER_DOCUMENT) & (precision >= MIN_PRECISION)
        )
        score = toxic_hits * log(precision / toxic_share)
        top_candidates = candidates.orderBy(score.desc(), "stem").take(
            MAX_CANDIDATE_STEMS
        )
        # Sort longest first: ties in evidence go to the first stem, and longer stems give fewer false positives.
        stems = sorted((row.stem for row in top_candidates), key=len, reverse=True)

        def find_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, MEGABYTE):
                chunk_stems, codes, rows, hits = _stem_hits(chunk, only=stems)
                stem_ids = pc.index_in(
                    chunk_stems, pa.array(stems, chunk_stems.type)
                ).take(codes)
                matches = (
                    chunk.drop_columns("text")
                    .take(rows)
                    .append_column("stem", stem_ids)
                )
                yield matches.append_column("hits", pa.array(hits)).filter(
                    stem_ids.is_valid()
                )

        schema = "doc_id long, fold long, label int, stem int, hits long"
        occurrences = (
            sample.select("doc_id", "fold", "label", "text")
            .mapInArrow(find_occurrences, schema)
            .toArrow()
        )
        doc_ids, folds, labels, stem_ids, hits = (
            column.to_numpy() for column in occurrences.columns
        )
        return cls(
            stems,
            stem_ids,
            np.unique_inverse(doc_ids).inverse_indices,
            folds,
            labels == 1,
            hits,
            toxic_share,
        )

    def lexicon(self, without_fold: int | None = None) -> list[str]:
        """Greedily select stems, scoring each on the hits in toxic documents that earlier stems do not cover.

        Capping the credited hits per document excludes the benign words of a heavily duplicated toxic text.
        """
        is_train = self.folds != without_fold
        clean_hits = np.bincount(
            self.stem_numbers, self.hits * (is_train & ~self.is_toxic), len(self.stems)
        )
        toxic_mask = is_train & self.is_toxic
        stem_ids = self.stem_numbers[toxic_mask]
        doc_indices = self.documents[toxic_mask]
        hits = self.hits[toxic_mask]
        remaining_credits = np.full(
            doc_indices.max(initial=0) + 1, CREDITED_HITS_PER_DOCUMENT
        )
        selected = []
        while (credits := np.minimum(hits, remaining_credits[doc_indices])).any():
            toxic_hits = np.bincount(stem_ids, credits, len(self.stems))
            precision = (toxic_hits + self.toxic_share) / (toxic_hits + clean_hits + 1)
            evidence = toxic_hits * np.log(precision / self.toxic_share)
            evidence += clean_hits * np.log((1 - precision) / (1 - self.toxic_share))
            has_min_support = (
                np.bincount(stem_ids, credits > 0, len(self.stems)) >= MIN_NEW_DOCUMENTS
            )
            evidence[
                (precision < max(MIN_PRECISION, self.toxic_share)) | ~has_min_support
            ] = 0
            if evidence.max() < MIN_EVIDENCE:
                break
            selected.append(self.stems[evidence.argmax()])
            is_selected = stem_ids == evidence.argmax()
            remaining_credits[doc_indices[is_selected]] -= credits[is_selected]
            # Prevent longer and shorter forms of the stem from double-counting the same words.
            overlaps = np.array(
                [
                    stem.startswith(selected[-1]) or selected[-1].startswith(stem)
                    for stem in self.stems
                ]
            )
            covered_hits = np.zeros_like(remaining_credits)
            covered_hits[doc_indices[is_selected]] = hits[is_selected]
            hits = np.maximum(hits - covered_hits[doc_indices] * overlaps[stem_ids], 0)
        return selected


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _extract_stems(words: pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Return the stems of all words at each length, concatenated in the order of `lengths`."""
    terminated = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type)
    )
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated, 0, length) for length in lengths]
    )


def _stem_hits(
    chunk: pa.RecordBatch, only: Sequence[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's stems, plus the stem code, row index and capped hit count of each (stem, row) match."""
    words = DictionaryEncodedWords.of(chunk["text"])
    normalised = NormalisedWords.of(words.vocabulary)
    vocabulary_mask = (
        np.ones(len(normalised.words), bool)
        if only is None
        else normalised.has_stem(only)
    )
    encoded_stems = _extract_stems(
        normalised.words.filter(vocabulary_mask), STEM_LENGTHS
    ).dictionary_encode()
    codes_by_length = (
        encoded_stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1).astype(np.int64)
    )

    word_mask = vocabulary_mask[words.codes]
    codes = codes_by_length[:, (np.cumsum(vocabulary_mask) - 1)[words.codes[word_mask]]]
    is_distinct_stem = np.diff(codes, axis=0, prepend=-1) != 0
    stem_row_keys = np.sort(
        (codes * chunk.num_rows + words.rows[word_mask])[is_distinct_stem]
    )
    run_starts = np.flatnonzero(is_run_start(stem_row_keys))
    hits = np.minimum(
        np.diff(run_starts, append=len(stem_row_keys)), MAX_HITS_PER_DOCUMENT
    )
    return (
        encoded_stems.dictionary,
        *np.divmod(stem_row_keys[run_starts], chunk.num_rows),
        hits,
    )


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, MEGABYTE):
        stems, codes, rows, hits = _stem_hits(chunk)
        toxic, total = (
            np.bincount(codes, weights, len(stems))
            for weights in (hits * chunk["label"].to_numpy()[rows], hits)
        )
        yield pa.record_batch(
            {
                "stem": stems,
                "toxic": toxic.astype(np.int64),
                "hits": total.astype(np.int64),
            }
        )
