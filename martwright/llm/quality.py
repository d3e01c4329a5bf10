"""Document quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

The features are a document's lower-cased words, word shapes (case, length and punctuation), length bucket
and repeated n-gram counts, since style predicts quality better than topic does. Terms are feature-hashed,
weighted by TF-IDF, and projected onto the top singular vectors of the labelled examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.arrays import distinct
from martwright.llm.batches import (
    MEGABYTE,
    matrix_to_list_column,
    list_column_to_matrix,
    text_chunks,
    to_utf8_bytes,
)
from martwright.llm.corpus import labelled_sample, plain_texts
from martwright.llm.words import HashedWords, hash_ngrams

WORD_FEATURES = 512
SHAPE_FEATURES = 480
REPETITION_FEATURES = 2
LENGTH_FEATURES = 30
NUM_FEATURES = WORD_FEATURES + SHAPE_FEATURES + REPETITION_FEATURES + LENGTH_FEATURES

# A word's shape keeps its punctuation, and reduces letters to their case and digits to 0.
CHAR_SHAPE_TABLE = bytes(
    ord(
        "A"
        if chr(byte).isupper()
        else "a" if chr(byte).islower() else "0" if chr(byte).isdigit() else chr(byte)
    )
    for byte in range(128)
) + bytes(range(128, 256))
NON_ASCII_BYTES = bytes(range(128, 256))

EXAMPLES_PER_BLOCK = 1024
DOCUMENTS_PER_BLOCK = 64
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA projection and the training examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector in the latent space, or zero if it shares no features with the examples."""
        return _l2_normalise_rows(term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours, including ties at the cutoff."""
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        cutoff_index = len(self.labels) - min(neighbours, len(self.labels))
        nonzero_rows = np.flatnonzero(vectors.any(axis=1))
        for start in range(0, len(nonzero_rows), DOCUMENTS_PER_BLOCK):
            block = nonzero_rows[start : start + DOCUMENTS_PER_BLOCK]
            for row, similarities in zip(block, vectors[block] @ self.vectors.T):
                cutoff = (
                    np.partition(similarities, cutoff_index)[cutoff_index]
                    - TIE_TOLERANCE
                )
                nearest = np.flatnonzero(similarities > max(cutoff, 0))
                if len(nearest):
                    scores[row] = min(
                        similarities[nearest]
                        @ self.labels[nearest]
                        / similarities[nearest].sum(),
                        1,
                    )
        return scores


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on up to `max_examples` documents from `labels` (`doc_id`, `label`), where 1 is good and 0 is bad.

    `max_examples` times `dimensions` bounds the size of the broadcast in `quality_scores`.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, MEGABYTE // 2):
            yield chunk.select(["doc_id", "label"]).append_column(
                "terms", matrix_to_list_column(term_weights(chunk["text"]))
            )

    sample = labelled_sample(documents, labels, max_examples)
    examples = (
        sample.mapInArrow(
            extract_features, "doc_id long, label int, terms array<float>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    blocks = [
        list_column_to_matrix(block["terms"])
        for block in examples.to_batches(EXAMPLES_PER_BLOCK)
        if block.num_rows
    ]
    if not blocks:
        return QualityModel(np.zeros((NUM_FEATURES, 0)), np.zeros((0, 0)), np.zeros(0))

    doc_frequencies = sum(np.count_nonzero(block, axis=0) for block in blocks)
    idf = 1 + np.log((1 + examples.num_rows) / (1 + doc_frequencies))
    tfidf_blocks = (_l2_normalise_rows(block * idf) for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in tfidf_blocks)
    )
    is_significant = eigenvalues[-dimensions:] > 1e-9 * eigenvalues[-1]
    projection = idf[:, None] * eigenvectors[:, -dimensions:][:, is_significant]
    vectors = _l2_normalise_rows(
        np.concatenate([block @ projection for block in blocks])
    )
    return QualityModel(
        projection, vectors, examples["label"].to_numpy().astype(np.float64)
    )


def quality_scores(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 per document, using exact cosine similarity to every example.

    The score depends only on the full text, and null text is treated as empty. All neighbours tied at the cutoff
    are included. A document with no similar examples gets the mean training label, or 0.5 if there were no examples.
    Rows with a null id are dropped, and duplicate ids are scored once. No text is shuffled.
    Other columns are ignored, and empty input produces an empty result.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = QualityModel(**model_broadcast.value)
        for chunk in text_chunks(batches, MEGABYTE // 2):
            scores = local_model.vote(local_model.embed(chunk["text"]), neighbours)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return plain_texts(documents).mapInArrow(score_batches, "doc_id long, score double")


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-root-scaled feature counts, with one row per text and `NUM_FEATURES` columns."""
    words = HashedWords.of(to_utf8_bytes(pc.utf8_lower(texts)))
    shapes = HashedWords.of(
        [
            text.translate(CHAR_SHAPE_TABLE, NON_ASCII_BYTES)
            for text in to_utf8_bytes(texts)
        ]
    )
    word_counts = np.diff(words.bounds)
    repetitions = [
        [
            len(ngrams) - len(distinct(ngrams))
            for ngrams in (hash_ngrams(words.hashes[start:end], n) for n in (2, 4))
        ]
        for start, end in pairwise(words.bounds.tolist())
    ]
    length_one_hot = np.eye(LENGTH_FEATURES)[np.log2(word_counts + 1).astype(np.int64)]
    counts = [
        _hashed_counts(words, WORD_FEATURES),
        _hashed_counts(shapes, SHAPE_FEATURES),
        repetitions,
        length_one_hot,
    ]
    return np.sqrt(np.hstack(counts)).astype(np.float32)


def _hashed_counts(words: HashedWords, num_features: int) -> np.ndarray:
    sizes = np.diff(words.bounds)
    indices = np.repeat(np.arange(len(sizes)) * num_features, sizes) + (
        (words.hashes >> 32) * num_features >> 32
    ).view(np.int64)
    return np.bincount(indices, minlength=len(sizes) * num_features).reshape(
        len(sizes), num_features
    )


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)
