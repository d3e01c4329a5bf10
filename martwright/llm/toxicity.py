"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    when,
    xxhash64,
)

from martwright.llm.batches import matrix_to_list_column, to_utf8_bytes
from martwright.llm.corpus import document_texts, labelled_sample, materialized
from martwright.llm.lexicons import (
    ABUSIVE_WORDS,
    SECOND_PERSON_WORDS,
    NormalisedWords,
    StemOccurrences,
)
from martwright.llm.words import DictionaryEncodedWords
from martwright.operators.frames import create_literal_df

FEATURES = (
    "lexicon_hits",
    "lexicon_density",
    "abusive_word_density",
    "learned_stem_density",
    "second_person_density",
    "second_person_proximity",
    "capitalised_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)
FOLDS = 5
CALIBRATION_FOLD = 0
EXAMPLES_PER_PARTITION = 10_000
PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If trained on fewer than two classes, it has no trees and always predicts `base_rate`."""

    base_rate: float
    stems: Sequence[str] = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the input row as `document`, and the toxicity probability `score` for each document.

        Features use only the full text and are all zero if it is null or empty. Rows with a null id are
        dropped, and duplicate ids are scored once. Other columns are preserved in `document` regardless of
        their names. Empty input returns an empty result. Text is never shuffled.
        """
        texts = document_texts(documents)
        if self.trees is None:
            return texts.select(
                "doc_id", "document", lit(self.base_rate).alias("score")
            )
        features_df = texts.select(
            "doc_id", "document", _features([self.stems], lit(0))
        )
        return self.calibration.transform(
            _with_raw_score(self.trees, features_df)
        ).select("doc_id", "document", "score")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 16,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train on up to `max_examples` documents labelled 1 (toxic) or 0 in `labels` (`doc_id`, `label`).

    Folds are assigned by text hash, so duplicates share a fold. To avoid label leakage, each fold's features use
    only stems learned from the other folds. One fold is held out from tree training for calibration.
    """
    sample = labelled_sample(documents, labels, max_examples).withColumn(
        "fold", pmod(xxhash64("text"), FOLDS)
    )
    is_holdout = col("fold") == CALIBRATION_FOLD
    num_examples, base_rate, num_classes = sample.agg(
        count("*"), avg("label"), count_distinct(when(~is_holdout, col("label")))
    ).first()
    if num_classes < 2:
        return ToxicityModel(base_rate or 0.0)

    stem_occurrences = StemOccurrences.gather(sample, base_rate)
    lexicons = [stem_occurrences.lexicon(without_fold=fold) for fold in range(FOLDS)]
    features_df = materialized(
        sample.select("doc_id", "fold", "label", _features(lexicons, col("fold")))
        .repartitionById(1 + num_examples // EXAMPLES_PER_PARTITION, F.hash("doc_id"))
        .sortWithinPartitions("doc_id")
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    )
    gbt_model = gbt.fit(features_df.filter(~is_holdout))

    # Anchor both endpoints so the calibration curve spans 0 to 1 even if the holdout fold lacks a class.
    anchors = create_literal_df(
        documents.sparkSession,
        [{"label": n, "raw": n} for n in (0, 1)],
        "label int, raw double",
    )
    raw_scores = (
        _with_raw_score(gbt_model, features_df.filter(is_holdout))
        .select("label", "raw")
        .unionByName(anchors)
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        raw_scores
    )
    return ToxicityModel(base_rate, stem_occurrences.lexicon(), gbt_model, calibration)


def extract_dense_features(texts: pa.Array, stems: Sequence[str]) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    words = DictionaryEncodedWords.of(texts)
    normalised = NormalisedWords.of(words.vocabulary)
    is_abusive = normalised.is_in(ABUSIVE_WORDS)
    has_stem = normalised.has_stem(stems)
    in_lexicon = is_abusive | has_stem
    is_second_person = normalised.is_in(SECOND_PERSON_WORDS)
    is_capitalised = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    word_counts = np.maximum(words.sizes(), 1)
    data = to_utf8_bytes(texts)
    features = {
        "lexicon_hits": words.totals(in_lexicon),
        "lexicon_density": words.totals(in_lexicon) / word_counts,
        "abusive_word_density": words.totals(is_abusive) / word_counts,
        "learned_stem_density": words.totals(has_stem) / word_counts,
        "second_person_density": words.totals(is_second_person) / word_counts,
        "second_person_proximity": _second_person_proximity(
            words, in_lexicon, is_second_person
        ),
        "capitalised_word_rate": words.totals(is_capitalised) / word_counts,
        "punctuation_rate": [
            (len(text) - len(text.translate(None, PUNCTUATION))) / max(len(text), 1)
            for text in data
        ],
        "exclamation_rate": [text.count(b"!") for text in data] / word_counts,
        "obfuscation_rate": words.totals(normalised.is_disguised) / word_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _second_person_proximity(
    words: DictionaryEncodedWords, in_lexicon: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return 1 / the minimum word distance from a lexicon hit to a second-person word per text, or 0 if no pair."""
    positions = np.flatnonzero((in_lexicon | is_second_person)[words.codes])
    rows = words.rows[positions]
    word_types = is_second_person[words.codes[positions]]
    is_pair = (rows[1:] == rows[:-1]) & (word_types[1:] != word_types[:-1])
    proximity = np.zeros(words.row_count)
    np.maximum.at(proximity, rows[1:][is_pair], 1 / np.diff(positions)[is_pair])
    return proximity


def _features(lexicons: Sequence[Sequence[str]], lexicon_index: Column) -> Column:
    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for index, stems in enumerate(lexicons):
            mask = lexicon_indices.to_numpy() == index
            features[mask] = extract_dense_features(texts.filter(mask), stems)
        return matrix_to_list_column(features)

    return array_to_vector(toxicity_features("text", lexicon_index)).alias("features")


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
