"""Test toxicity and quality against held-out labels and brute-force results. The insults and junk text are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import queries
from martwright.llm.corpus import labelled_sample
from martwright.llm.quality import QualityModel, quality_scores, train_quality_model
from martwright.llm.toxicity import (
    FEATURES,
    extract_dense_features,
    train_toxicity_model,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    labels,
    make_messy_documents,
    generate_text,
    read_shared_column,
)
from tests.support import collect_sorted_rows, get_shared_tables_dir

EDGE_CASE_TEXTS = {-1: None, -2: "", -3: " \n", -4: generate_text(-4000, 50_000)}


def generate_text_with_synthetic_insults(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(
            rng.randrange(60),
            "grutz" + rng.choice(["el", "ig", "ung", "o"]) + rng.choice(["", "!"]),
        )
    return " ".join(words)


def held_out_recalls(predictions_df, label_column):
    """Return the per-class recall on the held-out documents."""
    true_labels = read_shared_column("sf0.1", "labels", label_column)
    rows = [
        row
        for row in predictions_df.collect()
        if row.held_out and row.doc_id in true_labels
    ]
    return [
        np.mean(
            [row.predicted == label for row in rows if true_labels[row.doc_id] == label]
        )
        for label in (0, 1)
    ]


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, {n: str(n) for n in range(50)})
    messy_labels_df = labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (4, 0), (4, 0), (None, 1), (99, 1)]
    )
    assert collect_sorted_rows(labelled_sample(docs_df, messy_labels_df, 10)) == [
        (1, "1", 1),
        (4, "4", 0),
    ]
    assert (
        labelled_sample(
            docs_df, labels(spark, [(n, 1) for n in range(500)]), 10
        ).count()
        == 10
    )


def test_dense_features_match_expected_values():
    features = extract_dense_features(
        pa.array(["YOU utter 1d10t! (grutzig)", "", "moron", "you"]), ["grutz"]
    )
    assert dict(zip(FEATURES, features[0])) == {
        "lexicon_hits": 2,
        "lexicon_density": 2 / 4,
        "abusive_word_density": 1 / 4,
        "learned_stem_density": 1 / 4,
        "second_person_density": 1 / 4,
        "second_person_proximity": 1 / 2,
        "capitalised_word_rate": 1 / 4,
        "punctuation_rate": 3 / 26,
        "exclamation_rate": 1 / 4,
        "obfuscation_rate": 1 / 4,
    }
    assert (
        not features[1].any()
        and not features[2:, FEATURES.index("second_person_proximity")].any()
    )


def test_toxicity_model_learns_new_stem_and_scores_edge_cases_as_non_toxic(spark):
    texts = {
        n: (
            generate_text_with_synthetic_insults(n)
            if n % 6 == 0
            else generate_text(n, 60)
        )
        for n in range(300)
    } | EDGE_CASE_TEXTS
    texts |= {400: generate_text(400, 40) + " GRUTZAR gru7zen grutz."}
    docs_df = make_messy_documents(spark, texts)
    model = train_toxicity_model(
        docs_df, labels(spark, [(n, int(n % 6 == 0)) for n in range(-3, 200)]), trees=4
    )
    scores = collect_by_id(model.score(docs_df))
    assert set(scores) == set(texts) and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    assert {doc_id for doc_id, row in scores.items() if row.score >= 0.5} == {
        *range(0, 300, 6),
        400,
    }
    assert scores[0].document.score == "score"
    assert model.score(documents(spark, {})).isEmpty()


@pytest.mark.parametrize(
    "known, toxicity, quality",
    [([], 0, 0.5), ([(1, 1)], 1, 1), ([(1, 0), (2, 0)], 0, 0)],
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, known, toxicity, quality
):
    docs_df = documents(spark, {1: "some text", 2: None})
    labels_df = labels(spark, known)
    assert {
        row.score
        for row in train_toxicity_model(docs_df, labels_df).score(docs_df).collect()
    } == {toxicity}
    assert {
        row.score
        for row in quality_scores(
            docs_df, train_quality_model(docs_df, labels_df)
        ).collect()
    } == {quality}


def test_knn_vote_is_weighted_and_includes_ties_for_kth_neighbour():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0, 1], [-1, 0]])
    model = QualityModel(np.eye(2), examples, np.array([1.0, 0, 1, 0, 0]))
    assert model.vote(np.array([[1.0, 0], [0, 0]]), neighbours=2) == pytest.approx(
        [1.6 / 2.2, 0.4]
    )


def test_quality_scores_match_brute_force_knn(spark):
    corruptions = [
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: t.replace(" ", " | "),
        lambda t: t[:9] * 70,
    ]
    texts = {
        n: (
            corruptions[n % 3](generate_text(n, 80))
            if n % 5 == 0
            else generate_text(n, 30 + n)
        )
        for n in range(250)
    } | EDGE_CASE_TEXTS
    docs_df = make_messy_documents(spark, texts)
    model = train_quality_model(
        docs_df, labels(spark, [(n, int(n % 5 > 0)) for n in range(200)]), dimensions=16
    )
    scores = collect_by_id(quality_scores(docs_df, model, neighbours=5))
    assert set(scores) == set(texts)
    for doc_id, similarities in zip(
        texts,
        model.embed(pa.array([text or "" for text in texts.values()]))
        @ model.vectors.T,
    ):
        weights = np.where(
            similarities >= np.sort(similarities)[-5] - 1e-12, similarities.clip(0), 0
        )
        expected = np.average(model.labels, weights=weights if weights.any() else None)
        assert scores[doc_id].score == pytest.approx(expected)
    assert all((scores[n].score >= 0.7) == (n % 5 > 0) for n in range(200, 250))
    assert quality_scores(documents(spark, {}), model).isEmpty()


def test_toxicity_held_out_recall_on_shared_documents(spark):
    # Many junk documents are labelled toxic but no longer contain an insult, so evaluate only readable ones.
    readable_df = spark.read.parquet(
        f"{get_shared_tables_dir('sf0.1')}/labels.parquet"
    ).filter("quality = 1")
    scores = queries.toxicity_scores(spark, get_shared_tables_dir("sf0.1")).join(
        readable_df, "doc_id", "semi"
    )
    non_toxic_recall, toxic_recall = held_out_recalls(scores, "toxic")
    assert non_toxic_recall >= 0.99 and toxic_recall >= 0.95


def test_quality_held_out_recall_on_shared_documents(spark):
    assert (
        min(
            held_out_recalls(
                queries.quality_scores(spark, get_shared_tables_dir("sf0.1")), "quality"
            )
        )
        >= 0.97
    )
