"""Tests for toxicity features, boosted trees, calibration and held-out accuracy.

All insulting texts in this module are synthetic test data.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from filmloom.llm.abuse_features import Lexicon, compute_dense_features
from filmloom.llm.boosting import CalibratedTrees, fit_isotonic
from filmloom.llm.queries import toxicity_scores
from filmloom.llm.toxicity import drop_toxic, train_toxicity_model
from filmloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import read_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def features(*texts: str | None) -> list[dict]:
    """Return the non-zero features of each text, using an empty learned lexicon."""
    empty_lexicon = Lexicon(pd.Index([], dtype=np.int64), np.zeros((1, 0)))
    dense_features = compute_dense_features(
        pa.array(texts, pa.string()), empty_lexicon, np.zeros(len(texts), int)
    )
    return [
        {name: v[i] for name, v in dense_features.items() if v[i]}
        for i in range(len(texts))
    ]


def test_computes_expected_features():
    insult_features = {"listed_insults": 1 / 4, "all_insults": 1 / 4}
    targeting_features = {
        "second_person": 1 / 4,
        "second_person_nearness": 1 / 12,
        "aimed_insults": 1 / 4,
    }
    assert features(
        "you are an «idiot»", "what an id10t, 2024", "STOP it!! sooo a b?"
    ) == [
        insult_features | targeting_features,
        insult_features | {"disguised_letters": 2 / 4},
        {
            "capitals": 4 / 5,
            "capital_runs": 3 / 5,
            "exclamations": 2 / 5,
            "questions": 1 / 5,
            "stretched_letters": 1 / 5,
            "spaced_letters": 1 / 5,
        },
    ]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["you", "idiot A", "A", "aa", "a", "1", "b!", "c", *EDGE_CASE_TEXTS]
    assert features(*texts) == [features(text)[0] for text in texts]


def test_isotonic_regression_pools_violators_and_ties():
    centres, means = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0.0, 1, 0, 1, 0, 1])
    )
    assert centres.tolist() == [1, 3.25, 6] and means.tolist() == [0, 0.5, 1]


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    samples = rng.random((9000, 3))
    true_probs = np.where((samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6), 0.8, 0.1)
    model = CalibratedTrees.fit(samples[:6000], rng.random(6000) < true_probs[:6000])
    assert np.abs(model.predict(samples[6000:]) - true_probs[6000:]).mean() < 0.05


def test_model_learns_unlisted_insults_and_detects_obfuscated_variants(spark):
    def make_text(i):
        return (
            generate_text(i)
            if i % 4
            else f"zorblat{'aeiou'[i % 5]} {generate_text(i, 58)} grimsnot"
        )

    label_rows = [(i, int(i % 4 == 0)) for i in range(400)]
    labels_df = create_small_df(
        spark, [*label_rows, (0, 0), (1, None), (None, 1), (999, 1)], LABELS_SCHEMA
    )
    docs = documents(spark, list(map(make_text, range(400))))
    model = train_toxicity_model(docs, labels_df, max_rows=300)
    unseen_texts = [
        generate_text(500),
        f"{generate_text(501, 50)} ZORBLATISH, Gr1msn0t!",
        make_text(800),
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, unseen_texts), model), "doc_id"
    ) == [(0,)]
    assert collect_sorted_rows(
        drop_toxic(edge_case_documents(spark), model)
    ) == collect_sorted_rows(edge_case_documents(spark))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0), (20, 0)], 0), ([(3, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = edge_case_documents(spark)
    model = train_toxicity_model(docs, create_small_df(spark, labels, LABELS_SCHEMA))
    assert {row[0] for row in docs.select(model.score("text")).collect()} == {score}


def test_held_out_auc_and_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    scores = toxicity_scores(spark, sample_dir).collect()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    clean_scores, toxic_scores = (
        [row.score for row in held_out_rows if labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.85
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
