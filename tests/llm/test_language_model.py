"""Tests for the language model: normalization, exact token counts and learning from context."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from filmloom.llm.language_model import score_texts, train_language_model
from filmloom.llm.maxent import NUM_CLASSES, ClassTree
from filmloom.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_rows


def tokenize_words(text: str | None) -> list:
    return [*split_words(text), "end"]


def unigram_scorer(training_texts):
    """Build a scorer returning (token count, in-vocabulary count, add-one log10 probability)."""
    counts = Counter(token for text in training_texts for token in tokenize_words(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        freqs = [counts[token] for token in tokenize_words(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / denominator) for n in freqs),
        )

    return score


def test_class_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(0)
    class_counts = rng.integers(0, 5, NUM_CLASSES) * (
        np.arange(NUM_CLASSES) % 700 < 300
    )
    tree = ClassTree.untrained(class_counts, hash_bits=8)
    classes = np.flatnonzero(class_counts)
    features = np.tile(rng.integers(2**32, size=(4, 1), dtype=np.uint32), len(classes))
    assert 10 ** tree.log10_probabilities(features, classes) == pytest.approx(
        class_counts[classes] / class_counts.sum(), rel=1e-4
    )
    tree.weights[:] = rng.normal(size=tree.weights.shape)
    assert (10 ** tree.log10_probabilities(features, classes)).sum() == pytest.approx(
        1, rel=1e-4
    )


def test_weight_update_matches_numerical_gradient():
    rng = np.random.default_rng(1)
    tree = ClassTree.untrained(rng.integers(1, 5, NUM_CLASSES), hash_bits=3)
    batch = rng.integers(2**32, size=(4, 30), dtype=np.uint32), rng.integers(
        NUM_CLASSES, size=30
    )

    def estimate_gradient(index):
        def log_likelihood(weight):
            tree.weights[index] = weight
            return tree.log10_probabilities(*batch).sum() * math.log(10)

        loglik_plus, loglik_minus, _ = map(log_likelihood, (0.01, -0.01, 0))
        return (loglik_plus - loglik_minus) / 0.02

    gradients = [estimate_gradient(index) for index in np.ndindex(tree.weights.shape)]
    tree.learn(*batch, squares=np.full(8, 1e12, np.float32), rate=1e6)
    assert tree.weights.ravel() == pytest.approx(gradients, abs=0.01)


def test_edge_case_counts_are_exact_with_small_frequent_word_limit(
    spark, without_broadcasts
):
    train_texts = [
        None,
        "One ONE one",
        generate_text(1),
        generate_text(1),
        generate_text(5),
        "w1 w4 été",
    ]
    model = train_language_model(
        documents(spark, train_texts), updates=0, max_frequent_words=70
    )
    assert 0 < len(model.frequent.value.index) <= 70 and not model.rare_counts.isEmpty()
    scores = score_texts(
        edge_case_documents(spark), model, keep=("doc_id", "row_no", "score")
    )
    assert scores.columns == [
        "doc_id",
        "row_no",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    rows = scores.collect()
    score_unigram = unigram_scorer(train_texts)
    expected = [
        (doc_id, "row_no", *score_unigram(text)) for doc_id, text in edge_case_rows()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], rel=1e-5
    )


def test_learns_word_order_across_out_of_vocabulary_word(spark):
    rng = random.Random(2)
    keys = [rng.choices(range(5), k=20) for _ in range(300)]
    texts = [
        " ".join(f"open{n} x{rng.randrange(900)} shut{n}" for n in row) for row in keys
    ]
    model = train_language_model(documents(spark, texts), hash_bits=16)
    test_texts = ["open1 unseen shut1", "open1 unseen shut2", "shut1 unseen open1"]
    scores = collect_sorted_rows(
        score_texts(documents(spark, test_texts), model), "doc_id", "score"
    )
    matched, mismatched, reversed_ = (score for _, score in scores)
    assert matched > mismatched + 0.1 and matched > reversed_ + 0.1


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_docs = documents(spark, [])
    model = train_language_model(empty_docs, hash_bits=10)
    assert collect_sorted_rows(score_texts(documents(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(empty_docs, model).collect() == []


def test_sample_held_out_perplexity_beats_unigram_baseline(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    score_unigram = unigram_scorer(train_texts)
    train_tokens = sum(len(tokenize_words(text)) for text in train_texts)
    scores = language_model_scores(spark, sample_dir)
    actual = collect_sorted_rows(
        scores, *"doc_id held_out train_tokens n_tokens n_known base_score".split()
    )
    assert_same_rows(
        actual,
        [
            (doc_id, held_out[doc_id], train_tokens, *score_unigram(t))
            for doc_id, t in texts.items()
        ],
    )
    totals = scores.filter("held_out").groupBy().sum("n_tokens", "base_score", "score")
    n_tokens, base_score, model_score = totals.first()
    assert 10 ** ((base_score - model_score) / n_tokens) < 0.75
