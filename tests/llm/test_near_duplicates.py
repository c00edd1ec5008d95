"""Tests for near-duplicate clustering, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filmloom.llm.minmax import ShingleSets, SimilarityConfig
from filmloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from filmloom.llm.queries import near_duplicate_components
from filmloom.statements import load_statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None) -> set:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts: list, threshold_pct: int) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    labels = np.arange(len(texts))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            labels[labels == labels[[a, b]].max()] = labels[[a, b]].min()
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(labels.tolist())
    ]


def replace_words(text: str, positions: list[int]) -> str:
    return " ".join(
        f"x{positions}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_overlapping_texts() -> list[str]:
    """Build sliding windows, variants of one text, and dissimilar texts that share LSH buckets."""
    rng = random.Random(4)
    words = generate_text(1, 400).split()
    windows = [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    variants = [
        replace_words(generate_text(2, 100), rng.sample(range(100), 2))
        for _ in range(80)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(10 + i // 2, 25)} {i}"
        for i in range(60)
    ]
    texts = [*windows, *variants, *shared_prefix_texts, *variants[:5]]
    rng.shuffle(texts)
    return texts


def test_min_max_hash_collision_rate_matches_jaccard_similarity():
    spans = (range(6), range(2, 8))
    texts = [
        " ".join(f"{trial}-{word}" for word in span)
        for trial in range(600)
        for span in spans
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), width=1)
    keys = shingle_sets.band_keys(SimilarityConfig(threshold=0.1, band_values=1))
    estimates = (keys[::2] == keys[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(4 / 8, abs=0.01)
    assert estimates.var() < 0.5 * 0.5 / keys.shape[1]


def test_clusters_match_brute_force_with_small_blocks(spark):
    texts = make_overlapping_texts()
    clusters = cluster_near_duplicates(documents(spark, texts), block_shingles=3000)
    assert collect_sorted_rows(clusters) == brute_force_clusters(texts, 80)


def test_clusters_match_brute_force_for_edge_cases_and_threshold_boundary(
    spark, as_if_large
):
    words = generate_text(7, 104).split()
    boundary_texts = [
        " ".join(words),
        " ".join(words[:89]).upper(),
        " ".join(words[16:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:7],
        " one\n",
        "one two",
        "Été",
        "été",
        *boundary_texts,
    ]
    expected = brute_force_clusters(texts, 85)
    assert [is_kept for *_, is_kept in expected[-3:]] == [True, False, True]
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(documents(spark, texts), SimilarityConfig(0.85))
        )
        == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (None, generate_text(1), False),
        (9, generate_text(1) + " more", False),
        (5, generate_text(1), True),
        (5, generate_text(1), False),
        (5, generate_text(2), True),
        (None, generate_text(3), True),
        (6, None, True),
        (7, None, True),
    ]
    doc_ids, texts, _ = zip(*rows, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, doc_ids))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    actual = collect_sorted_rows(deduped, "doc_id", "text")
    assert len(actual) == 5 and set(actual) == {row[:2] for row in rows if row[2]}


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    clusters = near_duplicate_components(spark, sample_dir)
    assert_matches_corpus_sql(
        clusters, load_statement("near_duplicate_components"), sample_dir
    )
