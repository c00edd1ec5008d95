"""Tests for weighted fingerprints, whose collision rate estimates weighted Jaccard similarity."""

import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from filmloom.llm.fingerprints import (
    SAMPLE_BYTES,
    fingerprint_similarity,
    weighted_fingerprints,
)
from filmloom.session import materialize, create_small_df
from tests.llm.support import documents, edge_case_documents, edge_case_rows
from tests.support import physical_plan, collect_sorted_rows

# Term frequencies for pairs of texts. In the first three pairs, both texts have the same word set.
WEIGHTS = [
    ([1], [4]),
    ([9, 1], [1, 9]),
    ([30, 2, 1], [20, 2, 1]),
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([200] + [1] * 200, [200] + [0] * 200),
    ([1] * 300 + [0] * 100, [0] * 100 + [2] * 300),
    ([5, 0], [0, 5]),
]
TRIALS = 150


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(f"t{trial}w{i} " * n for i, n in enumerate(counts)),
        )
        for case, pair in enumerate(WEIGHTS)
        for side, counts in enumerate(pair)
        for trial in range(TRIALS)
    ]
    docs = create_small_df(
        spark, rows, "case int, trial int, side int, text string"
    ).repartition(2)
    fingerprints = materialize(
        weighted_fingerprints(docs, ("case", "trial", "side"), samples=16)
    )
    left, right = (
        fingerprints.where(col("side") == i).alias(f"side{i}") for i in (0, 1)
    )
    similarity = fingerprint_similarity(
        col("side0.fingerprint"), col("side1.fingerprint")
    )
    estimates = left.join(right, ["case", "trial"]).select("case", similarity).collect()
    for case, pair in enumerate(WEIGHTS):
        expected = sum(map(min, *pair)) / sum(map(max, *pair))
        collision_rate = mean(
            estimate for case_id, estimate in estimates if case_id == case
        )
        assert collision_rate == pytest.approx(expected, abs=0.035)


def test_ignores_word_order_case_and_whitespace(spark):
    docs = documents(spark, ["a b b É", "B\té\n a  b", "a a b É"])
    fingerprints = [
        row[1]
        for row in collect_sorted_rows(
            weighted_fingerprints(docs), "doc_id", "fingerprint"
        )
    ]
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2]
        and len(fingerprints[0]) == 64 * SAMPLE_BYTES
    )


def test_fingerprints_every_edge_case_row(spark):
    docs = edge_case_documents(spark).withColumn("fingerprint", lit(1)).repartition(2)
    fingerprints = weighted_fingerprints(
        docs, ("doc_id", "a.b", "fingerprint"), samples=8
    )
    assert fingerprints.columns == ["doc_id", "a.b", "text_sha256", "fingerprint"]
    rows = fingerprints.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert len({row.fingerprint for row in rows if row.doc_id in (0, 1, 2)}) == 1
    assert len({row.fingerprint for row in rows}) == len(rows) - 3
    assert weighted_fingerprints(documents(spark, []), samples=8).collect() == []


def test_similarity_ignores_alias_that_shadows_input_column(spark):
    pairs = create_small_df(
        spark, [(b"aabbccdd", b"aabcccxx"), (None, b"aa")], "a binary, b binary"
    )
    result = pairs.select(
        F.hex("a").alias("a"), fingerprint_similarity(col("a"), col("b"))
    )
    assert [row[1] for row in result.collect()] == [0.5, None]


def test_plan_shuffles_only_partial_aggregates_and_has_no_python_udfs(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = physical_plan(weighted_fingerprints(docs, samples=4))
    assert plan.count("Exchange") == 1 and re.search(r"Exchange.*\n.*partial_min", plan)
    assert not re.search("Python|Arrow|Pandas", plan)
