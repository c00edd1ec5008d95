"""Tests for operator correctness and load balancing when one key holds a third of the rows."""

import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from filmloom.operators.components import connected_components
from filmloom.operators.joins import (
    Salting,
    join_inner_suffixed,
    join_on_keys,
    two_sided_salted_join,
    salted_join,
)
from filmloom.operators.ordering import exact_quantiles, with_rank
from filmloom.operators.similarity import LARGE_SET_SIZE, similarity_join
from filmloom.session import create_small_df
from tests.support import assert_same_rows, collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def without_merged_shuffles(settings, without_broadcasts):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("hot_key", "null_safe"), [(7, False), (None, False), (None, True)]
)
def test_salted_join_matches_unsalted_join(spark, how, hot_key, null_safe):
    skewed_df = make_skewed_df(spark, hot_key)
    # The lookup's join key has a narrower type than in `skewed_df`, and each hot key occurs twice.
    keys = [*range(2500), 7, None, None]
    lookup_df = create_small_df(spark, list(enumerate(keys)), "entry int, key int")
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], how, spread_by="id", null_safe=null_safe
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        join_on_keys(skewed_df, lookup_df, ["key"], how, null_safe)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key):
    lookup_df = spark.range(5000).toDF("key")
    joined_df = salted_join(
        make_skewed_df(spark, hot_key), lookup_df, ["key"], "left", spread_by="id"
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts_df.collect()) < NUM_ROWS / 4


def test_two_sided_salted_join_emits_each_pair_once(spark):
    left_df, right_df = (
        spark.range(700).select(
            greatest("id", lit(599)).alias("key"), col("id").alias(name)
        )
        for name in ("a", "b")
    )
    pairs_df = two_sided_salted_join(left_df, right_df, "key", spread_by=("a", "b"))
    assert pairs_df.agg(count("*"), count_distinct("a", "b")).first() == (
        360_100,
        360_100,
    )


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert not Salting.measure(spark.range(NUM_ROWS), "id").pieces


def test_join_suffixes_conflicting_columns_and_is_null_safe_by_default(spark):
    left_df = create_small_df(spark, [["a", 1], [None, 2]], "key string, no int")
    right_df = create_small_df(
        spark, [[3, "a"], [4, "a"], [5, None], [6, "b"]], "no int, key string"
    )

    def join(**options):
        return join_inner_suffixed(
            left_df, right_df, "key", ("_l", "_r"), spread_by="no_r", **options
        )

    assert join().columns == ["key", "no_l", "no_r"]
    assert collect_sorted_rows(join()) == [(None, 2, 5), ("a", 1, 3), ("a", 1, 4)]
    assert collect_sorted_rows(join(null_safe=False)) == [("a", 1, 3), ("a", 1, 4)]


def grouped_values():
    rng = random.Random(4)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(3000)],
        "copies": [1.0] * 999 + [2.0] * 999,
        None: [rng.random() for _ in range(10)],
        "single": [5.0],
    }
    return groups, [[key, value] for key, values in groups.items() for value in values]


def test_exact_quantiles_match_numpy(spark):
    groups, rows = grouped_values()
    df = create_small_df(
        spark, [*rows, ["hot", None], ["hot", np.nan]], "key string, x double"
    )
    probabilities = {"low": 0.0, "odd": 0.137, "median": 0.5, "high": 1.0}
    expected = [
        (key, *np.quantile(xs, list(probabilities.values())))
        for key, xs in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "x", probabilities).collect(), expected
    )


def test_ranks_are_consecutive_when_group_spans_partitions(spark):
    groups, rows = grouped_values()
    ranked_df = with_rank(
        create_small_df(spark, rows, "key string, x double"), ["key"], [desc("x")]
    )
    expected = [
        (key, value, rank)
        for key, values in groups.items()
        for rank, value in enumerate(sorted(values, reverse=True), 1)
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *pairwise(range(200)),
        *((1500, leaf) for leaf in range(1000, 3000)),
        *((rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(170)),
        (9000, 9000),
        (9001, None),
    ]
    component_by_node = {}
    for a, b in edges:
        if b is not None and a != b:
            smaller, larger = sorted(
                (component_by_node.get(a, {a}), component_by_node.get(b, {b})), key=len
            )
            larger |= smaller
            component_by_node |= dict.fromkeys([*smaller, a, b], larger)

    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    actual_df = components_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert {tuple(nodes) for _, nodes in actual_df.collect()} == {
        tuple(sorted(component))
        for component in {id(c): c for c in component_by_node.values()}.values()
    }


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(2, 5)])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(6)

    def mutate(text):
        position = rng.randrange(len(text) + 1)
        insertion = "".join(
            rng.choices("abcdefgh", k=rng.randint(0, 1 + len(text) // 5))
        )
        return text[:position] + insertion + text[position + rng.randint(0, 1) :]

    lengths = [*range(1, 40), *range(LARGE_SET_SIZE - 15, LARGE_SET_SIZE + 45, 2), 400]
    base_texts = ["".join(rng.choices("abcdefgh🎬", k=length)) for length in lengths]
    left = [*map(mutate, base_texts * 3), "aaaa", "the same", "the same"]
    right = [*map(mutate, base_texts * 3), *base_texts, "aaa", *["the same"] * 50]

    def extract_trigrams(texts):
        return {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}

    expected = [
        (a, b, len(x & y) / len(x | y))
        for a, x in extract_trigrams(left).items()
        for b, y in extract_trigrams(right).items()
        if x & y and len(x & y) >= threshold * len(x | y)
    ]
    input_dfs = [
        create_small_df(spark, [[text] for text in [*side, None]], "text string")
        for side in (left, right)
    ]
    assert_same_rows(similarity_join(*input_dfs, threshold).collect(), expected)
