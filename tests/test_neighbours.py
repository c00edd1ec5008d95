"""Tests for item-item cosine similarity over shared fans, validated against brute force."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from filmloom.models.neighbours import top_similar_films, shared_fans
from filmloom.session import create_small_df
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows

LIKES_SCHEMA = "user_id bigint, movie_id bigint"


def brute_force_neighbours(likes, n, min_shared):
    fans_by_film = defaultdict(set)
    for user, film in likes:
        if user is not None and film is not None:
            fans_by_film[film].add(user)
    for film, fans in fans_by_film.items():
        neighbours = sorted(
            (-Fraction(overlap**2, len(other_fans)), other, overlap)
            for other, other_fans in fans_by_film.items()
            if other != film and (overlap := len(fans & other_fans)) >= min_shared
        )
        for rank, (_, other, overlap) in enumerate(neighbours[:n], 1):
            yield film, rank, other, overlap, overlap / math.sqrt(
                len(fans) * len(fans_by_film[other])
            )


@pytest.mark.parametrize(
    ("min_shared", "sizes"),
    [(5, {}), (5, {"piece_fans": 20, "part_films": 3}), (1, {})],
)
def test_neighbours_match_brute_force_regardless_of_chunk_sizes(
    spark, without_broadcasts, min_shared, sizes
):
    rng = random.Random(7)
    likes = [(rng.randrange(90), int(40 * rng.random() ** 2)) for _ in range(900)]
    likes += [(user, 0) for user in range(700)]
    likes += [(user, film) for user in (-1, -2) for film in range(60)]
    likes += [(None, 1), (1, None), (None, None)] * 6
    actual_df = top_similar_films(
        create_small_df(spark, likes, LIKES_SCHEMA), 10, min_shared, **sizes
    )
    assert_same_rows(
        actual_df.collect(), list(brute_force_neighbours(likes, 10, min_shared))
    )


def test_breaks_ties_by_smaller_id_despite_floating_point_error(spark):
    num_fans = next(
        n for n in range(16, 99) if 5 / math.sqrt(n * 6) < 15 / math.sqrt(n * 54)
    )
    fans_by_film = {
        1: range(num_fans),
        2: range(-1, 5),
        3: [*range(1, 16), *range(100, 139)],
    }
    likes = [(user, film) for film, users in fans_by_film.items() for user in users]
    actual_df = top_similar_films(create_small_df(spark, likes, LIKES_SCHEMA))
    assert collect_sorted_rows(
        actual_df, "movie_id", "place", "similar_id", "shared_fans"
    ) == [
        (1, 1, 2, 5),
        (1, 2, 3, 15),
        (2, 1, 1, 5),
        (3, 1, 1, 15),
    ]


def test_shared_fan_counts_are_filtered_before_shuffle(spark, without_broadcasts):
    schema = f"{LIKES_SCHEMA}, block int, needed int, part bigint, parts bigint"
    plan = physical_plan(
        shared_fans(create_small_df(spark, [(1, 1, 0, 5, 0, 1)], schema))
    )
    assert (
        "Exchange"
        not in plan[plan.index(">= cast(needed") : plan.index("explode(liked")]
    )
