"""Tests that the models shuffle little data and stay exact regardless of partitioning."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from filmloom.models import recommend
from tests.support import table
from tests.task_metrics import collect_stage_metrics

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def generate_uniform_ratings(spark, rows, users, films):
    return spark.range(rows).select(
        (col("id") % users).alias("user_id"),
        pmod(xxhash64("id"), lit(films)).alias("movie_id"),
        (pmod(F.hash("id"), lit(10)) / 2 + 0.5).alias("rating"),
    )


def count_shuffled_rows(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def test_recommend_does_not_shuffle_candidates_for_typical_users(spark):
    ratings_df = generate_uniform_ratings(spark, rows=5000, users=5000, films=50)
    films_df = spark.range(50).select(
        col("id").alias("movie_id"), lit(["A"]).alias("genres")
    )
    recommendations = []

    def collect_recommendations():
        recommendations.extend(recommend.recommend(ratings_df, films_df).collect())

    assert (
        count_shuffled_rows(spark, collect_recommendations)
        < len(recommendations)
        == 50_000
    )
