"""Tests that validate models and approximations against exact results or held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from filmloom.audits.sources import MEASURES, approx_catalog_profile
from filmloom.jobs.rating_uploads import approx_raters_per_film
from filmloom.models import recommend
from filmloom.models.false_matches import detect_false_matches
from filmloom.models.key_synonyms import suggest_key_synonyms
from filmloom.models.revenue import estimate_revenue, estimate_unknown_revenue
from filmloom.plans.queries import read_catalog
from filmloom.statements import load_statement
from tests.support import (
    assert_same_rows,
    infobox,
    listing,
    numbered_records,
    numbered_rows,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def filter_valid_ratings(ratings: pd.DataFrame) -> pd.DataFrame:
    return ratings.dropna(subset=["user_id", "movie_id"]).query("0.5 <= rating <= 5")


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_recommends_ten_unrated_reconciled_films_per_user(spark, sample_dir):
    ratings = pd.read_parquet(f"{sample_dir}/film_ratings.parquet")
    recommendations = recommend.recommend_films(spark, sample_dir).toPandas()
    assert recommendations.groupby(
        "user_id"
    ).kaggle_id.nunique().to_dict() == dict.fromkeys(ratings.user_id.dropna(), 10)
    assert recommendations.merge(
        ratings.rename(columns={"movie_id": "kaggle_id"})
    ).empty
    movies = run_sql(load_statement("reconcile_movies"), sample_dir).df()
    assert recommendations.kaggle_id.isin(movies.kaggle_id).all()


def test_revenue_model_beats_mean_baseline_without_label_leakage(spark, sample_dir):
    estimates_df = estimate_unknown_revenue(spark, sample_dir)
    estimates = estimates_df.toPandas()
    train, test = (
        estimates[estimates.split_name == name] for name in ("train", "test")
    )
    assert len(test) >= 50 and (test.id % 5 == 0).all() and (train.id % 5 != 0).all()
    baseline_rmse = root_mean_square(
        np.log(test.revenue) - np.log(train.revenue).mean()
    )
    assert (
        root_mean_square(np.log(test.revenue / test.estimated_revenue))
        <= 0.85 * baseline_rmse
    )

    masked_revenue = when(col("id") % 5 == 0, 123.0).otherwise(col("revenue"))
    refit_df = estimate_revenue(
        read_catalog(spark, sample_dir).withColumn("revenue", masked_revenue)
    )
    assert_same_rows(
        *(
            collect_sorted_rows(df, "row_no", "estimated_revenue")
            for df in (estimates_df, refit_df)
        )
    )


def test_revenue_estimates_are_finite_for_edge_cases_and_empty_training_set(
    spark, odd_dir
):
    catalog_df = read_catalog(spark, odd_dir)
    for input_df in (catalog_df, catalog_df.where("revenue = 0")):
        estimates = estimate_revenue(input_df).toPandas().estimated_revenue
        assert len(estimates) and (np.isfinite(estimates) & (estimates > 0)).all()


def test_detects_injected_false_matches_including_those_missed_by_date_rule(
    spark, tmp_path
):
    rng = random.Random(8)
    records = []
    catalog_rows = []
    false_match_ids = set()
    for film_no in range(1, 401):
        year = rng.randint(1990, 2020)
        minutes = rng.randint(80, 140)
        budget = rng.randint(2, 90)
        infobox_fields = {
            "Release date": str(year),
            "Running time": f"{minutes} min",
            "Budget": f"${budget} million",
        }
        records.append(infobox(film_no, infobox_fields, without=("Box office",)))
        title = f"Film {film_no}" if film_no % 10 else "Known abroad by another name"
        if film_no % 25 == 1:
            false_match_ids.add(film_no)
            year = year - rng.randint(15, 50)
            minutes = rng.randint(60, 140)
            budget = 1
        catalog_fields = {
            "runtime": str(minutes + rng.randint(0, 2)),
            "budget": str(budget * 10**6),
        }
        catalog_fields |= {
            "title": title,
            "original_title": title,
            "release_date": f"{year}-06-01",
        }
        catalog_rows.append(listing(film_no, **catalog_fields))
    data_dir = write_tables(
        tmp_path,
        infoboxes=numbered_records(records),
        film_catalog=numbered_rows(catalog_rows),
    )

    scored = detect_false_matches(spark, data_dir).toPandas()
    assert set(scored[scored.is_false_match].row_no) == false_match_ids
    assert scored.date_conflict.sum() < len(false_match_ids) / 2


def test_suggests_synonyms_for_renamed_keys_but_not_unrelated_credits(spark, tmp_path):
    rng = random.Random(9)
    people = [
        f"{first} {last}"
        for first in ("Ann", "Bo", "Cy")
        for last in ("Dee", "Eck", "Fox")
    ]

    def make_record(film_no, country_key, source_key):
        fields = {
            country_key: rng.choice(["North Land", "South Land"]),
            source_key: ["A novel", f"by {rng.choice(people)}"],
            "Edited by": rng.choice(people),
            "Narrated by": rng.choice(people),
            "Directed by": rng.choice(people),
        }
        return infobox(film_no, fields)

    initial_records = numbered_records(
        [make_record(i, "Country", "Based on") for i in range(60)]
    )
    renamed_records = [make_record(i, "Countries", "Source work") for i in range(20)]
    uploaded_records = numbered_records(renamed_records, upload_no=1)
    data_dir = write_tables(
        tmp_path, infoboxes=initial_records, infobox_uploads=uploaded_records
    )
    assert collect_sorted_rows(
        suggest_key_synonyms(spark, data_dir), "key_name", "known_key"
    ) == [
        ("Countries", "Country"),
        ("Source work", "Based on"),
    ]


def test_approx_rater_counts_are_within_tolerance(spark, data_dir):
    rating_tables = [
        pd.read_parquet(f"{data_dir}/{n}.parquet")
        for n in ("film_ratings", "rating_uploads")
    ]
    users_by_movie = (
        pd.concat(rating_tables).dropna(subset="user_id").groupby("movie_id").user_id
    )
    exact = users_by_movie.agg(["size", "nunique"])
    estimates_df = approx_raters_per_film(spark, data_dir)
    estimates = estimates_df.toPandas().set_index("movie_id").sort_index()
    assert estimates.row_count.to_dict() == exact["size"].to_dict()
    tolerance = np.maximum(0.05 * exact["nunique"], 2)
    assert ((estimates.approx_raters - exact["nunique"]).abs() <= tolerance).all()


def test_approx_catalog_profile_is_within_tolerance(spark, data_dir):
    catalog = run_sql(load_statement("clean_catalog"), data_dir).df()
    profile = approx_catalog_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(MEASURES)
    for row in profile:
        values = catalog[row.column_name].dropna().astype(float)
        assert row[1:5] == (
            len(values),
            (values == 0).sum(),
            values.min(),
            values.max(),
        )
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        for probability, quantile in zip((0.25, 0.5, 0.75, 0.99), row[6:], strict=True):
            assert quantile in set(values)
            assert (values < quantile).sum() <= (probability + 0.005) * len(values) + 1
            assert (values <= quantile).sum() >= (probability - 0.005) * len(values) - 1
