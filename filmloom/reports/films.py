"""Rating, ranking, credit and financial reports. Films are deduplicated, so each counts once."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    transform,
    trim,
    try_divide,
    when,
    year,
    zip_with,
)

from filmloom.functions.arrays import array_sum, collection_literal
from filmloom.functions.generators import explode_rows
from filmloom.operators.aggregates import top_per_group
from filmloom.operators.ordering import exact_quantiles
from filmloom.plans.catalog import genre_names
from filmloom.plans.movies import distinct_films
from filmloom.plans.queries import match_sources, rating_counts
from filmloom.plans.ratings import HALF_STEP_COLUMNS, HALF_STEP_RATINGS
from filmloom.session import materialize

MIN_LIKED_RATING = 4.0
MIN_RATINGS_TO_RANK = 20
TOP_N_PER_GENRE = 10

CREDIT_COLUMNS = (
    "director",
    "producers",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
)


def compute_rating_statistics(counts: DataFrame) -> DataFrame:
    """Compute each film's count, sum, mean, exact median and liked share from its rating histogram."""
    rating_values = collection_literal(HALF_STEP_RATINGS, "array<double>")
    total = col("rating_count")

    def get_rating_at(position: Column) -> Column:
        return get(
            rating_values,
            size(F.filter("up_to", lambda cum_count: cum_count <= floor(position))),
        )

    weighted_ratings = zip_with(
        "tally", rating_values, lambda count, rating: count * rating
    )
    liked_counts = F.slice(
        "tally", HALF_STEP_RATINGS.index(MIN_LIKED_RATING) + 1, len(HALF_STEP_RATINGS)
    )
    totals_df = (
        counts.fillna(0)
        .withColumn("tally", array(*HALF_STEP_COLUMNS))
        .select(
            col("movie_id").alias("kaggle_id"),
            array_sum("tally").alias("rating_count"),
            array_sum(weighted_ratings, "double").alias("rating_sum"),
            array_sum(liked_counts).alias("liked_count"),
            transform(
                "tally", lambda _, i: array_sum(F.slice("tally", 1, i + 1))
            ).alias("up_to"),
        )
    )
    return totals_df.select(
        "kaggle_id",
        "rating_count",
        "rating_sum",
        try_divide("rating_sum", total).alias("mean_rating"),
        ((get_rating_at((total - 1) / 2) + get_rating_at(total / 2)) / 2).alias(
            "median_rating"
        ),
        try_divide("liked_count", total).alias("liked_share"),
    )


def rated_films(
    spark: SparkSession, data_dir: str, fields: Collection[str] = ()
) -> DataFrame:
    """Return each distinct reconciled film with the given infobox fields and its rating statistics."""
    stats_df = compute_rating_statistics(rating_counts(spark, data_dir))
    films = distinct_films(match_sources(spark, data_dir, fields))
    return films.join(stats_df, "kaggle_id", "left").fillna(0, subset="rating_count")


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's viewer rating statistics alongside the catalog's `vote_average`."""
    return rated_films(spark, data_dir).select(
        "kaggle_id",
        "title",
        "vote_average",
        "rating_count",
        "mean_rating",
        "median_rating",
        "liked_share",
    )


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated films per genre, among those with at least `MIN_RATINGS_TO_RANK` ratings."""
    output_cols = ["kaggle_id", "title", "rating_count", "mean_rating"]
    film_genres_df = (
        rated_films(spark, data_dir)
        .filter(col("rating_count") >= MIN_RATINGS_TO_RANK)
        .select(explode(genre_names()).alias("genre"), *output_cols)
    )
    order_by = [desc("mean_rating"), desc("rating_count"), "kaggle_id"]
    ranked_df = top_per_group(film_genres_df, ["genre"], order_by, TOP_N_PER_GENRE)
    return ranked_df.select("genre", "place", *output_cols)


def credit_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films, revenue and viewer ratings by credited person and role."""
    roles = explode_rows(
        [{"credit": credit, "people": col(credit)} for credit in CREDIT_COLUMNS]
    )
    people = array_remove(
        array_distinct(transform("people", lambda name: trim(name))), ""
    )
    return (
        rated_films(spark, data_dir, ["box_office", *CREDIT_COLUMNS])
        .select("release_date", "revenue", "rating_count", "rating_sum", roles)
        .withColumn("person", explode(people))
        .groupBy("credit", "person")
        .agg(
            F.count("*").alias("film_count"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.sum(greatest("revenue", lit(0.0))).alias("total_revenue"),
            F.sum("rating_count").alias("rating_count"),
            try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
        )
    )


def yearly_film_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly budget, revenue and median return over films with both a budget and revenue.

    `rescued_count` is the number of those films with either value backfilled from the infobox.
    """
    needs_backfill = (col("budget_kaggle") == 0) | (col("revenue") == 0)
    matched_df = match_sources(spark, data_dir, ["budget", "box_office"])
    films = materialize(
        distinct_films(matched_df.withColumn("was_unknown", needs_backfill))
        .select(
            year("release_date").alias("release_year"),
            "budget",
            "revenue",
            "was_unknown",
        )
        .filter(isnotnull("release_year"))
    )
    budget = col("budget")
    revenue = col("revenue")
    has_financials = (budget > 0) & (revenue > 0)
    totals_df = films.groupBy("release_year").agg(
        F.count("*").alias("film_count"),
        count_if(has_financials).alias("costed_count"),
        count_if(has_financials & col("was_unknown")).alias("rescued_count"),
        F.sum(when(has_financials, budget)).alias("total_budget"),
        F.sum(when(has_financials, revenue)).alias("total_revenue"),
    )
    returns_df = films.select(
        "release_year", when(has_financials, revenue / budget).alias("multiple")
    )
    medians_df = exact_quantiles(
        returns_df, ["release_year"], "multiple", {"median_return": 0.5}
    )
    return totals_df.join(medians_df, "release_year", "left")


QUERIES = (
    film_rating_summary,
    top_films_per_genre,
    credit_track_records,
    yearly_film_economics,
)
