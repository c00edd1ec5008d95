"""Recommend each user's top-N unrated films.

A film's score for a user is its offset plus the user's highest affinity for one of its genres.
Films are ranked by offset, with one ranking per genre and one for all films. The order within a
ranking is the same for every user, so a user's best films are among the first unrated ones in the
rankings they prefer. This gives the exact top N without scoring every user against every film.

For nearly all users those films are in the heads of the rankings, which are small enough to
broadcast. Only the remaining heavy users' candidates are shuffled to join with the full rankings.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    inline_outer,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from filmloom.models.offsets import (
    PREDICTING,
    Offsets,
    clip_to_scale,
    fit_offsets,
    usable_ratings,
)
from filmloom.operators.aggregates import top_per_group
from filmloom.operators.joins import SALT_COL, Salting, lookup_join, salted_join
from filmloom.operators.ordering import with_rank
from filmloom.plans.catalog import genre_names
from filmloom.plans.movies import distinct_films
from filmloom.plans.queries import match_sources
from filmloom.plans.ratings import is_valid_rating
from filmloom.session import materialize, get_shuffle_partitions
from filmloom.sources.tables import read_table

# Sentinel for the all-films ranking. No real genre has an empty name.
ALL_FILMS_GENRE = ""

# Affinity is a user's mean rating residual for a genre, shrunk towards zero.
# It only applies once the user has rated a minimum number of films in the genre.
AFFINITY_SHRINKAGE = 10
MIN_FILMS_FOR_AFFINITY = 3

# Positions are generated in blocks so that no row holds an array as long as a full ranking.
_BLOCK_SIZE = 1024

# The head of a ranking holds this many films in addition to the `n` requested.
_HEAD_SIZE = 20

# The head positions that a user has rated are stored in a bitmask, up to this position.
_BITMASK_POSITIONS = 63

# Approximate maximum number of ratings or candidates per task, to avoid spilling.
_ROWS_PER_TASK = 1_000_000


def recommend(ratings: DataFrame, films: DataFrame, n: int = 10) -> DataFrame:
    """Return each user's top `n` unrated films with a `predicted_rating`.

    `films` must have `movie_id` and a `genres` array. The `genre_liking` output column is the
    contribution of the user's genre affinity to the predicted rating.
    """
    model = fit_offsets(usable_ratings(ratings), PREDICTING)
    rankings = _rank_films_by_genre(films, model)
    ratings = ratings.filter(isnotnull("user_id"))
    preferences = materialize(_select_preferred_genres(ratings, rankings, model, n))
    from_heads = _head_candidates(preferences.filter(~col("is_avid")), rankings, n)
    from_full_scan = _full_scan_candidates(
        preferences.filter("is_avid"), rankings, ratings
    )
    predicted = clip_to_scale(
        model.expected("film_offset", "genre_liking", "user_offset")
    )
    top_films = _select_top_candidates(from_heads, n).union(
        _select_top_candidates(from_full_scan, n)
    )
    return top_films.select(
        "user_id",
        "place",
        "movie_id",
        predicted.alias("predicted_rating"),
        "genre_liking",
    )


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user ten reconciled films that they have not rated."""
    films = distinct_films(match_sources(spark, data_dir, fields=())).select(
        col("kaggle_id").alias("movie_id"), genre_names().alias("genres")
    )
    recommendations = recommend(read_table(spark, data_dir, "film_ratings"), films)
    return recommendations.withColumnRenamed("movie_id", "kaggle_id")


def _rank_films_by_genre(films: DataFrame, model: Offsets) -> DataFrame:
    """Return each film's `position` by offset within each genre (`shelf`) and among all films."""
    film_genres = films.join(model.films, "movie_id", "left").select(
        explode(array_append("genres", ALL_FILMS_GENRE)).alias("shelf"),
        "movie_id",
        coalesce("film_offset", lit(0.0)).alias("film_offset"),
    )
    order_by = [desc("film_offset"), "movie_id"]
    return materialize(with_rank(film_genres, ["shelf"], order_by, "position"))


def _select_preferred_genres(
    ratings: DataFrame, rankings: DataFrame, model: Offsets, n: int
) -> DataFrame:
    """Return, per user, a row for the all-films ranking and for each genre with positive affinity.

    The first `depth` positions of a long enough ranking contain `n` films the user has not rated.
    `marks` is a bitmask of the rated positions in the head. `is_avid` flags heavy users, for whom
    some `depth` extends beyond the head or the bitmask.
    """
    head_position = when(col("position") <= _HEAD_SIZE + n, col("position").cast("int"))
    genre_position = struct("shelf", head_position.alias("position"))
    film_positions = (
        rankings.dropna(subset="shelf")
        .groupBy("movie_id", "film_offset")
        .agg(sort_array(collect_list(genre_position)).alias("places"))
    )
    rated = ratings.groupBy("user_id", "movie_id").agg(
        avg(when(is_valid_rating(), col("rating"))).alias("rating")
    )
    film_salting, user_salting = (
        Salting.measure(ratings, key) for key in ("movie_id", "user_id")
    )
    joined = salted_join(
        rated,
        film_positions,
        ["movie_id"],
        "left",
        spread_by="user_id",
        salting=film_salting,
    )
    residual = col("rating") - model.expected("film_offset")
    # Repartition by user before exploding by genre, so each rating is shuffled as a single row.
    keys = ["user_id", SALT_COL] if user_salting.pieces else ["user_id"]
    genre_residuals = (
        user_salting.spread(joined, by="movie_id")
        .select(*keys, residual.alias("above_expected"), "places")
        .repartition(
            _num_partitions(ratings.sparkSession, user_salting.row_count), *keys
        )
        .select("user_id", "above_expected", inline_outer("places"))
    )
    # Most users have rated little of a ranking's head, so their ratings below it can be ignored.
    rated_in_head = count("position")
    rated_count = when(rated_in_head <= _HEAD_SIZE, rated_in_head).otherwise(
        count("shelf")
    )
    position_bit = when(
        col("position") <= _BITMASK_POSITIONS, expr("shiftleft(1L, position)")
    ).otherwise(0)
    genre = coalesce("shelf", lit(ALL_FILMS_GENRE)).alias("shelf")
    genre_stats = genre_residuals.groupBy("user_id", genre).agg(
        (rated_count + n).alias("depth"),
        bit_or(position_bit).alias("marks"),
        count("above_expected").alias("films"),
        F.sum("above_expected").alias("above_expected"),
    )
    is_genre = col("shelf") != ALL_FILMS_GENRE
    film_count = col("films")
    affinity = (col("above_expected") - film_count * col("user_offset")) / (
        film_count + AFFINITY_SHRINKAGE
    )
    max_depth = F.max("depth").over(Window.partitionBy("user_id"))
    return (
        genre_stats.filter(~is_genre | (film_count >= MIN_FILMS_FOR_AFFINITY))
        .join(model.users, "user_id", "left")
        .withColumn("genre_liking", when(is_genre, affinity).otherwise(0.0))
        .filter(~is_genre | (col("genre_liking") > 0))
        .drop("films", "above_expected")
        .withColumn("is_avid", max_depth > min(_HEAD_SIZE + n, _BITMASK_POSITIONS))
    )


def _head_candidates(preferences: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """Generate candidates for non-heavy users, partitioned by user for the top-N selection."""
    heads = rankings.filter(col("position") <= _HEAD_SIZE + n)
    by_user = preferences.repartition(
        _num_partitions(preferences.sparkSession, preferences.count() * n), "user_id"
    )
    unrated = _explode_positions(by_user).filter(
        getbit("marks", col("position").cast("int")) == 0
    )
    return lookup_join(unrated, heads, ["shelf", "position"], spread_by="user_id")


def _full_scan_candidates(
    preferences: DataFrame, rankings: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Generate candidates at any depth by joining with the full rankings."""
    users = preferences.select("user_id").distinct()
    user_films = ratings.select("user_id", "movie_id")
    rated = lookup_join(
        user_films, users, ["user_id"], "left_semi", spread_by="movie_id"
    ).distinct()
    candidates = salted_join(
        _explode_positions(preferences),
        rankings,
        ["shelf", "position"],
        spread_by="user_id",
    )
    return candidates.join(rated, ["user_id", "movie_id"], "left_anti")


def _select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Return each user's `n` highest-scoring films, deduplicating candidates across rankings."""
    films = candidates.groupBy("user_id", "movie_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("genre_liking", "film_offset", "user_offset")
        )
    )
    score = col("film_offset") + col("genre_liking")
    return top_per_group(films, ["user_id"], [score.desc(), "movie_id"], n)


def _num_partitions(spark: SparkSession, row_count: int) -> int:
    return max(ceil(row_count / _ROWS_PER_TASK), get_shuffle_partitions(spark))


def _explode_positions(preferences: DataFrame) -> DataFrame:
    """Explode each row into one row per `position` from 1 to `depth`."""
    depth, start = col("depth"), col("start")
    block_starts = sequence(
        lit(1).cast("bigint"), depth, lit(_BLOCK_SIZE).cast("bigint")
    )
    return (
        preferences.withColumn("start", explode(block_starts))
        .withColumn(
            "position", explode(sequence(start, least(start + _BLOCK_SIZE - 1, depth)))
        )
        .drop("start", "depth")
    )


QUERIES = (recommend_films,)
