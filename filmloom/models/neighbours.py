"""Item-item similarity: find each film's nearest neighbours by shared fans (users who liked both).

Films are hash-partitioned into blocks, and each block is compared with all films in one task. A
user's list of liked films is shuffled once to every block that contains one of them. The task
counts co-occurrences as it streams the lists and emits only counts that can reach the threshold.

The cost is the sum of the squared list lengths. Skew is handled without sampling or truncation:

- A popular film is salted into pieces across several blocks, and the partial counts are summed.
- A long list is split into parts, so row size does not grow with the number of films.
- Neighbours share at least k fans, so at least one is not among the k - 1 most active users. Those
  users need no lists and are added to the counts afterwards, so an account that likes everything
  costs little.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from filmloom.operators.aggregates import top_per_group
from filmloom.operators.joins import Salting, salted_join
from filmloom.plans.movies import distinct_films
from filmloom.plans.queries import match_sources
from filmloom.session import materialize, get_shuffle_partitions
from filmloom.sources.tables import read_table

LIKED_RATINGS = (4.0, 5.0)


def top_similar_films(
    likes: DataFrame,
    n: int = 10,
    min_shared: int = 5,
    piece_fans: int = 50_000,
    part_films: int = 1024,
) -> DataFrame:
    """Return each film's `n` nearest neighbours, given (`user_id`, `movie_id`) likes.

    The output has `movie_id`, `place`, `similar_id`, `shared_fans` and `similarity`, the cosine
    similarity of the two fan sets. Neighbours share at least `min_shared` fans, and ties are broken
    by the smaller id. Duplicate rows count once, and rows with nulls are dropped. `piece_fans` and
    `part_films` set the split sizes for popular films and long lists, and do not affect the result.
    """
    likes = materialize(likes.select("user_id", "movie_id").dropna().distinct())
    users = materialize(
        likes.groupBy("user_id").agg(count("*").alias("films")).filter(col("films") > 1)
    )
    top_users = users.orderBy(desc("films"), "user_id").take(max(min_shared - 1, 0))
    is_top_user = col("user_id").isin([user.user_id for user in top_users])
    top_user_ids = collect_list(when(is_top_user, col("user_id")))
    films = materialize(
        likes.groupBy("movie_id")
        .agg(count("*").alias("fans"), top_user_ids.alias("keen"))
        .filter(col("fans") >= min_shared)
    )
    eligible_likes = salted_join(
        likes, users.filter(~is_top_user), ["user_id"], spread_by="movie_id"
    )
    film_salting = Salting.measure(likes, "movie_id")
    eligible_likes = salted_join(
        eligible_likes, films, ["movie_id"], spread_by="user_id", salting=film_salting
    )
    counts = materialize(
        shared_fans(
            _assign_blocks_and_parts(eligible_likes, min_shared, piece_fans, part_films)
        )
    )

    candidates = salted_join(
        salted_join(counts, films, ["movie_id"], spread_by="similar_id"),
        films.toDF("similar_id", "similar_fans", "similar_keen"),
        ["similar_id"],
        spread_by="movie_id",
        salting=Salting.measure(counts, "similar_id"),
    )
    shared = col("shared_fans")
    candidates = candidates.withColumn(
        "shared_fans", shared + size(array_intersect("keen", "similar_keen"))
    ).filter(shared >= min_shared)
    sort_keys = [*_similarity_sort_keys(shared, col("similar_fans")), "similar_id"]
    similarity = shared / sqrt(col("fans").cast("double") * col("similar_fans"))
    return top_per_group(candidates, ["movie_id"], sort_keys, n).select(
        "movie_id", "place", "similar_id", "shared_fans", similarity.alias("similarity")
    )


def shared_fans(blocked_likes: DataFrame) -> DataFrame:
    """Count `shared_fans` per (`movie_id`, `similar_id`), dropping block counts below `needed`."""
    user_lists = blocked_likes.groupBy("user_id", "part").agg(
        collect_list("movie_id").alias("liked")
    )
    user_blocks = (
        blocked_likes.groupBy("user_id", "part", "parts", "block")
        .agg(collect_list(struct("movie_id", "needed")).alias("own"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    return (
        user_blocks.join(user_lists, ["user_id", "part"])
        .repartitionById(get_shuffle_partitions(blocked_likes.sparkSession), "block")
        .select("block", "liked", inline("own"))
        .withColumn("similar_id", explode("liked"))
        .filter(col("similar_id") != col("movie_id"))
        .groupBy("block", "movie_id", "needed", "similar_id")
        .count()
        .filter(col("count") >= col("needed"))
        .groupBy("movie_id", "similar_id")
        .agg(F.sum("count").alias("shared_fans"))
    )


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reconciled film's ten nearest neighbours by the users who rated it 4 to 5."""
    films = distinct_films(match_sources(spark, data_dir, fields=()))
    titles = materialize(films.select(col("kaggle_id").alias("movie_id"), "title"))
    ratings = read_table(spark, data_dir, "film_ratings")
    high_ratings = ratings.filter(col("rating").between(*LIKED_RATINGS)).select(
        "user_id", "movie_id"
    )
    likes = salted_join(
        high_ratings.distinct(),
        titles,
        ["movie_id"],
        "left_semi",
        spread_by="user_id",
        salting=Salting.measure(high_ratings, "movie_id"),
    )
    neighbours = materialize(
        top_similar_films(likes).withColumnRenamed("movie_id", "kaggle_id")
    )
    titles = titles.toDF("similar_id", "similar_title")
    return salted_join(
        neighbours, titles, ["similar_id"], spread_by="kaggle_id"
    ).select(
        "kaggle_id", "place", "similar_id", "similar_title", "shared_fans", "similarity"
    )


def _assign_blocks_and_parts(
    likes: DataFrame, min_shared: int, piece_fans: int, part_films: int
) -> DataFrame:
    """Assign each like a `block` by salted film id and a `part` of the user's list."""
    num_pieces = ceil(col("fans") / piece_fans)
    num_parts = ceil(col("films") / part_films)
    salt = pmod(xxhash64("user_id"), num_pieces)
    block = pmod(
        F.hash("movie_id") + salt, lit(get_shuffle_partitions(likes.sparkSession))
    )
    min_count = when(num_pieces == 1, min_shared - size("keen")).otherwise(1)
    return materialize(
        likes.select(
            "user_id",
            "movie_id",
            block.cast("int").alias("block"),
            min_count.alias("needed"),
            pmod(xxhash64("movie_id"), num_parts).alias("part"),
            num_parts.alias("parts"),
        )
    )


def _similarity_sort_keys(shared: Column, fans: Column) -> list[Column]:
    """Return descending sort keys for shared^2 / fans, which ranks a film's neighbours by cosine.

    Uses decimals because floating-point rounding would break exact ties. The fractional part has
    25 digits, enough to distinguish any two fractions with 12-digit denominators.
    """
    shared = shared.cast("decimal(12, 0)")
    fans = fans.cast("decimal(12, 0)")
    fraction = (shared * shared % fans).cast("decimal(24, 12)") / fans
    return [call_function("div", shared * shared, fans).desc(), fraction.desc()]


QUERIES = (similar_films,)
