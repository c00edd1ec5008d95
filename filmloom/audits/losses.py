"""Audit where the pipeline drops, merges or duplicates films and ratings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from filmloom.functions.casts import is_number
from filmloom.operators.joins import Salting, salted_join
from filmloom.operators.profiling import count_rows
from filmloom.operators.records import parse_records
from filmloom.plans import catalog, infoboxes, movies, queries, ratings
from filmloom.plans.queries import read_catalog, read_history, read_records
from filmloom.sources.tables import read_table


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the refresh."""
    is_film = col("is_film")
    row_count = col("rows")
    records_per_id_df = (
        read_records(spark, data_dir)
        .groupBy(
            (infoboxes.classify_record() == "film").alias("is_film"),
            infoboxes.extract_imdb_id(),
        )
        .agg(count("*").alias("rows"))
    )
    is_valid_rating = isnotnull("movie_id") & is_number(col("rating"))
    ratings_per_film_df = (
        read_table(spark, data_dir, "film_ratings")
        .groupBy("movie_id")
        .agg(
            count("*").alias("rating_rows"),
            count_if(is_valid_rating & isnotnull("user_id")).alias("countable_ratings"),
            bool_or(is_valid_rating).alias("rated_films"),
        )
        .drop("movie_id")
    )
    count_dfs = [
        count_rows(
            records_per_id_df,
            infobox_records=row_count,
            film_records=when(is_film, row_count),
            distinct_films=is_film,
        ),
        count_rows(
            read_table(spark, data_dir, "film_catalog"),
            catalog_rows=lit(True),
            non_adult_rows=catalog.is_non_adult(),
            typed_rows=catalog.is_non_adult() & catalog.is_castable(),
        ),
        count_rows(
            queries.match_sources(spark, data_dir, ["release_date"]),
            matched_rows=lit(True),
            without_date_conflicts=~movies.has_date_conflict().eqNullSafe(True),
        ),
        count_rows(
            ratings_per_film_df,
            **{name: col(name) for name in ratings_per_film_df.columns},
        ),
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the films in each source that have no match in the other, with the reason."""
    films_df = infoboxes.clean_infoboxes(read_records(spark, data_dir), ["title"])
    raw_catalog_df = read_table(spark, data_dir, "film_catalog")
    catalog_df = catalog.clean_catalog(raw_catalog_df)

    catalog_ids_df = (
        raw_catalog_df.select("imdb_id", lit(False).alias("kept"))
        .dropna()
        .unionByName(catalog_df.select("imdb_id", lit(True).alias("kept")))
        .groupBy(col("imdb_id").alias("listed_id"))
        .agg(bool_or("kept").alias("kept"))
    )
    unmatched_infobox_df = (
        films_df.join(catalog_ids_df, equal_null("imdb_id", "listed_id"), "left")
        .filter(~col("kept").eqNullSafe(True))
        .withColumn(
            "reason", when(isnull("kept"), "absent").otherwise("catalog_row_dropped")
        )
    )
    is_standard_id = col("imdb_id").rlike(rf"\A{infoboxes.IMDB_ID_PATTERN}\z")
    unmatched_catalog_df = salted_join(
        catalog_df,
        films_df.select("imdb_id"),
        ["imdb_id"],
        "left_anti",
        spread_by="row_no",
        null_safe=True,
    ).withColumn("reason", when(is_standard_id, "absent").otherwise("unusual_id"))

    def build_report(df: DataFrame, source: str, row_no_col: str) -> DataFrame:
        source_cols = lit(source).alias("source_name"), col(row_no_col).alias(
            "source_no"
        )
        return df.select(*source_cols, "imdb_id", "title", "reason")

    return build_report(unmatched_infobox_df, "infobox", "record_no").union(
        build_report(unmatched_catalog_df, "catalog", "row_no")
    )


def repeated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """List films with multiple result rows, with rating totals before and after deduplication."""
    match_counts_df = (
        queries.match_sources(spark, data_dir, fields=())
        .groupBy("imdb_id", col("id").alias("movie_id"))
        .agg(count("*").alias("rows"))
    )
    rating_totals_df = (
        queries.rating_counts(spark, data_dir)
        .fillna(0)
        .select("movie_id", ratings.total_count().alias("ratings"))
    )
    catalog_ids_df = read_catalog(spark, data_dir).select(col("id").alias("movie_id"))
    salting = Salting.measure(catalog_ids_df, "movie_id")
    return (
        salted_join(
            match_counts_df,
            rating_totals_df,
            ["movie_id"],
            "left",
            spread_by="imdb_id",
            salting=salting,
        )
        .fillna(0, subset="ratings")
        .groupBy("imdb_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("movie_id").alias("id_count"),
            F.sum(col("rows") * col("ratings")).alias("ratings_shown"),
            F.sum("ratings").alias("ratings_once"),
        )
        .filter(col("row_count") > 1)
    )


def cut_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IMDb id collisions, where truncating ids to seven digits merges different films."""
    full_id_counts_df = (
        infoboxes.film_records(read_records(spark, data_dir))
        .groupBy(
            "imdb_id",
            infoboxes.extract_imdb_id(infoboxes.IMDB_ID_PATTERN + r"\d*").alias(
                "full_id"
            ),
        )
        .agg(F.min("record_no").alias("first"), count("*").alias("records"))
    )
    return (
        full_id_counts_df.groupBy("imdb_id")
        .agg(
            sort_array(collect_list("full_id")).alias("full_ids"),
            min_by("full_id", "first").alias("kept_full_id"),
            (F.sum("records") - min_by("records", "first")).alias("lost_records"),
        )
        .filter(array_size("full_ids") > 1)
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated films missing from the movies table, with the reason, rating and user counts."""
    matched_df = queries.match_sources(spark, data_dir, fields=())
    catalog_ids_df = (
        read_catalog(spark, data_dir)
        .select("id", lit(False).alias("matched"))
        .unionByName(matched_df.select("id", lit(True).alias("matched")))
        .groupBy(col("id").alias("movie_id"))
        .agg(bool_or("matched").alias("matched"))
    )
    # The distinct count shuffles by film and user first, which spreads hot keys across all tasks.
    rating_counts_df = (
        read_table(spark, data_dir, "film_ratings")
        .groupBy("movie_id")
        .agg(
            count("*").alias("row_count"), count_distinct("user_id").alias("user_count")
        )
    )
    reason = (
        when(isnull("movie_id"), "no_id")
        .when(isnull("matched"), "not_in_catalog")
        .otherwise("no_infobox")
    )
    return (
        rating_counts_df.join(catalog_ids_df, "movie_id", "left")
        .filter(~col("matched").eqNullSafe(True))
        .select("movie_id", reason.alias("reason"), "row_count", "user_count")
    )


def replace_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing films a full reload from each upload would drop; suggest a write mode."""
    records_df = parse_records(
        read_history(spark, data_dir, "infoboxes", "infobox_uploads")
    )
    catalog_df = read_history(spark, data_dir, "film_catalog", "catalog_uploads")
    sources = {
        "infobox": (infoboxes.film_records(records_df), "imdb_id", "infobox_uploads"),
        "catalog": (catalog.clean_catalog(catalog_df), "id", "catalog_uploads"),
    }
    overlap_dfs = [
        _id_overlap(
            films_df, id_col, read_table(spark, data_dir, uploads_table), source
        )
        for source, (films_df, id_col, uploads_table) in sources.items()
    ]
    cumulative_window = Window.partitionBy("source_name").orderBy(
        asc_nulls_first("upload_no")
    )
    known_ids, sent_ids, new_ids, lost_ids = map(
        col, ("known_ids", "sent_ids", "new_ids", "lost_ids")
    )
    write_mode = (
        when(lost_ids == 0, "replace")
        .when(new_ids == sent_ids, "append")
        .otherwise("merge")
    )
    return (
        reduce(DataFrame.unionByName, overlap_dfs)
        .withColumn("known_ids", F.sum(new_ids).over(cumulative_window) - new_ids)
        .withColumn("lost_ids", known_ids - (sent_ids - new_ids))
        .filter(isnotnull("upload_no"))
        .select(
            "source_name",
            "upload_no",
            known_ids,
            sent_ids,
            new_ids,
            lost_ids,
            write_mode.alias("advice"),
        )
    )


def _id_overlap(
    films_df: DataFrame, id_col: str, uploads_df: DataFrame, source: str
) -> DataFrame:
    """Count the distinct and first-seen ids per load, including uploads with no ids."""
    load_key = struct("upload_no")
    # Each id's set has one entry per load, regardless of how many rows share the id.
    loads_per_id_df = (
        films_df.dropna(subset=id_col)
        .groupBy(id_col)
        .agg(sort_array(collect_set(load_key)).alias("in"))
    )
    occurrences_df = loads_per_id_df.select(
        posexplode(col("in.upload_no")).alias("turn", "upload_no")
    )
    return (
        occurrences_df.unionByName(
            uploads_df.select("upload_no"), allowMissingColumns=True
        )
        .groupBy(lit(source).alias("source_name"), "upload_no")
        .agg(
            count("turn").alias("sent_ids"), count_if(col("turn") == 0).alias("new_ids")
        )
    )


QUERIES = (
    stage_row_counts,
    unmatched_films,
    repeated_films,
    cut_id_collisions,
    orphan_ratings,
    replace_loss_check,
)
