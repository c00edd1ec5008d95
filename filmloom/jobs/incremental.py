"""Incrementally update the result tables of a full refresh from uploads of new rows only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
)

from filmloom.jobs.rating_uploads import RawRatings
from filmloom.jobs.refresh import (
    FILM_TABLES,
    Sources,
    as_stored,
    build_film_tables,
    replace_film_tables,
)
from filmloom.jobs.uploads import UploadTarget
from filmloom.operators.joins import Salting, join_on_keys
from filmloom.operators.records import parse_records
from filmloom.plans.catalog import clean_catalog, get_quarantined_rows
from filmloom.plans.infoboxes import clean_infoboxes
from filmloom.plans.movies import (
    MOVIE_COLUMNS,
    RECONCILED_FIELDS,
    attach_counts_to_stored,
    join_sources,
    reconcile_movies,
    waiting_rows,
)
from filmloom.plans.queries import read_records
from filmloom.plans.ratings import (
    STORED_KEY_COL,
    sum_ratings_tables,
    to_half_step_columns,
    build_ratings_table,
)
from filmloom.session import run_in_parallel, create_small_df
from filmloom.sources.csv_files import scan_csv
from filmloom.sources.json_files import scan_json_records
from filmloom.sources.rating_files import scan_ratings
from filmloom.sources.stores import ParquetStore, Step
from filmloom.sources.tables import CATALOG_COLUMNS, read_table, table_schema


class FilmTables(UploadTarget):
    """Maintains `movies`, `ratings` and `movies_w_ratings` from infobox, catalog and rating data.

    The tables are initialized by a full refresh or by `load`. After each upload they match a full
    refresh over all data received, except that no additional infobox keys are pruned. Earlier
    source rows are never reparsed or recounted, and only files that contain a film from the upload
    are rewritten.
    """

    NAME = FILM_TABLES
    ORDER_MATTERS = True

    def _load(
        self, step: Step, records: DataFrame, catalog: DataFrame, ratings: DataFrame
    ) -> None:
        sources = Sources(lambda: records, lambda: catalog, lambda: ratings)
        replace_film_tables(
            step, build_film_tables(self.tables.spark, sources, prune=False)
        )

    def _take_in(
        self, step: Step, records: DataFrame, catalog: DataFrame, ratings: DataFrame
    ) -> None:
        spark, catalog = self.tables.spark, as_stored(catalog)
        movies, counts, _ = run_in_parallel(
            spark,
            lambda: _add_movies(step, records, clean_catalog(catalog)),
            lambda: step.hold(build_ratings_table(ratings)),
            lambda: step.append("catalog_quarantine", get_quarantined_rows(catalog)),
        )
        if set(counts.columns) <= set(step.before("ratings", counts).columns):
            run_in_parallel(
                spark,
                lambda: _update_rating_counts(step, counts),
                lambda: _update_movies_with_ratings(step, movies, counts),
            )
        else:
            _add_rating_columns(step, movies, counts)


def add_upload_files(
    infobox_path: str | None,
    catalog_path: str | None,
    ratings_path: str | None,
    target: ParquetStore,
    *,
    upload_no: int | None = None,
    json_lines: bool = False,
) -> list[int]:
    """Apply uploads to the result tables and `ratings_raw`, and return the new upload numbers.

    Sources use the same formats as a full refresh; pass None for any that the upload lacks. If
    `upload_no` is omitted, it is read from each file's `upload_no=<number>` partition directory.
    Columns are validated first, all tables are updated atomically, and uploads that were already
    applied are skipped.
    """
    spark = target.spark

    def resolve_upload_no(path_col: str) -> Column:
        from_path = regexp_extract(path_col, r"/upload_no=(-?\d+)/", 1).try_cast(
            "bigint"
        )
        missing_error = raise_error(concat(path_col, lit(" has no upload number")))
        return coalesce(lit(upload_no).cast("bigint"), from_path, missing_error).alias(
            "upload_no"
        )

    def load_records() -> DataFrame:
        if not infobox_path:
            return parse_records(
                create_small_df(spark, [], table_schema("infobox_uploads"))
            )
        records = scan_json_records(spark, infobox_path, json_lines)
        return records.select("*", resolve_upload_no("record_no.file"))

    def load_catalog() -> DataFrame:
        if not catalog_path:
            return create_small_df(spark, [], table_schema("catalog_uploads"))
        return scan_csv(spark, catalog_path, CATALOG_COLUMNS).select(
            "*", resolve_upload_no("row_no.file")
        )

    def load_ratings() -> DataFrame:
        if not ratings_path:
            return create_small_df(spark, [], table_schema("rating_uploads"))
        return scan_ratings(
            spark, ratings_path, resolve_upload_no("_metadata.file_path")
        )

    records, catalog, ratings = run_in_parallel(
        spark, load_records, load_catalog, load_ratings
    )
    with target.step() as step:
        ratings = step.hold(ratings)
        film_upload_nos = FilmTables(spark, target.root).apply_in(
            step, records, catalog, ratings
        )
        return sorted(
            {*film_upload_nos, *RawRatings(spark, target.root).apply_in(step, ratings)}
        )


def _add_movies(step: Step, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join new catalog rows to all films, and new films to previously unmatched catalog rows."""
    order_by = ["upload_no", "record_no"]
    cleaned = clean_infoboxes(records, RECONCILED_FIELDS, order_by, prune=False)
    incoming_films = step.hold(cleaned.drop(*order_by))
    imdb_ids = incoming_films.select("imdb_id")
    existing_films, pending_rows = run_in_parallel(
        records.sparkSession,
        lambda: step.hold(
            step.look_up(
                "infobox_films", imdb_ids.union(catalog[["imdb_id"]]), incoming_films
            )
        ),
        lambda: step.take_out("waiting_rows", imdb_ids, catalog),
    )
    new_films = join_on_keys(
        incoming_films, existing_films, ["imdb_id"], "left_anti", null_safe=True
    )
    films = existing_films.unionByName(step.append("infobox_films", new_films))
    catalog_rows = catalog.unionByName(pending_rows)
    salting = Salting.measure(catalog_rows, "imdb_id")
    movies, _ = run_in_parallel(
        records.sparkSession,
        lambda: step.append(
            "movies", reconcile_movies(join_sources(films, catalog_rows, salting))
        ),
        lambda: step.append("waiting_rows", waiting_rows(films, catalog_rows, salting)),
    )
    return movies


def _update_rating_counts(step: Step, counts: DataFrame) -> None:
    existing_counts = step.take_out("ratings", counts.select(STORED_KEY_COL), counts)
    step.append("ratings", sum_ratings_tables(existing_counts, counts))


def _update_movies_with_ratings(
    step: Step, added_movies: DataFrame, counts: DataFrame
) -> None:
    """Upsert `movies_w_ratings` for new movies and for existing movies with new ratings."""
    rated_ids = counts.select(col(STORED_KEY_COL).alias("kaggle_id"))
    stale_movies = step.take_out("movies_w_ratings", rated_ids, added_movies).select(
        *MOVIE_COLUMNS
    )
    movies = added_movies.unionByName(stale_movies)
    existing_counts = step.look_up(
        "ratings", movies.select(col("kaggle_id").alias(STORED_KEY_COL)), counts
    )
    movies_with_counts = attach_counts_to_stored(
        movies, sum_ratings_tables(existing_counts, counts)
    )
    step.append("movies_w_ratings", movies_with_counts)


def _add_rating_columns(step: Step, added_movies: DataFrame, counts: DataFrame) -> None:
    """Rewrite `ratings` and `movies_w_ratings`: a new rating value needs a column in every file."""
    counts = step.replace(
        "ratings", sum_ratings_tables(step.before("ratings", counts), counts)
    )
    movies = step.before("movies", added_movies).unionByName(added_movies)
    step.replace("movies_w_ratings", attach_counts_to_stored(movies, counts))


def incremental_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all landed uploads to the result tables and return `movies_w_ratings`."""
    initial = Sources.from_tables(spark, data_dir)
    uploads = [
        read_records(spark, data_dir, "infobox_uploads"),
        read_table(spark, data_dir, "catalog_uploads"),
        read_table(spark, data_dir, "rating_uploads"),
    ]
    film_tables = FilmTables(spark, target)
    film_tables.backfill([initial.records, initial.catalog, initial.ratings], uploads)
    return to_half_step_columns(film_tables.tables.read("movies_w_ratings"))


QUERIES = (incremental_refresh,)
