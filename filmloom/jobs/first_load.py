"""One-time initial load of `movies`, excluding false matches, and unaggregated `ratings_raw`."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from filmloom.errors import TableExistsError
from filmloom.jobs.refresh import Sources
from filmloom.plans.movies import (
    RECONCILED_FIELDS,
    attach_counts_to_stored,
    clean_and_join_sources,
    drop_date_conflicts,
    reconcile_movies,
)
from filmloom.session import create_scratch_dir
from filmloom.sources.stores import ParquetStore, Store


def first_load(sources: Sources, target: Store) -> None:
    """Atomically create `movies` and append the unmodified ratings to `ratings_raw`.

    A failed or interrupted run changes neither table and is safe to retry. Raises TableExistsError
    if `movies` already exists, because loading again would duplicate every rating.
    """
    with target.step() as step:
        target.refuse_existing("movies")
        ratings = sources.ratings
        fields = ["release_date", *RECONCILED_FIELDS]
        joined = clean_and_join_sources(sources.records, sources.catalog, fields)
        step.replace("movies", reconcile_movies(drop_date_conflicts(joined)))
        step.append("ratings_raw", ratings)


def first_load_with_raw_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the initial load and return each stored film with its `raw_ratings` count.

    The load is attempted a second time, so the counts also show that a rerun is rejected.
    """
    sources = Sources.from_tables(spark, data_dir)
    store = ParquetStore(spark, target or create_scratch_dir(spark, "first-load"))
    first_load(sources, store)
    with suppress(TableExistsError):
        first_load(sources, store)
    counts = (
        store.read("ratings_raw")
        .groupBy("movie_id")
        .agg(count("*").alias("raw_ratings"))
    )
    return attach_counts_to_stored(store.read("movies"), counts)


QUERIES = (first_load_with_raw_ratings,)
