"""Join infobox films to the catalog and reconcile overlapping fields by source precedence."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from filmloom.operators.aggregates import dedupe_keep_first
from filmloom.operators.columns import (
    fill_nulls,
    replace_sentinel_with_fallback,
    select_columns,
)
from filmloom.operators.filters import drop_where
from filmloom.operators.joins import (
    Salting,
    join_inner_suffixed,
    join_left_lookup,
    salted_join,
)
from filmloom.operators.normalize import nullify_missing_values
from filmloom.plans.catalog import clean_catalog
from filmloom.plans.infoboxes import FIELDS, clean_infoboxes
from filmloom.session import run_in_parallel

MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# Fields present in both sources, as (infobox column, catalog column) after the join. The catalog
# takes precedence, except that a zero amount means "unknown" and falls back to the infobox.
AMOUNT_COLUMN_PAIRS = {
    "runtime": ("running_time", "runtime"),
    "budget": ("budget_wiki", "budget_kaggle"),
    "revenue": ("box_office", "revenue"),
}
OVERLAPPING_FIELDS = {
    "title": ("title_wiki", "title_kaggle"),
    **AMOUNT_COLUMN_PAIRS,
    "release_date": ("release_date_wiki", "release_date_kaggle"),
    "language": ("languages", "original_language"),
    "companies": ("companies", "production_companies"),
}

# Subsets of the infobox fields: the amount fallbacks, those directly comparable with the catalog,
# and those needed for the movies table.
AMOUNT_FIELDS = ("running_time", "budget", "box_office")
COMPARED_FIELDS = ("title", "release_date", *AMOUNT_FIELDS)
RECONCILED_FIELDS = tuple(
    name
    for name in FIELDS
    if name not in ("title", "release_date", "languages", "companies")
)

_SHARED_COLUMNS = ("title", "budget", "release_date")
_OUTPUT_RENAMES = {
    "id": "kaggle_id",
    "title_kaggle": "title",
    "url": "wikipedia_url",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
}

# Date cutoffs for detecting mislinked remakes: a recent infobox that links to an old catalog film.
RECENT_AFTER = date(1996, 1, 1)
OLD_BEFORE = date(1965, 1, 1)


def join_sources(
    films: DataFrame,
    catalog: DataFrame,
    salting: Salting | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Inner join cleaned infoboxes and catalog rows on `imdb_id`; `row_no` identifies each result row.

    Title, budget and release date are suffixed with `_wiki` and `_kaggle`. With `null_safe`, the
    single infobox with a null id matches every catalog row with a null id.
    """
    suffixes = ("_wiki", "_kaggle")
    joined_df = join_inner_suffixed(
        films,
        catalog,
        "imdb_id",
        suffixes,
        spread_by="row_no",
        salting=salting,
        null_safe=null_safe,
    )
    # Keep the catalog column names consistent when `films` has only a subset of its fields.
    return joined_df.withColumnsRenamed(
        {name: name + suffixes[1] for name in _SHARED_COLUMNS}
    )


def clean_and_join_sources(
    records: DataFrame, raw_catalog: DataFrame, fields: Collection[str] = FIELDS
) -> DataFrame:
    """Clean both raw sources and apply `join_sources`, using the given infobox fields."""
    films, catalog, salting = run_in_parallel(
        records.sparkSession,
        lambda: clean_infoboxes(records, fields),
        lambda: clean_catalog(raw_catalog),
        lambda: build_imdb_id_salting(raw_catalog),
    )
    return join_sources(films, catalog, salting)


def waiting_rows(films: DataFrame, catalog: DataFrame, salting: Salting) -> DataFrame:
    """Return the catalog rows that have no matching film in `join_sources`."""
    return salted_join(
        catalog,
        films,
        ["imdb_id"],
        "left_anti",
        spread_by="row_no",
        salting=salting,
        null_safe=True,
    )


def has_date_conflict() -> Column:
    """Check whether a joined row matches a recent infobox to a much older catalog film."""
    return (col("release_date_wiki") > RECENT_AFTER) & (
        col("release_date_kaggle") < OLD_BEFORE
    )


def drop_date_conflicts(joined_df: DataFrame) -> DataFrame:
    """Drop rows with conflicting release dates. Rows with a null date are kept."""
    return drop_where(joined_df, has_date_conflict())


def reconcile(joined_df: DataFrame) -> DataFrame:
    """Derive MOVIE_COLUMNS from the joined rows, keeping the lower-precedence columns alongside.

    If only some infobox fields were joined, amount columns without a fallback column are dropped.
    """
    available_cols = joined_df.columns
    fallbacks = {
        catalog_col: infobox_col
        for infobox_col, catalog_col in AMOUNT_COLUMN_PAIRS.values()
        if infobox_col in available_cols
    }
    unresolved_cols = [
        catalog_col
        for _, catalog_col in AMOUNT_COLUMN_PAIRS.values()
        if catalog_col not in fallbacks
    ]
    return (
        replace_sentinel_with_fallback(joined_df, fallbacks)
        .drop(*unresolved_cols)
        .withColumnsRenamed(_OUTPUT_RENAMES)
    )


def reconcile_movies(joined_df: DataFrame) -> DataFrame:
    """Build the movies table, with one row of MOVIE_COLUMNS per joined row."""
    return select_columns(reconcile(joined_df), MOVIE_COLUMNS)


def build_imdb_id_salting(raw_catalog: DataFrame) -> Salting:
    """Detect hot `imdb_id` keys for salting, reading only that raw catalog column."""
    return Salting.measure(nullify_missing_values(raw_catalog, ["imdb_id"]), "imdb_id")


def build_kaggle_id_salting(raw_catalog: DataFrame) -> Salting:
    """Detect hot `kaggle_id` keys for salting, reading the raw `id` column instead of the join output."""
    ids = raw_catalog.select(col("id").try_cast("bigint").alias("kaggle_id"))
    return Salting.measure(ids, "kaggle_id")


def movies_with_ratings(
    joined_df: DataFrame, rating_counts: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Build the movies table with each film's rating counts, defaulting to 0.

    The first column of `rating_counts` must be the film id. Pass the result of
    `build_kaggle_id_salting` as `salting` to avoid evaluating `joined_df` twice.
    """
    movies = select_columns(reconcile(joined_df), ["row_no", *MOVIE_COLUMNS])
    return _attach_counts(movies, rating_counts, salting)


def attach_counts_to_stored(movies: DataFrame, rating_counts: DataFrame) -> DataFrame:
    """Join rating counts to a scan of a stored movies table, using row position as the row id."""
    movies_with_row_id = movies.withColumn("row_no", monotonically_increasing_id())
    return _attach_counts(
        movies_with_row_id, rating_counts, Salting.measure(movies, "kaggle_id")
    )


def distinct_films(joined_df: DataFrame) -> DataFrame:
    """Reconcile and deduplicate by `kaggle_id`, keeping the first catalog row to avoid double counting.

    Rows with a null `imdb_id` or `kaggle_id` are dropped.
    """
    films_with_ids = reconcile(joined_df).dropna(subset=["imdb_id", "kaggle_id"])
    return dedupe_keep_first(films_with_ids, ["kaggle_id"], ["row_no"])


def _attach_counts(
    movies: DataFrame, rating_counts: DataFrame, salting: Salting | None
) -> DataFrame:
    join_key, *count_cols = rating_counts.columns
    movies_with_counts = join_left_lookup(
        movies,
        rating_counts,
        "kaggle_id",
        join_key,
        spread_by="row_no",
        salting=salting,
    )
    return fill_nulls(movies_with_counts, 0, count_cols).drop("row_no")
