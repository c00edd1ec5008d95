"""Clean crawled Wikipedia infobox records into one typed row per film."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when

from filmloom.functions.cells import as_list, as_string, cell, has_any_key, is_filled
from filmloom.functions.generators import build_struct
from filmloom.functions.text import first_match
from filmloom.operators.aggregates import collect_pivot_values, dedupe_keep_first
from filmloom.operators.columns import (
    is_below_null_threshold,
    map_columns,
    prune_sparse_columns,
)
from filmloom.operators.normalize import (
    normalize_dates,
    normalize_durations,
    normalize_money,
)
from filmloom.operators.records import (
    RECORD_COL,
    explode_keys,
    filter_by_keys,
    nest_keys_as_map,
    merge_synonym_keys,
    set_key,
    with_key_values,
)
from filmloom.session import materialize

logger = logging.getLogger(__name__)

# A film record has a director and an IMDb link, but no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Matches the IMDb id in a link. Ids longer than seven digits are truncated.
IMDB_ID_PATTERN = r"tt\d{7}"

# Keys that hold the title in another language or script.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)
ALTERNATE_TITLES_KEY = "alt_titles"

# Synonyms in priority order; the canonical key ranks last. Trailing spaces match the source data.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Mappings from output column name to source infobox key.
STRING_FIELDS = {"url": "url", "imdb_link": LINK_KEY, "title": "title"}
FREE_TEXT_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "languages": "Language",
    "companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
FIELDS = STRING_FIELDS | FREE_TEXT_FIELDS | LIST_FIELDS

# Budgets are parsed more leniently than box office figures.
MONEY_RULES = {
    "box_office": {"ignore_case": False, "citations": False},
    "budget": {"ignore_case": True, "citations": True},
}

_NORMALIZERS = {
    **{name: partial(normalize_money, **rules) for name, rules in MONEY_RULES.items()},
    "release_date": normalize_dates,
    "running_time": normalize_durations,
}

SOURCE_ORDER = ("record_no",)


def classify_record() -> Column:
    """Return `film` for a film record, otherwise the first applicable rejection reason."""
    return (
        when(isnull(RECORD_COL), "not_object")
        .when(~has_any_key(RECORD_COL, *DIRECTOR_KEYS), "no_director")
        .when(~has_any_key(RECORD_COL, LINK_KEY), "no_link")
        .when(has_any_key(RECORD_COL, SERIES_KEY), "series")
        .otherwise("film")
    )


def extract_imdb_id(pattern: str = IMDB_ID_PATTERN) -> Column:
    """Extract the IMDb id from the record's link, or null if there is no match."""
    return first_match(as_string(cell(RECORD_COL, LINK_KEY)), pattern)


def film_records(records: DataFrame) -> DataFrame:
    """Filter to film records and add an `imdb_id` column. Duplicates are preserved."""
    films = filter_by_keys(
        records, any_of=DIRECTOR_KEYS, all_of=[LINK_KEY], none_of=[SERIES_KEY]
    )
    return films.withColumn("imdb_id", extract_imdb_id())


def deduplicate_films(
    films: DataFrame, order_by: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Keep the earliest row per `imdb_id`. All rows with a null id are treated as one film."""
    return dedupe_keep_first(films, ["imdb_id"], order_by)


def with_raw_fields(records: DataFrame, fields: Collection[str] = FIELDS) -> DataFrame:
    """Add a raw variant column for each field, looked up by its key or any synonym."""
    return with_key_values(records, {name: FIELDS[name] for name in fields}, SYNONYMS)


def extract_raw_fields(
    records: DataFrame, fields: Collection[str] = FIELDS
) -> DataFrame:
    """Replace the record column with a raw variant column for each field."""
    return with_raw_fields(records, fields).drop(RECORD_COL)


def parse_fields(raw_df: DataFrame, fields: Collection[str] = FIELDS) -> DataFrame:
    """Parse raw fields into strings, arrays, dollar amounts, dates and durations in minutes."""
    parsed_df = map_columns(
        raw_df, [name for name in fields if name in STRING_FIELDS], as_string
    )
    parsed_df = map_columns(
        parsed_df, [name for name in fields if name in LIST_FIELDS], as_list
    )
    for name in fields:
        if name in _NORMALIZERS:
            parsed_df = _NORMALIZERS[name](parsed_df, name)
    return parsed_df


def nullify_sparse_fields(films: DataFrame, sparse_fields: Sequence[str]) -> DataFrame:
    """Set the sparse fields to null in every row and log their source keys."""
    if not sparse_fields:
        return films
    logger.warning(
        "infobox keys pruned as sparse: %s",
        ", ".join(FIELDS[name] for name in sparse_fields),
    )
    null_cols = {
        name: lit(None).cast(films.schema[name].dataType) for name in sparse_fields
    }
    return films.withColumns(null_cols)


def clean_infoboxes(
    records: DataFrame,
    fields: Collection[str] = FIELDS,
    order_by: Sequence[str] = SOURCE_ORDER,
    prune: bool = True,
) -> DataFrame:
    """Parse each film's earliest record into one typed row. Unparseable values become null.

    With `prune`, fields missing from at least 90% of films are set to null and logged. Measuring
    sparsity takes a full pass, so the films are materialized to avoid parsing them twice.
    """
    raw_df = deduplicate_films(
        extract_raw_fields(film_records(records), fields), order_by
    )
    if not (prune and fields):
        return parse_fields(raw_df, fields)
    presence_flags = build_struct(
        {name: when(is_filled(col(name)), True) for name in fields}
    )
    films = materialize(
        parse_fields(raw_df.withColumn("has_value", presence_flags), fields)
    )
    dense_fields = prune_sparse_columns(films.select("has_value.*")).columns
    return nullify_sparse_fields(
        films.drop("has_value"), [name for name in fields if name not in dense_fields]
    )


def nest_alternate_titles(records: DataFrame) -> DataFrame:
    """Nest each record's alternate titles in a map under `alt_titles`."""
    return nest_keys_as_map(records, ALTERNATE_TITLE_KEYS, ALTERNATE_TITLES_KEY)


def normalize_film_records(records: DataFrame) -> DataFrame:
    """Return each film's earliest full record with titles nested, synonyms merged and `imdb_id` set."""
    films = nest_alternate_titles(deduplicate_films(film_records(records)))
    return set_key(merge_synonym_keys(films, SYNONYMS), "imdb_id", col("imdb_id"))


def compute_key_density(films: DataFrame) -> DataFrame:
    """Count nulls per key in the output of `normalize_film_records`; `kept` flags the dense keys."""
    film_count = lit(films.count()).cast("bigint")
    null_count = film_count - count_if(is_filled(col("cell")))
    return (
        explode_keys(films)
        .groupBy("key_name")
        .agg(
            film_count.alias("film_count"),
            null_count.alias("null_count"),
            is_below_null_threshold(null_count, film_count).alias("kept"),
        )
    )


def get_retained_keys(density_df: DataFrame) -> list[str]:
    """Return the keys to retain as columns. Standard keys sort first, so they win name collisions."""
    is_nonstandard = ~col("key_name").isin("imdb_id", *FIELDS.values())
    return collect_pivot_values(
        density_df.filter("kept"), "key_name", order_by=[is_nonstandard, "key_name"]
    )
