"""Normalize the catalog's nested string columns into lookup and link tables.

An entry looks like {'id': 5, 'name': "Dor's Films"}: a name and either an id or a code, in any
order. The format is not JSON: strings use single or double quotes, and a backslash is a literal
character rather than an escape.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    lit,
    md5,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    to_json,
    when,
    zeroifnull,
)

from filmloom.functions.generators import explode_rows
from filmloom.operators.aggregates import dedupe_keep_first
from filmloom.operators.joins import salted_join
from filmloom.plans.queries import read_catalog
from filmloom.session import materialize, create_scratch_dir
from filmloom.sources.stores import ParquetStore, Store

# Maps each nested column to its lookup table. The link table has the same name prefixed `film_`.
LOOKUP_TABLES = {
    "genres": "genres",
    "production_companies": "companies",
    "production_countries": "countries",
    "spoken_languages": "languages",
    "belongs_to_collection": "collections",
}
SINGLE_ENTRY_COLUMN = "belongs_to_collection"

_QUOTED_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
_NAME_PATTERN = rf"'name': {_QUOTED_PATTERN}"
_KEY_PATTERN = rf"(?:'id': [0-9]++|'code': {_QUOTED_PATTERN})"
_ENTRY_PATTERN = (
    rf"\{{(?:{_NAME_PATTERN}, {_KEY_PATTERN}|{_KEY_PATTERN}, {_NAME_PATTERN})\}}"
)


def explode_list_entries(catalog: DataFrame) -> DataFrame:
    """Explode the nested columns of each film's first catalog row into one row per entry.

    Returns `id`, `column_name`, `place` (the 1-based position), `entry_key` and `entry_name`.
    An unparseable value yields a single row with `place` 0 and null entry fields.
    """
    films = catalog.select("id", "row_no", *LOOKUP_TABLES).dropna(subset="id")
    unpivoted = explode_rows(
        [{"column_name": name, "text": col(name)} for name in LOOKUP_TABLES]
    )
    text = col("text")
    is_parseable = when(
        col("column_name") == SINGLE_ENTRY_COLUMN, text.rlike(rf"\A{_ENTRY_PATTERN}\z")
    )
    is_parseable = is_parseable.otherwise(
        text.rlike(rf"\A\[{_ENTRY_PATTERN}(?:, {_ENTRY_PATTERN})*+\]\z")
    )
    entries = when(is_parseable, regexp_extract_all(text, lit(_ENTRY_PATTERN), 0))
    return (
        dedupe_keep_first(films, ["id"], ["row_no"])
        .select("id", unpivoted)
        .filter(text != "[]")
        .select("id", "column_name", posexplode_outer(entries).alias("before", "entry"))
        .select(
            "id",
            "column_name",
            zeroifnull(col("before") + 1).alias("place"),
            _extract_entry_field(rf"(?:{_NAME_PATTERN}, )?'(?:id|code)'").alias(
                "entry_key"
            ),
            _extract_entry_field(rf"(?:{_KEY_PATTERN}, )?'name'").alias("entry_name"),
        )
    )


def store_catalog_lists(catalog: DataFrame, target: Store) -> None:
    """Overwrite the five lookup tables, with a `film_count` per entry, and their link tables.

    The join key is `entry_id`, a hash of the entry's key and name that is stable across runs.
    """
    entry_id = when(col("place") > 0, md5(to_json(array("entry_key", "entry_name"))))
    entries = materialize(
        explode_list_entries(catalog).withColumn("entry_id", entry_id)
    )
    tables = {}
    for column_name, table in LOOKUP_TABLES.items():
        column_entries = entries.filter(col("column_name") == column_name)
        grouped = column_entries.filter("place > 0").groupBy(
            "entry_id", "entry_key", "entry_name"
        )
        tables[table] = grouped.agg(count_distinct("id").alias("film_count"))
        tables[f"film_{table}"] = column_entries.select("id", "place", "entry_id")
    target.replace_all(tables)


def normalize_catalog_lists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the lookup and link tables for genres, companies, etc., and return them joined."""
    store = ParquetStore(spark, target or create_scratch_dir(spark, "lists"))
    store_catalog_lists(read_catalog(spark, data_dir), store)

    def union_tables(prefix: str) -> DataFrame:
        column_tables = LOOKUP_TABLES.items()
        dfs = (
            store.read(prefix + t).withColumn("column_name", lit(c))
            for c, t in column_tables
        )
        return reduce(DataFrame.union, dfs)

    join_keys = ["column_name", "entry_id"]
    joined = salted_join(
        union_tables("film_"), union_tables(""), join_keys, "left", spread_by="id"
    )
    return joined.select(
        "id", "column_name", "place", "entry_key", "entry_name", "film_count"
    )


def _extract_entry_field(prefix_pattern: str) -> Column:
    """Extract the value that follows `prefix_pattern` at the start of `entry`, stripping quotes."""
    raw_value = regexp_extract(
        "entry", rf"\A\{{{prefix_pattern}: ([0-9]++|{_QUOTED_PATTERN})", 1
    )
    return regexp_replace(raw_value, r"""\A['"]|['"]\z""", "")


QUERIES = (normalize_catalog_lists,)
