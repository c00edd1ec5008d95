"""Operators for record DataFrames, whose `record` column holds one JSON object per row.

Rows whose text is not a valid JSON object are retained with a null record.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    concat,
    count_if,
    create_map,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_filter,
    map_keys,
    to_variant_object,
    transform,
    transform_keys,
    try_element_at,
    when,
)

from filmloom.functions.arrays import collection_literal
from filmloom.functions.cells import (
    RECORD_TYPE,
    cell,
    first_present,
    has_any_key,
    is_array,
    is_filled,
    is_string,
)
from filmloom.functions.generators import pushdown_barrier
from filmloom.functions.names import deduplicate_column_names, quote
from filmloom.operators.aggregates import collect_pivot_values
from filmloom.operators.columns import expand_array_to_columns

RECORD_COL = "record"

Synonyms = Mapping[str, Sequence[str]]

_SOURCE_KEY = "source_key"

# Randomly generated so that it cannot collide with the input text.
_MARKER = f"m{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json(df: DataFrame, col: str, type_name: str, output_col: str) -> DataFrame:
    """Replace a JSON column with its parsed map or array; null unless it is valid JSON of that type."""
    # Spark ignores content after the first value. The sentinel verifies that exactly one precedes it.
    is_array_type = type_name.startswith("array")
    sentinel = f'["{_MARKER}"]' if is_array_type else f'{{"{_MARKER}":0}}'
    wrapped = concat(lit(f'{{"{_MARKER}":['), col, lit(f",{sentinel}]}}"))
    parsed = from_json(
        wrapped, f"{_MARKER} array<{type_name}>, fault string", _STRICT_JSON_OPTIONS
    )
    value, next_value = (get(f"_json.{_MARKER}", index) for index in (0, 1))
    parsed_marker = get(next_value if is_array_type else map_keys(next_value), 0).cast(
        "string"
    )
    is_valid = (parsed_marker == _MARKER) & isnull("_json.fault")
    return df.withColumn("_json", pushdown_barrier(parsed)).select(
        *(quote(name) for name in df.columns if name != col),
        when(is_valid, value).alias(output_col),
    )


def parse_records(df: DataFrame, col: str = "record_json") -> DataFrame:
    """Parse a JSON string column into the `record` column."""
    return parse_json(df, col, RECORD_TYPE, RECORD_COL)


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Filter records by which keys are present, regardless of their values."""
    condition = has_any_key(RECORD_COL, *any_of) if any_of else isnotnull(RECORD_COL)
    for key in all_of:
        condition &= has_any_key(RECORD_COL, key)
    if none_of:
        condition &= ~has_any_key(RECORD_COL, *none_of)
    return records.filter(condition)


def set_key(records: DataFrame, key: str, value: Column) -> DataFrame:
    """Set `key` to a scalar value in every record. SQL null is stored as JSON null."""
    variant_value = coalesce(value.cast("variant"), F.parse_json(lit("null")))
    return records.withColumn(
        RECORD_COL, _with_entry(F.col(RECORD_COL), key, variant_value)
    )


def nest_keys_as_map(
    records: DataFrame, keys: Sequence[str], output_key: str
) -> DataFrame:
    """Move the entries for `keys` into a nested object under `output_key`.

    Records that contain none of the keys are unchanged.
    """
    keys_to_nest = collection_literal(keys, "array<string>")
    nested_entries = map_filter(
        RECORD_COL, lambda key, _: array_contains(keys_to_nest, key)
    )
    other_entries = map_filter(
        RECORD_COL, lambda key, _: ~array_contains(keys_to_nest, key)
    )
    updated_record = _with_entry(
        other_entries, output_key, to_variant_object(nested_entries)
    )
    has_match = arrays_overlap(map_keys(RECORD_COL), keys_to_nest)
    return records.withColumn(
        RECORD_COL, when(has_match, updated_record).otherwise(F.col(RECORD_COL))
    )


def get_candidate_keys(key: str, synonyms: Synonyms) -> tuple[str, ...]:
    """Return the source keys for `key` in priority order: its synonyms, then the key itself."""
    return (*synonyms.get(key, ()), key)


def drop_redundant_synonyms(records: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Keep only the highest-priority key that each record has from each synonym group."""
    synonym_groups = [get_candidate_keys(target, synonyms) for target in synonyms]
    higher_priority_keys = collection_literal(
        {
            key: group[:index]
            for group in synonym_groups
            for index, key in enumerate(group)
        },
        "map<string,array<string>>",
    )

    def is_highest_priority(key: Column, _: Column) -> Column:
        is_superseded = arrays_overlap(
            try_element_at(higher_priority_keys, key), map_keys(RECORD_COL)
        )
        return ~coalesce(is_superseded, lit(False))

    return records.withColumn(RECORD_COL, map_filter(RECORD_COL, is_highest_priority))


def canonical_key(key: Column, synonyms: Synonyms) -> Column:
    """Return the canonical name of `key`, or `key` itself if it is not a synonym."""
    targets = {
        source: target for target, sources in synonyms.items() for source in sources
    }
    return coalesce(
        try_element_at(collection_literal(targets, "map<string,string>"), key), key
    )


def merge_synonym_keys(records: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Rename synonyms to their canonical key, keeping only the highest-priority key's value."""
    renamed = transform_keys(RECORD_COL, lambda key, _: canonical_key(key, synonyms))
    return drop_redundant_synonyms(records, synonyms).withColumn(RECORD_COL, renamed)


def with_key_values(
    records: DataFrame, column_to_key: Mapping[str, str], synonyms: Synonyms
) -> DataFrame:
    """Add a column with the value of each record key in `column_to_key`.

    Equivalent to merging synonyms first, but avoids rebuilding the records.
    """
    # Use a single transform over the candidate keys. One lookup per key would generate a method too
    # large for the JVM to compile, and run ten times slower.
    synonym_groups = collection_literal(
        [get_candidate_keys(key, synonyms) for key in column_to_key.values()],
        "array<array<string>>",
    )
    values = transform(synonym_groups, lambda group: first_present(RECORD_COL, group))
    return expand_array_to_columns(records, values, list(column_to_key))


def explode_keys(records: DataFrame) -> DataFrame:
    """Explode each record into one row per key, replacing it with `key_name` and `cell` columns."""
    # With a plain explode, Spark would infer a filter that evaluates the record expression again.
    entries = records.select("*", explode_outer(RECORD_COL).alias("key_name", "cell"))
    return entries.filter(isnotnull("key_name")).drop(RECORD_COL)


def profile_keys(records: DataFrame, order_by: str) -> DataFrame:
    """Return each key's record count, counts by value type, and first occurrence by `order_by`."""
    value = F.col("cell")
    type_counts = {
        "string_count": count_if(is_string(value)),
        "list_count": count_if(is_array(value)),
        "null_count": count_if(is_variant_null(value)),
    }
    return (
        explode_keys(records)
        .groupBy("key_name")
        .agg(
            F.count("*").alias("present_count"),
            *(count.alias(name) for name, count in type_counts.items()),
            (F.count("*") - sum(type_counts.values())).alias("other_count"),
            F.min(order_by).alias(f"first_{order_by}"),
        )
    )


def collect_distinct_keys(records: DataFrame, order_by: str) -> list[str]:
    """Collect the distinct keys of all records, ordered by first occurrence and then by name."""
    first_occurrences = (
        explode_keys(records).groupBy("key_name").agg(F.min(order_by).alias("first"))
    )
    return collect_pivot_values(
        first_occurrences, "key_name", order_by=["first", "key_name"]
    )


def records_to_table(
    records: DataFrame, keys: Sequence[str], reserved: Sequence[str] = ()
) -> DataFrame:
    """Flatten the record into one variant column per key; missing keys and JSON nulls become null.

    Names that collide case-insensitively with another column or a reserved name get a suffix.
    The original key is stored in the column metadata, which `get_key_column_mapping` reads.
    """
    passthrough_cols = records.drop(RECORD_COL).columns
    key_cols = [
        cell(RECORD_COL, key).alias(name, metadata={_SOURCE_KEY: key})
        for key, name in deduplicate_column_names(
            keys, taken=[*passthrough_cols, *reserved]
        ).items()
    ]
    non_null_entries = map_filter(RECORD_COL, lambda _, value: is_filled(value))
    return records.withColumn(RECORD_COL, non_null_entries).select(
        *passthrough_cols, *key_cols
    )


def get_key_column_mapping(df: DataFrame) -> dict[str, str]:
    """Map source keys to column names, in column order, for the output of `records_to_table`."""
    return {
        field.metadata[_SOURCE_KEY]: field.name
        for field in df.schema
        if _SOURCE_KEY in field.metadata
    }


def _with_entry(record: Column, key: str, value: Column) -> Column:
    other_entries = map_filter(record, lambda name, _: name != key)
    return map_concat(other_entries, create_map(lit(key), value))
