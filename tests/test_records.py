"""Tests for parsing and cleaning semi-structured JSON records."""

import json

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import to_json

from filmloom.errors import TooManyColumnsError
from filmloom.functions.names import deduplicate_column_names
from filmloom.operators.records import (
    get_key_column_mapping,
    merge_synonym_keys,
    collect_distinct_keys,
    parse_records,
    records_to_table,
)
from filmloom.plans import infoboxes
from tests.support import infobox, numbered_records, collect_sorted_rows, table


def records(spark, *values):
    json_strings = [
        value if isinstance(value, str) else json.dumps(value) for value in values
    ]
    return parse_records(table(spark, "infoboxes", numbered_records(json_strings)))


def as_dicts(df):
    json_df = df.select("record_no", to_json("record"))
    return [text and json.loads(text) for _, text in collect_sorted_rows(json_df)]


def test_parses_only_complete_strict_json_objects(spark):
    # These invalid inputs are synthetic test data.
    invalid = [
        "",
        "[{}]",
        "null",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1}}',
        "{} x",
        '{"a',
    ]
    invalid += ['{"a": 1},"year":1999', "{},{}", '{},{}],"next":[{}', '{}]} {"a": 1}']
    valid = ' {"\\u0061": null, "A": ["x"]}\n'
    assert as_dicts(records(spark, valid, *invalid)) == [
        {"a": None, "A": ["x"]},
        *[None] * 13,
    ]


def test_identifies_films_by_key_presence(spark):
    df = records(
        spark,
        {"Director": None, "imdb_link": None},
        {"Directed by": "A", "imdb_link": "/title/tt12345678/"},
        {"Director": "A", "imdb_link": "x", "No. of episodes": None},
        {"Directed By": "A", "imdb_link": "x"},
        {"Director": "A"},
    )
    films_df = infoboxes.film_records(df)
    assert collect_sorted_rows(films_df, "record_no", "imdb_id") == [
        (1, None),
        (2, "tt1234567"),
    ]


def test_merge_keeps_highest_priority_synonym_even_if_null(spark):
    df = records(
        spark,
        {"Writer(s)": "C", "Story by": "B", "Written by": "A", "other": 1},
        {"Original release": "C", "Release Date": "B", "Released": "A"},
        {"Directed by": None, "Director": "A"},
    )
    assert as_dicts(merge_synonym_keys(df, infoboxes.SYNONYMS)) == [
        {"Writer(s)": "A", "other": 1},
        {"Release date": "A"},
        {"Director": None},
    ]


def test_nests_alternate_titles_in_one_map(spark):
    df = records(
        spark, {"French": "a", "Hangul": ["b"], "Polish": None, "x": 1}, {"x": 1}
    )
    assert as_dicts(infoboxes.nest_alternate_titles(df)) == [
        {"x": 1, "alt_titles": {"French": "a", "Hangul": ["b"], "Polish": None}},
        {"x": 1},
    ]


def test_keys_differing_only_in_case_map_to_separate_columns(spark):
    df = records(spark, {"b": "x", "a.b": None}, {"B": ["x"], "RECORD_NO": 1})
    wide_df = records_to_table(df, collect_distinct_keys(df, "record_no"))
    assert get_key_column_mapping(wide_df) == {
        "a.b": "a.b",
        "b": "b",
        "B": "B__2",
        "RECORD_NO": "RECORD_NO__2",
    }
    json_df = wide_df.select(
        "record_no", *(to_json(name) for name in ("`a.b`", "b", "B__2"))
    )
    assert collect_sorted_rows(json_df) == [
        (1, None, '"x"', None),
        (2, None, None, '["x"]'),
    ]


def test_raises_when_distinct_keys_exceed_pivot_limit(spark, settings):
    settings({"spark.sql.pivotMaxValues": "2"})
    with pytest.raises(TooManyColumnsError):
        collect_distinct_keys(records(spark, {"a": 1, "b": 1, "c": 1}), "record_no")


@examples(database=None)
@given(st.lists(st.text("aAß_2 ", max_size=5), unique=True))
def test_deduplicated_column_names_are_unique_ignoring_case(keys):
    names = [*deduplicate_column_names(keys, taken=["a"]).values(), "a"]
    assert len({name.casefold() for name in names}) == len(keys) + 1
    assert all(names)


def test_prunes_field_at_exactly_ninety_percent_null_after_deduplication(spark, caplog):
    film_fields = [
        {"Country": "X", "Based on": "Y"},
        {"Country": [], "Based on": None},
        *[{}] * 8,
    ]
    json_strings = [
        infobox(film_no, fields) for film_no, fields in enumerate(film_fields)
    ]
    duplicate_record = infobox(5, {"Based on": "Z"})
    films_df = infoboxes.clean_infoboxes(
        records(spark, *json_strings, duplicate_record), ["country", "based_on"]
    )
    assert collect_sorted_rows(
        films_df.dropna(subset="country"), "country", "based_on"
    ) == [
        ([], None),
        (["X"], None),
    ]
    assert caplog.messages == ["infobox keys pruned as sparse: Based on"]
