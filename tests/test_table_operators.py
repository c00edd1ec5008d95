"""Unit tests for the column, filter, cast, aggregate and profiling operators."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from filmloom.errors import SchemaError
from filmloom.operators import columns, filters, profiling
from filmloom.operators.aggregates import dedupe_keep_first, upsert
from filmloom.operators.normalize import cast_lenient, cast_strict
from filmloom.plans import ratings
from filmloom.session import create_small_df
from tests.support import rating_rows, collect_sorted_rows, table

NAN = float("nan")


@pytest.mark.parametrize(
    "change",
    [
        lambda df: columns.select_columns(df, ["A"]),
        lambda df: columns.drop_columns(df, ["A"]),
        lambda df: columns.rename_columns(df, {"A": "b"}),
        lambda df: columns.fill_nulls(df, 0, ["A"]),
    ],
)
def test_schema_error_names_missing_column(spark, change):
    with pytest.raises(SchemaError, match=r"lacks the column\(s\) A"):
        change(create_small_df(spark, [], "a int"))


def test_column_operators_support_dotted_and_swapped_names(spark):
    df = create_small_df(spark, [[1, None]], "id int, `0.5` int")
    prefixed_df = columns.prefix_columns(df, "n_", exclude=["id"])
    filled_df = columns.fill_nulls(prefixed_df, 0, ["n_0.5"])
    swapped_df = columns.rename_columns(filled_df, {"id": "n_0.5", "n_0.5": "id"})
    assert collect_sorted_rows(columns.select_columns(swapped_df, ["id", "n_0.5"])) == [
        (0, 1)
    ]


def test_fallback_replaces_only_sentinel_values(spark):
    df = create_small_df(spark, [[0, 7], [5, 7], [None, 7], [0, None]], "a int, b int")
    assert [
        row.a
        for row in columns.replace_sentinel_with_fallback(df, {"a": "b"}).collect()
    ] == [7, 5, None, None]


def test_filters_keep_rows_with_null_values(spark):
    rows = [[1, "a", "a"], [2, "a", "b"], [3, "", None], [4, None, None], [5, " ", " "]]
    df = create_small_df(spark, rows, "no int, x string, y string")
    assert collect_sorted_rows(filters.filter_mismatches(df, "x", "y"), "no") == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(
        filters.filter_out_of_domain(df, "x", ["a", ""]), "no"
    ) == [(4,), (5,)]
    assert collect_sorted_rows(filters.filter_blank(df, "x"), "no") == [(3,), (4,)]
    assert collect_sorted_rows(filters.drop_where(df, col("y") > ""), "no") == [
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {" +7 ": 7, "-007": -7},
            ["1.0", "1,500", "\t7", "7\n", str(2**63), "NA"],
        ),
        (
            "double",
            {"5.": 5, " -.5": -0.5, "1E2": 100},
            ["1d", "inf", "1e999", "0x1p3", "."],
        ),
        (
            "date",
            {" 0001-01-01 ": date.min},
            ["2001-2-3", "2001-02-30", "0000-01-01", "2001"],
        ),
    ],
)
def test_cast_lenient_returns_null_for_malformed_values(
    spark, kind, readable, unreadable
):
    rows = [[text, text] for text in [*readable, *unreadable]]
    raw_df = create_small_df(spark, rows, "a string, b string")
    assert dict(
        cast_lenient(raw_df, {"b": kind}).collect()
    ) == readable | dict.fromkeys(unreadable)


def test_cast_strict_rejects_malformed_values_but_allows_null_markers(spark):
    def cast_to_bigint(*values):
        df = create_small_df(spark, [[value] for value in values], "n string")
        return collect_sorted_rows(
            cast_strict(df, {"n": "bigint"}, source=lit("a.csv"))
        )

    assert cast_to_bigint("1", "N/A", None) == [(None,), (None,), (1,)]
    with pytest.raises(SparkRuntimeException, match="a.csv: column n holds 'four'"):
        cast_to_bigint("1", "four")


def test_dedupe_keeps_first_row_per_key_and_groups_null_keys(spark):
    df = create_small_df(
        spark, [[4, None], [2, "a"], [3, None], [1, "a"]], "no int, key string"
    )
    assert collect_sorted_rows(dedupe_keep_first(df, ["key"], ["no"])) == [
        (1, "a"),
        (3, None),
    ]


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark):
    target_df = create_small_df(
        spark, [["old", 1], ["old", 2]], "value string, key int"
    )
    updates_df = create_small_df(
        spark, [[None, 2], ["new", 3]], "value string, key int"
    )
    assert collect_sorted_rows(upsert(target_df, updates_df, ["key"])) == [
        (None, 2),
        ("new", 3),
        ("old", 1),
    ]


def test_ratings_tables_pivot_on_observed_values_and_can_be_summed(spark):
    def build_counts(*rows):
        df = table(spark, "film_ratings", rating_rows([(*row, 0) for row in rows]))
        return ratings.build_ratings_table(df)

    base_df = build_counts(
        (1, 1, 4.0), (1, 1, 4.0), (2, 1, 10.0), (None, 2, 4.0), (1, 3, NAN)
    )
    assert base_df.columns == ["movieId", "rating_4.0", "rating_10.0"]
    assert collect_sorted_rows(base_df) == [(1, 2, 1), (2, 0, None)]

    summed_df = ratings.sum_ratings_tables(
        base_df, build_counts((1, 2, 1e-5), (1, 2, 4.0))
    )
    assert summed_df.columns == [
        "movieId",
        "rating_0.00001",
        "rating_4.0",
        "rating_10.0",
    ]
    assert collect_sorted_rows(summed_df) == [(1, None, 2, 1), (2, 1, 1, None)]


def test_find_constant_columns_treats_null_as_distinct_value(spark):
    rows = [["x", None, "x", ["a", "b"]], ["x", None, None, ["b", "a"]]]
    df = create_small_df(spark, rows, "a string, b string, c string, d array<string>")
    is_constant = dict(profiling.find_constant_columns(df).collect())
    assert is_constant == {"a": True, "b": True, "c": False, "d": False}


def test_quartiles_are_interpolated(spark):
    df = create_small_df(spark, [[1.0], [2.0], [3.0], [4.0], [None], [NAN]], "x double")
    assert profiling.describe_numeric(df, "x").first() == pytest.approx(
        (4, 2.5, 1.2909944, 1, 1.75, 2.5, 3.25, 4)
    )


def test_histogram_centers_range_on_single_distinct_value(spark):
    df = create_small_df(spark, [[3.0], [3.0]], "x double")
    assert collect_sorted_rows(profiling.histogram(df, "x", bins=2)) == [
        (0, 2.5, 3.0, 0),
        (1, 3.0, 3.5, 2),
    ]


def test_value_counts_includes_nulls_when_dropna_is_false(spark):
    df = create_small_df(spark, [["b"], ["a"], [None], [None]], "x string")
    counts_df = profiling.value_counts(df, "x", dropna=False)
    assert collect_sorted_rows(counts_df, "place", "x", "row_count") == [
        (1, None, 2),
        (2, "a", 1),
        (3, "b", 1),
    ]
