"""Test the audits and reports on a small dataset against hand-computed expected rows."""

import hashlib
from datetime import date, datetime

import pytest

from filmloom.audits.doubts import find_parse_warnings
from filmloom.audits.formats import pattern_coverage
from filmloom.cli import find_queries
from filmloom.session import create_small_df
from tests.support import (
    assert_same_rows,
    infobox,
    listing,
    numbered_records,
    numbered_rows,
    rating_rows,
    collect_sorted_rows,
    write_tables,
)

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
JULY_1996 = date(1996, 7, 14)
MAY_1950 = date(1950, 5, 1)
TEXTS_SCHEMA = "record_no int, box_office string, budget string, release_date string, running_time string"

# Films 1 to 3 match across both sources. Film 1 has three catalog rows under two IDs, and a longer
# IMDb ID collides with its own when truncated. Film 4 is flagged as adult, film 5 has no catalog
# row, and films 6 and 7 have no infobox.
RECORDS = [
    infobox(1, {"year": 1996}),
    infobox(
        2,
        {
            "Budget": ["$12", "million"],
            "Running time": "1 hour",
            "Language": ["Common"],
        },
    ),
    infobox(
        3,
        {"Box office": "$1 billion", "Release date": 1950, "Budget": None},
        ("Language",),
    ),
    infobox(4, {"Running time": "1.5 hours"}),
    infobox(5),
    infobox(1, {"imdb_link": "/title/tt00000019/"}),
    infobox(8, {"No. of episodes": 3}),
    "[]",
]
CATALOG_ROWS = [
    listing(
        1, genres="""[{'id': 1, 'name': 'Drama'}, {'name': "Dor's \\", 'code': 'a"'}]"""
    ),
    listing(1, title="Again"),
    listing(
        1, id="11", genres="[{'id': 1, 'name': 'Drama'}, {'id': 1, 'name': 'Drama'}]"
    ),
    listing(2, budget="0", title="", genres="[{'id': 1,'name': 'Drama'}]"),
    listing(
        3,
        release_date="1950-05-01",
        genres="[]",
        belongs_to_collection="{'id': 07, 'name': ''}",
    ),
    listing(4, adult="True"),
    listing(6, genres=None),
    listing(7, imdb_id="tt7", genres=None),
    listing(9, budget="soon"),
]
RATINGS = [
    *[(user_id, 1, 3.0 if user_id < 10 else 4.0, 0) for user_id in range(20)],
    *[(1, 2, 5.0, 86_399)] * 19,
    (1, 2, 3.25, 253_402_300_800),
    (None, 2, 5.0, None),
    *[(1, 6, 1.0, -1)] * 2,
    (None, 99, float("nan"), 0),
    (2, None, 1.0, 0),
]

# Maps each query name to (filter condition, selected columns, expected rows).
EXPECTED = {
    "stage_row_counts": (
        "true",
        "stage row_count",
        [
            ("infobox_records", 8),
            ("film_records", 6),
            ("distinct_films", 5),
            ("catalog_rows", 9),
            ("non_adult_rows", 8),
            ("typed_rows", 7),
            ("matched_rows", 5),
            ("without_date_conflicts", 5),
            ("rating_rows", 45),
            ("countable_ratings", 42),
            ("rated_films", 3),
        ],
    ),
    "unmatched_films": (
        "true",
        "source_name source_no reason",
        [
            ("infobox", 4, "catalog_row_dropped"),
            ("infobox", 5, "absent"),
            ("catalog", 7, "absent"),
            ("catalog", 8, "unusual_id"),
        ],
    ),
    "repeated_films": ("true", "*", [("tt0000001", 3, 2, 40, 20)]),
    "cut_id_collisions": (
        "true",
        "*",
        [("tt0000001", ["tt0000001", "tt00000019"], "tt0000001", 1)],
    ),
    "orphan_ratings": (
        "true",
        "*",
        [(None, "no_id", 1, 1), (6, "no_infobox", 2, 1), (99, "not_in_catalog", 1, 0)],
    ),
    "replace_loss_check": (
        "true",
        "*",
        [
            ("infobox", 1, 5, 6, 1, 0, "replace"),
            ("infobox", 2, 6, 0, 0, 6, "append"),
            ("catalog", 1, 6, 2, 1, 5, "merge"),
            ("catalog", 2, 7, 1, 0, 6, "merge"),
        ],
    ),
    "profile_infobox_keys": (
        "key_name IN ('Budget', 'Release date', 'No. of episodes')",
        "*",
        [
            ("Budget", 7, 5, 1, 1, 0, 1, 1),
            ("Release date", 7, 6, 0, 0, 1, 1, 1),
            ("No. of episodes", 1, 0, 0, 0, 1, 7, 7),
        ],
    ),
    "non_string_values": (
        "true",
        "*",
        [
            (2, "Budget", "list", 2, "$12 million"),
            (3, "Release date", "other", None, None),
        ],
    ),
    "unmatched_texts": (
        "true",
        "*",
        [(2, "running_time", "1 hour"), (4, "running_time", "1.5 hours")],
    ),
    "doubtful_parses": (
        "true",
        "*",
        [(4, "running_time", "decimal_hours", "1.5 hours")],
    ),
    "format_coverage": (
        "field_name IN ('budget', 'running_time')",
        "*",
        [("budget", 4, 4, 4, 1.0, True), ("running_time", 5, 3, 5, 0.6, False)],
    ),
    "format_drift": (
        "field_name = 'budget'",
        "*",
        [(1, "budget", 6, 6, True, None, 0), (2, "budget", 4, 0, False, "$9.9a", 2)],
    ),
    "film_rating_summary": (
        "true",
        "kaggle_id title rating_count mean_rating median_rating liked_share",
        [
            (1, "Film 1", 20, 3.5, 3.5, 0.5),
            (2, None, 19, 5.0, 5.0, 1.0),
            (3, "Film 3", 0, None, None, None),
            (11, "Film 1", 0, None, None, None),
        ],
    ),
    "top_films_per_genre": ("true", "*", [("Drama", 1, 1, "Film 1", 20, 3.5)]),
    "credit_track_records": (
        "credit = 'starring'",
        "person film_count first_release total_revenue rating_count mean_rating",
        [
            ("Star 1", 2, JULY_1996, 200_000, 20, 3.5),
            ("Star 2", 1, JULY_1996, 200_000, 19, 5.0),
            ("Star 3", 1, MAY_1950, 300_000, 0, None),
        ],
    ),
    "yearly_film_economics": (
        "true",
        "*",
        [(1950, 1, 1, 0, 1e6, 300_000, 0.3), (1996, 3, 3, 1, 14e6, 400_000, 0.1)],
    ),
    "choose_source_precedence": (
        "field_name IN ('title', 'budget', 'companies')",
        "*",
        [
            ("title", 4, 1, 0, 0, "infobox"),
            ("budget", 3, 1, 1, 0, "catalog"),
            ("companies", 0, 0, 5, 0, "catalog"),
        ],
    ),
    "resolve_competing_fields": (
        "row_no IN (2, 4)",
        "row_no title title_source budget budget_source",
        [
            (2, "Film 1", "infobox", 1e6, "catalog"),
            (4, "Film 2", "infobox", 12e6, "infobox"),
        ],
    ),
    "catalog_change_history": (
        "id = 3",
        "version_no upload_no changed_columns valid_from valid_to is_current",
        [
            (1, None, [], None, JANUARY, False),
            (
                2,
                1,
                ["belongs_to_collection", "genres", "release_date"],
                JANUARY,
                None,
                True,
            ),
        ],
    ),
    "catalog_quality_drift": (
        "fault = 'no_imdb_id'",
        "upload_no fault_count upload_share base_share worse",
        [(1, 1, 1 / 3, 0.0, False), (2, 9, 0.9, 0.0, True)],
    ),
    "check_file_headers": (
        "true",
        "file_no missing_columns unknown_columns accepted reordered",
        [
            (1, [], ["x", "x"], True, True),
            (2, ["rating"], ["Rating"], False, False),
            (3, ["userId", "movieId", "rating", "timestamp"], [], False, False),
        ],
    ),
    "movies_all_columns": (
        "row_no IN (1, 4)",
        "row_no budget budget_wiki running_time extra_keys",
        [(1, 1e6, 2e6, 100, ["year"]), (4, 12e6, 12e6, 60, [])],
    ),
    "rating_times": (
        "movie_id IN (2, 6) AND rating < 5",
        "rated_at",
        [(None,), *[(datetime(1969, 12, 31, 23, 59, 59),)] * 2],
    ),
    "language_counts": (
        "true",
        "*",
        [
            ("catalog", "string", ["co"], 5),
            ("infobox", "string", ["Common"], 3),
            ("infobox", "list", ["Common"], 1),
            ("infobox", "none", None, 1),
        ],
    ),
    "profile_columns": (
        "column_name IN ('rating', 'user_id', 'title', 'budget')",
        "column_name type_name null_count filled_count",
        [
            ("rating", "double", 1, 44),
            ("user_id", "bigint", 2, 43),
            ("title", "string", 1, 6),
            ("budget", "bigint", 0, 7),
        ],
    ),
    "compare_amounts": (
        "true",
        "*",
        [
            ("runtime", 10, 9, 4),
            ("runtime", 6, 9, 1),
            ("budget", 0, 0, 4),
            ("budget", 1, 0, 1),
            ("revenue", 0, 0, 4),
        ],
    ),
    "normalize_catalog_lists": (
        "column_name != 'production_companies'",
        "*",
        [
            (1, "genres", 1, "1", "Drama", 2),
            (1, "genres", 2, 'a"', "Dor's \\", 1),
            (2, "genres", 0, None, None, None),
            (3, "belongs_to_collection", 1, "07", "", 1),
            (11, "genres", 1, "1", "Drama", 2),
            (11, "genres", 2, "1", "Drama", 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    unsupported_budgets = [
        f'{{"Budget": "{text}"}}' for text in ("$12M", "$7M", "$1.5M", "$2.25bn")
    ]
    infobox_uploads = [(1, infobox(film_id)) for film_id in range(1, 7)] + [
        (2, text) for text in unsupported_budgets
    ]
    catalog_uploads = [
        (1, listing(3, title="Draft")),
        (1, listing(3)),
        (1, listing(20, imdb_id=None)),
    ]
    catalog_uploads += [*[(2, listing(3, imdb_id=None))] * 9, (2, listing(3))]
    headers = [
        '\nx,"movieId",userId,rating,timestamp,x\n1',
        "userId,movieId,Rating,timestamp",
        "",
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        infoboxes=numbered_records(RECORDS),
        film_catalog=numbered_rows(CATALOG_ROWS),
        film_ratings=rating_rows(RATINGS),
        infobox_uploads=[
            {"record_no": record_no, "upload_no": upload_no, "record_json": text}
            for record_no, (upload_no, text) in enumerate(infobox_uploads)
        ],
        catalog_uploads=numbered_rows(
            [row | {"upload_no": upload_no} for upload_no, row in catalog_uploads]
        ),
        upload_log=[
            {"upload_no": 1, "received_at": JANUARY},
            {"upload_no": 2, "received_at": FEBRUARY},
        ],
        rating_files=[
            {"file_no": file_no, "file_text": text}
            for file_no, text in enumerate(headers, 1)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    condition, columns, expected_rows = EXPECTED[name]
    result_df = find_queries()[name](spark, example_dir)
    assert_same_rows(
        result_df.filter(condition).select(*columns.split()).collect(), expected_rows
    )


def test_key_drift_flags_shift_only_above_10_percentage_points(spark, tmp_path):
    base_records = ['{"a": 1, "b": 1, "old": null}'] * 3 + ["{}"] * 7
    upload_records = ['{"a": 1, "b": 1}'] * 8 + ['{"b": 1, "A": 1}'] + ["3"] * 11
    tables = {
        "infoboxes": numbered_records(base_records),
        "infobox_uploads": numbered_records(upload_records, upload_no=1),
    }
    drift_df = find_queries()["key_drift"](spark, write_tables(tmp_path, **tables))
    assert collect_sorted_rows(
        drift_df, "key_name", "base_share", "upload_share", "drift"
    ) == [
        ("A", 0.0, 0.05, "new"),
        ("a", 0.3, 0.4, "stable"),
        ("b", 0.3, 0.45, "shifted"),
        ("old", 0.3, 0.0, "gone"),
    ]


def test_pattern_coverage_requires_match_rate_above_95_percent(spark):
    rows = [
        (0, "lost", "lost", None, None),
        *[(1, "$1,000", "$1,000", None, None)] * 19,
    ]
    texts_df = create_small_df(
        spark, [*rows, (2, None, "$1.234.567", None, None)], TEXTS_SCHEMA
    )
    assert collect_sorted_rows(pattern_coverage(texts_df).drop("known_share")) == [
        ("box_office", 20, 19, 19, False),
        ("budget", 21, 20, 19, True),
        ("release_date", 0, 0, 0, False),
        ("running_time", 0, 0, 0, False),
    ]


def test_head_uses_infobox_order_and_sample_uses_hash_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        infoboxes=numbered_records([infobox(film_id) for film_id in range(8, 0, -1)]),
        film_catalog=numbered_rows([listing(film_id) for film_id in (*range(1, 9), 7)]),
    )
    head_df, sample_df = (
        find_queries()[name](spark, data_dir)
        for name in ("head_matches", "sample_matches")
    )
    assert collect_sorted_rows(head_df, "place", "row_no") == [
        (1, 8),
        (2, 7),
        (3, 9),
        (4, 6),
        (5, 5),
    ]
    expected_row_nos = sorted(
        range(1, 10), key=lambda row_no: hashlib.md5(b"42:%d" % row_no).hexdigest()
    )[:5]
    assert [row_no for (row_no,) in collect_sorted_rows(sample_df, "row_no")] == sorted(
        expected_row_nos
    )


def test_parse_warnings_apply_only_to_match_selected_by_parser(spark):
    cases = {
        ("box_office", "$1,234,567 million"): "digits_lost",
        ("box_office", "$1,234 Million"): "scale_lost",
        ("box_office", "HK$3 million"): "other_dollars",
        ("box_office", "$2 million (HK$15 million)"): None,
        ("budget", "[1] $250.000 (est.)"): "dot_for_thousands",
        ("budget", "$1.250 million"): None,
        ("release_date", "US: July 4, 1996"): "day_lost",
        ("release_date", "14 July 1996"): "day_lost",
        ("release_date", "1996-07-04"): "day_lost",
        ("release_date", "1 July 1996"): None,
        ("release_date", "January 1, 1996"): None,
        ("release_date", "July 14, 1996; August 4, 1996"): None,
        ("running_time", "approx. 1.5 hours"): "decimal_hours",
        ("running_time", "1 hour, 30 minutes"): "minutes_lost",
        ("running_time", "90 minutes (1.5 hours)"): None,
    }
    fields = ("box_office", "budget", "release_date", "running_time")
    rows = [
        (0, *(text if name == field else None for name in fields))
        for field, text in cases
    ]
    actual_warnings = collect_sorted_rows(
        find_parse_warnings(create_small_df(spark, rows, TEXTS_SCHEMA)),
        "field_name",
        "raw_text",
        "doubt",
    )
    assert actual_warnings == sorted(
        (*case, warning) for case, warning in cases.items() if warning
    )
