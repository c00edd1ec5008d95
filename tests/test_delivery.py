"""Tests for ingesting directories of untrusted files and refreshing the tables from them."""

import json
import random

import pytest
from pyspark.sql.functions import regexp_extract

from filmloom.jobs import delivery
from filmloom.plans.ratings import to_half_step_columns
from filmloom.sources.stores import ParquetStore
from filmloom.sources.tables import CATALOG_COLUMNS
from filmloom.statements import load_statement
from tests import plain_readers as plain
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_tables,
)

INFOBOX, CATALOG, RATINGS = (
    plain.texts_in_order(build_edge_case_tables()[name])
    for name in ("infobox_files", "catalog_files", "rating_files")
)


@pytest.fixture
def target(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "target"))


def with_file_index(df):
    """Replace the path in the `file` column with the file's index among the saved texts."""
    return df.withColumn("file", regexp_extract("file", r"(\d{3})\.txt", 1).cast("int"))


def parse_each_file(parser, texts):
    return [(index, *row) for index, text in enumerate(texts) for row in parser(text)]


def test_json_reader_explodes_arrays_and_isolates_malformed_files(spark, tmp_path):
    elements_df = delivery.read_infobox_files(
        spark, plain.save_files(tmp_path / "in", INFOBOX)
    )
    rows = sorted(with_file_index(elements_df).collect(), key=lambda row: row[:2])
    actual = [
        (*row[:3], row.record_json and json.loads(row.record_json)) for row in rows
    ]
    assert actual == parse_each_file(plain.infobox_elements, INFOBOX)
    for row, (*_, record) in zip(rows, actual, strict=True):
        assert row.key_names == (None if record is None else sorted(record))
        assert row.title == (record or {}).get("title")


def test_catalog_reader_maps_columns_using_each_file_header(tmp_path, target):
    records_df = delivery.read_catalog_files(
        plain.save_files(tmp_path / "in", CATALOG), target
    )
    assert_same_rows(
        with_file_index(records_df).collect(),
        parse_each_file(plain.csv_records, CATALOG),
    )
    all_missing_reason = "lacks " + ", ".join(CATALOG_COLUMNS)
    assert collect_sorted_rows(with_file_index(target.read("rejected_files"))) == [
        (4, "lacks id"),
        (5, "lacks adult"),
        (8, all_missing_reason),
        (9, all_missing_reason),
    ]


def test_malformed_ratings_are_quarantined_with_raw_text(tmp_path, target):
    records_df = delivery.read_rating_files(
        plain.save_files(tmp_path / "in", RATINGS), target
    )
    assert_same_rows(
        with_file_index(records_df).collect(),
        parse_each_file(plain.rating_records, RATINGS),
    )
    assert collect_sorted_rows(
        with_file_index(target.read("rejected_records")).filter("file = 1")
    ) == [
        (1, 3, "long", "1,1,4.0,5,"),
        (1, 4, "bad_value", "userId,movieId,rating,timestamp"),
        (1, 6, "bad_value", '1,1,"3,5",5'),
    ]


@pytest.fixture(params=[1500, 10**8])
def any_splits(request, settings, without_broadcasts):
    settings({"spark.sql.files.maxPartitionBytes": request.param})
    settings({"spark.sql.files.openCostInBytes": "0"})


def test_refresh_updates_tables_and_reconciles_row_counts(tmp_path, target):
    sources = {"infobox": INFOBOX, "catalog": CATALOG, "ratings": RATINGS}
    input_dirs = [
        plain.save_files(tmp_path / name, texts) for name, texts in sources.items()
    ]
    report = {
        row[:2]: row[2]
        for row in delivery.refresh_from_delivery(*input_dirs, target).collect()
    }

    parsed_tables = plain.parse_input_files(**sources)
    stored_df = to_half_step_columns(target.read("movies_w_ratings"))
    assert_matches_sql(
        stored_df,
        load_statement("movies_with_ratings"),
        write_tables(tmp_path, **parsed_tables),
    )
    for source, name in (("infobox", "infoboxes"), ("ratings", "film_ratings")):
        assert report["rows_read", source] - report["rows_rejected", source] == len(
            parsed_tables[name]
        )
    assert report["rows_read", "catalog"] == len(parsed_tables["film_catalog"])
    assert (
        report["rows_rejected", "catalog"] == target.read("catalog_quarantine").count()
    )
    assert report["rows_written", "movies"] == stored_df.count()
    assert [report["files_rejected", source] for source in sources] == [5, 4, 3]
    assert target.read("rejected_files").count() == 12


def test_refresh_handles_empty_input_directories(tmp_path, target):
    empty_dir = plain.save_files(tmp_path / "in", [])
    report_df = delivery.refresh_from_delivery(empty_dir, empty_dir, empty_dir, target)
    assert {row["count"] for row in report_df.collect()} == {0}
    assert target.read("movies").isEmpty()
