"""Tests for exactly-once ingestion of uploads into tables."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from filmloom.errors import SchemaError, TableWriteError, UploadOrderError
from filmloom.jobs.catalog_uploads import CurrentCatalog
from filmloom.jobs.incremental import FilmTables, incremental_refresh
from filmloom.jobs.rating_uploads import LatestRatings, RatingCounts, RawRatings
from filmloom.operators.records import parse_records
from filmloom.sources.ledger import CommitLog
from filmloom.sources.stores import ParquetStore
from filmloom.sources.tables import read_table
from filmloom.statements import load_statement
from tests.support import (
    assert_matches_sql,
    infobox,
    listing,
    numbered_records,
    numbered_rows,
    physical_plan,
    rating_rows,
    collect_sorted_rows,
    table,
)

RATING_TABLES = ("film_ratings", "rating_uploads")
CATALOG_TABLES = ("film_catalog", "catalog_uploads")

TABLES = ("log", "state", "revised")


def upload(uploads_df, upload_no):
    return uploads_df.filter(col("upload_no") == upload_no)


def run_ingest_step(store, upload_no, stop=False):
    """Append to one table, overwrite another and update a third in a single transaction."""
    row_df = store.spark.range(upload_no, upload_no + 1, numPartitions=1)
    with store.step() as step:
        step.notes["taken"] = [*step.notes.get("taken", []), upload_no]
        step.append("log", row_df)
        step.replace("state", row_df)
        stale_df = step.take_out("revised", store.spark.range(100), row_df)
        step.append("revised", stale_df.union(row_df).agg(F.sum("id").alias("id")))
        if stop:
            raise InterruptedError


def read_store_state(store):
    return store.notes()["taken"], *(
        [row[0] for row in collect_sorted_rows(store.read(name))] for name in TABLES
    )


def test_interrupted_step_leaves_store_unchanged(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    run_ingest_step(store, 1)
    with pytest.raises(InterruptedError):
        run_ingest_step(store, 9, stop=True)
    assert read_store_state(store) == ([1], [1], [1], [1])

    for upload_no in (2, 3):
        run_ingest_step(store, upload_no)
    assert read_store_state(store) == ([1, 2, 3], [1, 2, 3], [3], [6])


def test_commit_recovers_from_repeated_interruptions(spark, tmp_path, monkeypatch):
    store = ParquetStore(spark, str(tmp_path))
    original_move = CommitLog._move
    interrupted_paths = set()
    run_ingest_step(store, 1)

    def move_and_interrupt_once(commit_log, source, target):
        original_move(commit_log, source, target)
        if source not in interrupted_paths:
            interrupted_paths.add(source)
            raise InterruptedError

    monkeypatch.setattr(CommitLog, "_move", move_and_interrupt_once)
    with pytest.raises(InterruptedError):
        run_ingest_step(store, 2)
    while (tmp_path / "_pending.json").exists():
        with pytest.raises(InterruptedError), store.step():
            pass
    assert len(interrupted_paths) > 7 and read_store_state(store) == (
        [1, 2],
        [1, 2],
        [2],
        [3],
    )


def test_step_fails_on_concurrent_write_conflict(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    with pytest.raises(TableWriteError, match="another job"), store.step() as step:
        step.append("numbers", spark.range(5))
        store.append("numbers", spark.range(3))
    assert store.read("numbers").count() == 3


def test_step_fails_when_removed_rows_are_not_rewritten(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(3))
    with pytest.raises(ValueError, match="numbers"), store.step() as step:
        step.take_out("numbers", spark.range(1), spark.range(0))
    assert store.read("numbers").count() == 3


@pytest.mark.parametrize(
    ("kind", "sources", "result"),
    [
        (RatingCounts, RATING_TABLES, "merge_rating_counts"),
        (
            partial(LatestRatings, steps_per_compaction=3),
            RATING_TABLES,
            "upsert_latest_ratings",
        ),
        (CurrentCatalog, CATALOG_TABLES, "upsert_catalog"),
    ],
)
def test_overlapping_batches_apply_each_upload_exactly_once(
    spark, odd_dir, tmp_path, kind, sources, result
):
    initial_df, uploads_df = (read_table(spark, odd_dir, name) for name in sources)
    applied_uploads = []
    for max_upload_no in (1, 1, 2, 5, 7):
        target = kind(spark, str(tmp_path))
        target.load(initial_df)
        applied_uploads.append(
            target.apply(uploads_df.filter(col("upload_no") <= max_upload_no))
        )
    assert applied_uploads == [[1], [], [2], [3, 4, 5], [6, 7]]
    actual_df = (
        target.latest()
        if isinstance(target, LatestRatings)
        else target.tables.read(target.NAME)
    )
    assert_matches_sql(actual_df, load_statement(result), odd_dir)


def test_incremental_refresh_resumes_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write = ParquetStore.write_files

    def write_until_last_table(store, table_name, *args):
        if store.exists(table_name) and table_name == "movies_w_ratings":
            raise InterruptedError
        original_write(store, table_name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetStore, "write_files", write_until_last_table)
        incremental_refresh(spark, odd_dir, str(tmp_path))
    resumed_df = incremental_refresh(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, load_statement("incremental_refresh"), odd_dir)


def test_catalog_enforces_upload_order_and_quarantines_invalid_rows(spark, odd_dir):
    target = CurrentCatalog(spark)
    uploads_df = read_table(spark, odd_dir, "catalog_uploads")
    with pytest.raises(UploadOrderError, match="first load"):
        target.apply(uploads_df)
    target.load(read_table(spark, odd_dir, "film_catalog").limit(0))
    target.apply(uploads_df.filter("upload_no > 3"))
    with pytest.raises(UploadOrderError, match="upload 3 comes after upload 7"):
        target.apply(upload(uploads_df, 3))
    assert collect_sorted_rows(
        target.tables.read("catalog_quarantine"), "upload_no", "reason"
    ) == [
        (4, "budget unreadable"),
        (4, "id missing"),
        (7, "adult unreadable"),
    ]


def test_rating_uploads_with_schema_mismatch_are_rejected(spark, odd_dir):
    target = RawRatings(spark)
    uploads_df = read_table(spark, odd_dir, "rating_uploads")
    initial_df = read_table(spark, odd_dir, "film_ratings")
    target.load(initial_df)
    for mismatched_df in (
        uploads_df.drop("rating"),
        uploads_df.withColumn("channel", lit("web")),
        uploads_df.withColumn("rating", lit("4")),
    ):
        with pytest.raises(SchemaError):
            target.apply(mismatched_df)
    assert target.tables.read("ratings_raw").count() == initial_df.count()


def test_relative_target_path_is_resolved_to_absolute_uri(spark):
    assert LatestRatings(spark, "somewhere").tables.root.startswith("file:/")


def test_latest_ratings_are_append_only_and_read_without_shuffle(
    spark, odd_dir, tmp_path, settings
):
    target = LatestRatings(spark, str(tmp_path), buckets=5)
    target.load(read_table(spark, odd_dir, "film_ratings"))
    initial_files = set(tmp_path.glob("rating_versions/*.parquet"))
    settings({"spark.sql.shuffle.partitions": "3"})
    target.apply(
        table(spark, "rating_uploads", rating_rows([(1, 1, 4.0, 5)] * 2, upload_no=1))
    )

    (new_file,) = set(tmp_path.glob("rating_versions/*.parquet")) ^ initial_files
    assert len(initial_files) == 5 and pq.read_metadata(new_file).num_rows == 1
    plan = physical_plan(target.latest())
    assert "Exchange" not in plan and "Bucketed: true" in plan


def test_small_upload_rewrites_only_affected_files(spark, tmp_path, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "20"})
    film_ids = range(1, 301)
    film_tables = FilmTables(spark, str(tmp_path))
    film_tables.load(
        parse_records(
            table(spark, "infoboxes", numbered_records([*map(infobox, film_ids[:200])]))
        ),
        table(spark, "film_catalog", numbered_rows(list(map(listing, film_ids)))),
        table(
            spark,
            "film_ratings",
            rating_rows([(1, film_id, 4.0, 5) for film_id in film_ids]),
        ),
    )
    late_infobox = numbered_records([infobox(250)], upload_no=1)
    film_tables.apply(
        parse_records(table(spark, "infobox_uploads", late_infobox)),
        table(spark, "catalog_uploads", []),
        table(spark, "rating_uploads", rating_rows([(2, 7, 4.0, 5)] * 9, upload_no=1)),
    )
    for name in (
        "movies",
        "ratings",
        "movies_w_ratings",
        "infobox_films",
        "waiting_rows",
    ):
        rows_written = sum(
            pq.read_metadata(f).num_rows for f in tmp_path.glob(f"{name}/step-1-*")
        )
        assert 0 < rows_written <= 21, name
    rating_counts = dict(
        collect_sorted_rows(
            film_tables.tables.read("movies_w_ratings"), "kaggle_id", "`rating_4.0`"
        )
    )
    assert rating_counts == dict.fromkeys(film_ids[:200], 1) | {7: 10, 250: 1}
    row_counts = [
        film_tables.tables.read(name).count()
        for name in ("movies_w_ratings", "waiting_rows")
    ]
    assert row_counts == [201, 99]
