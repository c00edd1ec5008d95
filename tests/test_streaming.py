"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import re
from contextlib import ExitStack
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from filmloom import cli
from filmloom.plans.catalog import clean_catalog
from filmloom.sources.stores import Step
from filmloom.streaming import landing, target
from filmloom.streaming.films import MatchedUploads, NewFilms
from filmloom.streaming.ratings import (
    RatingsLoader,
    RunningCounts,
    DeduplicatedRatings,
    WeeklyRatings,
)
from filmloom.streaming.target import StreamSink, read_stream
from tests.support import (
    arrow_table,
    infobox,
    listing,
    numbered_records,
    numbered_rows,
    physical_plan,
    rating_rows,
    collect_sorted_rows,
    table,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(autouse=True)
def few_shuffle_tasks(settings, without_broadcasts):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def stream(spark, tmp_path):
    """Return a factory for Parquet file streams with one micro-batch per list of rows."""

    def create_stream(name, *batches):
        (tmp_path / name).mkdir()
        for index, rows in enumerate(batches):
            file = tmp_path / name / f"{index}.parquet"
            pq.write_table(arrow_table(name, rows), file)
            os.utime(file, (1000 + index, 1000 + index))
        return read_stream(spark, str(tmp_path / name), name, batch_bytes=1)

    return create_stream


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a runner that fails a job before and after writing its second batch, then completes it."""
    original_store = StreamSink._store

    def fail_before_write(job, batch_df, batch_id):
        if batch_id == 1:
            raise InterruptedError
        original_store(job, batch_df, batch_id)

    def fail_after_write(job, batch_df, batch_id):
        original_store(job, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    def run(make_job, start):
        for failing_store in (fail_before_write, fail_after_write):
            with monkeypatch.context() as patch:
                patch.setattr(StreamSink, "_store", failing_store)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    start(make_job()).awaitTermination()
        job = make_job()
        start(job).awaitTermination()
        return job

    return run


def upload_log(spark, received_times):
    rows = [
        {"upload_no": upload_no, "received_at": ts}
        for upload_no, ts in received_times.items()
    ]
    return lambda: table(spark, "upload_log", rows)


def test_loader_writes_exactly_once_and_preserves_source_duplicates(
    spark, tmp_path, root, run_with_stops
):
    (tmp_path / "in").mkdir()
    for i in range(4):
        lines = [
            "userId,movieId,rating,timestamp",
            f"{i},1,10.0,5",
            f"{i},1,10.0,5",
            ",,,",
        ]
        (tmp_path / "in" / f"{i}.csv").write_text("\n".join(lines))
    progress_reports = []

    def start(job):
        return job.start(str(tmp_path / "in"), batch_rows=1)

    job = run_with_stops(
        lambda: RatingsLoader(spark, root, on_progress=progress_reports.append), start
    )
    start(job).awaitTermination()
    assert collect_sorted_rows(job.tables.read("ratings_raw")) == [
        *[(None, None, None, None)] * 4,
        *((i // 2, 1, 10.0, 5) for i in range(8)),
    ]
    assert progress_reports == [(0, 3, 3), (1, 3, 6), (2, 3, 9), (3, 3, 12)]


def test_loader_fails_on_header_mismatch(spark, tmp_path, root):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "movieId,userId,rating,timestamp\n1,2,3.0,4\n"
    )
    (tmp_path / "in" / "b.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,3.0,4\n"
    )
    loader = RatingsLoader(spark, root)
    with pytest.raises(StreamingQueryException):
        loader.start(str(tmp_path / "in")).awaitTermination()
    assert not loader.tables.exists("ratings_raw")


def test_running_counts(spark, root, stream, run_with_stops, monkeypatch):
    monkeypatch.setattr(target, "BATCHES_PER_MERGE", 3)
    ratings_stream = stream(
        "film_ratings",
        rating_rows([(1, 1, 4.0, 900), (None, 2, 3.25, 0), (1, None, 4.0, 0)]),
        rating_rows([(1, 1, 4.0, 900), (1, 1, float("nan"), 0), (1, 3, 1.0, 0)]),
        rating_rows([(2, 1, 4.0, None), (2, 1, None, 0)]),
    )
    catalog_rows = numbered_rows(
        [listing(1, title="First"), listing(1), listing(3, adult="True")]
    )
    catalog_df = clean_catalog(table(spark, "film_catalog", catalog_rows))
    job = run_with_stops(
        lambda: RunningCounts(spark, root),
        lambda j: j.start(ratings_stream, catalog_df),
    )
    assert collect_sorted_rows(job.tables.read("rating_counts")) == [
        (1, 4.0, 3, "First"),
        (2, 3.25, 0, None),
        (3, 1.0, 1, None),
    ]
    assert len(job.tables.read("rating_counts").inputFiles()) == 1


def test_drops_duplicates_regardless_of_arrival_time(
    spark, root, stream, run_with_stops
):
    existing = (1, 1, 4.0, None)
    new = (1, 1, 4.0, 5)
    all_null = (None, None, None, None)
    # Nulls do not affect the hash, so this row collides with an existing one without being a duplicate.
    hash_collision = (None, 1, 4.0, 1)
    uploads_stream = stream(
        "rating_uploads",
        rating_rows([new, existing], upload_no=2)
        + rating_rows([new, new], upload_no=1),
        rating_rows([all_null, (1, 1, 4.5, 5)], upload_no=3),
        rating_rows([new, all_null, hash_collision], upload_no=4),
    )
    history_df = table(
        spark, "film_ratings", rating_rows([existing, existing, (1, None, 4.0, 1)])
    )
    job = run_with_stops(
        lambda: DeduplicatedRatings(spark, root),
        lambda j: j.start(uploads_stream, history_df),
    )
    assert collect_sorted_rows(job.tables.read("new_ratings")) == [
        (*all_null, 3),
        (*hash_collision, 4),
        (*new, 1),
        (1, 1, 4.5, 5, 3),
    ]


def test_deduplication_does_not_shuffle_or_rewrite_seen_ratings(
    spark, root, stream, monkeypatch
):
    original_append = Step.append
    plans = {}
    row_counts = {}

    def capture_and_append(step, name, df, *args):
        plans[name], appended_df = physical_plan(df), original_append(
            step, name, df, *args
        )
        row_counts[name] = appended_df.count()
        return appended_df

    monkeypatch.setattr(Step, "append", capture_and_append)
    history_df = table(
        spark, "film_ratings", rating_rows([(i, 1, 4.0, 5) for i in range(1000)])
    )
    batch = rating_rows([(i, 1, 4.0, 5) for i in range(995, 1005)], upload_no=1)
    DeduplicatedRatings(spark, root).start(
        stream("rating_uploads", batch), history_df, 3
    ).awaitTermination()
    assert row_counts == {"new_ratings": 5, "seen_ratings": 5}
    history_subplan = re.search(
        r"(?s)ShuffledHashJoin.*?FileScan[^\n]*", plans["new_ratings"]
    )[0]
    assert "Bucketed: true" in history_subplan and not re.search(
        "Exchange|Sort", history_subplan
    )


def test_weekly_ratings_accept_late_data_within_allowed_lateness(
    spark, root, stream, run_with_stops
):
    received_times = {
        1: datetime(2024, 4, 1, 2),
        2: datetime(2024, 4, 1, 2),
        3: datetime(2024, 6, 30, 2),
    }
    monday = int(received_times[1].replace(tzinfo=UTC).timestamp())
    uploads_stream = stream(
        "rating_uploads",
        rating_rows(
            [(1, 1, 5.0, monday), (1, 1, 5.0, monday + 1), (1, 1, 5.5, 0)], upload_no=1
        ),
        rating_rows(
            [(None, 1, 4.0, monday), (1, 1, 1.0, monday - 2 * 3600 - 1)], upload_no=1
        ),
        rating_rows(
            [(1, 1, 2.0, monday - 90 * SECONDS_PER_DAY - delay) for delay in (0, 1)],
            upload_no=2,
        ),
        rating_rows(
            [(1, 1, 3.0, monday + 90 * SECONDS_PER_DAY), (1, None, 3.0, monday)],
            upload_no=3,
        ),
        rating_rows([(1, 1, 3.0, None)], upload_no=3)
        + rating_rows([(1, 1, 3.0, 0)], upload_no=9),
        rating_rows([(1, 1, 3.0, monday)], upload_no=3),
    )
    read_log = upload_log(spark, received_times)
    job = run_with_stops(
        lambda: WeeklyRatings(spark, root), lambda j: j.start(uploads_stream, read_log)
    )
    assert collect_sorted_rows(
        job.tables.read("weekly_ratings").drop("rating_sum")
    ) == [
        (1, date(2024, 1, 1), 1, 2.0),
        (1, date(2024, 3, 25), 1, 1.0),
        (1, date(2024, 4, 1), 3, 4.0),
        (1, date(2024, 6, 24), 1, 3.0),
    ]
    assert [
        reason
        for (reason,) in collect_sorted_rows(job.tables.read("set_aside"), "reason")
    ] == [
        "no_film",
        "no_time",
        "not_on_scale",
        "rated_after_receipt",
        "too_late",
        "upload_not_logged",
    ]


def test_new_films_keeps_first_record_per_film(spark, root, stream, run_with_stops):
    updated_fields = {"title": "Later"}
    uploads_stream = stream(
        "infobox_uploads",
        numbered_records(
            [infobox(1), infobox(2), infobox(2, updated_fields)], upload_no=1
        )[::-1],
        numbered_records([infobox(3), infobox(4, {"imdb_link": "none"})], upload_no=2),
        numbered_records(
            [infobox(2, updated_fields), infobox(3, updated_fields), infobox(5)],
            upload_no=3,
        ),
    )
    initial_records = numbered_records([infobox(1), infobox(5, {"No. of episodes": 2})])
    initial_df = table(spark, "infoboxes", initial_records)
    job = run_with_stops(
        lambda: NewFilms(spark, root), lambda j: j.start(uploads_stream, initial_df)
    )
    assert collect_sorted_rows(
        job.tables.read("new_films"), "title", "upload_no", "record_no", "budget"
    ) == [
        ("Film 2", 1, 2, 2e6),
        ("Film 3", 2, 1, 2e6),
        ("Film 5", 3, 3, 2e6),
    ]


def test_joins_uploads_within_45_days_in_either_direction(
    spark, root, stream, run_with_stops
):
    window_start = datetime(2024, 2, 1)
    window_end = window_start + timedelta(days=45)
    received_times = {
        1: window_start,
        2: window_end,
        3: window_end + timedelta(seconds=1),
    }

    def make_record(record_no, film_no, upload_no):
        return {
            "record_no": record_no,
            "record_json": infobox(film_no),
            "upload_no": upload_no,
        }

    def make_row(row_no, film_no, upload_no):
        return listing(film_no) | {"row_no": row_no, "upload_no": upload_no}

    infobox_stream = stream(
        "infobox_uploads",
        [make_record(1, 1, 1)],
        [make_record(2, 1, 1), make_record(3, 1, 9)],
        [make_record(4, 1, 1)],
        [make_record(5, 2, 2), make_record(6, 2, 3)],
    )
    catalog_stream = stream(
        "catalog_uploads", [make_row(1, 2, 1)], [make_row(2, 1, 2)], [make_row(3, 1, 3)]
    )
    read_log = upload_log(spark, received_times)
    job = run_with_stops(
        lambda: MatchedUploads(spark, root),
        lambda j: j.start(infobox_stream, catalog_stream, read_log),
    )
    assert collect_sorted_rows(
        job.tables.read("matched_pairs"), "record_no", "row_no", "matched_at"
    ) == [
        (1, 2, window_end),
        (2, 2, window_end),
        (4, 2, window_end),
        (5, 1, window_end),
    ]


def test_processes_uploads_logged_while_streams_are_running(spark, tmp_path):
    landing_zone = landing.Landing(spark, str(tmp_path), str(tmp_path))
    trigger = {"processingTime": "100 milliseconds"}

    def write_upload(upload_no):
        received_at = datetime(2024, 4, upload_no)
        rated_epoch = int(received_at.replace(tzinfo=UTC).timestamp())
        rows_by_dir = {
            "upload_log.parquet": [{"received_at": received_at}],
            "rating_uploads": rating_rows([(1, 1, 4.0, rated_epoch)]),
            "infobox_uploads": [
                {"record_no": upload_no, "record_json": infobox(upload_no)}
            ],
            "catalog_uploads": [listing(upload_no) | {"row_no": upload_no}],
        }
        for dir_name, (row,) in rows_by_dir.items():
            (tmp_path / dir_name).mkdir(exist_ok=True)
            upload_table = arrow_table(
                dir_name.removesuffix(".parquet"), [row | {"upload_no": upload_no}]
            )
            pq.write_table(upload_table, tmp_path / "arriving")
            (tmp_path / "arriving").rename(tmp_path / dir_name / f"{upload_no}.parquet")

    write_upload(1)
    weekly_job = WeeklyRatings(spark, f"{tmp_path}/weekly", trigger)
    matching_job = MatchedUploads(spark, f"{tmp_path}/matched", trigger)
    ratings_stream, *film_streams = map(
        landing_zone.arriving, ("rating_uploads", "infobox_uploads", "catalog_uploads")
    )
    read_log = partial(landing_zone.landed, "upload_log")
    with ExitStack() as stack:
        queries = [
            weekly_job.start(ratings_stream, read_log),
            matching_job.start(*film_streams, read_log),
        ]
        for query in queries:
            stack.callback(query.stop)
            query.processAllAvailable()
        write_upload(2)
        for query in queries:
            query.processAllAvailable()
    assert collect_sorted_rows(
        weekly_job.tables.read("weekly_ratings"), "rating_count"
    ) == [(2,)]
    assert collect_sorted_rows(
        matching_job.tables.read("matched_pairs"), "record_no", "row_no"
    ) == [(1, 1), (2, 2)]


def test_cli_stream_processes_available_data_once(
    spark, tmp_path, root, stream, empty_dir
):
    stream("infobox_uploads", numbered_records([infobox(1)], upload_no=1))
    path_args = [f"--landing={tmp_path}", f"--data={empty_dir}", f"--target={root}"]
    for _ in range(2):
        cli.main(["stream", "new_films", *path_args])
    assert collect_sorted_rows(
        NewFilms(spark, root).tables.read("new_films"), "title"
    ) == [("Film 1",)]
