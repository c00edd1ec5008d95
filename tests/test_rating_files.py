"""Tests for consistent ratings CSV parsing across loaders and chunked loading of large files."""

import pytest

from filmloom.errors import SchemaError
from filmloom.jobs.delivery import read_rating_delivery
from filmloom.jobs.large_ratings import load_ratings_file
from filmloom.sources.stores import ParquetStore, append_step_number
from filmloom.streaming.ratings import RatingsLoader
from tests.plain_readers import save_files
from tests.support import assert_same_rows, collect_sorted_rows
from tests.task_metrics import collect_stage_metrics

HEADER = '\N{ZERO WIDTH NO-BREAK SPACE}"movieId",userId,rating,timestamp\r\n'

VALID_LINES = {
    "1,NA,4.0,5": (None, 1, 4.0, 5),
    '"1", 2 ,"3.5",': (2, 1, 3.5, None),
    "1,2": (2, 1, None, None),
    ",,,": (None, None, None, None),
    "#N/A,+2,1e0,-5": (2, None, 1.0, -5),
}

# These malformed lines are synthetic test data.
INVALID_LINES = {
    "1,2,4f,5": "bad_value",
    "1,2,0x1p1,5": "bad_value",
    "1,2,4.0,yesterday": "bad_value",
    "1,9223372036854775808,4.0,5": "bad_value",
    "3,1,3,5,99": "long",
    "3,1,3,5,": "long",
}


def load_raw_ratings(spark, folder):
    loader = RatingsLoader(spark, f"{folder}-target")
    loader.start(folder).awaitTermination()
    return loader.tables.read("ratings_raw")


def test_append_validates_schema_without_reading_full_table(
    spark, tmp_path, monkeypatch
):
    store = ParquetStore(spark, str(tmp_path))
    df = spark.range(8)
    tables_read = []
    store.append("numbers", df)
    original_read = store.read
    monkeypatch.setattr(
        store, "read", lambda *args: tables_read.append(args[0]) or original_read(*args)
    )
    store.append("numbers", df)
    with pytest.raises(SchemaError, match="numbers"):
        store.append("numbers", df.toDF("other"))
    assert "numbers" not in tables_read and original_read("numbers").count() == 16


def test_small_batch_is_loaded_in_parallel(spark, tmp_path):
    input_dir = save_files(
        tmp_path / "in", [HEADER + "123456789,123456789,4.0,1234567890\n" * 90_000]
    )
    original_conf = spark.conf.getAll
    stored_df = load_raw_ratings(spark, input_dir)
    assert len(stored_df.inputFiles()) >= min(3, spark.sparkContext.defaultParallelism)
    assert stored_df.count() == 90_000 and spark.conf.getAll == original_conf


def test_delivery_flags_malformed_records(spark, tmp_path):
    delivery = read_rating_delivery(
        spark, save_files(tmp_path / "in", [HEADER + "\n".join(INVALID_LINES)])
    )
    assert (
        dict(collect_sorted_rows(delivery.records, "text", "verdict")) == INVALID_LINES
    )


def test_large_file_load_resumes_after_last_committed_chunk(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    user_ids = [i * 37 % 100 // 2 for i in range(100)]
    csv_path = tmp_path / "ratings.csv"
    store = ParquetStore(spark, f"{tmp_path}/target")
    csv_path.write_text(
        HEADER
        + "".join(f"{i},{user_id},4.0,\n\n" for i, user_id in enumerate(user_ids))
    )
    progress_reports = []

    def fail_after_second_chunk(chunk):
        progress_reports.append(chunk)
        if chunk.number == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_ratings_file(str(csv_path), store, 15, fail_after_second_chunk)
    for _ in range(2):
        load_ratings_file(str(csv_path), store, 40, progress_reports.append)

    chunk_ranges = [(1, 1, 15), (2, 16, 30), (3, 31, 70), (4, 71, 100)]
    assert [chunk[:3] for chunk in progress_reports] == chunk_ranges
    stored_df = store.read("ratings_raw").select(
        "movie_id", "user_id", append_step_number() + 1
    )
    expected = [
        (i, user_ids[i], chunk)
        for chunk, first, last in chunk_ranges
        for i in range(first - 1, last)
    ]
    assert collect_sorted_rows(stored_df) == expected

    csv_path.write_text(HEADER)
    with pytest.raises(ValueError, match="has changed since 100"):
        load_ratings_file(str(csv_path), store)


def test_large_file_write_tasks_do_not_buffer_rows(spark, tmp_path):
    csv_path = tmp_path / "ratings.csv"
    store = ParquetStore(spark, f"{tmp_path}/target")
    csv_path.write_text(HEADER + "".join(f"{i},7,4.0,0\n" for i in range(3000)))
    stages = collect_stage_metrics(
        spark, lambda: load_ratings_file(str(csv_path), store, 1000)
    )
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert {stage.peakExecutionMemory() for stage in write_stages} == {0}
    assert sum(stage.outputRecords() for stage in write_stages) == 2 * 3000
    assert store.read("ratings_raw").count() == 3000


def test_chunk_boundaries_are_exact_when_task_reads_multiple_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    session.conf.set("spark.sql.files.maxPartitionNum", "2")
    csv_path = tmp_path / "ratings.csv"
    store = ParquetStore(session, f"{tmp_path}/target")
    csv_path.write_text(
        HEADER + "".join(f"{i},,4.0,0\n" + "\n" * (i % 3) for i in range(100))
    )
    load_ratings_file(str(csv_path), store, 33)
    stored_df = store.read("ratings_raw").select(
        "movie_id", "user_id", append_step_number()
    )
    assert_same_rows(stored_df.collect(), [(i, None, i // 33) for i in range(100)])
