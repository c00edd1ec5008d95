"""Resumable, chunked load of a large ratings file. An interruption loses at most one chunk."""

import logging
import time
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from filmloom.session import get_fs_and_path, create_scratch_dir
from filmloom.sources.files import source_position
from filmloom.sources.rating_files import scan_ratings
from filmloom.sources.stores import ParquetStore
from filmloom.sources.tables import RATING_COLUMNS

logger = logging.getLogger(__name__)


class Chunk(NamedTuple):
    """A committed chunk. Chunk and row numbers are 1-based; `seconds` is the run's elapsed time."""

    number: int
    first_row: int
    last_row: int
    seconds: float


def log_chunk(chunk: Chunk) -> None:
    """Log a committed chunk. This is the default progress callback."""
    logger.info("chunk %d: rows %d to %d, after %.1f seconds", *chunk)


def load_ratings_file(
    path: str,
    target: ParquetStore,
    chunk_rows: int = 1_000_000,
    on_chunk: Callable[[Chunk], None] = log_chunk,
) -> None:
    """Append a CSV file's records to `ratings_raw` in file order, `chunk_rows` at a time.

    The number of loaded rows is checkpointed in the ledger. A later run resumes from there, even
    with a different chunk size, and is a no-op once the file is fully loaded. A malformed record
    fails the run before any chunk is written, and a file whose size has changed since the last run
    is rejected.
    """
    spark, start_time = target.spark, time.monotonic()
    fs, hadoop_path = get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if not status.isFile():
        raise IsADirectoryError(f"{path} is no single file")
    checkpoint_key = f"ratings file {status.getPath().toString()}"
    checkpoint = target.notes().get(
        checkpoint_key, {"bytes": status.getLen(), "chunks": 0, "rows": 0}
    )
    if checkpoint["bytes"] != status.getLen():
        raise ValueError(
            f"{path} has changed since {checkpoint['rows']} of its rows were loaded"
        )
    if checkpoint.get("complete"):
        return

    ratings = scan_ratings(spark, path, source_position().alias("place"))
    parsed_file = _ParsedFile(ratings, chunk_rows)
    row_count = parsed_file.row_count
    for chunk_no, start in enumerate(
        range(checkpoint["rows"], row_count, chunk_rows), checkpoint["chunks"] + 1
    ):
        end = min(start + chunk_rows, row_count)
        with target.step() as step:
            step.append("ratings_raw", parsed_file.rows(start, end))
            step.notes[checkpoint_key] = checkpoint | {
                "chunks": chunk_no,
                "rows": end,
                "complete": end == row_count,
            }
        on_chunk(Chunk(chunk_no, start + 1, end, time.monotonic() - start_time))


class _ParsedFile:
    """The typed ratings of one file, staged as Parquet so that any row range can be read.

    Tasks write rows as they read them, without a sort or shuffle, so their memory use does not
    depend on the file or split size. A piece is the rows of one input split within one staging
    file; only its file name, position and row count are collected to the driver.
    """

    def __init__(self, ratings: DataFrame, rows_per_file: int):
        self._spark = ratings.sparkSession
        self._folder = create_scratch_dir(self._spark, "chunks")
        with_position = ratings.select(
            "place.split_start", "place.turn", *RATING_COLUMNS
        )
        self._schema = with_position.schema
        with_position.write.option("maxRecordsPerFile", rows_per_file).parquet(
            self._folder, "append"
        )
        pieces = (
            self._read(self._folder)
            .groupBy("split_start", col("_metadata.file_name").alias("name"))
            .agg(F.min("turn").alias("first_turn"), count("*").alias("rows"))
            .collect()
        )
        self._pieces = sorted(
            pieces, key=lambda piece: (piece.split_start, piece.first_turn)
        )
        *self._starts, self.row_count = accumulate(
            (piece.rows for piece in self._pieces), initial=0
        )

    def rows(self, start: int, end: int) -> DataFrame:
        """Return the 0-based row range [start, end), reading only the files that contain it."""
        first_idx, last_idx = (
            bisect_right(self._starts, row) - 1 for row in (start, end - 1)
        )
        first_piece = self._pieces[first_idx]
        last_piece = self._pieces[last_idx]
        start_ordinal = first_piece.first_turn + start - self._starts[first_idx]
        end_ordinal = last_piece.first_turn + end - self._starts[last_idx]
        paths = {
            f"{self._folder}/{piece.name}"
            for piece in self._pieces[first_idx : last_idx + 1]
        }
        split_start = col("split_start")
        ordinal = col("turn")
        return (
            self._read(*sorted(paths))
            .filter(
                split_start.between(first_piece.split_start, last_piece.split_start)
            )
            .filter(
                (split_start > first_piece.split_start) | (ordinal >= start_ordinal)
            )
            .filter((split_start < last_piece.split_start) | (ordinal < end_ordinal))
            .select(*RATING_COLUMNS)
        )

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
