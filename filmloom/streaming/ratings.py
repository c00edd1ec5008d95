"""Streaming ratings sinks: raw ingestion, running counts, deduplication and weekly aggregates."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    isnotnull,
    isnull,
    lit,
    weekday,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from filmloom.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from filmloom.operators.aggregates import dedupe_keep_first
from filmloom.operators.joins import join_on_keys
from filmloom.plans.ratings import count_by_value, is_valid_rating
from filmloom.plans.uploads import with_received_at
from filmloom.session import get_storage_partitions
from filmloom.sources.buckets import BucketSpec
from filmloom.sources.rating_files import scan_ratings
from filmloom.sources.stores import Step
from filmloom.sources.tables import RATING_COLUMNS
from filmloom.streaming.target import (
    AVAILABLE_NOW_TRIGGER,
    StreamSink,
    open_with_small_splits,
)

logger = logging.getLogger(__name__)

# Approximate size of one ratings CSV line. Spark limits a batch by bytes and reads whole files.
BYTES_PER_RATING = 27

ALLOWED_LATENESS_DAYS = 90


class LoadProgress(NamedTuple):
    """Progress of a streaming load. `total_rows` includes previous runs."""

    batch_no: int
    batch_rows: int
    total_rows: int


def log_progress(progress: LoadProgress) -> None:
    """Log the batch and total row counts. This is the default progress callback."""
    logger.info("batch %d: %d rows, %d in all", *progress)


class RatingsLoader(StreamSink):
    """Ingest a directory of ratings CSV files into `ratings_raw` unchanged, in micro-batches."""

    NAME = "ratings_loader"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
        on_progress: Callable[[LoadProgress], None] = log_progress,
    ):
        super().__init__(spark, root, trigger)
        self.on_progress = on_progress

    def start(self, folder: str, batch_rows: int = 1_000_000) -> StreamingQuery:
        """Ingest unprocessed files. A header mismatch or malformed record fails the query."""

        def open_stream(spark: SparkSession) -> DataFrame:
            reader = spark.readStream.option(
                "maxBytesPerTrigger", batch_rows * BYTES_PER_RATING
            )
            return scan_ratings(spark, folder, stream=reader)

        return self._start(open_with_small_splits(self.tables.spark, open_stream))

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        super()._store(batch_df, batch_no)
        self.on_progress(LoadProgress(**self.tables.notes()[self.NAME]))

    def _take_in(self, step: Step, batch_df: DataFrame) -> None:
        metadata = step.notes[self.NAME]
        row_count = step.append("ratings_raw", batch_df).count()
        metadata.update(
            batch_rows=row_count, total_rows=metadata.get("total_rows", 0) + row_count
        )


class RunningCounts(StreamSink):
    """Maintain `rating_counts`: running counts per movie and rating value, with the catalog title.

    Each batch rewrites only the files that contain one of its movies.
    """

    NAME = "rating_counts"
    MERGED_TABLES = ("rating_counts",)

    def start(self, ratings: DataFrame, catalog: DataFrame) -> StreamingQuery:
        """Start counting a stream of ratings. Late data is never dropped.

        Titles are snapshotted from the cleaned `catalog` once, so they are stable across restarts.
        """
        if not self.tables.exists("titles"):
            titles = catalog.select(col("id").alias("movie_id"), "row_no", "title")
            deduped_titles = dedupe_keep_first(titles, ["movie_id"], ["row_no"])
            self.tables.replace("titles", deduped_titles.drop("row_no"))
        return self._start(ratings)

    def _take_in(self, step: Step, batch_df: DataFrame) -> None:
        counts = step.hold(count_by_value(batch_df))
        movie_ids = counts.select("movie_id")
        updates = counts.join(
            step.look_up("titles", movie_ids, counts), "movie_id", "left"
        )
        combined = updates.unionByName(
            step.take_out("rating_counts", movie_ids, updates)
        )
        total_count = F.sum("rating_count").alias("rating_count")
        merged = combined.groupBy("movie_id", "rating", "title").agg(total_count)
        step.append("rating_counts", merged.select(*updates.columns))


class DeduplicatedRatings(StreamSink):
    """Append streamed ratings to `new_ratings`, deduplicated across batches and against history.

    Duplicates can arrive arbitrarily late, so every distinct rating is retained in `seen_ratings`,
    bucketed by row hash. Each batch is shuffled to match the buckets, which are append-only.
    """

    NAME = "new_ratings"
    MERGED_TABLES = ("new_ratings",)

    def start(
        self, uploads: DataFrame, history: DataFrame, num_buckets: int | None = None
    ) -> StreamingQuery:
        """Start ingesting a stream of uploaded ratings, which must arrive in `upload_no` order.

        The first run writes `history` to `num_buckets` buckets, by default one per shuffle task.
        """
        with self.tables.step() as step:
            if "seen_ratings" not in step.notes:
                step.notes["seen_ratings"] = num_buckets or get_storage_partitions(
                    history.sparkSession
                )
                step.replace(
                    "seen_ratings",
                    _deduplicate_with_hash_key(history),
                    _seen_ratings_bucket_spec(step),
                )
        return self._start(uploads)

    def _take_in(self, step: Step, batch_df: DataFrame) -> None:
        first_upload_no = F.min("upload_no").alias("first_upload_no")
        incoming = step.hold(batch_df.groupBy(*RATING_COLUMNS).agg(first_upload_no))
        bucket_spec = _seen_ratings_bucket_spec(step)
        hashed = _deduplicate_with_hash_key(incoming)
        # Use the batch as the build side of a hash join, so the buckets need no sort either.
        keys = bucket_spec.deal(hashed.select("key")).hint("shuffle_hash")
        candidates = step.before("seen_ratings", hashed, bucket_spec).join(
            keys, "key", "left_semi"
        )
        new_ratings = join_on_keys(
            incoming, candidates, RATING_COLUMNS, "left_anti", null_safe=True
        )
        step.append(
            "seen_ratings",
            _deduplicate_with_hash_key(step.append("new_ratings", new_ratings)),
            bucket_spec,
        )


def _deduplicate_with_hash_key(ratings: DataFrame) -> DataFrame:
    deduped = ratings.select(*RATING_COLUMNS).distinct()
    return deduped.withColumn("key", xxhash64(*RATING_COLUMNS))


def _seen_ratings_bucket_spec(step: Step) -> BucketSpec:
    return BucketSpec(["key"], step.notes["seen_ratings"])


class WeeklyRatings(StreamSink):
    """Maintain `weekly_ratings`: count, sum and mean per movie and event-time week (Monday, UTC).

    Rejected rows are quarantined in `set_aside` with a `reason`. Output is sorted by week, so files
    that contain only weeks past the allowed lateness are never rewritten.
    """

    NAME = "weekly_ratings"
    MERGED_TABLES = ("set_aside",)

    _read_log: Callable[[], DataFrame]

    def start(
        self, uploads: DataFrame, read_log: Callable[[], DataFrame]
    ) -> StreamingQuery:
        """Start aggregating uploaded ratings. `read_log` reloads the upload log for each batch."""
        self._read_log = read_log
        return self._start(uploads)

    def _take_in(self, step: Step, batch_df: DataFrame) -> None:
        validated = with_rejection_reason(with_received_at(batch_df, self._read_log()))
        step.append("set_aside", validated.filter(isnotnull("reason")))

        day = date_from_unix_date(
            floor(col("rated_epoch") / SECONDS_PER_DAY).cast("int")
        )
        accepted = validated.filter(isnull("reason")).select(
            "movie_id",
            date_sub(day, weekday(day)).alias("week_start"),
            lit(1).alias("rating_count"),
            col("rating").alias("rating_sum"),
        )
        updates = step.hold(_aggregate_weekly(accepted))
        existing = step.take_out(
            "weekly_ratings", updates.select("movie_id", "week_start"), updates
        )
        merged = _aggregate_weekly(updates.unionByName(existing)).orderBy(
            "week_start", "movie_id"
        )
        step.append("weekly_ratings", merged)


def with_rejection_reason(ratings: DataFrame) -> DataFrame:
    """Add `reason`: the first failed validation rule, or null if valid. Requires `received_at`."""
    delay_seconds = epoch_micros(col("received_at")) / MICROS_PER_SECOND - col(
        "rated_epoch"
    )
    reason = (
        when(isnull("received_at"), "upload_not_logged")
        .when(isnull("movie_id"), "no_film")
        .when(~is_valid_rating().eqNullSafe(True), "not_on_scale")
        .when(isnull("rated_epoch"), "no_time")
        .when(delay_seconds < 0, "rated_after_receipt")
        .when(delay_seconds > ALLOWED_LATENESS_DAYS * SECONDS_PER_DAY, "too_late")
    )
    return ratings.withColumn("reason", reason)


def _aggregate_weekly(partial_aggregates: DataFrame) -> DataFrame:
    count = F.sum("rating_count")
    total = F.sum("rating_sum")
    return partial_aggregates.groupBy("movie_id", "week_start").agg(
        count.alias("rating_count"),
        total.alias("rating_sum"),
        (total / count).alias("mean_rating"),
    )
