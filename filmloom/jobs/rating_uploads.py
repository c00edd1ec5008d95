"""Four tables maintained incrementally from rating uploads, without reprocessing earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
)
from pyspark.sql.types import StructType

from filmloom.errors import SchemaError
from filmloom.jobs.uploads import UploadTarget
from filmloom.operators.profiling import SKETCH_BITS
from filmloom.plans.ratings import HALF_STEP_COLUMNS, rating_counts
from filmloom.session import get_storage_partitions, create_small_df
from filmloom.sources.buckets import BucketSpec
from filmloom.sources.stores import Step
from filmloom.sources.tables import RATING_TYPES, read_table, table_schema


class RawRatings(UploadTarget):
    """Maintains `ratings_raw`, an append-only table of unmodified rating rows.

    Uploads are appended regardless of which load created the table, and create it if it is missing.
    """

    NAME = "ratings_raw"

    def apply_in(self, step: Step, *uploads: DataFrame) -> list[int]:
        step.notes.setdefault(self.NAME, {})
        return super().apply_in(step, *uploads)

    def ledger(self) -> DataFrame:
        """Return each upload's appended row count and the table's row count after the append."""
        entries = self.tables.notes().get(self.NAME, {}).get("sizes", [])
        schema = "upload_no bigint, appended_rows bigint, stored_rows bigint"
        return create_small_df(self.tables.spark, entries, schema)

    def _take_in(self, step: Step, ratings: DataFrame) -> None:
        expected_types = {"upload_no": "bigint", **RATING_TYPES}
        if dict(ratings.dtypes) != expected_types:
            raise SchemaError(
                f"ratings must have the columns {expected_types}, not {ratings.dtypes}"
            )
        step.append("ratings_raw", ratings.select(*RATING_TYPES))
        stored_rows = step.before("ratings_raw", ratings).count()
        upload_counts = ratings.dropna(subset="upload_no").groupBy("upload_no").count()
        for upload_no, appended_rows in sorted(upload_counts.collect()):
            stored_rows += appended_rows
            step.notes[self.NAME].setdefault("sizes", []).append(
                [upload_no, appended_rows, stored_rows]
            )


class RatingCounts(UploadTarget):
    """Maintains `rating_counts`: each film's ten rating counts and the last upload to rate it."""

    NAME = "rating_counts"

    def _take_in(self, step: Step, ratings: DataFrame) -> None:
        updates = step.hold(
            rating_counts(ratings, F.max("upload_no").alias("last_upload_no"))
        )
        combined = step.take_out(
            "rating_counts", updates.select("movie_id"), updates
        ).unionByName(updates)
        merged = combined.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in HALF_STEP_COLUMNS),
            F.max("last_upload_no").alias("last_upload_no"),
        )
        step.append("rating_counts", merged)


class LatestRatings(UploadTarget):
    """Maintains the latest rating per user and film. Same-second ties go to the higher rating.

    The result is as large as the ratings table and an upload touches all of it, so this uses
    merge-on-read: each step appends its deduplicated rows to `rating_versions`, and `latest`
    deduplicates across steps. The table is bucketed by its key, so the read needs no shuffle.
    Compaction drops superseded versions every `steps_per_compaction` steps.
    """

    NAME = "rating_versions"
    KEYS = ("user_id", "movie_id")

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        buckets: int | None = None,
        steps_per_compaction: int = 12,
    ):
        """`buckets` only applies to a new table, and defaults to one bucket per shuffle task."""
        super().__init__(spark, root)
        self._new_buckets = buckets or get_storage_partitions(spark)
        self._steps_per_compaction = steps_per_compaction

    def latest(self) -> DataFrame:
        """Return the latest rating for each user and film."""
        spark = self.tables.spark
        schema = table_schema("film_ratings")
        if not self.tables.exists(self.NAME):
            return create_small_df(spark, [], schema)
        bucket_spec = BucketSpec(self.KEYS, self.tables.notes()[self.NAME]["buckets"])
        versions = bucket_spec.read(
            spark, self.tables.folder(self.NAME), StructType.fromDDL(schema)
        )
        return self._winners(versions)

    def _take_in(self, step: Step, ratings: DataFrame) -> None:
        metadata = step.notes[self.NAME]
        bucket_spec = BucketSpec(
            self.KEYS, metadata.setdefault("buckets", self._new_buckets)
        )
        metadata["steps"] = metadata.get("steps", -1) + 1
        updates = self._winners(ratings.dropna(subset=[*self.KEYS, "rating"]))
        if metadata["steps"] < self._steps_per_compaction:
            step.append(self.NAME, updates, bucket_spec)
        else:
            metadata["steps"] = 0
            combined = step.before(self.NAME, updates, bucket_spec).unionByName(
                bucket_spec.deal(updates)
            )
            step.replace(self.NAME, self._winners(combined), bucket_spec)

    def _winners(self, ratings: DataFrame) -> DataFrame:
        latest_version = F.max(struct("rated_epoch", "rating"))
        deduplicated = ratings.groupBy(*self.KEYS).agg(latest_version.alias("last"))
        return deduplicated.select(*self.KEYS, "last.rating", "last.rated_epoch")


class RaterSketches(UploadTarget):
    """Maintains `rater_sketches`: each film's row count and HyperLogLog user sketch (max 16 KB)."""

    NAME = "rater_sketches"

    def estimates(self) -> DataFrame:
        """Return each film's exact `row_count` and approximate distinct rater count."""
        approx_raters = hll_sketch_estimate("raters").alias("approx_raters")
        return self.tables.read("rater_sketches").select(
            "movie_id", "row_count", approx_raters
        )

    def _take_in(self, step: Step, ratings: DataFrame) -> None:
        updates = (
            ratings.dropna(subset=["movie_id", "user_id"])
            .groupBy("movie_id")
            .agg(
                count("*").alias("row_count"),
                hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"),
            )
        )
        combined = step.take_out(
            "rater_sketches", ratings.select("movie_id"), updates
        ).unionByName(updates)
        merged = combined.groupBy("movie_id").agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("raters").alias("raters"),
        )
        step.append("rater_sketches", merged)


def append_rating_uploads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each landed upload to `ratings_raw` exactly once and return the load ledger."""
    return _backfill(RawRatings(spark, target), data_dir).ledger()


def merge_rating_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the landed uploads into the stored per-film counts and return the updated counts."""
    return _backfill(RatingCounts(spark, target), data_dir).tables.read("rating_counts")


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the landed uploads and return the latest rating for each user and film."""
    return _backfill(LatestRatings(spark, target), data_dir).latest()


def approx_raters_per_film(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the landed uploads into the stored sketches and return per-film rater estimates."""
    return _backfill(RaterSketches(spark, target), data_dir, increments=1).estimates()


def _backfill[T: UploadTarget](target: T, data_dir: str, increments: int = 2) -> T:
    initial_load, uploads = (
        read_table(target.tables.spark, data_dir, name)
        for name in ("film_ratings", "rating_uploads")
    )
    target.backfill([initial_load], [uploads], increments)
    return target


QUERIES = (
    append_rating_uploads,
    merge_rating_counts,
    upsert_latest_ratings,
    approx_raters_per_film,
)
