"""Entry points that run each stream on the standard landing layout, processing only new files.

New Parquet files arrive in `<landing>/<table name>`; static inputs are read from the landed tables
in `data_dir`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmloom.plans.catalog import clean_catalog
from filmloom.sources.tables import read_table
from filmloom.streaming.films import MatchedUploads, NewFilms
from filmloom.streaming.ratings import RunningCounts, DeduplicatedRatings, WeeklyRatings
from filmloom.streaming.target import read_stream


@dataclass(frozen=True)
class Landing:
    """Input locations for the streaming jobs."""

    spark: SparkSession
    folder: str
    data_dir: str

    def arriving(self, table: str) -> DataFrame:
        """Return a streaming DataFrame of the table's new rows."""
        return read_stream(self.spark, f"{self.folder}/{table}", table)

    def landed(self, table: str) -> DataFrame:
        """Return the current contents of a landed table as a static DataFrame."""
        return read_table(self.spark, self.data_dir, table)


def rating_counts(source: Landing, root: str) -> StreamingQuery:
    """Start the stream that maintains each film's running count per rating value."""
    catalog = clean_catalog(source.landed("film_catalog"))
    job = RunningCounts(source.spark, root)
    return job.start(source.arriving("film_ratings"), catalog)


def distinct_ratings(source: Landing, root: str) -> StreamingQuery:
    """Start the stream that deduplicates uploaded ratings against all earlier ones."""
    job = DeduplicatedRatings(source.spark, root)
    return job.start(source.arriving("rating_uploads"), source.landed("film_ratings"))


def weekly_ratings(source: Landing, root: str) -> StreamingQuery:
    """Start the stream that maintains weekly aggregates per film, quarantining very late ratings."""
    job = WeeklyRatings(source.spark, root)
    return job.start(
        source.arriving("rating_uploads"), lambda: source.landed("upload_log")
    )


def new_films(source: Landing, root: str) -> StreamingQuery:
    """Start the stream that stores each film the first time it is seen."""
    job = NewFilms(source.spark, root)
    return job.start(source.arriving("infobox_uploads"), source.landed("infoboxes"))


def matched_uploads(source: Landing, root: str) -> StreamingQuery:
    """Start the stream that joins infobox records to catalog rows, regardless of arrival order."""
    streams = source.arriving("infobox_uploads"), source.arriving("catalog_uploads")
    job = MatchedUploads(source.spark, root)
    return job.start(*streams, lambda: source.landed("upload_log"))


STREAMS = (rating_counts, distinct_ratings, weekly_ratings, new_films, matched_uploads)
