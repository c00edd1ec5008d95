"""Streaming jobs for infobox records and catalog rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct
from pyspark.sql.streaming import StreamingQuery

from filmloom.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from filmloom.operators.joins import two_sided_salted_join
from filmloom.operators.records import parse_records
from filmloom.plans.catalog import clean_catalog
from filmloom.plans.infoboxes import FREE_TEXT_FIELDS, clean_infoboxes, film_records
from filmloom.plans.uploads import with_received_at
from filmloom.sources.stores import Step
from filmloom.streaming.target import StreamSink

MATCH_WINDOW_DAYS = 45


class NewFilms(StreamSink):
    """Writes `new_films`: the first streamed record, cleaned, of each film not in the initial load."""

    NAME = "new_films"
    MERGED_TABLES = ("new_films", "known_ids")

    def start(self, uploads: DataFrame, initial_load: DataFrame) -> StreamingQuery:
        """Start the query on a stream of records that arrive in (`upload_no`, `record_no`) order.

        The IDs in `initial_load` are persisted before the first micro-batch, so restarts do not
        parse it again.
        """
        if not self.tables.exists("known_ids"):
            initial_films = film_records(parse_records(initial_load))
            self.tables.replace("known_ids", initial_films.select("imdb_id").distinct())
        return self._start(uploads)

    def _take_in(self, step: Step, batch: DataFrame) -> None:
        order_cols = ["upload_no", "record_no"]
        fields = ["title", *FREE_TEXT_FIELDS]
        films = clean_infoboxes(parse_records(batch), fields, order_cols, prune=False)
        candidates_df = step.hold(
            films.dropna(subset="imdb_id").select("imdb_id", *order_cols, *fields)
        )
        ids_df = candidates_df.select("imdb_id")
        new_df = candidates_df.join(
            step.look_up("known_ids", ids_df, ids_df), "imdb_id", "left_anti"
        )
        step.append("known_ids", step.append("new_films", new_df).select("imdb_id"))


class MatchedUploads(StreamSink):
    """Writes `matched_pairs`: a film's infobox records and catalog rows received within 45 days.

    Both sides are buffered in `arrivals` as join state for later micro-batches. Rows from unlogged
    uploads have a null timestamp there and never match.
    """

    NAME = "matched_pairs"
    MERGED_TABLES = ("matched_pairs", "arrivals")

    _read_log: Callable[[], DataFrame]

    def start(
        self,
        infobox_stream: DataFrame,
        catalog_stream: DataFrame,
        read_upload_log: Callable[[], DataFrame],
    ) -> StreamingQuery:
        """Start the stream-stream join. Rows may arrive in any order.

        `read_upload_log` is called for each micro-batch to get the current upload log.
        """
        self._read_log = read_upload_log
        films = film_records(parse_records(infobox_stream)).select(
            "upload_no", "imdb_id", "record_no"
        )
        catalog_rows = clean_catalog(catalog_stream).select(
            "upload_no", "imdb_id", "row_no", col("id").alias("kaggle_id"), "title"
        )
        combined_df = films.unionByName(catalog_rows, allowMissingColumns=True)
        return self._start(combined_df.dropna(subset="imdb_id"))

    def _take_in(self, step: Step, batch: DataFrame) -> None:
        timestamped_df = with_received_at(batch, self._read_log())
        micros = epoch_micros(col("received_at"))
        new_df = step.append("arrivals", timestamped_df.withColumn("micros", micros))
        min_micros, max_micros = new_df.agg(F.min("micros"), F.max("micros")).first()
        window_micros = MATCH_WINDOW_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND
        # Files are written in arrival order, so this range filter lets the scan skip older files.
        in_window = col("micros").between(
            (min_micros or 0) - window_micros, (max_micros or 0) + window_micros
        )
        buffered_df = step.hold(
            step.look_up("arrivals", new_df.select("imdb_id"), new_df).filter(in_window)
        )
        pairs_df = _pairs(new_df, new_df.unionByName(buffered_df)).unionByName(
            _pairs(buffered_df, new_df)
        )
        step.append(
            "matched_pairs", pairs_df.filter(col("gap") <= window_micros).drop("gap")
        )


def _pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the infobox records in `left_df` to the catalog rows in `right_df` on `imdb_id`.

    Only join keys detected as skewed are salted.
    """
    films = left_df.dropna(subset=["record_no", "micros"]).select(
        "imdb_id", "record_no", struct("received_at", "micros").alias("crawled")
    )
    catalog_rows = right_df.dropna(subset=["row_no", "micros"]).drop("record_no")
    return two_sided_salted_join(
        films, catalog_rows, "imdb_id", spread_by=("record_no", "row_no")
    ).select(
        "record_no",
        "row_no",
        "imdb_id",
        "kaggle_id",
        "title",
        greatest("crawled.received_at", "received_at").alias("matched_at"),
        F.abs(col("crawled.micros") - col("micros")).alias("gap"),
    )
