"""Maintain the catalog's current state and change history from uploaded corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    asc_nulls_first,
    col,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from filmloom.functions.casts import is_missing
from filmloom.jobs.uploads import UploadTarget
from filmloom.operators.aggregates import dedupe_keep_first, upsert
from filmloom.plans import catalog
from filmloom.plans.queries import read_history
from filmloom.plans.uploads import with_received_at
from filmloom.session import create_scratch_dir
from filmloom.sources.stores import ParquetStore, Step
from filmloom.sources.tables import CATALOG_COLUMNS, read_table


class CurrentCatalog(UploadTarget):
    """Maintains the `catalog` table with the latest typed row for each `id`.

    An upsert replaces the entire row, and a film is deleted if its latest version is flagged as
    adult. Invalid rows are not applied and are written to `catalog_quarantine`.
    """

    NAME = "catalog"
    ORDER_MATTERS = True

    def _take_in(self, step: Step, rows: DataFrame) -> None:
        reason = (
            when(
                ~col("adult").isin(*catalog.FLAG_VALUES).eqNullSafe(True),
                "adult unreadable",
            )
            .when(is_missing(col("id")), "id missing")
            .when(~catalog.is_castable(), catalog.cast_failure_reason())
        )
        validated = rows.select(
            "upload_no", "row_no", *CATALOG_COLUMNS, reason.alias("reason")
        )
        step.append("catalog_quarantine", validated.filter(isnotnull("reason")))

        versions = catalog.cast_catalog_columns(
            validated.filter(isnull("reason")).drop("reason")
        )
        newest_first = [desc("upload_no"), desc("row_no")]
        latest = step.hold(dedupe_keep_first(versions, ["id"], newest_first))
        merged = upsert(
            step.take_out("catalog", latest.select("id"), latest), latest, ["id"]
        )
        step.append("catalog", merged.filter(catalog.is_non_adult()))


def build_change_history(rows: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per changed film version and its validity period.

    Each load is first deduplicated to the last row per film, so a window partition holds at most
    one row per load, no matter how many duplicates the film has.
    """
    rows_with_id = catalog.clean_catalog(rows).filter(isnotnull("id"))
    versions = dedupe_keep_first(rows_with_id, ["id", "upload_no"], [desc("row_no")])
    version_window = Window.partitionBy("id").orderBy(asc_nulls_first("upload_no"))

    column_diffs = [
        when(~equal_null(name, f"previous.{name}"), name) for name in CATALOG_COLUMNS
    ]
    is_first = isnull("previous")
    changed_columns = when(is_first, array()).otherwise(
        array_compact(array(*column_diffs))
    )
    changes = (
        with_received_at(versions, upload_log)
        .withColumn("previous", lag(struct(*CATALOG_COLUMNS)).over(version_window))
        .withColumn("changed_columns", changed_columns)
        .filter(is_first | (array_size("changed_columns") > 0))
    )
    return changes.select(
        "id",
        row_number().over(version_window).alias("version_no"),
        "upload_no",
        "changed_columns",
        "title",
        "budget",
        "revenue",
        "vote_count",
        col("received_at").alias("valid_from"),
        lead("received_at").over(version_window).alias("valid_to"),
        isnull(lead("id").over(version_window)).alias("is_current"),
    )


def upsert_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the landed uploads into the current catalog and return the result."""
    current_catalog = CurrentCatalog(spark, target)
    current_catalog.backfill(
        [read_table(spark, data_dir, "film_catalog")],
        [read_table(spark, data_dir, "catalog_uploads")],
    )
    return current_catalog.tables.read("catalog")


def catalog_change_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return `catalog_history`: each version's validity period and changed columns."""
    rows = read_history(spark, data_dir, "film_catalog", "catalog_uploads")
    store = ParquetStore(spark, target or create_scratch_dir(spark, "history"))
    upload_log = read_table(spark, data_dir, "upload_log")
    store.replace("catalog_history", build_change_history(rows, upload_log))
    return store.read("catalog_history")


QUERIES = (upsert_catalog, catalog_change_history)
