"""Full refresh from a raw multi-file delivery, quarantining invalid files and records."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, map_keys, sort_array, struct, when

from filmloom.functions.cells import as_string, cell
from filmloom.jobs.refresh import (
    RESULT_TABLES,
    Sources,
    build_film_tables,
    replace_film_tables,
)
from filmloom.operators.columns import rename_columns
from filmloom.operators.records import RECORD_COL, parse_records
from filmloom.session import run_in_parallel, materialize
from filmloom.sources.csv_files import read_csv_delivery
from filmloom.sources.files import Delivery
from filmloom.sources.json_files import delivered_records, read_json_delivery
from filmloom.sources.rating_files import judge_ratings
from filmloom.sources.stores import Store
from filmloom.sources.tables import CATALOG_COLUMNS, RATING_COLUMNS, RATING_HEADER


def read_catalog_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read catalog CSV files as string columns.

    Records with too few or too many fields are flagged but remain usable.
    """
    return read_csv_delivery(spark, folder, CATALOG_COLUMNS)


def read_rating_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read ratings CSV files as typed rows. `long` and `bad_value` records have null values."""
    delivery = read_csv_delivery(spark, folder, list(RATING_HEADER))
    return Delivery(judge_ratings(delivery.records), delivery.rejected_files)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the source location, `reason` and raw text of each record that is not `ok`."""
    reason = col("verdict").alias("reason")
    return records.filter(~_is_ok()).select("file", "seq_no", reason, "text")


def read_infobox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON array files into one row per record, listing each record's keys.

    An unusable file yields a single `bad_file` row with `seq_no` 0.
    """
    delivery = read_json_delivery(spark, folder)
    records = delivery.records.withColumn("record_json", when(_is_ok(), col("text")))
    parsed = parse_records(records, "text").select(
        "file",
        "seq_no",
        "verdict",
        sort_array(map_keys(RECORD_COL)).alias("key_names"),
        *(
            as_string(cell(RECORD_COL, key)).alias(key)
            for key in ("title", "imdb_link")
        ),
        "record_json",
    )
    bad_files = delivery.rejected_files.select(
        "file", lit(0).alias("seq_no"), col("reason").alias("verdict")
    )
    return parsed.unionByName(bad_files, allowMissingColumns=True)


def read_catalog_files(folder: str, reject_store: Store) -> DataFrame:
    """Read a folder of catalog files, with each record's validation status in `shape`.

    Files with missing columns are reported in the `rejected_files` table of `reject_store`.
    """
    delivery = read_catalog_delivery(reject_store.spark, folder)
    reject_store.replace("rejected_files", delivery.rejected_files)
    return rename_columns(delivery.records.drop("text"), {"verdict": "shape"})


def read_rating_files(folder: str, reject_store: Store) -> DataFrame:
    """Read a folder of ratings files as typed records, with the validation status in `verdict`.

    Invalid input is written to `rejected_files` and `rejected_records` in `reject_store`.
    """
    delivery = _materialize_delivery(
        read_rating_delivery(reject_store.spark, folder), keep_text=~_is_ok()
    )
    bad_records = rejected_records(delivery.records)
    reject_store.replace_all(
        {"rejected_files": delivery.rejected_files, "rejected_records": bad_records}
    )
    return delivery.records.drop("text")


def refresh_from_delivery(
    infobox_folder: str, catalog_folder: str, ratings_folder: str, target: Store
) -> DataFrame:
    """Overwrite the result tables from three input folders and return the `load_report`.

    Invalid input does not fail the job. It is written with a reason to `rejected_files`,
    `rejected_records` or `catalog_quarantine`. Infobox records are ordered by file name.
    """
    spark = target.spark
    results = run_in_parallel(
        spark,
        lambda: read_json_delivery(spark, infobox_folder),
        lambda: _materialize_delivery(
            read_catalog_delivery(spark, catalog_folder), keep_text=lit(False)
        ),
        lambda: _materialize_delivery(
            read_rating_delivery(spark, ratings_folder), keep_text=~_is_ok()
        ),
    )
    deliveries = dict(zip(("infobox", "catalog", "ratings"), results, strict=True))
    records = {name: delivery.records for name, delivery in deliveries.items()}
    bad_files = {name: delivery.rejected_files for name, delivery in deliveries.items()}
    bad_records = {
        name: rejected_records(records[name]) for name in ("infobox", "ratings")
    }

    tables = build_film_tables(spark, _build_valid_sources(**records))
    reject_tables = {
        "rejected_files": _union_labelled(bad_files),
        "rejected_records": _union_labelled(bad_records),
    }
    with target.step() as step:
        written = replace_film_tables(step, tables | reject_tables)
        report = _count_rows(
            rows_read=records,
            files_rejected=bad_files,
            rows_rejected=bad_records | {"catalog": written["catalog_quarantine"]},
            rows_written={name: written[name] for name in RESULT_TABLES},
        )
        step.replace("load_report", report)
    return target.read("load_report")


def _materialize_delivery(delivery: Delivery, keep_text: Column) -> Delivery:
    records = delivery.records.withColumn("text", when(keep_text, col("text")))
    return Delivery(materialize(records), delivery.rejected_files)


def _build_valid_sources(
    infobox: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> Sources:
    position = struct("file", "seq_no")
    return Sources(
        records=lambda: delivered_records(infobox.filter(_is_ok())),
        catalog=lambda: catalog.select(position.alias("row_no"), *CATALOG_COLUMNS),
        ratings=lambda: ratings.filter(_is_ok()).select(*RATING_COLUMNS),
    )


def _count_rows(**measures: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each DataFrame as (`measure`, `subject`, `count`)."""
    counts = [
        df.select(lit(measure), lit(subject), count("*"))
        for measure, dfs_by_subject in measures.items()
        for subject, df in dfs_by_subject.items()
    ]
    return reduce(DataFrame.union, counts).toDF("measure", "subject", "count")


def _is_ok() -> Column:
    return col("verdict") == "ok"


def _union_labelled(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    labelled = [
        df.select(lit(name).alias("source_name"), "*")
        for name, df in dfs_by_source.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
