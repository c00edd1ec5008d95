"""Profile the raw infobox keys and detect schema drift across uploads."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from filmloom.operators.records import explode_keys, parse_records, profile_keys
from filmloom.sources.tables import read_table

# A key is flagged as shifted if the share of records containing it changes by more than this.
KEY_SHIFT_FRACTION = Fraction(1, 10)


def profile_infobox_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw key: its value types and the number of records with and without it."""
    infoboxes_df = read_table(spark, data_dir, "infoboxes")
    profile_df = profile_keys(parse_records(infoboxes_df), "record_no")
    absent_count = infoboxes_df.select(count("*")).scalar() - col("present_count")
    return profile_df.select(
        *profile_df.columns[:-1], absent_count.alias("absent_count"), "first_record_no"
    )


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key per upload as new, gone, shifted or stable relative to the initial load."""
    base_df = read_table(spark, data_dir, "infoboxes")
    uploads_df = read_table(spark, data_dir, "infobox_uploads")
    upload_sizes_df = uploads_df.groupBy("upload_no").agg(
        count("*").alias("upload_rows")
    )

    # Pair every baseline key with every upload. There is only about one upload per month.
    expected_keys_df = (
        explode_keys(parse_records(base_df))
        .groupBy("key_name")
        .agg(count("*").alias("base_count"))
        .withColumn(
            "upload_nos", upload_sizes_df.select(collect_list("upload_no")).scalar()
        )
        .select(explode("upload_nos").alias("upload_no"), "key_name", "base_count")
    )
    counts_df = (
        explode_keys(parse_records(uploads_df))
        .select("upload_no", "key_name", "record_no")
        .unionByName(expected_keys_df, allowMissingColumns=True)
        .groupBy("upload_no", "key_name")
        .agg(
            coalesce(F.max("base_count"), lit(0)).alias("base_count"),
            count("record_no").alias("upload_count"),
        )
        .join(upload_sizes_df, "upload_no")
        .withColumn("base_rows", base_df.select(count("*")).scalar())
    )

    # Cross-multiply to compare shares exactly. Use decimals, as the products can overflow 64 bits.
    base_count, base_rows, upload_count, upload_rows = (
        col(name).cast("decimal(18,0)")
        for name in ("base_count", "base_rows", "upload_count", "upload_rows")
    )
    scaled_diff = F.abs(base_count * upload_rows - upload_count * base_rows)
    drift = (
        when(base_count == 0, "new")
        .when(upload_count == 0, "gone")
        .when(
            scaled_diff * KEY_SHIFT_FRACTION.denominator
            > base_rows * upload_rows * KEY_SHIFT_FRACTION.numerator,
            "shifted",
        )
        .otherwise("stable")
    )
    return counts_df.select(
        "upload_no",
        "key_name",
        "base_count",
        "upload_count",
        coalesce(try_divide("base_count", "base_rows"), lit(0.0)).alias("base_share"),
        (col("upload_count") / col("upload_rows")).alias("upload_share"),
        drift.alias("drift"),
    )


QUERIES = (profile_infobox_keys, key_drift)
