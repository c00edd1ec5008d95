"""Profile and validate the catalogue and ratings sources individually."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sqrt,
    when,
)

from filmloom.functions.casts import is_missing, null_if_missing, try_parse_as
from filmloom.functions.generators import explode_rows
from filmloom.operators.columns import rename_columns
from filmloom.operators.filters import filter_out_of_domain
from filmloom.operators.profiling import (
    QUARTILES,
    describe_numeric,
    histogram,
    profile_table,
    sketch_numeric,
    value_counts,
)
from filmloom.plans import catalog
from filmloom.plans.movies import AMOUNT_COLUMN_PAIRS
from filmloom.plans.queries import read_catalog, read_history
from filmloom.sources.csv_files import check_headers
from filmloom.sources.tables import CATALOG_COLUMNS, RATING_HEADER, read_table

MEASURES = ("budget", "revenue", "runtime", "popularity", "vote_average", "vote_count")

# One-sided z-score threshold, with a false positive rate of about 1 in 750 comparisons.
DRIFT_STANDARD_ERRORS = 3


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered CSV file's missing and extra columns, and whether it can be loaded."""

    def check_source(
        source: str, table: str, expected_cols: tuple[str, ...]
    ) -> DataFrame:
        checked_df = check_headers(read_table(spark, data_dir, table), expected_cols)
        return checked_df.select(lit(source).alias("source_name"), "*")

    return check_source("catalog", "catalog_files", CATALOG_COLUMNS).unionByName(
        check_source("ratings", "rating_files", tuple(RATING_HEADER))
    )


def adult_flag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw catalogue rows with an invalid adult flag, mostly fragments of malformed records."""
    catalog_df = read_table(spark, data_dir, "film_catalog")
    return filter_out_of_domain(catalog_df, "adult", catalog.FLAG_VALUES)


def catalog_type_failures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List the numeric and date fields that fail to parse in non-adult catalogue rows.

    With `strict`, a field that would cause its row to be dropped fails the job instead, with an
    error that identifies the row and column.
    """
    catalog_df = read_table(spark, data_dir, "film_catalog")
    if strict:
        catalog.raise_on_fatal_fields(catalog_df)
    return catalog.find_invalid_fields(catalog_df)


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw non-adult catalogue rows that a load quarantines, with the reason."""
    return catalog.get_quarantined_rows(read_table(spark, data_dir, "film_catalog"))


def catalog_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalogue upload's data quality failure rates with the initial load.

    The catalogue takes precedence for all overlapping fields because it was the better source.
    A check is flagged `worse` if its failure rate rose significantly (two-proportion z-test),
    which is a reason to revisit that precedence.
    """
    history_df = read_history(spark, data_dir, "film_catalog", "catalog_uploads")
    fault_conditions = {
        "no_adult_flag": ~col("adult").isin(*catalog.FLAG_VALUES).eqNullSafe(True),
        "untypable": ~catalog.is_castable(),
        **{
            f"no_{name}": is_missing(col(name))
            for name in ("imdb_id", "title", "release_date")
        },
        **{
            f"zero_{name}": try_parse_as(col(name), catalog.COLUMN_TYPES[name]) == 0
            for name in AMOUNT_COLUMN_PAIRS
        },
    }
    fault_aggs = [
        {"fault": name, "fault_count": count_if(condition)}
        for name, condition in fault_conditions.items()
    ]
    counts_df = history_df.groupBy("upload_no").agg(
        count("*").alias("row_count"), explode_rows(fault_aggs)
    )

    def get_baseline(name: str) -> Column:
        return F.max(when(isnull("upload_no"), col(name))).over(
            Window.partitionBy("fault")
        )

    fault_count = col("fault_count")
    row_count = col("row_count")
    base_fault_count = get_baseline("fault_count")
    base_row_count = get_baseline("row_count")
    pooled_rate = (fault_count + base_fault_count) / (row_count + base_row_count)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / base_row_count)
    )
    upload_rate = fault_count / row_count
    base_rate = base_fault_count / base_row_count
    is_worse = (
        upload_rate - base_rate > DRIFT_STANDARD_ERRORS * standard_error
    ).eqNullSafe(True)
    drift_df = counts_df.withColumns(
        {"upload_share": upload_rate, "base_share": base_rate, "worse": is_worse}
    )
    return drift_df.filter(isnotnull("upload_no"))


def catalog_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value of the adult flag, and of the video flag in non-adult rows."""
    flags_df = read_table(spark, data_dir, "film_catalog").select(
        null_if_missing(col("adult")).alias("adult"),
        when(catalog.is_non_adult(), null_if_missing(col("video"))).alias("video"),
    )
    unpivoted_df = flags_df.unpivot([], None, "column_name", "flag_text")
    counts_df = value_counts(unpivoted_df, "flag_text", by=["column_name"])
    return counts_df.withColumn("place", col("place").cast("int"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and null count of each column in the ratings and the cleaned catalogue."""

    def build_profile(table_name: str, df: DataFrame) -> DataFrame:
        return profile_table(df).select(lit(table_name).alias("table_name"), "*")

    return build_profile(
        "film_ratings", read_table(spark, data_dir, "film_ratings")
    ).unionByName(
        build_profile("clean_catalog", read_catalog(spark, data_dir).drop("row_no"))
    )


def approx_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric catalogue columns in one pass, approximating quantiles and cardinality."""
    return sketch_numeric(
        read_catalog(spark, data_dir), MEASURES, QUARTILES | {"q99": 0.99}
    )


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all ratings."""
    summary_df = describe_numeric(read_table(spark, data_dir, "film_ratings"), "rating")
    renames = {name: f"{name}_rating" for name in ("mean", "std", "min", "max")}
    return rename_columns(summary_df, {"count": "rating_count", **renames})


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings in ten equal-width bins between the minimum and maximum rating."""
    histogram_df = histogram(read_table(spark, data_dir, "film_ratings"), "rating")
    return rename_columns(histogram_df, {"count": "rating_count"})


QUERIES = (
    check_file_headers,
    adult_flag_violations,
    catalog_type_failures,
    catalog_quarantine,
    catalog_quality_drift,
    catalog_flag_counts,
    profile_columns,
    approx_catalog_profile,
    describe_ratings,
    rating_histogram,
)
