"""Schemas and reader for the landed source tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from filmloom.operators.columns import require_columns

CATALOG_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_epoch": "bigint",
}
RATING_COLUMNS = tuple(RATING_TYPES)

# Maps the header names in a ratings CSV file to the column names above.
RATING_HEADER = {
    "userId": "user_id",
    "movieId": "movie_id",
    "rating": "rating",
    "timestamp": "rated_epoch",
}

_UPLOAD_TYPES = {"upload_no": "bigint"}
_RECORD_TYPES = {"record_no": "bigint", "record_json": "string"}
_CATALOG_TYPES = {"row_no": "bigint"} | dict.fromkeys(CATALOG_COLUMNS, "string")
_FILE_TYPES = {"file_no": "bigint", "file_text": "string"}

TABLE_TYPES = {
    "infoboxes": _RECORD_TYPES,
    "film_catalog": _CATALOG_TYPES,
    "film_ratings": RATING_TYPES,
    "upload_log": _UPLOAD_TYPES | {"received_at": "timestamp_ntz"},
    "infobox_uploads": _UPLOAD_TYPES | _RECORD_TYPES,
    "catalog_uploads": _UPLOAD_TYPES | _CATALOG_TYPES,
    "rating_uploads": _UPLOAD_TYPES | RATING_TYPES,
    "infobox_files": _FILE_TYPES,
    "catalog_files": _FILE_TYPES,
    "rating_files": _FILE_TYPES,
}


def table_schema(name: str) -> str:
    """Return the declared schema of a landed table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_TYPES[name].items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a landed table. Fails fast, naming any missing column."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(df, TABLE_TYPES[name], source=name).select(
        *TABLE_TYPES[name]
    )
