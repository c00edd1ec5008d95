"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from filmloom.sources.tables import RATING_COLUMNS, TABLE_TYPES, table_schema

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def infobox(
    film_no: int, keys: dict | None = None, without: tuple[str, ...] = ()
) -> str:
    """Return a default infobox record as JSON, overriding `keys` and omitting `without`."""
    record = {
        "url": f"https://encyclopedia.example/{film_no}",
        "imdb_link": f"https://filmbase.example/title/tt{film_no:07d}/",
        "title": f"Film {film_no}",
        "Directed by": f"Director {film_no % 3}",
        "Starring": [f"Star {film_no % 4}", f"Star {film_no % 5}"],
        "Release date": "July 14, 1996",
        "Running time": "100 minutes",
        "Budget": "$2 million",
        "Box office": "$3,500,000",
        "Language": "Common",
    } | (keys or {})
    return json.dumps(
        {key: value for key, value in record.items() if key not in without}
    )


def listing(film_no: int, **fields: str | None) -> dict:
    """Return a default catalog row for the same film as `infobox(film_no)`, overriding `fields`."""
    return {
        "adult": "False",
        "belongs_to_collection": None,
        "budget": "1000000",
        "genres": "[{'id': 1, 'name': 'Drama'}]",
        "id": str(film_no),
        "imdb_id": f"tt{film_no:07d}",
        "original_language": "co",
        "original_title": f"Film {film_no}",
        "overview": "A story.",
        "popularity": "1.5",
        "production_companies": "[{'name': 'Acme Films', 'id': 1}]",
        "production_countries": "[]",
        "release_date": "1996-07-14",
        "revenue": str(100_000 * film_no),
        "runtime": "95.0",
        "spoken_languages": "[]",
        "tagline": None,
        "title": f"Film {film_no}",
        "video": "False",
        "vote_average": "6.5",
        "vote_count": "10",
    } | fields


def numbered_records(texts: list[str], **columns) -> list[dict]:
    return [
        {"record_no": record_no, "record_json": text, **columns}
        for record_no, text in enumerate(texts, 1)
    ]


def numbered_rows(rows: list[dict], **columns) -> list[dict]:
    return [{"row_no": row_no, **row, **columns} for row_no, row in enumerate(rows, 1)]


def rating_rows(rows: list[tuple], **columns) -> list[dict]:
    return [dict(zip(RATING_COLUMNS, row, strict=True)) | columns for row in rows]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the named landing table."""
    return spark.createDataFrame(arrow_table(name, rows), table_schema(name))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all landing tables to `folder` as Parquet; tables not provided are written empty."""
    for name in TABLE_TYPES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order and within float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLE_TYPES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the result of running `sql` in DuckDB."""
    expected = run_sql(sql, data_dir)
    expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
    expected_schema = list(zip(expected.columns, expected_types, strict=True))
    assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
    assert_same_rows(df.collect(), expected.fetchall())


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9e}"))
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
