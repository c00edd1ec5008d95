"""Stores for output tables. Writes are grouped into steps, which are all-or-nothing transactions."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from filmloom.errors import SchemaError, TableExistsError, TableWriteError
from filmloom.operators.joins import lookup_join
from filmloom.session import (
    ROW_INDEX_COL,
    has_data,
    run_in_parallel,
    qualify_path,
    temporary_tables,
    list_visible_names,
)
from filmloom.sources.buckets import BucketSpec
from filmloom.sources.ledger import FILE_SLOTS, CommitEntry, CommitLog

# Maximum values (rows x columns) per file, unless the session sets `maxRecordsPerFile`. This limits
# how much data a step must rewrite when a single row changes.
VALUES_PER_FILE = 8_000_000

SMALL_FILE_BYTES = 1 << 20

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


class Store(ABC):
    """Base class for file-based and database table stores."""

    spark: SparkSession

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table."""

    @abstractmethod
    def step(self) -> AbstractContextManager:
        """Open a transaction that allows one `replace` or `append` per table.

        Writes are staged and only committed if the block exits normally. Both methods return a
        DataFrame over the staged rows, for use within the block.
        """

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table, replacing both its data and its schema."""
        self.replace_all({table: df})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables in one transaction. If any write fails, no table changes."""
        with self.step() as step:
            run_in_parallel(
                self.spark, *(partial(step.replace, *table) for table in tables.items())
            )

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table, raising `TableExistsError` if it already exists."""
        with self.step() as step:
            self.refuse_existing(table)
            step.replace(table, df)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Raises on a schema mismatch."""
        with self.step() as step:
            step.append(table, df)

    def refuse_existing(self, table: str) -> None:
        """Raise `TableExistsError` if the table already exists."""
        if self.exists(table):
            raise TableExistsError(f"table {table} already exists")


class ParquetStore(Store):
    """Stores each table as a plain Parquet directory under `root`, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._ledger = CommitLog(spark, self.root)

    def folder(self, table: str) -> str:
        """Return the path of the table's directory."""
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return has_data(self.spark, self.folder(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. Passing `schema` avoids a schema inference job."""
        return self.spark.read.load(self.folder(table), "parquet", schema)

    def read_one_file(self, table: str) -> DataFrame | None:
        """Read an arbitrary file of the table, or return None if it has none. All share one schema."""
        folder = self.folder(table)
        file_name = next(list_visible_names(self.spark, folder), None)
        return file_name and self.spark.read.option("basePath", folder).parquet(
            f"{folder}/{file_name}"
        )

    def notes(self) -> dict:
        """Return the job metadata committed so far."""
        return self._ledger.notes()

    @contextmanager
    def step(self) -> Iterator["Step"]:
        entry = self._ledger.next_entry()
        with temporary_tables() as materialize_temp:
            yield Step(self, entry, materialize_temp)
        if tables_not_rewritten := entry.superseded_slots.keys() - entry.extended:
            raise ValueError(
                f"rows were taken out of {', '.join(tables_not_rewritten)} and not put back"
            )
        if entry.replaced or entry.extended:
            self._ledger.commit(entry)

    def write_files(
        self, table: str, df: DataFrame, folder: str, bucket_spec: BucketSpec | None
    ) -> None:
        """Write a table's data files to a new directory."""
        max_records = int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
        with naming_failures(table):
            if bucket_spec:
                bucket_spec.write(df, folder)
            else:
                rows_per_file = max_records or VALUES_PER_FILE // len(df.columns)
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)


class Step:
    """A single transaction on a `ParquetStore`.

    Job metadata in `notes` is persisted if and only if the writes are committed. `hold`
    materializes a DataFrame to a scratch table that is deleted when the step ends.
    """

    def __init__(
        self,
        store: ParquetStore,
        entry: CommitEntry,
        materialize_temp: Callable[[DataFrame], DataFrame],
    ):
        self._store, self._entry = store, entry
        self.notes = entry.notes
        self.hold = materialize_temp

    def before(
        self, table: str, template_df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Read the table as of the start of this step.

        Returns an empty DataFrame with the schema of `template_df` if the table does not exist.
        """
        if not self._store.exists(table):
            return template_df.filter(lit(False))
        if bucket_spec:
            return bucket_spec.read(
                template_df.sparkSession, self._store.folder(table), template_df.schema
            )
        return self._store.read(table)

    def look_up(
        self, table: str, keys_df: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        """Return the rows that match `keys_df`, as of the start of this step.

        Matching is null-safe and hash-based, so rare collisions can return extra rows. The table
        is not shuffled unless the key set is very large.
        """
        stored_df = self.before(table, template_df)
        return (
            self._with_keys(stored_df, keys_df)
            if self._store.exists(table)
            else stored_df
        )

    def take_out(
        self, table: str, keys_df: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        """Return all rows of the files that contain any of the keys, for a copy-on-write update.

        The caller must `append` the updated rows. Those files are removed from the table on
        commit; other files are not rewritten.
        """
        stored_df = self.before(table, template_df)
        if not self._store.exists(table):
            return stored_df
        return self._supersede(
            table, stored_df, self._with_keys(stored_df, keys_df, _slot())
        )

    def merge_small_files(self, table: str) -> None:
        """Compact the table's small files into fewer, larger ones."""
        stored_df = self._store.read(table)
        small_file_slots = stored_df.filter(
            col("_metadata.file_size") < SMALL_FILE_BYTES
        ).select(_slot())
        self.append(
            table, self._supersede(table, stored_df, small_file_slots).hint("rebalance")
        )

    def replace(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Stage an overwrite of the table and return the staged rows."""
        return self._stage(table, df, bucket_spec, self._entry.replaced)

    def append(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Stage an append to the table and return the staged rows."""
        if (stored_df := self._store.read_one_file(table)) is not None:
            require_same_schema(df, stored_df, table)
        return self._stage(table, df, bucket_spec, self._entry.extended)

    def _stage(
        self,
        table: str,
        df: DataFrame,
        bucket_spec: BucketSpec | None,
        staged_tables: list,
    ) -> DataFrame:
        staging_path = self._entry.staged(table)
        self._store.write_files(
            table, df, self._store.folder(staging_path), bucket_spec
        )
        staged_tables.append(table)
        return self._store.read(staging_path, df.schema)

    def _with_keys(
        self, stored_df: DataFrame, keys_df: DataFrame, *extra_cols: Column
    ) -> DataFrame:
        key_hash = xxhash64(*keys_df.columns).alias("_key")
        key_hashes_df = self.hold(keys_df.select(key_hash).distinct())
        hashed_df = stored_df.select(
            "*", *extra_cols, key_hash, col(ROW_INDEX_COL).alias("_row")
        )
        matched_df = lookup_join(
            hashed_df, key_hashes_df, ["_key"], "left_semi", spread_by="_row"
        )
        return matched_df.drop("_key", "_row")

    def _supersede(
        self, table: str, stored_df: DataFrame, slots_df: DataFrame
    ) -> DataFrame:
        slots = slots_df.select("_slot").distinct().toArrow()["_slot"].to_pylist()
        if not slots:
            return stored_df.filter(lit(False))
        self._entry.superseded_slots[table] = slots
        return (
            stored_df.select("*", _slot())
            .filter(f"_slot IN ({str(slots)[1:-1]})")
            .drop("_slot")
        )


def append_step_number() -> Column:
    """Return the zero-based number of the step that appended a row, parsed from its file name."""
    return regexp_extract("_metadata.file_name", r"^step-(\d+)-", 1).try_cast("bigint")


@contextmanager
def naming_failures(table: str) -> Iterator[None]:
    """Wrap Spark exceptions in a `TableWriteError` that names the table being written."""
    try:
        yield
    except SPARK_EXCEPTIONS as exc:
        raise TableWriteError(f"could not write table {table}") from exc


def require_same_schema(df: DataFrame, stored_df: DataFrame, table: str) -> None:
    """Raise `SchemaError` unless `df` has the stored table's column names and types, in any order."""
    if sorted(df.dtypes) != sorted(stored_df.dtypes):
        raise SchemaError(
            f"table {table} has the columns {stored_df.dtypes}, not {df.dtypes}"
        )


def _slot() -> Column:
    return (crc32("_metadata.file_name") % FILE_SLOTS).alias("_slot")
