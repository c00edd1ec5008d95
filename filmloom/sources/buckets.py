"""Parquet directories bucketed by key, so that joins on that key can avoid shuffling them.

Spark only supports bucketing for catalog tables. A directory is registered as an external table
just long enough to be written or resolved; dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucket keys and bucket count, which must not change once the table is created."""

    keys: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a new directory, with one sorted run per non-empty bucket."""
        with _temp_catalog_table(df.sparkSession) as table_name:
            writer = (
                self.deal(df).write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
            )
            writer.saveAsTable(table_name, "parquet", path=folder)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a directory as a bucketed table. Each bucket may contain multiple sorted runs."""
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
                " LOCATION :folder",
                {"folder": folder},
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"filmloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
