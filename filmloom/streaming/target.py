"""Shared streaming utilities: file sources and a base sink with exactly-once batch writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmloom.sources.stores import ParquetStore, Step
from filmloom.sources.tables import table_schema

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Approximate micro-batch size when processing a backlog. A larger file forms its own batch.
BATCH_BYTES = 1 << 30

# Compaction interval for small files, since every batch writes at least one file to each table.
BATCHES_PER_MERGE = 100

# Spark's split size is never smaller than the estimated file open cost, which defaults to 4 MB.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "1m"}


def read_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the source table's schema."""
    reader = spark.readStream.schema(table_schema(table))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def open_with_small_splits(
    spark: SparkSession, open_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream with small input splits, so even batches of a few MB run in parallel.

    Split size comes from the session that opens the files, so the stream is opened in a separate
    session and shared through a global temp view. The configuration of `spark` is not modified.
    """
    reader_session = spark.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    for key, value in (spark.conf.getAll | SMALL_SPLIT_SETTINGS).items():
        # Application-level configs cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    open_stream(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class StreamSink(ABC):
    """Base sink that writes one stream to tables, with its checkpoint under the same root.

    All state is stored in the tables, so no watermark drops late rows. Spark may replay the last
    batch after a restart; the last committed batch ID is recorded under `NAME` in the store's
    metadata to make writes idempotent.
    """

    NAME: str
    MERGED_TABLES: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, root: str, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ):
        self.tables = ParquetStore(spark, root)
        self.trigger = trigger

    def _start(self, stream: DataFrame) -> StreamingQuery:
        writer = stream.writeStream.trigger(**self.trigger).foreachBatch(self._store)
        return writer.start(
            checkpointLocation=self.tables.folder(f"_checkpoints/{self.NAME}")
        )

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        with self.tables.step() as step:
            metadata = step.notes.setdefault(self.NAME, {"batch_no": -1})
            if batch_no < metadata["batch_no"]:
                raise RuntimeError(
                    f"the checkpoint of {self.NAME} is older than its tables"
                )
            if batch_no > metadata["batch_no"]:
                metadata["batch_no"] = batch_no
                self._take_in(step, batch_df)
        if (batch_no + 1) % BATCHES_PER_MERGE == 0:
            with self.tables.step() as step:
                for table in self.MERGED_TABLES:
                    step.merge_small_files(table)

    @abstractmethod
    def _take_in(self, step: Step, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the target tables."""
