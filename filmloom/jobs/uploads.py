"""Shared logic for tables built from an initial load and updated incrementally from uploads."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filmloom.errors import UploadOrderError
from filmloom.session import create_scratch_dir
from filmloom.sources.stores import ParquetStore, Step


class UploadTarget(ABC):
    """Base class for tables that ingest each upload exactly once, despite retries or redelivery.

    Subclasses define how a step updates their tables and store their metadata in `step.notes` under
    `NAME`. The initial load is an ordinary step whose rows have a null `upload_no`.
    """

    NAME: str
    ORDER_MATTERS = False

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the tables under `root`, or create new ones in a scratch directory."""
        self.tables = ParquetStore(spark, root or create_scratch_dir(spark, "uploads"))

    def load(self, *sources: DataFrame) -> None:
        """Run the initial load, unless it has already been applied."""
        with self.tables.step() as step:
            if self.NAME not in step.notes:
                step.notes[self.NAME] = {}
                self._load(step, *sources)

    def apply(self, *uploads: DataFrame) -> list[int]:
        """Ingest the uploads not yet applied in a single step and return their upload numbers.

        Each upload must be complete: once its number is in the ledger, it is never read again.
        """
        with self.tables.step() as step:
            return self.apply_in(step, *uploads)

    def apply_in(self, step: Step, *uploads: DataFrame) -> list[int]:
        """Like `apply`, but within a step that also updates other tables under the same root."""
        if self.NAME not in step.notes:
            raise UploadOrderError("uploads need a first load to be applied to")
        applied = step.notes[self.NAME].setdefault("uploads", [])
        pending = sorted(set(collect_upload_numbers(uploads)) - set(applied))
        if self.ORDER_MATTERS and pending and applied and pending[0] < max(applied):
            raise UploadOrderError(
                f"upload {pending[0]} comes after upload {max(applied)}"
            )
        if pending:
            applied += pending
            self._take_in(step, *_filter_uploads(uploads, pending))
        return pending

    def backfill(
        self,
        initial_load: Sequence[DataFrame],
        uploads: Sequence[DataFrame],
        increments: int = 2,
    ) -> None:
        """Process the full history in a few batches, so an interruption loses at most one.

        As a final idempotency check, the last upload is replayed and must be skipped.
        """
        self.load(*initial_load)
        if upload_numbers := collect_upload_numbers(uploads):
            for batch in batched(
                upload_numbers, ceil(len(upload_numbers) / increments)
            ):
                self.apply(*_filter_uploads(uploads, batch))
            if self.apply(*_filter_uploads(uploads, upload_numbers[-1:])):
                raise RuntimeError(f"upload {upload_numbers[-1]} was taken in twice")

    def _load(self, step: Step, *sources: DataFrame) -> None:
        null_upload_no = lit(None).cast("bigint").alias("upload_no")
        self._take_in(step, *(source.select(null_upload_no, "*") for source in sources))

    @abstractmethod
    def _take_in(self, step: Step, *sources: DataFrame) -> None:
        """Ingest new rows into the tables, given one DataFrame per source."""


def collect_upload_numbers(uploads: Sequence[DataFrame]) -> list[int]:
    """Return the distinct upload numbers across all DataFrames, in ascending order."""
    numbers_df = reduce(DataFrame.union, (df.select("upload_no") for df in uploads))
    return sorted(row.upload_no for row in numbers_df.distinct().collect())


def _filter_uploads(
    uploads: Sequence[DataFrame], upload_numbers: Sequence[int]
) -> list[DataFrame]:
    return [df.filter(col("upload_no").isin(*upload_numbers)) for df in uploads]
