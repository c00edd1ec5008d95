"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from filmloom.session import ship_package

# Intermediate arrays use tens of bytes per byte of text, so batches are sliced to this size.
SLICE_BYTES = 1 << 20


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `values` in an Arrow UDF. It must return one result per value."""
    ship_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_bytes))

    # Spark would inline a deterministic UDF into every filter and field access that uses it.
    return arrow_udf(apply, result_type).asNondeterministic()(values)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda table: func(table), schema)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` each. Individual values are never split."""
    if pa.types.is_nested(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // slice_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values.slice(start, end - start)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield slices of the first column of each batch in a partition."""
    for batch in batches:
        yield from iter_slices(batch.column(0))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and `offsets` without copying the bytes.

    This is the inverse of `flatten_bytes`.
    """
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into a struct array, for returning multiple results per value."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
