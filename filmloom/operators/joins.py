"""Equi-joins that handle data skew.

A side is broadcast only when Spark's estimate or a row count shows it is small enough. Otherwise
hot keys are salted to keep the partitions of the shuffle join balanced.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    call_function,
    col,
    count,
    equal_null,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DataType

from filmloom.functions.arrays import collection_literal
from filmloom.operators.columns import rename_columns, select_columns
from filmloom.session import get_shuffle_partitions

SALT_COL = "_salt"

# A hot key is split into salt buckets a quarter the size of an average partition, subject to a
# minimum row count.
SPLITS_PER_TASK = 4
MIN_ROWS_PER_SPLIT = 500

# Keys are hash-partitioned across 64 sketches so that no single task has to merge them all. A key
# outside the top 16 of its sketch accounts for at most about 0.1% of the rows.
NUM_SKETCHES = 64
KEYS_PER_SKETCH = 16

# With a few fixed-width columns, this many rows make a hash table of about 100 MB.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets (`pieces`) for each hot key of a table. Other keys are not split.

    Keys are identified by hash. A wrong estimate only affects partition balance, never the result.
    """

    key_types: Mapping[str, DataType]
    pieces: Mapping[int, int]
    row_count: int

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> "Salting":
        """Find the hot keys with fixed-size sketches, in one pass over the key columns."""
        key_types = {key: df.schema[key].dataType for key in keys}
        key_hash = _key_hash(key_types)
        top_keys = call_function(
            "approx_top_k", key_hash, lit(KEYS_PER_SKETCH), lit(8 * KEYS_PER_SKETCH)
        )
        sketches = (
            df.groupBy(pmod(key_hash, lit(NUM_SKETCHES)))
            .agg(count("*").alias("rows"), top_keys.alias("frequent"))
            .collect()
        )
        row_count = sum(sketch.rows for sketch in sketches)
        rows_per_partition = row_count / get_shuffle_partitions(df.sparkSession)
        rows_per_bucket = max(rows_per_partition / SPLITS_PER_TASK, MIN_ROWS_PER_SPLIT)
        bucket_counts = {
            key: math.ceil(frequency / rows_per_bucket)
            for sketch in sketches
            for key, frequency in sketch.frequent
            if frequency > rows_per_bucket
        }
        return cls(key_types, bucket_counts, row_count)

    def spread(self, df: DataFrame, by: Column | str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of `by`, which should vary within a key. It must be deterministic so
        that a retried task partitions its rows the same way.
        """
        return df.withColumn(
            SALT_COL, pmod(xxhash64(by), self._piece_count()).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return df.withColumn(
            SALT_COL, explode(sequence(lit(0), self._piece_count() - 1))
        )

    def is_split(self) -> Column:
        """Return whether a row's key has more than one salt bucket."""
        return self._piece_count() > 1

    def _piece_count(self) -> Column:
        if not self.pieces:
            return lit(1)
        hot_keys = collection_literal(list(self.pieces), "array<bigint>")
        index = array_position(hot_keys, _key_hash(self.key_types)).cast("int")
        return get(collection_literal([1, *self.pieces.values()], "array<int>"), index)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    salting: Salting | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting any hot keys in `rows`.

    Pass `salting` if a table that is cheaper to scan than `rows` has the same hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup's rows")
    salting = salting or Salting.measure(rows, *on)
    if not salting.pieces:
        return join_on_keys(rows, lookup, on, how, null_safe)
    salted = salting.spread(rows, spread_by)
    replicated = salting.replicate(lookup)
    return join_on_keys(salted, replicated, [*on, SALT_COL], how, null_safe).drop(
        SALT_COL
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: str, *, spread_by: tuple[str, str]
) -> DataFrame:
    """Perform an inner join, salting hot keys on both sides. The same key may be hot on both."""
    left_salting = Salting.measure(left, on)
    right_salting = Salting.measure(right, on)
    left = left_salting.spread(left, spread_by[0]).withColumnRenamed(
        SALT_COL, "_left_salt"
    )
    right = left_salting.replicate(right).withColumnRenamed(SALT_COL, "_left_salt")
    left = right_salting.replicate(left)
    right = right_salting.spread(right, spread_by[1])
    return left.join(right, [on, "_left_salt", SALT_COL]).drop("_left_salt", SALT_COL)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Join a large or wide table with a materialized lookup table of a few fixed-width columns.

    The lookup is counted first. Up to `BROADCAST_ROWS` rows it is broadcast to avoid shuffling
    `rows`; above that the join is salted. Both strategies give the same result.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return join_on_keys(rows, broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on the given keys, returning the left columns followed by the right non-key columns.

    With `null_safe`, null join keys match each other.
    """
    right_keys = {key: f"_right_{key}" for key in on}
    equal = equal_null if null_safe else operator.eq
    conditions = [
        equal(col(key), col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(rename_columns(right, right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    *,
    spread_by: Column | str,
    salting: Salting | None = None,
) -> DataFrame:
    """Perform a salted left join on `left_on` = `right_on`, keeping only the left join key."""
    lookup = rename_columns(right, {right_on: left_on})
    return salted_join(
        left, lookup, [left_on], "left", spread_by=spread_by, salting=salting
    )


def join_inner_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    *,
    spread_by: Column | str,
    salting: Salting | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Perform an inner join that keeps both sides' columns, suffixing overlapping names.

    `right` is the side that may have hot keys. With `null_safe`, null join keys match each other.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        rename_columns(side, {name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    joined = salted_join(
        right, left, [on], spread_by=spread_by, salting=salting, null_safe=null_safe
    )
    return select_columns(
        joined, [*left.columns, *(name for name in right.columns if name != on)]
    )


def _key_hash(key_types: Mapping[str, DataType]) -> Column:
    return xxhash64(*(col(key).cast(dtype) for key, dtype in key_types.items()))
