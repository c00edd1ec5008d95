"""Corpus sharding, and resharding that minimizes data movement.

A shard set is defined by a manifest of Parquet files. Resharding rewrites only the files that lose
rows; the new manifest references the other files in place. The old set is left intact, and the new
one is committed by writing its manifest.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    get,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    xxhash64,
)

from filmloom.functions.arrays import collection_literal
from filmloom.llm.carry import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from filmloom.llm.transport import min_cost_flow
from filmloom.operators.joins import lookup_join
from filmloom.session import materialize, qualify_path, create_small_df


@dataclass(frozen=True)
class Shards:
    """A shard set whose manifest is stored in `folder`."""

    spark: SparkSession
    folder: str

    @property
    def manifest(self) -> DataFrame:
        """One row per file, with its shard, row and byte counts, and offsets within the shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return dict(self.manifest.groupBy("shard").sum("bytes").collect())

    def read(self) -> DataFrame:
        """Read all rows with `size`, `shard` and `slot`, a contiguous 0-based index per shard."""
        manifest = self.manifest
        file_offsets_df = manifest.select("file_id", "shard", "first_slot")
        rows_df = lookup_join(
            self._rows(manifest), file_offsets_df, ["file_id"], spread_by="row"
        )
        slot = col("first_slot") + col("row")
        return unpack_passthrough(rows_df.withColumn("slot", slot), "shard", "slot")

    def _rows(self, files_df: DataFrame) -> DataFrame:
        """Read the rows of the given files, pruning all other files from the scan.

        Resharding keeps a shard's leading files and moves its trailing ones, so a path range is
        enough to identify them.
        """
        path_ranges = (
            files_df.groupBy("folder", "shard")
            .agg(F.min("file"), F.max("file"))
            .collect()
        )
        buckets = [[] for _ in range(len(path_ranges) + 1)]
        for path_range in path_ranges:
            buckets[path_range.shard % len(buckets)].append(path_range[2:])
        bucket_index = pmod(_shard_id_from_path(), lit(len(buckets)))
        ranges = get(
            collection_literal(buckets, "array<array<array<string>>>"), bucket_index
        )
        in_range = exists(
            ranges, lambda bounds: col("file").between(bounds[0], bounds[1])
        )
        return self._scan({path_range.folder for path_range in path_ranges}).filter(
            in_range
        )

    def _scan(self, folders: set[str]) -> DataFrame:
        schema_path = f"{self.folder}/schema"
        reader = self.spark.read.schema(self.spark.read.parquet(schema_path).schema)
        df = reader.parquet(schema_path, *folders, recursiveFileLookup=True)
        metadata = df.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
        return pack_passthrough(
            df,
            df.columns,
            file=file_path,
            file_id=xxhash64(file_path),
            row=row_index,
            size=col("size"),
        )


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null), plus one byte of per-row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def write_shards(docs: DataFrame, shard: Column, folder: str) -> Shards:
    """Write documents to a new `folder`, partitioned by `shard`, without a shuffle.

    Rows with a null shard go to shard 0. All rows and columns are preserved, except that `size`,
    `shard` and `slot` overwrite input columns of the same name.
    """
    columns = {"size": text_size(), "shard": coalesce(shard.cast("int"), lit(0))}
    return _publish(docs.withColumns(columns), folder)


def reshard(
    old_shards: Shards,
    capacities: int | Sequence[int],
    folder: str,
    costs: np.ndarray | None = None,
) -> Shards:
    """Redistribute the rows of `old_shards` into a new shard set.

    `capacities` is either each new shard's capacity in bytes or a number of equal-sized shards.

    A minimum-cost flow determines how many bytes move from each old shard to each new one. A byte
    costs 0 if its shard number is unchanged and 1 otherwise, or `costs[old shard, new shard]` if
    given. Each shard keeps its leading bytes and transfers the rest in contiguous row ranges.

    A row is assigned by its middle byte, so a shard deviates from its planned size by at most half
    a row per split point. Duplicate texts and rows get no special handling, as a group of
    duplicates may be larger than a shard. Empty input gives an empty set. The new set still depends
    on the old files that were not rewritten.
    """
    sizes = old_shards.sizes()
    if isinstance(capacities, int):
        capacities = [-(-sum(sizes.values()) // capacities)] * capacities
    transfers_df = create_small_df(
        old_shards.spark,
        _plan_transfers(sizes, capacities, costs),
        "shard int, target int, from_byte bigint, to_byte bigint",
    )
    manifest = old_shards.manifest
    row_ranges_df = materialize(
        _plan_row_ranges(old_shards, manifest, broadcast(transfers_df))
    )
    affected_files_df = row_ranges_df.filter(col("target") != col("shard")).select(
        "file_id"
    )
    affected_rows_df = old_shards._rows(
        manifest.join(affected_files_df, "file_id", "left_semi")
    )
    affected_ranges_df = row_ranges_df.join(
        affected_files_df, "file_id", "left_semi"
    ).drop("shard")
    rewritten_df = (
        lookup_join(affected_rows_df, affected_ranges_df, ["file_id"], spread_by="row")
        .filter(col("row").between(col("first_row"), col("last_row")))
        .select(PASSTHROUGH_COLUMN, col("target").alias("shard"))
    )
    unchanged_files_df = manifest.join(affected_files_df, "file_id", "left_anti")
    return _publish(
        unpack_passthrough(rewritten_df, "shard"), folder, unchanged_files_df
    )


def _plan_transfers(
    sizes: dict[int, int], capacities: Sequence[int], costs: np.ndarray | None
) -> list[tuple[int, int, int, int]]:
    """Convert the min-cost flow to byte ranges per old shard, starting with the retained range."""
    flow = min_cost_flow(sizes, capacities, costs)
    transfers, assigned_bytes = [], Counter()
    for shard, target in sorted(flow, key=lambda route: (route[0] != route[1], route)):
        from_byte = assigned_bytes[shard]
        assigned_bytes[shard] += flow[shard, target]
        transfers.append((shard, target, from_byte, assigned_bytes[shard]))
    return transfers


def _plan_row_ranges(
    old_shards: Shards, manifest: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Map the transfers' byte ranges to row ranges per file. Reads only sizes, not text."""
    first_byte = col("first_byte")
    from_byte = col("from_byte")
    to_byte = col("to_byte")
    overlaps_df = manifest.join(transfers_df, "shard").filter(
        (first_byte < to_byte) & (from_byte < first_byte + col("bytes"))
    )
    outgoing_df = overlaps_df.filter(col("target") != col("shard"))
    cumulative_size = F.sum("size").over(Window.partitionBy("file_id").orderBy("row"))
    middle_byte = cumulative_size - shiftright("size", 1) - 1
    return (
        old_shards._rows(outgoing_df)
        .select("file_id", "row", middle_byte.alias("middle"))
        .join(overlaps_df, "file_id")
        .filter((first_byte + col("middle")).between(from_byte, to_byte - 1))
        .groupBy("file_id", "shard", "target")
        .agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"))
    )


def _publish(
    df: DataFrame, folder: str, unchanged_files_df: DataFrame | None = None
) -> Shards:
    """Write rows partitioned by `shard`, then a manifest with new files after unchanged ones."""
    shards = Shards(df.sparkSession, qualify_path(df.sparkSession, folder))
    data_path = f"{shards.folder}/data"
    df.drop("shard").limit(0).write.parquet(f"{shards.folder}/schema")
    df.write.parquet(data_path, partitionBy="shard")
    files_df = (
        shards._scan({data_path})
        .groupBy("file", "file_id")
        .agg(count("*").alias("rows"), F.sum("size").alias("bytes"))
        .withColumn("shard", _shard_id_from_path())
        .withColumns({"folder": lit(data_path), "first_slot": lit(None).cast("bigint")})
    )
    if unchanged_files_df is not None:
        files_df = files_df.unionByName(unchanged_files_df.drop("first_byte"))
    shard_window = Window.partitionBy("shard").orderBy(
        asc_nulls_last("first_slot"), "file"
    )
    offsets = {
        offset_col: F.sum(count_col).over(shard_window) - col(count_col)
        for offset_col, count_col in (("first_slot", "rows"), ("first_byte", "bytes"))
    }
    files_df.withColumns(offsets).write.parquet(f"{shards.folder}/manifest")
    return shards


def _shard_id_from_path() -> Column:
    return regexp_extract("file", r"shard=(-?\d+)/[^/]+$", 1).try_cast("int")
