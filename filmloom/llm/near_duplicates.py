"""Cluster near-duplicate documents using min-max hash LSH and exact Jaccard similarity.

Identical shingle sets are first collapsed into one node. Nodes that share a band key fall in the
same bucket. Pairs within a bucket are never enumerated; instead, its members are compared in tiles
of bounded size, in two passes:

1. Related nodes are sorted into blocks. Each block is compared with itself and with one pivot from
   each of its buckets, which connects any number of near-identical texts at linear cost.
2. If a bucket still spans multiple clusters and blocks, each pair of its blocks is compared, using
   only the members that could merge clusters. No cross-cluster candidate pair goes unchecked.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from filmloom.llm.minmax import ShingleSets, SimilarityConfig, merge_similar
from filmloom.llm.tasks import map_groups, map_slices, struct_array
from filmloom.llm.words import sizes_to_bounds
from filmloom.operators.components import connected_components
from filmloom.operators.joins import lookup_join
from filmloom.operators.ordering import with_preceding_sum
from filmloom.session import materialize

BLOCK_SHINGLES = 1 << 19

# Fixed per-node overhead, in shingles. Bounds the number of short texts in a block.
_NODE_SHINGLES = 256

_SET_KEYS = ["set_high", "set_low"]
_ROW_KEYS = ["id_hash", "text_hash"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Each text is represented by its distinct ASCII-lowercased word shingles. Two texts match if
    their Jaccard similarity is at or above the threshold. `component_id` is the minimum `doc_id` in
    the connected component of matches, and `kept` is true if it equals the row's `doc_id`.
    `block_shingles` bounds task memory and does not affect the result.

    Texts that are null or have no words never match. `component_id` is null only if every `doc_id`
    in the cluster is null. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    clustered = _with_cluster_representative(
        docs, similarity or SimilarityConfig(), block_shingles
    )
    representative_id = col("first.doc_id")
    is_kept = representative_id.eqNullSafe(col("doc_id")).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", representative_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, with all columns unchanged.

    The row with the minimum `doc_id` is kept. Of tied rows, including exact duplicates, one is kept.
    """
    clustered = _with_cluster_representative(
        docs, similarity or SimilarityConfig(), block_shingles
    )
    representative_keys = clustered.select(
        *(col("first")[key].alias(key) for key in _ROW_KEYS)
    ).distinct()
    distinct_docs = docs.select(
        struct("*").alias("row"), *_row_key_columns()
    ).dropDuplicates(_ROW_KEYS)
    return distinct_docs.join(representative_keys, _ROW_KEYS, "left_semi").select(
        "row.*"
    )


def _with_cluster_representative(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's `doc_id` and `n_shingles`, with its cluster representative in `first`."""
    signature = map_slices(
        partial(_compute_signatures, similarity=similarity),
        "text",
        "n_shingles bigint, set_high bigint, set_low bigint, buckets array<bigint>",
    )
    signatures = materialize(
        docs.select("doc_id", *_row_key_columns(), signature.alias("signature")).select(
            "doc_id",
            *_ROW_KEYS,
            "signature.*",
            monotonically_increasing_id().alias("node")
        )
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", *_ROW_KEYS, "node")
    non_empty = signatures.filter(col("n_shingles") > 0).withColumn("own", sort_key)
    duplicate_sets = materialize(
        non_empty.groupBy(*_SET_KEYS)
        .agg(F.min("node").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    non_empty = lookup_join(
        non_empty, duplicate_sets, _SET_KEYS, "left", spread_by="node"
    ).withColumn("original", coalesce("original", "node"))
    nodes = non_empty.filter(col("node") == col("original"))
    clusters = _cluster_candidate_nodes(docs, nodes, similarity, block_shingles).toDF(
        "original", "class"
    )
    members = materialize(
        lookup_join(non_empty, clusters, ["original"], "left", spread_by="node")
        .filter(col("copies").isNotNull() | col("class").isNotNull())
        .select("node", "own", coalesce("class", "original").alias("class"))
    )
    representatives = materialize(
        members.groupBy("class").agg(F.min("own").alias("first"))
    )
    assignments = lookup_join(
        members.drop("own"), representatives, ["class"], spread_by="node"
    )
    return signatures.join(assignments, "node", "left").withColumn(
        "first", coalesce("first", sort_key)
    )


def _cluster_candidate_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the cluster label (`class`) of each `node` that shares a bucket with another node."""
    bucket_entries = nodes.select(
        "node", "n_shingles", *_ROW_KEYS, explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("node").alias("pivot"))
        .filter(col("size") > 1)
    )
    candidates = (
        lookup_join(bucket_entries, shared_buckets, ["bucket"], spread_by="node")
        .groupBy("node", "n_shingles", *_ROW_KEYS)
        .agg(collect_list(struct("size", "pivot", "bucket")).alias("buckets"))
        .withColumns(
            {"home": array_max("buckets").dropFields("bucket"), "class": col("node")}
        )
    )
    candidates = _assign_blocks(candidates, block_shingles)
    keyed_texts = docs.select("text", *_row_key_columns())
    candidate_keys = candidates.select(*_ROW_KEYS, "node")
    texts = materialize(
        lookup_join(
            keyed_texts, candidate_keys, _ROW_KEYS, spread_by=spark_partition_id()
        )
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    candidates = _merged(candidates, _build_pivot_tiles(candidates), texts, similarity)
    unresolved_buckets = _find_unresolved_buckets(candidates)
    if not unresolved_buckets.isEmpty():
        members = lookup_join(
            _explode_buckets(candidates),
            unresolved_buckets,
            ["bucket"],
            spread_by="node",
        )
        unresolved_nodes = members.groupBy("node", "n_shingles", "home", "class").agg(
            collect_list(struct("bucket")).alias("buckets")
        )
        tile_assignments = _build_cross_block_tiles(
            _assign_blocks(unresolved_nodes, block_shingles)
        )
        candidates = _merged(candidates, tile_assignments, texts, similarity)
    return candidates.select("node", "class")


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Sort nodes by largest bucket, then by cluster, and split into blocks by cumulative weight."""
    weight = col("n_shingles") + _NODE_SHINGLES
    with_offsets = with_preceding_sum(
        candidates, [], ["home", "class", "node"], weight, "before"
    )
    block = floor(col("before") / block_shingles)
    return materialize(with_offsets.withColumn("block", block).drop("before"))


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.select("*", inline("buckets")).drop("buckets")


def _build_pivot_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, containing its nodes and the pivots of their buckets."""
    tile_nodes = array_distinct(array_append("buckets.pivot", col("node")))
    tile_assignments = candidates.select(
        "block", explode(tile_nodes).alias("node")
    ).distinct()
    return tile_assignments.withColumns(
        {"other_block": col("block"), "class": col("node")}
    )


def _find_unresolved_buckets(candidates: DataFrame) -> DataFrame:
    """Return the buckets whose non-pivot members span multiple clusters and multiple blocks."""
    has_multiple_values = [
        (F.min(name) < F.max(name)).alias(name) for name in ("class", "block")
    ]
    non_pivots = _explode_buckets(candidates).filter(col("node") != col("pivot"))
    unresolved = (
        non_pivots.groupBy("bucket")
        .agg(*has_multiple_values)
        .filter(col("class") & col("block"))
    )
    return materialize(unresolved.select("bucket"))


def _build_cross_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block pair, of the nodes that share a bucket with another cluster in it."""
    members = _explode_buckets(candidates).select("bucket", "block", "class", "node")
    single_cluster = when(F.min("class") == F.max("class"), F.min("class"))
    bucket_blocks = materialize(
        members.groupBy("bucket", "block").agg(single_cluster.alias("only_class"))
    )

    def may_differ_from_other(col_name: str) -> Column:
        return coalesce(col(col_name) != col("other_class"), lit(True))

    block_pairs = (
        bucket_blocks.join(
            bucket_blocks.toDF("bucket", "other_block", "other_class"), "bucket"
        )
        .filter(may_differ_from_other("only_class"))
        .drop("only_class")
    )
    tile_keys = ("block", "other_block")
    return (
        members.join(block_pairs, ["bucket", "block"])
        .filter(may_differ_from_other("class"))
        .select(
            least(*tile_keys).alias(tile_keys[0]),
            greatest(*tile_keys).alias(tile_keys[1]),
            "node",
            "class",
        )
        .distinct()
    )


def _merged(
    candidates: DataFrame,
    tile_assignments: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare the texts within each tile and merge the clusters of matching nodes."""
    tile_texts = lookup_join(
        texts, materialize(tile_assignments), ["node"], spread_by="node"
    )
    verify_tile = partial(_verify_candidates, similarity=similarity)
    edges = materialize(
        map_groups(
            tile_texts,
            ["block", "other_block"],
            verify_tile,
            "class bigint, root bigint",
        )
    )
    # Most clusters appear in only one tile. Only those linking two roots need connected components.
    roots = materialize(edges.groupBy("class").agg(F.min("root").alias("least_root")))
    root_edges = lookup_join(edges, roots, ["class"], spread_by="root").select(
        "root", "least_root"
    )
    components = materialize(
        connected_components(root_edges).toDF("least_root", "component")
    )
    with_roots = lookup_join(candidates, roots, ["class"], "left", spread_by="node")
    return materialize(
        lookup_join(with_roots, components, ["least_root"], "left", spread_by="node")
        .withColumn("class", coalesce("component", "least_root", "class"))
        .drop("component", "least_root")
    )


def _row_key_columns() -> list[Column]:
    return [
        xxhash64(name).alias(key)
        for name, key in zip(("doc_id", "text"), _ROW_KEYS, strict=True)
    ]


def _compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    sets = ShingleSets.of(texts, similarity.shingle_words)
    keys, (high, low) = sets.band_keys(similarity), sets.digests()
    buckets = pa.ListArray.from_arrays(
        sizes_to_bounds(sets.sizes > 0) * keys.shape[1], keys.ravel()
    )
    return struct_array(
        n_shingles=sets.sizes, set_high=high, set_low=low, buckets=buckets
    )


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Map each cluster that matches another in the tile to the minimum label in its component."""
    sets = ShingleSets.of(tile["text"].combine_chunks(), similarity.shingle_words)
    labels = tile["class"].to_numpy()
    roots = merge_similar(sets, labels, similarity)
    merged_roots = set(roots[roots != labels].tolist())
    pairs = zip(labels.tolist(), roots.tolist(), strict=True)
    root_by_label = {label: root for label, root in pairs if root in merged_roots}
    schema = pa.schema({"class": pa.int64(), "root": pa.int64()})
    return pa.table([[*root_by_label], [*root_by_label.values()]], schema=schema)
