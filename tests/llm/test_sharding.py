"""Tests that resharding preserves all rows, respects capacities and minimises data movement."""

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from filmloom.llm.sharding import reshard, write_shards
from filmloom.llm.transport import min_cost_flow
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    slots = [
        (shard, slot)
        for shard, count in sorted(counts.items())
        for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == slots


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    row_shards = rng.integers(3, size=5)
    slot_shards = rng.integers(4, size=6)
    sizes = np.bincount(row_shards, minlength=3)
    capacities = np.bincount(slot_shards, minlength=4)
    costs = rng.integers(9, size=(3, 4))
    flow = np.zeros_like(costs)
    for edge, amount in min_cost_flow(
        dict(enumerate(sizes)), capacities, costs
    ).items():
        flow[edge] = amount
    assert flow.min() >= 0
    assert all(flow.sum(axis=1) == sizes) and all(flow.sum(axis=0) <= capacities)
    assert (flow * costs).sum() == costs[
        row_shards, list(permutations(slot_shards, 5))
    ].sum(axis=1).min()


@pytest.mark.parametrize(
    ("old_count", "new_count"), [(1, 9), (9, 1), (7, 7), (20_000, 30_000)]
)
def test_default_costs_move_only_shard_overflow(old_count, new_count):
    rng = np.random.default_rng(old_count)
    sizes = dict(enumerate(rng.integers(10**10, size=old_count).tolist(), start=-1))
    capacities = rng.multinomial(
        sum(sizes.values()) + 5, [1 / new_count] * new_count
    ).tolist()
    flow = min_cost_flow(sizes, capacities)
    outflow = Counter()
    inflow = Counter()
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    for (source, target), amount in flow.items():
        outflow[source] += amount
        inflow[target] += amount
    assert outflow == Counter(sizes) and inflow <= capacity_by_shard
    moves = [amount for (source, target), amount in flow.items() if source != target]
    assert (
        sum(moves) == (outflow - capacity_by_shard).total()
        and len(moves) < old_count + new_count
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError, match="cannot hold 9"):
        min_cost_flow({0: 4, 1: 5}, [8], np.ones((2, 1), int))


def test_reshard_moves_only_overflow_and_rewrites_only_affected_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "10"})
    docs = documents(spark, ["same text"] * 120).coalesce(1)
    old_shards = write_shards(
        docs, (col("doc_id") >= 95).cast("int"), f"{tmp_path}/old"
    )
    new_shards = reshard(old_shards, 4, f"{tmp_path}/new")

    old_rows, new_rows = (
        sorted(shards.read().collect()) for shards in (old_shards, new_shards)
    )
    assert new_shards.sizes() == dict.fromkeys(range(4), 300)
    assert_contiguous_slots(new_rows)
    unchanged = [
        (old, new) for old, new in zip(old_rows, new_rows, strict=True) if old == new
    ]
    assert len(unchanged) == 30 + 25
    reused_counts_df = (
        new_shards.manifest.filter(col("file").contains("/old/"))
        .groupBy("shard")
        .sum("rows")
    )
    assert collect_sorted_rows(reused_counts_df) == [(0, 30), (1, 25)]

    parity_mismatch = np.add.outer(range(4), range(2)) % 2
    costs = 1 + 9 * parity_mismatch - np.eye(4, 2, dtype=int)
    merged_shards = reshard(new_shards, [650, 650], f"{tmp_path}/halved", costs)
    merged_rows = sorted(merged_shards.read().collect())
    assert [row.shard for row in merged_rows] == [row.shard % 2 for row in new_rows]
    assert_contiguous_slots(merged_rows)


def test_reshard_does_not_open_unaffected_files(spark, tmp_path):
    docs = documents(spark, ["same text"] * 8).coalesce(1)
    old_shards = write_shards(docs, (col("doc_id") >= 6).cast("int"), f"{tmp_path}/old")
    # Deliberately corrupt the file so that any task that opens it fails.
    (unaffected_file,) = tmp_path.glob("old/data/shard=1/*.parquet")
    unaffected_file.write_bytes(b"no Parquet")
    assert reshard(old_shards, 2, f"{tmp_path}/new").sizes() == {0: 40, 1: 40}


def test_reshard_preserves_edge_case_rows_and_columns(spark, tmp_path, as_if_large):
    old_shards = write_shards(
        edge_case_documents(spark), col("doc_id") % 2, f"{tmp_path}/old shards"
    )
    rows = reshard(old_shards, 3, f"{tmp_path}/new").read().collect()
    expected = [
        (
            doc_id,
            zlib.crc32(repr(text).encode()),
            *CONFLICTING_COLUMNS,
            len((text or "").encode()) + 1,
        )
        for doc_id, text in edge_case_rows()
    ]
    actual = [(row[0], zlib.crc32(repr(row[1]).encode()), *row[2:-2]) for row in rows]
    assert_same_rows(actual, expected)
    assert_contiguous_slots(rows)


def test_reshard_handles_empty_input(spark, tmp_path):
    old_shards = write_shards(documents(spark, []), lit(0), f"{tmp_path}/old")
    result_df = reshard(old_shards, 8, f"{tmp_path}/new").read()
    assert (
        result_df.columns == ["doc_id", "text", "size", "shard", "slot"]
        and result_df.collect() == []
    )
