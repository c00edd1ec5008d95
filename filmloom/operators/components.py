"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from filmloom.operators.joins import Salting, salted_join
from filmloom.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node connected to another in a two-column edge list.

    A component is identified by one of its nodes. Each iteration merges every node into its first
    neighbour in a pseudo-random order, which shrinks the graph by a constant factor. A chain of n
    nodes takes about log n iterations, and the total work is linear in the number of edges.
    """
    levels = []
    edges = _symmetrize_edges(edge_list)
    while (salting := Salting.measure(edges, "node")).row_count:
        # Using the same seed for two iterations collapses a star graph of any size.
        leaders = _elect_leaders(edges, seed=len(levels) // 2)
        levels.append((leaders, salting))
        half_relabelled = (
            _join_leaders(edges, leaders, salting).drop("node").toDF("node", "other")
        )
        edges = _symmetrize_edges(
            _join_leaders(half_relabelled.distinct(), leaders, salting).drop("node")
        )

    components = edges.toDF("node", "leader")
    for leaders, salting in reversed(levels):
        leader_edges = leaders.select("leader", "node").toDF("node", "other")
        components = (
            _join_leaders(leader_edges, components, salting)
            .drop("node")
            .toDF("node", "leader")
        )
    return components.withColumnRenamed("leader", "component")


def _symmetrize_edges(edge_list: DataFrame) -> DataFrame:
    """Return each distinct edge once in each direction, dropping self-loops."""
    edges = edge_list.toDF("a", "b").filter(col("a") != col("b"))
    directions = [
        struct(col(a).alias("node"), col(b).alias("other")) for a, b in ("ab", "ba")
    ]
    return materialize(edges.select(inline(array(*directions))).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader: the node with the lowest seeded hash among it and its neighbours."""
    node_key, neighbour_key = (
        struct(
            xxhash64(endpoint, lit(seed)).alias("turn"), col(endpoint).alias("leader")
        )
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(least(node_key, neighbour_key))["leader"].alias("leader")
    )


def _join_leaders(edges: DataFrame, leaders: DataFrame, salting: Salting) -> DataFrame:
    """Add the `leader` of each edge's `node`, defaulting to the node itself."""
    joined = salted_join(
        edges, leaders, ["node"], "left", spread_by="other", salting=salting
    )
    return joined.withColumn("leader", coalesce("leader", "node"))
