"""Graph traversal to any depth. Both operators run to convergence in a logarithmic number of iterations."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from callpulse.operators.joins import join_lookup
from callpulse.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000
_FAN_IN = 8


def follow_successors(links: DataFrame) -> DataFrame:
    """Given one `(node, successor)` row per node, return `(node, end, hops)` with the end of each node's path.

    A null successor ends a path. A path that enters a cycle gets the cycle's lowest node and null hops.

    Uses pointer jumping: each iteration doubles the path segment covered by an unresolved node and tracks its lowest
    node. Two consecutive segments share their lowest node only if the path has traversed a full cycle.
    """
    paths = materialize(
        links.select(
            "node",
            coalesce("successor", "node").alias("end"),
            col("successor").isNotNull().cast("long").alias("hops"),
            col("node").alias("lowest"),
            col("successor").isNotNull().alias("open"),
        )
    )
    while not paths.filter("open").isEmpty():
        next_segments = paths.select(
            col("node").alias("end"),
            struct("end", "hops", "lowest", "open").alias("ahead"),
        )
        is_cycle = col("ahead.open") & (col("lowest") == col("ahead.lowest"))
        extended_paths = join_lookup(
            paths.filter("open"), next_segments, ["end"]
        ).select(
            "node",
            when(is_cycle, col("lowest")).otherwise(col("ahead.end")).alias("end"),
            when(~is_cycle, col("hops") + col("ahead.hops")).alias("hops"),
            least("lowest", "ahead.lowest").alias("lowest"),
            (col("ahead.open") & ~is_cycle).alias("open"),
        )
        paths = materialize(
            extended_paths.unionByName(paths.filter("NOT open")).hint("rebalance")
        )
    return paths.select("node", "end", "hops")


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(node, leader)` per partition, where the leader is the lowest-hash node of the local component."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_list = list(batches)
        if not batch_list:
            return
        endpoints, hashes = (
            pa.concat_arrays(
                [batch[prefix + end] for end in ("a", "b") for batch in batch_list]
            )
            for prefix in ("", "hash_")
        )
        nodes = endpoints.take(pc.sort_indices(hashes)).unique()
        a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        leader = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while (leader != leader[leader]).any():
                leader = leader[leader]
            a, b = leader[a], leader[b]
        yield pa.record_batch({"node": nodes, "leader": nodes.take(leader)})

    hashed_edges = edges.withColumns(
        {f"hash_{end}": xxhash64(lit(seed), end) for end in ("a", "b")}
    )
    return hashed_edges.mapInArrow(union_find, edges.toDF("node", "leader").schema)


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return `(node, leader, rivals)`: each node's lowest-hash leader across partitions, and its other leaders."""
    sort_key = struct(xxhash64(lit(seed), "leader"), "leader")
    ranked = array_sort(collect_set(sort_key))["leader"].alias("ranked")
    leaders = (
        _find_local_leaders(edges.repartition(num_partitions), seed)
        .groupBy("node")
        .agg(ranked)
    )
    other_leaders = F.slice("ranked", 2, size("ranked"))
    return leaders.select(
        "node", col("ranked")[0].alias("leader"), other_leaders.alias("rivals")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """For undirected `(a, b)` edges, return `(node, component, size)`, identifying each component by its lowest node.

    Each iteration repartitions the edges evenly, so a node may have any degree. Each task merges the nodes that its
    edges connect, and the graph contracts to the edges between a node's leaders in different partitions.
    Leaders are chosen by a new hash in every iteration, so even a long chain shrinks by a constant factor. The number
    of partitions starts at the cluster's parallelism and decreases each iteration, as far as `edges_per_task` allows.
    """
    edges = materialize(edges.select("a", "b"))
    num_partitions = max(edges.sparkSession.sparkContext.defaultParallelism, 2)
    levels = []
    while num_edges := edges.count():
        num_partitions = max(num_partitions, math.ceil(num_edges / edges_per_task))
        levels.append(
            materialize(_contract_edges(edges, num_partitions, seed=len(levels)))
        )
        edges = (
            levels[-1]
            .select(col("leader").alias("a"), explode("rivals").alias("b"))
            .distinct()
        )
        num_partitions //= _FAN_IN

    roots = (levels.pop() if levels else edges.toDF("node", "leader")).select(
        "node", "leader"
    )
    for level in reversed(levels):
        joined = join_lookup(
            level.select("node", "leader"),
            roots.toDF("leader", "root"),
            ["leader"],
            "left",
        )
        roots = materialize(
            joined.select("node", coalesce("root", "leader").alias("leader"))
        )
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_lookup(roots, components, ["leader"]).select(
        "node", "component", "size"
    )
