"""Approximate nearest neighbours by cosine similarity, without an all-pairs comparison.

Points are first compared within small buckets from random-hyperplane locality-sensitive hashing (LSH). NN-Descent
then refines the graph by iteratively comparing each point's neighbours with one another, since a neighbour's
neighbour is likely a neighbour (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures", 2011).

Every group has a bounded size and every point is in a bounded number of groups on average. The cost per point of an
iteration is therefore independent of the number of points and of their distribution.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from callpulse.operators.joins import join_lookup
from callpulse.sources.workspace import materialize

BUCKET_SIZE = 32

_NUM_HASH_TABLES = 6
# Each point keeps this multiple of the requested neighbour count as candidates for finding closer neighbours.
_MAX_REVERSE_NEIGHBOURS = 4
_ROUNDING_EPSILON = 1e-12


def _compare(members: DataFrame, count: int) -> DataFrame:
    """Return each member's top `count` matches within its `group` whose similarity exceeds its `to_beat` threshold."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, vectors, thresholds = batch["members"].flatten().flatten()
            vectors = vectors.flatten().to_numpy().reshape(len(keys), -1)
            thresholds = thresholds.to_numpy()
            offsets = np.append(
                0, np.cumsum(batch["members"].value_lengths().to_numpy())
            )
            matches = []
            for start, end in zip(offsets, offsets[1:]):
                dot_products = np.minimum(
                    vectors[start:end] @ vectors[start:end].T, 1.0
                )
                np.fill_diagonal(dot_products, -np.inf)
                top_indices = np.argsort(-dot_products, kind="stable")[:, :count]
                similarities = np.take_along_axis(dot_products, top_indices, axis=1)
                rows, ranks = np.nonzero(
                    similarities > thresholds[start:end, None] + _ROUNDING_EPSILON
                )
                matches.append(
                    (
                        start + rows,
                        start + top_indices[rows, ranks],
                        similarities[rows, ranks],
                    )
                )
            key_indices, peer_indices, similarity = map(np.concatenate, zip(*matches))
            yield pa.record_batch(
                {
                    "key": keys.take(key_indices),
                    "peer": keys.take(peer_indices),
                    "similarity": similarity,
                }
            )

    member_list = sort_array(collect_list(struct("key", "vector", "to_beat"))).alias(
        "members"
    )
    groups = members.groupBy("group").agg(member_list).select("members")
    return groups.mapInArrow(
        compare_batches, "key string, peer string, similarity double"
    )


def _assign_initial_buckets(points: DataFrame, total: int) -> DataFrame:
    """Assign each point to one random bucket and `_NUM_HASH_TABLES` LSH buckets, each of about `BUCKET_SIZE` points.

    The hyperplanes pass through the centroid. Buckets that are still oversized are split by a hash of the key.
    """
    dimension_means = (
        points.select(posexplode("vector")).groupBy("pos").agg(F.round(avg("col"), 6))
    )
    centroid = np.array([mean for _, mean in sorted(dimension_means.collect())])
    num_bits = math.ceil(math.log2(1 + total / BUCKET_SIZE))
    normals = np.random.default_rng(0).normal(
        size=(len(centroid), _NUM_HASH_TABLES, num_bits)
    )

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        sign_bits = (
            np.tensordot(
                vectors.flatten().to_numpy().reshape(len(vectors), -1) - centroid,
                normals,
                1,
            )
            > 0
        )
        return pa.array(
            list(np.pad(sign_bits @ (1 << np.arange(num_bits)), ((0, 0), (1, 0))))
        )

    hashed = materialize(
        points.select("key", posexplode(hash_vectors("vector")).alias("cut", "region"))
    )
    with_counts = join_lookup(
        hashed, hashed.groupBy("cut", "region").count(), ["cut", "region"]
    )
    sub_bucket = pmod(
        xxhash64("cut", "key"), greatest(floor(col("count") / BUCKET_SIZE), lit(1))
    )
    members = with_counts.select(
        xxhash64("cut", "region", sub_bucket).alias("group"), "key"
    )
    return members.join(points, "key").withColumn("to_beat", lit(-2.0))


def _place(partition_col: str, tiebreak_col: str) -> Column:
    return row_number().over(
        Window.partitionBy(partition_col).orderBy(desc("similarity"), tiebreak_col)
    )


def _select_top_k_neighbours(matches: DataFrame, count: int) -> DataFrame:
    """Return `(key, peer, place, similarity)` for each key's top `count` distinct peers."""
    deduplicated = matches.groupBy("key", "peer").agg(
        F.max("similarity").alias("similarity")
    )
    ranked = deduplicated.select(
        "key", "peer", _place("key", "peer").alias("place"), "similarity"
    )
    return materialize(ranked.filter(col("place") <= count))


def _build_neighbourhoods(
    graph: DataFrame, points: DataFrame, num_candidates: int
) -> DataFrame:
    """Build one group per point: itself, its neighbours, and its closest `num_candidates` reverse neighbours."""
    reverse_edges = graph.withColumn("place", _place("peer", "key")).filter(
        col("place") <= num_candidates
    )
    members = graph.select(
        col("key").alias("group"), explode(array("key", "peer")).alias("key")
    )
    thresholds = graph.filter(col("place") == num_candidates).select(
        "key", col("similarity").alias("to_beat")
    )
    with_thresholds = points.join(thresholds, "key", "left").fillna(
        -2.0, subset="to_beat"
    )
    peer_keys = graph.select(col("peer").alias("key"))
    return join_lookup(
        members.union(reverse_edges.select("peer", "key")).distinct(),
        with_thresholds,
        ["key"],
        skew_of=peer_keys,
    )


def find_nearest_neighbours(
    points: DataFrame, count: int, tolerance: float = 0.002
) -> DataFrame:
    """Return each key's `count` approximate nearest neighbours, given `(key, vector)` rows with unit vectors.

    The result has `key`, `peer`, the 1-based rank `place` and the exact `similarity`. Iteration stops once the
    fraction of new edges in an iteration is at most `tolerance`.
    """
    points = materialize(points.select("key", "vector"))
    num_candidates = _MAX_REVERSE_NEIGHBOURS * count
    total = points.count()
    graph = _select_top_k_neighbours(
        _compare(_assign_initial_buckets(points, total), num_candidates), num_candidates
    )
    while True:
        previous_edges = graph.drop("place")
        graph = _select_top_k_neighbours(
            _compare(
                _build_neighbourhoods(graph, points, num_candidates), num_candidates
            ).union(previous_edges),
            num_candidates,
        )
        top_k = graph.filter(col("place") <= count)
        if (
            top_k.join(previous_edges, ["key", "peer"], "left_anti").count()
            <= tolerance * total * count
        ):
            return top_k
