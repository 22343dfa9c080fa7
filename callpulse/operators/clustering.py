"""Deterministic k-means that is independent of input order and partitioning, and leaves no cluster empty.

Spark's own `KMeans` gives neither guarantee, and proposed company groups must not change between runs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

_NUM_CANDIDATES = 8
_MAX_ITERATIONS = 200


def _squared_distances(centres: np.ndarray) -> Column:
    """Return an array of the squared distances from `vector` to each centre."""
    flat_centres = lit(centres.ravel())
    num_dims = centres.shape[1]

    def squared_distance_to(index: Column) -> Column:
        diffs = zip_with(
            "vector",
            F.slice(flat_centres, index * num_dims + 1, num_dims),
            lambda x, y: x - y,
        )
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(sequence(lit(0), lit(len(centres) - 1)), squared_distance_to)


def _nearest_centre(centres: np.ndarray) -> Column:
    # Round the centres: the last digits of a mean depend on summation order and must not break a tie.
    distances = _squared_distances(centres.round(12))
    return array_min(
        transform(distances, lambda dist, index: struct(dist, index.alias("number")))
    )["number"]


def _first_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Choose the initial centres with greedy k-means++, using two passes over the points per centre.

    The first pass samples a few candidates, weighted by squared distance to the nearest existing centre. Random values
    come from a hash of the point, so sampling is deterministic. The second keeps the candidate with the lowest error.
    """
    centres: list[list[float]] = []
    while len(centres) < k:
        min_sq_dist = (
            array_min(_squared_distances(np.array(centres)))
            if centres
            else lit(None).cast("double")
        )
        eligible = points.select("vector", min_sq_dist.alias("gap")).filter(
            "gap IS NULL OR gap > 0"
        )
        uniform = xxhash64(lit(seed), lit(len(centres)), "vector") / 2.0**64 + 0.5
        sampling_key = -log(uniform) / coalesce("gap", lit(1.0))
        candidates = [
            row["vector"]
            for row in eligible.orderBy(sampling_key, "vector").take(_NUM_CANDIDATES)
        ]
        if not candidates:
            break
        distances = eligible.select(
            "gap",
            posexplode(_squared_distances(np.array(candidates))).alias("number", "new"),
        )
        errors = (
            distances.groupBy("number")
            .agg(F.sum(least("gap", "new")).cast("float"))
            .collect()
        )
        centres.append(candidates[min((error, index) for index, error in errors)[1]])
    return np.array(centres)


def _summarize_clusters(
    points: DataFrame, cluster: Column, previous_cluster: Column, num_dims: int
) -> list[Row]:
    """Return one row per non-empty `cluster`, in order, with its `mean`, `size` and number of points `moved` in."""
    summary = (
        points.select(
            "vector", cluster.alias("cluster"), previous_cluster.alias("earlier")
        )
        .groupBy("cluster")
        .agg(
            array(*(avg(col("vector")[axis]) for axis in range(num_dims))).alias(
                "mean"
            ),
            count("*").alias("size"),
            count_if(col("cluster") != col("earlier")).alias("moved"),
        )
    )
    return sorted(summary.collect())


def k_means(
    points: DataFrame, k: int, seed: int = 0, tolerance: float = 0.01
) -> DataFrame:
    """Cluster rows by `vector`, adding `cluster` and the `distance` to that cluster's mean.

    Produces `k` clusters, or one per distinct vector if there are fewer. Each iteration is one aggregation over
    `points`, which should be materialized. Iteration stops when the fraction of points that would change cluster is
    at most `tolerance`. An empty cluster is reinitialized at the point farthest from all centres.
    """
    centres = _first_centres(points, k, seed)
    if not len(centres):
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    assigned = unassigned = lit(-1)
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centre(centres)
        clusters = _summarize_clusters(points, nearest, assigned, centres.shape[1])
        if len(clusters) < len(centres):
            empty_cluster = min(
                set(range(len(centres))) - {row["cluster"] for row in clusters}
            )
            farthest = points.orderBy(
                array_min(_squared_distances(centres)).desc(), "vector"
            ).first()
            assigned, centres[empty_cluster] = unassigned, farthest["vector"]
        elif sum(row["moved"] for row in clusters) > tolerance * sum(
            row["size"] for row in clusters
        ):
            assigned = nearest
            centres = np.array([row["mean"] for row in clusters])
        else:
            distance = sqrt(_squared_distances(centres)[col("cluster")])
            return points.withColumn("cluster", assigned).withColumn(
                "distance", distance
            )
    raise RuntimeError(f"k-means has not settled after {_MAX_ITERATIONS} steps")
