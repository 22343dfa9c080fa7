"""Tests for company similarity and clustering, validated against NumPy."""

import numpy as np
import pandas as pd
import pytest

from callpulse.operators import neighbours
from callpulse.operators.clustering import k_means
from callpulse.operators.neighbours import find_nearest_neighbours
from callpulse.plans.companies import profiles, queries
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    collect_sorted_tuples,
)


def compute_expected_profiles(data_dir: str) -> pd.DataFrame:
    """Return row counts by ticker and topic for tickers with enough rows to have a profile."""
    detail = run_reference_query("detail_report", data_dir).to_pandas()
    counts = pd.crosstab(detail["ticker"], detail["topics"])
    return counts[counts.sum(axis=1) >= 20]


def make_vectors_df(spark, vectors: pd.DataFrame):
    rows = [
        (key, list(map(float, vector / np.linalg.norm(vector))))
        for key, vector in vectors.iterrows()
    ]
    return spark.createDataFrame(rows, "key string, vector array<double>")


def check_neighbours_and_get_recall(
    neighbours_df, vectors: pd.DataFrame, k: int = 5
) -> float:
    """Assert that every key has ranked neighbours with exact cosine similarities, and return recall@k."""
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    k = min(k, len(unit_vectors) - 1)
    rows_by_key = group_rows(
        neighbours_df.toDF("key", "peer", "place", "similarity")
        .orderBy("place")
        .collect(),
        "key",
    )
    hits = []
    assert sorted(key for key, in rows_by_key) == sorted(unit_vectors.index)
    for (key,), rows in rows_by_key.items():
        expected_similarities, similarities = cosines[key].drop(key), [
            row.similarity for row in rows
        ]
        assert [row.place for row in rows] == list(range(1, k + 1))
        assert len({row.peer for row in rows}) == k
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [expected_similarities[row.peer] for row in rows], abs=1e-12
        )
        hits += list(
            np.array(similarities) >= np.sort(expected_similarities)[-k] - 1e-9
        )
    return np.mean(hits)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_similar_companies_are_exact_for_small_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        check_neighbours_and_get_recall(
            queries.similar_companies(spark, data_dir),
            compute_expected_profiles(data_dir),
        )
        == 1
    )


def test_neighbour_search_has_high_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    topic_distributions = rng.dirichlet(np.full(20, 0.4), size=12)
    topic_counts = [
        rng.multinomial(40, rng.choice(topic_distributions)) for _ in range(800)
    ]
    vectors = pd.DataFrame(topic_counts + topic_counts[:1] * 400).rename(index=str)
    neighbours_df = find_nearest_neighbours(make_vectors_df(spark, vectors), 5)
    assert check_neighbours_and_get_recall(neighbours_df, vectors) >= 0.95


def test_comparisons_per_point_are_bounded_for_uniform_random_vectors(
    spark, monkeypatch
):
    original_compare = neighbours._compare
    comparison_counts = []

    def compare_spy(members, count):
        comparison_counts.append(
            members.groupBy("group")
            .count()
            .selectExpr("sum(count * (count - 1) / 2)")
            .first()[0]
        )
        return original_compare(members, count)

    monkeypatch.setattr(neighbours, "_compare", compare_spy)
    vectors = pd.DataFrame(np.random.default_rng(5).random((3000, 20))).rename(
        index=str
    )
    assert (
        check_neighbours_and_get_recall(
            find_nearest_neighbours(make_vectors_df(spark, vectors), 5), vectors
        )
        >= 0.95
    )
    assert max(comparison_counts) <= 41 * 40 / 2 * len(vectors)
    assert len(comparison_counts) <= 8


def test_returns_all_other_points_when_k_exceeds_input_size(spark):
    vectors = pd.DataFrame([[1, 0, 0], [0, 1, 0], [0, 2, 0], [0, 0, 1]]).rename(
        index=str
    )
    neighbours_df = find_nearest_neighbours(make_vectors_df(spark, vectors), 5)
    assert check_neighbours_and_get_recall(neighbours_df, vectors) == 1


def test_single_point_has_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            make_vectors_df(spark, pd.DataFrame([[1, 2]], index=["only"])), 5
        ).collect()
        == []
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_companies_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = compute_expected_profiles(data_dir)
    shares = counts.div(counts.sum(axis=1), axis=0)
    clusters = (
        queries.company_clusters(spark, data_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    centroids = shares.groupby(clusters["cluster_name"]).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(clusters)), centroids.index.get_indexer(clusters["cluster_name"])
    ]

    assert clusters["row_count"].to_dict() == counts.sum(axis=1).to_dict()
    assert list(clusters.drop_duplicates("cluster_name").index) == list(centroids.index)
    assert len(centroids) == 5
    assert list(clusters["distance"]) == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert (assigned_distances**2).sum() <= 0.9 * (
        (shares - shares.mean()).to_numpy() ** 2
    ).sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    topics_by_ticker = {
        "A": "x" * 20,
        "B": "x" * 60,
        "C": "xy" * 10,
        "D": "xy" * 15,
        "quiet": "y" * 19,
    }
    rows = [
        (ticker, topic)
        for ticker, topics in topics_by_ticker.items()
        for topic in topics
    ]
    clusters_df = profiles.cluster_companies(
        spark.createDataFrame(rows, "ticker string, topics string")
    )
    assert collect_sorted_tuples(clusters_df) == [
        ("A", 20, "A", 0.0),
        ("B", 60, "A", 0.0),
        ("C", 20, "C", 0.0),
        ("D", 30, "C", 0.0),
    ]


def test_k_means_is_independent_of_row_order_and_partitioning(spark):
    vectors = pd.DataFrame(np.random.default_rng(1).random((150, 4))).rename(index=str)
    baseline_df = k_means(make_vectors_df(spark, vectors), 5).drop("vector")
    assert_same_rows(
        baseline_df,
        k_means(make_vectors_df(spark, vectors[::-1]).repartition(3), 5).drop("vector"),
    )
    assert len({row.cluster for row in baseline_df.collect()}) == 5


def test_k_means_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        "callpulse.operators.clustering._first_centres",
        lambda *_: np.array([[0.0], [-100.0]]),
    )
    points_df = spark.createDataFrame(
        [([x],) for x in (0.0, 1.0, 9.0, 10.0)], "vector array<double>"
    )
    assert collect_sorted_tuples(k_means(points_df, 2), "cluster", "distance") == [
        (0, 0.5),
        (0, 0.5),
        (1, 0.5),
        (1, 0.5),
    ]
