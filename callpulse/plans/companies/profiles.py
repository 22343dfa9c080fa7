"""Company similarity and clustering based on topic distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from callpulse.operators.clustering import k_means
from callpulse.operators.joins import cross_join_totals
from callpulse.operators.neighbours import find_nearest_neighbours
from callpulse.sources.workspace import materialize


def build_topic_profiles(detail: DataFrame, min_rows: int = 20) -> DataFrame:
    """Return `row_count` and a `vector` of topic shares for each ticker with at least `min_rows` rows."""
    topic_counts = map_from_entries(collect_list(struct("topics", "rows")))
    companies = materialize(
        detail.groupBy("ticker", "topics")
        .agg(count("*").alias("rows"))
        .groupBy("ticker")
        .agg(F.sum("rows").alias("row_count"), topic_counts.alias("mix"))
        .filter(col("row_count") >= min_rows)
    )
    topics = companies.select(explode("mix")).agg(
        sort_array(collect_set("key")).alias("all_topics")
    )
    shares = transform(
        "all_topics",
        lambda topic: zeroifnull(try_element_at("mix", topic)) / col("row_count"),
    )
    return cross_join_totals(companies, topics).select(
        "ticker", "row_count", shares.alias("vector")
    )


def find_similar_companies(detail: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each company's `num_peers` nearest neighbours by cosine similarity of their topic profiles."""
    l2_norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, share: acc + share * share)
    )
    unit_vector = transform("vector", lambda share: share / col("length"))
    profiles = build_topic_profiles(detail).withColumn("length", l2_norm)
    normalized = profiles.select(
        col("ticker").alias("key"), unit_vector.alias("vector")
    )
    return find_nearest_neighbours(normalized, num_peers).withColumnRenamed(
        "key", "ticker"
    )


def cluster_companies(detail: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster companies by topic profile using k-means, naming each cluster after its lowest ticker."""
    clustered = materialize(
        k_means(materialize(build_topic_profiles(detail)), num_clusters).drop("vector")
    )
    # One row per cluster, so this is small enough to broadcast.
    cluster_names = clustered.groupBy("cluster").agg(
        F.min("ticker").alias("cluster_name")
    )
    return clustered.join(broadcast(cluster_names), "cluster").select(
        "ticker", "row_count", "cluster_name", "distance"
    )
