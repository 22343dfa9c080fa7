"""Peer groups derived from analyst coverage, linking companies that are questioned by the same analysts.

A self-join on analyst grows quadratically for anyone who covers a large share of the market. Analysts are therefore
split by degree (companies covered), with the threshold at the square root of the number of coverage rows. The few
high-degree (`wide`) analysts are excluded from the self-join: companies with the same set of them form an
equivalence class, and edges within and between classes are counted from the class sizes. The remaining self-joins
are split into tiles of bounded size. The result is exact for any threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from callpulse.operators.graph import connected_components
from callpulse.operators.joins import join_lookup
from callpulse.operators.pairs import side, tiled_self_join
from callpulse.sources.workspace import materialize


def _shared_high_degree_count() -> Column:
    return size(array_intersect("wide_a", "wide_b"))


def _build_analyst_coverage(utterances: DataFrame, wide_above: int | None) -> DataFrame:
    """Return distinct `(ticker, analyst)` pairs for all tickers, with `reach` set only for high-degree analysts."""
    analyst = when(col("label") == "question", col("speaker")).alias("analyst")
    coverage = materialize(
        utterances.dropna(subset="ticker").select("ticker", analyst).distinct()
    )
    if wide_above is None:
        wide_above = math.isqrt(coverage.count())
    degrees = coverage.dropna().groupBy("analyst").agg(count("*").alias("reach"))
    return join_lookup(
        coverage,
        materialize(degrees.filter(col("reach") > wide_above)),
        ["analyst"],
        "left",
    )


def _build_low_degree_edges(
    low_degree_coverage: DataFrame, companies: DataFrame, min_shared: int
) -> DataFrame:
    """Return `(ticker, neighbour, links)` for both endpoints of each edge not formed by high-degree analysts alone."""
    eligible = companies.filter(col("analysts") >= min_shared).select(
        "ticker", size("wide").alias("wide_count")
    )
    low_degree_coverage = materialize(
        join_lookup(low_degree_coverage.dropna(), eligible, ["ticker"])
    )
    pairs = (
        tiled_self_join(low_degree_coverage, ["analyst"], "ticker")
        .filter("ticker_a < ticker_b")
        .groupBy(
            "ticker_a",
            "ticker_b",
            least("wide_count_a", "wide_count_b").alias("most_wide"),
        )
        .agg(count("*").alias("narrow_in_common"))
        .filter(col("most_wide") + col("narrow_in_common") >= min_shared)
    )
    for suffix in "ab":
        pairs = join_lookup(
            pairs,
            side(companies, suffix),
            [f"ticker_{suffix}"],
            skew_of=side(low_degree_coverage, suffix),
        )
    high_degree_count = _shared_high_degree_count()
    edges = pairs.filter(
        (high_degree_count < min_shared)
        & (high_degree_count + col("narrow_in_common") >= min_shared)
    )
    return edges.select(
        explode(array("ticker_a", "ticker_b")).alias("ticker"),
        col("ticker_a").alias("neighbour"),
        lit(1).alias("links"),
    )


def _find_linked_classes(classes: DataFrame, min_shared: int) -> DataFrame:
    """Return ordered pairs of linked equivalence classes, including self-pairs.

    Uses prefix filtering on analyst lists sorted by ascending degree. Two lists with `min_shared` common entries
    must share one before their last `min_shared - 1`, so the highest-degree analysts generate no candidate pairs.
    """
    prefixes = classes.withColumn(
        "analyst", explode(F.slice("wide", 1, size("wide") - min_shared + 1))
    )
    is_first_shared = get(array_intersect("wide_a", "wide_b"), 0) == col("analyst")
    return (
        tiled_self_join(prefixes, ["analyst"], "head")
        .filter(is_first_shared & (_shared_high_degree_count() >= min_shared))
        .select("head_a", "head_b", "members_b")
    )


def _build_high_degree_edges(companies: DataFrame, min_shared: int) -> DataFrame:
    """Return `(ticker, neighbour, links)` rows summarizing all edges formed by high-degree analysts alone.

    Each company has one edge to its class representative (`head`), which carries the company's link count. Edges
    between representatives connect the classes.
    """
    classes = materialize(
        companies.groupBy("wide").agg(
            F.min("ticker").alias("head"), count("*").alias("members")
        )
    )
    class_edges = materialize(_find_linked_classes(classes, min_shared))
    link_counts = class_edges.groupBy(col("head_a").alias("head")).agg(
        (F.sum("members_b") - 1).alias("links")
    )
    member_edges = join_lookup(
        companies, classes.join(link_counts, "head"), ["wide"]
    ).select("ticker", "head", "links")
    return member_edges.union(class_edges.select("head_a", "head_b", lit(0)))


def analyst_peer_groups(
    utterances: DataFrame, min_shared: int = 3, wide_above: int | None = None
) -> DataFrame:
    """Link companies sharing at least `min_shared` analysts and return each one's group, group size and link count.

    `wide_above` overrides the threshold above which an analyst counts as high-degree. It only affects performance.
    """
    coverage = _build_analyst_coverage(utterances, wide_above)
    is_high_degree = col("reach").isNotNull()
    high_degree_analysts = sort_array(
        collect_list(when(is_high_degree, struct("reach", "analyst")))
    )["analyst"]
    companies = materialize(
        coverage.groupBy("ticker").agg(
            high_degree_analysts.alias("wide"), count("analyst").alias("analysts")
        )
    )

    # Self-loops keep isolated companies in the result.
    edges = companies.select(
        "ticker", col("ticker").alias("neighbour"), lit(0).alias("links")
    )
    edges = edges.union(
        _build_low_degree_edges(
            coverage.filter(~is_high_degree).drop("reach"), companies, min_shared
        )
    )
    high_degree_candidates = companies.filter(size("wide") >= min_shared)
    if not high_degree_candidates.isEmpty():
        edges = edges.union(
            _build_high_degree_edges(high_degree_candidates, min_shared)
        )
    edges = materialize(edges)

    components = connected_components(
        edges.select(col("ticker").alias("a"), col("neighbour").alias("b"))
    )
    link_counts = edges.groupBy("ticker").agg(F.sum("links").alias("link_count"))
    return components.toDF("ticker", "peer_group", "group_size").join(
        link_counts, "ticker"
    )
