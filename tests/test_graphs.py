"""Test path traversal, connected components and analyst peer groups against pure Python implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from callpulse.operators.graph import connected_components, follow_successors
from callpulse.operators.pairs import tiled_self_join
from callpulse.plans.companies.coverage import analyst_peer_groups
from tests.build import passage, table
from tests.compare import collect_sorted_tuples


def find_terminal_and_depth(node, successors: dict) -> tuple:
    path = [node]
    while (node := successors[node]) is not None:
        if node in path:
            return min(path[path.index(node) :]), None
        path.append(node)
    return path[-1], len(path) - 1


def find_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def test_follow_successors_finds_terminal_node_or_cycle(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:70]
    cyclic_path = nodes[70:160]
    random_nodes = nodes[160:]
    successors = dict(zip(chain, [*chain[1:], None])) | dict(
        zip(cyclic_path, [*cyclic_path[1:], cyclic_path[53]])
    )
    successors |= {
        node: rng.choice(
            [None, *rng.sample(random_nodes, 20), chain[0], cyclic_path[0]]
        )
        for node in random_nodes
    }
    edges_df = spark.createDataFrame(
        list(successors.items()), "node int, successor int"
    )
    assert collect_sorted_tuples(follow_successors(edges_df)) == [
        (node, *find_terminal_and_depth(node, successors)) for node in sorted(nodes)
    ]


@pytest.mark.parametrize("edges_per_task", [8, 40, 10_000])
def test_connected_components_are_independent_of_edges_per_task(spark, edges_per_task):
    rng = random.Random(8)
    nodes = rng.sample(range(1000), 300)
    chain_edges = list(zip(nodes[:60], nodes[1:61]))
    star_edges = [(nodes[61], node) for node in nodes[62:150]]
    random_edges = [
        (rng.choice(nodes[150:]), rng.choice(nodes[150:])) for _ in range(90)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (1001, 1001)]
    expected = find_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_per_task
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(members), len(members)) for node, members in expected.items()
    )


@pytest.mark.parametrize("wide_above", [None, 0, 12, 1000])
def test_peer_groups_are_independent_of_wide_coverage_threshold(spark, wide_above):
    rng = random.Random(2)
    tickers = ["", "\x00", *(f"T{i:02d}" for i in range(68))]
    analysts_by_ticker = {ticker: set() for ticker in tickers}
    for analyst, ticker_count in enumerate([60, 30, 24, 14, 13, 9, 9] + [4] * 40):
        for ticker in rng.sample(tickers, ticker_count):
            analysts_by_ticker[ticker].add(f"analyst {analyst}")
    rows = [
        passage(ticker=ticker, speaker=name, label="question")
        for ticker in tickers
        for name in analysts_by_ticker[ticker]
    ]
    for ticker in [*tickers, None]:
        rows += [
            passage(ticker=ticker, speaker=None, label="question"),
            passage(ticker=ticker, label="answer"),
        ]

    edges = [
        (a, b)
        for a, b in combinations(tickers, 2)
        if len(analysts_by_ticker[a] & analysts_by_ticker[b]) >= 3
    ]
    link_counts = Counter(ticker for edge in edges for ticker in edge)
    peers = find_components(tickers, edges)
    expected = [
        (ticker, min(peers[ticker]), len(peers[ticker]), link_counts[ticker])
        for ticker in tickers
    ]
    assert len({group for _, group, _, _ in expected}) > 3
    assert (
        collect_sorted_tuples(
            analyst_peer_groups(table(spark, rows + rows[:50]), wide_above=wide_above)
        )
        == expected
    )


def test_peer_groups_avoid_pair_explosion_when_analysts_cover_every_company(spark):
    company_count = 30_000
    questions_df = spark.range(3 * company_count).selectExpr(
        "string(id DIV 3) AS ticker", "string(id % 3) AS speaker", "'question' AS label"
    )
    assert collect_sorted_tuples(
        analyst_peer_groups(questions_df).drop("ticker").distinct()
    ) == [("0", company_count, company_count - 1)]


def test_link_counts_are_exact_with_many_analysts_near_wide_coverage_threshold(spark):
    rng = random.Random(4)
    tickers = [f"T{i:03d}" for i in range(900)]
    ticker_counts = [300] * 30 + [270] * 20
    rows = [
        (ticker, str(analyst))
        for analyst, ticker_count in enumerate(ticker_counts)
        for ticker in rng.sample(tickers, ticker_count)
    ]
    analysts_by_ticker = {
        ticker: {analyst for row_ticker, analyst in rows if row_ticker == ticker}
        for ticker in tickers
    }
    link_counts = Counter(
        node
        for a, b in combinations(tickers, 2)
        if len(analysts_by_ticker[a] & analysts_by_ticker[b]) >= 9
        for node in (a, b)
    )
    questions_df = spark.createDataFrame(
        rows, "ticker string, speaker string"
    ).selectExpr("*", "'question' AS label")
    result_df = analyst_peer_groups(questions_df, min_shared=9, wide_above=280)
    assert collect_sorted_tuples(result_df, "ticker", "link_count") == [
        (ticker, link_counts[ticker]) for ticker in tickers
    ]


def test_tiled_self_join_distributes_skewed_key_across_tasks(spark):
    pairs_df = tiled_self_join(
        spark.range(1000).selectExpr("id DIV 1000 AS key", "id"),
        ["key"],
        "id",
        tile_size=100,
    )
    by_task = pairs_df.selectExpr(
        "spark_partition_id() AS task", "id_a * 1000 + id_b AS pair"
    ).groupBy("task")
    counts, sums = zip(
        *collect_sorted_tuples(by_task.agg(count("*"), F.sum("pair")).drop("task"))
    )
    assert (sum(counts), sum(sums)) == (1000**2, sum(range(1000**2)))
    assert max(counts) <= 1000**2 / 4
