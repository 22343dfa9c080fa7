"""Tests for batch processing of saved requests: detail rows and shuffle count. All rows are synthetic."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.reports import batch
from tests.build import passage, table
from tests.compare import collect_sorted_tuples

REQUEST_SCHEMA = (
    "request_id long, ticker_groups array<struct<name: string, tickers: array<string>>>, topics array<string>, "
    "start_year int, start_quarter string, end_year int, end_quarter string, threshold double, measure string, "
    "grouping_by string"
)
TAGS = [("A", 0.91), ("B", 0.95), ("C", 0.5)]


def make_requests_df(
    spark: SparkSession, request_topics: list[tuple[int | None, str]]
) -> DataFrame:
    settings = (2020, "Q1", 2020, "Q4", None, None, None)
    rows = [
        (request_id, [("group", ["AAA"])], list(topics), *settings)
        for request_id, topics in request_topics
    ]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_texts_are_shuffled_only_for_request_join_and_deduplication(
    spark, as_on_a_cluster
):
    details_df = batch.build_request_details(
        table(spark, [passage(tags=TAGS)]), make_requests_df(spark, [(1, "AB")])
    )
    node = details_df._jdf.queryExecution().executedPlan().initialPlan()
    node_names = []
    while node.children().nonEmpty():
        node_names.insert(0, node.nodeName())
        node = node.children().head()
    assert node_names.count("Exchange") == 2
    assert collect_sorted_tuples(details_df, "request_id", "text", "topics") == [
        (1, "text 1", "B")
    ]


def test_requests_split_across_lookup_rows_each_get_passage_once(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(batch, "_OWNERS_PER_ROW", 2)
    requests_df = make_requests_df(
        spark,
        [*((request_id, "ABC") for request_id in (1, 2, 2, 3, 4)), (5, "AC"), (6, "C")],
    )
    details_df = batch.build_request_details(
        table(spark, [passage(tags=TAGS)] * 30), requests_df
    )
    assert collect_sorted_tuples(details_df, "request_id", "topics") == [
        (1, "B"),
        (2, "B"),
        (2, "B"),
        (3, "B"),
        (4, "B"),
        (5, "A"),
    ]
