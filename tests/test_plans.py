"""Test the physical plan properties that keep reports efficient on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from callpulse import ReportRequest, detail_report
from callpulse.catalog import get_all_queries
from callpulse.operators.joins import join_lookup
from callpulse.schema import PERIOD_COL
from tests.build import passage, table


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def plan(spark, tiny_dir):
    return lambda name: get_query_plan(get_all_queries()[name](spark, tiny_dir))


def test_ticker_filter_is_pushed_down_and_quarter_partitions_are_pruned(
    spark, tmp_path
):
    path = str(tmp_path / "by_quarter")
    table(
        spark, [passage(period="2019 Q4"), passage(period="2020 Q2")]
    ).write.partitionBy(PERIOD_COL).parquet(path)
    request = ReportRequest([("Tech", ["AAA", "BBB"])], ["E"], "2020 Q1", "2020 Q4")
    plan_text = get_query_plan(detail_report(spark.read.parquet(path), request))
    assert re.search(r"PushedFilters: .*In\(ticker, \[AAA,BBB\]\)", plan_text)
    assert re.search(r"PartitionFilters: .*>= 2020 Q1.*<= 2020 Q4", plan_text)


def test_passages_are_partially_deduplicated_before_shuffle(plan):
    assert re.search(r"row_number\(\), 1, Partial", plan("detail_report"))


def test_tags_join_saved_requests_on_ticker_and_topic(plan):
    assert re.search(
        r"Left keys \[2\]: \[ticker#\d+, topic_label#\d+\]",
        plan("request_detail_batch"),
    )


@pytest.mark.parametrize("name", ["detail_report", "request_detail_batch"])
def test_ticker_join_precedes_tag_explode(plan, name):
    plan_text = plan(name)
    assert re.search(
        r"Left keys \[1\]: \[ticker#", plan_text
    ).start() < plan_text.index("explode(topics#")


def test_top_passages_apply_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan("top_stress_passages"))


def test_stats_shuffle_hashes_and_sort_only_final_result(plan):
    plan_text = plan("stats_by_group_topic")
    assert "sha2(" in plan_text
    assert plan_text.count("rangepartitioning(") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("ticker_list", "ticker:string"),
        ("stress_episodes", "id:bigint,sequence:bigint,fs_stress_score:double"),
        ("call_gaps", "ticker:string,calendar_year_quarter:string"),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan(name)) == [columns]


@pytest.mark.parametrize(
    "name",
    [
        "call_integrity_audit",
        "detail_report",
        "multi_topic_stats",
        "question_answer_stress",
        "request_detail_batch",
        "revision_impact",
        "stats_all_levels",
        "threshold_sweep",
    ],
)
def test_utterances_table_is_scanned_once(plan, name):
    assert plan(name).count("utterances.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "detail_report",
        "group_topic_trend_report",
        "request_trend_batch",
        "sector_trend",
    ],
)
def test_reports_avoid_python_udfs_and_cartesian_joins(plan, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan(name))


def test_panel_scans_materialized_aggregates_once_each_for_axes_and_series(plan):
    assert plan("group_topic_trend_report").count("ReadSchema") == 2


def test_lookup_is_broadcast_only_when_small(spark):
    def get_join_plan(lookup_rows: int, **kwargs) -> str:
        return get_query_plan(
            join_lookup(
                spark.range(10**12),
                spark.range(lookup_rows),
                ["id"],
                skewed=False,
                **kwargs
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(10**9)
    assert "Broadcast" not in get_join_plan(1000, lookup_bytes=10**10)
