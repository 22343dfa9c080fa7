"""Numerical stability tests for nearly equal and extreme scores, regardless of row order and partitioning."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from callpulse import ReportRequest
from callpulse.operators.detail import build_detail_facts
from callpulse.operators.statistics import stats_all_levels
from callpulse.plans.calls.baseline import speaker_baseline
from callpulse.plans.companies.classification import industry_peer_gap, sector_trend
from callpulse.plans.companies.lineage import renamed_company_trend
from callpulse.plans.companies.ranking import company_ranking
from callpulse.plans.maintenance.backfill import (
    compute_company_topic_sums,
    regroup_summary,
)
from callpulse.plans.trends.changes import rolling_trend
from callpulse.schema import STDDEV_COL, PERIOD_COL, SCORE_COL
from tests.build import passage, table
from tests.compare import collect_sorted_tuples

DAY = date(2020, 2, 1)
GROUPS = [("All", ["AAA", "BBB", "CCC"])]
REQUEST = ReportRequest(GROUPS, ["E"], "2020 Q1", "2020 Q4")


@pytest.fixture(scope="module")
def companies(spark):
    rows = [(ticker, "Tech", "Chips", None, None) for ticker in GROUPS[0][1]]
    return spark.createDataFrame(
        rows,
        "ticker string, sector string, industry string, valid_from date, valid_to date",
    )


@pytest.mark.parametrize(
    ("scores", "deviation"),
    [
        ({"AAA": [1e8 + 1, 1e8 + 2], "BBB": [1e8 + 3]}, 1.0),
        ({"AAA": [2.7] * 3, "BBB": [2.7] * 4}, 0.0),
    ],
)
def test_merged_stddev_preserves_precision(spark, companies, scores, deviation):
    values = [
        (ticker, score)
        for ticker, ticker_scores in scores.items()
        for score in ticker_scores
    ]
    rows = [
        passage(call_id, ticker=ticker, score=score, date=DAY)
        for call_id, (ticker, score) in enumerate(values)
    ]
    utterances_df = table(spark, rows).repartition(3)
    detail_df = build_detail_facts(utterances_df, REQUEST)
    catalog_df = spark.createDataFrame(
        [("E", "financial")], "topic string, topic_family string"
    )
    ticker_changes_df = spark.createDataFrame(
        [("AAA", "BBB", DAY)], "old_ticker string, new_ticker string, changed_on date"
    )
    for result_df in (
        rolling_trend(detail_df),
        stats_all_levels(detail_df),
        sector_trend(detail_df, companies, catalog_df),
        renamed_company_trend(utterances_df, ticker_changes_df),
        regroup_summary(compute_company_topic_sums(detail_df), GROUPS),
    ):
        actual = [row[STDDEV_COL] for row in result_df.collect()]
        assert actual and actual == pytest.approx(
            [deviation] * len(actual), rel=1e-7, abs=0
        )


def test_baseline_stddev_is_accurate_for_nearly_equal_scores(spark):
    scores = [2.5, 2.50000001, 2.50000002, 2.50000004]
    rows = [
        passage(day, score=score, date=date(2020, 2, day), label="answer")
        for day, score in enumerate(scores, 1)
    ]
    last_row = speaker_baseline(table(spark, rows)).filter("id = 4").first()
    assert (last_row.prior_std, last_row.z_score) == pytest.approx(
        (1e-8, 3.0), rel=1e-6, abs=0
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_rank_is_independent_of_score_order(spark, partitions):
    orderings = enumerate(permutations([0.1, 0.2, 0.3, 0.7, 1.1]))
    rows = [(str(i), score) for i, scores in orderings for score in scores]
    scores_df = spark.createDataFrame(rows, f"ticker string, {SCORE_COL} double")
    detail_df = scores_df.withColumns(
        {PERIOD_COL: lit("2020 Q1"), "group_name": lit("All")}
    ).repartition(partitions)
    assert set(
        collect_sorted_tuples(
            company_ranking(detail_df), "mean_score", "overall_rank", "share_below"
        )
    ) == {(0.48, 1, 0.0)}


def test_peer_mean_preserves_precision_with_extreme_outlier(spark, companies):
    scores = {"AAA": 1e17, "BBB": 2.0, "CCC": 3.0}
    rows = [
        passage(call_id, ticker=ticker, score=score, date=DAY)
        for call_id, (ticker, score) in enumerate(scores.items())
    ]
    gaps_df = industry_peer_gap(table(spark, rows), companies)
    assert collect_sorted_tuples(gaps_df, "ticker", "peer_mean") == [
        ("AAA", 2.5),
        ("BBB", 5e16),
        ("CCC", 5e16),
    ]
