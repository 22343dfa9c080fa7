"""Test sketch, sampling and bootstrap estimates against exact results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from callpulse import ReportRequest
from callpulse.catalog import get_all_queries
from callpulse.plans.reports.single import call_sample_preview
from callpulse.plans.topics.relations import approx_topic_reach
from callpulse.plans.trends import certainty, distribution, robust
from callpulse.schema import PERIOD_COL, SCORE_COL
from tests.build import INF, NAN, passage, table
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    collect_sorted_tuples,
)

QUERIES = get_all_queries()
REQUEST = ReportRequest([("All", ["AAA"])], ["E"], "2020 Q1", "2020 Q4")


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_scored_detail_rows(folder: str) -> list[dict]:
    detail = run_reference_query("detail_report", folder)
    return detail.filter(pc.is_finite(detail[SCORE_COL])).to_pylist()


def assert_quantile_ranks_close(row, scores: np.ndarray) -> None:
    assert row["count"] == len(scores)
    for name, fraction in distribution.TAIL_QUANTILES.items():
        assert row[name] in scores
        assert (scores < row[name]).sum() <= (fraction + 0.001) * len(scores) + 1
        assert (scores <= row[name]).sum() >= (fraction - 0.001) * len(scores) - 1


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    detail_rows = get_scored_detail_rows(folder)
    groups = group_rows(
        detail_rows + [{**row, "topics": None} for row in detail_rows],
        "group_name",
        "topics",
    )
    estimates = QUERIES["approx_score_quantiles"](spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        assert_quantile_ranks_close(
            row,
            np.array(
                [record[SCORE_COL] for record in groups[row.group_name, row.topics]]
            ),
        )


def test_approx_quantiles_stay_accurate_after_merging_sketches(spark):
    ids_df = spark.range(0, 200_000, numPartitions=16)
    detail_df = ids_df.selectExpr(
        "'G' AS group_name",
        "'T' AS topics",
        f"double(id * 7919 % 200000) AS {SCORE_COL}",
    )
    for row in distribution.approx_score_quantiles(detail_df).collect():
        assert_quantile_ranks_close(row, np.arange(200_000))


def test_approx_topic_reach_is_within_tolerance(spark, folder):
    rows = (
        tuple(row.values())
        for row in run_reference_query("exact_topic_reach", folder).to_pylist()
    )
    expected = {row[:2]: pytest.approx(row[2:], rel=0.04, abs=1) for row in rows}
    assert {
        row[:2]: row[2:]
        for row in QUERIES["approx_topic_reach"](spark, folder).collect()
    } == expected


def test_approx_topic_reach_stays_accurate_when_cardinality_exceeds_sketch_size(spark):
    tags_expr = "array(named_struct('label', 'E', 'score', 0.9d)) AS topics"
    df = spark.range(300_000).selectExpr(
        "id",
        "string(id % 40000) AS ticker",
        "string(NULL) AS speaker",
        "int(2020 + id % 2) AS calendar_year",
        tags_expr,
    )
    total_row = collect_sorted_tuples(
        approx_topic_reach(df, spark.createDataFrame([("E",)], "topic string"))
    )[0]
    assert total_row == (
        "E",
        None,
        pytest.approx(300_000, rel=0.04),
        pytest.approx(40_000, rel=0.04),
        0,
    )


def test_preview_contains_all_rows_of_sampled_calls_unchanged(spark, folder):
    preview = QUERIES["call_sample_preview"](spark, folder).toArrow()
    detail = run_reference_query("detail_report", folder)
    sampled = detail.filter(pc.is_in(detail["id"], preview["id"].unique().drop_null()))
    assert_same_rows(
        preview,
        sampled.append_column("sample_weight", pa.repeat(10.0, sampled.num_rows)),
    )


def test_preview_samples_ten_percent_of_calls_deterministically(spark):
    rows = [passage(id=10 * i) for i in range(5000)] + [passage(id=None)]
    sampled_ids = collect_sorted_tuples(
        call_sample_preview(table(spark, rows), REQUEST), "id"
    )
    assert abs(len(sampled_ids) - 500) <= 3 * math.sqrt(5000 * 0.1 * 0.9)
    assert sampled_ids == collect_sorted_tuples(
        call_sample_preview(table(spark, rows[::-1] * 2), REQUEST), "id"
    )
    with pytest.raises(ValueError, match="share of calls"):
        call_sample_preview(table(spark, rows), REQUEST, share=0)


def test_bootstrap_intervals_match_call_clustered_standard_error(spark, folder):
    detail_rows = [
        row
        for row in get_scored_detail_rows(folder)
        if row["id"] is not None and row["calendar_year"] is not None
    ]
    groups = group_rows(detail_rows, "topics", "calendar_year")
    intervals = QUERIES["bootstrap_trend_intervals"](spark, folder).collect()
    within_tolerance = []
    assert len(intervals) == len(groups)
    for row in intervals:
        group = groups[row.topics, row.calendar_year]
        calls, mean = group_rows(group, "id").values(), np.mean(
            [record[SCORE_COL] for record in group]
        )
        assert (row.call_count, row["count"], row.mean_score) == (
            len(calls),
            len(group),
            pytest.approx(mean),
        )
        assert [
            value is None for value in (row.std_error, row.band_low, row.band_high)
        ] == [len(calls) == 1] * 3
        if len(calls) >= 10:
            std_error = math.hypot(
                *(sum(record[SCORE_COL] - mean for record in call) for call in calls)
            ) / len(group)
            width_in_range = (
                2.7 * std_error <= row.band_high - row.band_low <= 5.2 * std_error
            )
            contains_mean = row.band_low <= mean <= row.band_high
            within_tolerance.append(
                width_in_range
                and contains_mean
                and abs(row.std_error - std_error) <= 0.25 * std_error
            )
    assert np.mean(within_tolerance) >= 0.85


@pytest.mark.parametrize("block_size", [50, 1000])
def test_bootstrap_resamples_by_call_and_is_deterministic(spark, block_size):
    # All 50 passages in a call share one score, so the effective sample size is the number of calls.
    passages_df = spark.range(400 * 50).selectExpr(
        "id % 400 AS id", f"double(id % 2) AS {SCORE_COL}"
    )
    detail_df = passages_df.selectExpr("*", "'T' AS topics", "2020 AS calendar_year")
    intervals_df = certainty.bootstrap_trend_intervals(detail_df, block_size=block_size)
    assert intervals_df.first().std_error == pytest.approx(
        0.5 / math.sqrt(400), rel=0.15
    )
    assert_same_rows(
        intervals_df,
        certainty.bootstrap_trend_intervals(
            detail_df.repartition(5), block_size=block_size
        ),
    )


def test_robust_mean_is_insensitive_to_outlier_magnitude(spark):
    cases = {
        "close": ([1.0, 1.5, 2.6], 1.7),
        "far outlier": ([1.0, 1.0, 1.0, 1e6, INF, NAN, None], 1 + 1 / 3),
        "near outlier": ([1.0, 1.0, 1.0, 5.0], 1 + 1 / 3),
        "single": ([0.1], 0.1),
        "two camps": ([0.1, 0.3, 7.1, 9.0], 3.7),
        "two steps apart": ([0.1, 2.1], 1.1),
    }
    rows = [
        (topic, "2020 Q1", score)
        for topic, (scores, _) in cases.items()
        for score in scores
    ]
    detail_df = spark.createDataFrame(
        rows, f"topics string, {PERIOD_COL} string, {SCORE_COL} double"
    )
    robust_means = collect_sorted_tuples(
        robust.robust_topic_trend(detail_df), "topics", "robust_mean"
    )
    assert robust_means == [
        (topic, pytest.approx(expected)) for topic, (_, expected) in cases.items()
    ]
