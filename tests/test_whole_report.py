"""Tests for the combined report, which returns the detail rows and the requested trend in one DataFrame."""

from dataclasses import replace

from pyspark.sql.functions import col

from callpulse import ReportRequest, whole_report
from tests.build import passage, table
from tests.compare import collect_sorted_tuples

REQUEST = ReportRequest([("Tech", ["AAA"])], ["E"], "2020 Q1", "2020 Q4")


def test_numerically_sorted_detail_rows_precede_matching_trend_rows(spark):
    rows = [
        passage(1, 1000, score=1.0, year=2020),
        passage(1, 9, score=2.0),
        passage(1, -3, score=6.0, year=-1),
    ]
    report_rows = whole_report(table(spark, rows + rows), REQUEST).collect()
    assert [row.report_part for row in report_rows] == ["detail"] * 3 + ["trend"] * 8
    assert [(row.sequence, row.year) for row in report_rows[:3]] == [
        ("-3", "-1"),
        ("9", None),
        ("1000", "2020"),
    ]
    trend_points = [
        (row.series, row.calendar_year_quarter, row.value)
        for row in report_rows
        if row.value is not None
    ]
    assert trend_points == [
        ("E Count", "2020 Q1", 3.0),
        ("E Score AVG", "2020 Q1", 3.0),
    ]
    assert {(row.id, row.text, row.group_name) for row in report_rows[3:]} == {
        (None, None, None)
    }


def test_includes_only_requested_trend_and_rounds_half_to_even(spark):
    utterances_df = table(spark, [passage(1, 2), passage(1, 3)]).withColumn(
        "sequence", col("sequence") + 0.5
    )
    groups_df = spark.sql("SELECT 1 AS group_no, 'Tech' AS group_name, 'AAA' AS ticker")
    report_df = whole_report(
        utterances_df,
        replace(REQUEST, groups=groups_df, grouping="Groups", measure="count"),
    )
    assert collect_sorted_tuples(
        report_df.select(
            "report_part", "sequence", "topics", "series", "value"
        ).distinct()
    ) == [
        ("detail", "2", "E", None, None),
        ("detail", "4", "E", None, None),
        ("trend", None, None, "Tech - count", None),
        ("trend", None, None, "Tech - count", 2.0),
    ]
