"""Tests for the detail and trend reports, using a dataset small enough to verify by hand."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from callpulse import (
    ReportRequest,
    SchemaError,
    detail_and_trend,
    detail_report,
    scan_utterances,
    series_slice,
    trend_report,
)
from callpulse.operators import groups, panel, statistics
from callpulse.operators.detail import build_detail_facts, format_whole_numbers
from callpulse.request import GROUPINGS
from callpulse.schema import DETAIL_COLUMNS, STDDEV_COL, MEASURES, PERIOD_COL
from tests.build import INF, NAN, passage, table
from tests.compare import collect_sorted_tuples

REQUEST = ReportRequest(
    [("Tech", ["AAA", "BBB"]), ("Energy", ["BBB", "CCC"])],
    ["E", "M", "A"],
    "2020 Q2",
    "2021 Q3",
)
QUARTERS = [f"{year} Q{quarter}" for year in (2020, 2021) for quarter in (1, 2, 3, 4)]

ROWS = [
    passage(1, 1, "AAA", "2020 Q2", "s1", "a", 1.0, [("E", 0.95)]),
    passage(
        1, 2, "AAA", "2020 Q2", "s1", "a", 1.0, [("M", 0.99)]
    ),  # duplicate despite the different topic
    passage(
        1, 3, "AAA", "2020 Q2", "s1", "a", 3.0, [("E", 0.90)]
    ),  # different score; confidence equals the threshold
    passage(1, 4, "AAA", "2020 Q2", "s2", "b", None, [("E", 0.92)]),
    passage(1, 5, "AAA", "2020 Q2", "s2", "c", NAN, [("E", 0.92)]),
    passage(1, 6, "AAA", "2020 Q2", "s2", "d", 5.0, []),
    passage(1, 7, "AAA", "2020 Q2", "s2", "e", 5.0, None),
    passage(2, 1, "BBB", "2021 Q3", None, "f", 4.0, [("M", 0.89)]),
    passage(
        2, 2, "BBB", "2021 Q3", None, "f", 4.0, [("M", 0.91)]
    ),  # first duplicate that meets the threshold
    passage(2, 3, "BBB", "2021 Q3", None, "f", 4.0, [("M", 0.97)]),
    passage(3, 1, "CCC", "2020 Q4", "s3", "a", 2.0, [("M", 0.93), ("A", 0.98)]),
    passage(4, 1, "CCC", "2021 Q1", "s3", "g", None, [("M", 0.95)]),
    passage(
        5, 1, "AAA", "2020 Q1", "s1", "h", 9.0, [("E", 0.99)]
    ),  # before the requested range
    passage(
        6, 1, "AAA", "2021 Q4", "s1", "i", 9.0, [("E", 0.99)]
    ),  # after the requested range
    passage(7, 1, "ZZZ", "2020 Q3", "s4", "j", 9.0, [("E", 0.99)]),
    passage(8, 1, "AAA", "2020 Q3", "s1", "k", 9.0, [("P", 0.99), ("M", None)]),
    passage(
        9, 1, "AAA", "2021 Q2", "s1", "a", 1.0, [("E", 0.95)]
    ),  # same text as the first row, in a different call
]


@pytest.fixture(scope="module")
def utterances(spark):
    return table(spark, ROWS)


def collect_positions(detail_df) -> list[tuple]:
    return [(row["id"], row["sequence"]) for row in detail_df.collect()]


def points(report_rows) -> dict[tuple, float]:
    return {
        (row["series"], row[PERIOD_COL]): row["value"]
        for row in report_rows
        if row["value"] is not None
    }


def test_detail_report_filters_deduplicates_and_sorts_passages(utterances):
    detail_df = detail_report(utterances, REQUEST)
    assert tuple(detail_df.columns) == DETAIL_COLUMNS
    assert [
        (row.id, row.sequence, row.topics, row.group_name)
        for row in detail_df.collect()
    ] == [
        (1, 1, "E", "Tech"),
        (1, 3, "E", "Tech"),
        (1, 4, "E", "Tech"),
        (1, 5, "E", "Tech"),
        (3, 1, "A", "Energy"),
        (4, 1, "M", "Energy"),
        (9, 1, "E", "Tech"),
        (2, 2, "M", "Energy"),
    ]


def test_display_mode_formats_numbers_as_strings_and_sorts_numerically(spark):
    utterances_df = table(
        spark,
        [passage(1, sequence, period="2020 Q2", year=2020) for sequence in (1000, 9)],
    )
    display_rows = detail_report(utterances_df, REQUEST, for_display=True).collect()
    assert [(row.year, row.sequence) for row in display_rows] == [
        ("2020", "9"),
        ("2020", "1000"),
    ]


def test_detail_and_trend_share_a_single_source_scan(spark, utterances, tmp_path):
    utterances.write.parquet(str(tmp_path / "labeled"))
    detail_df, trend_df = detail_and_trend(
        spark.read.parquet(str(tmp_path / "labeled")), REQUEST
    )
    assert not any(
        "labeled" in path for path in detail_df.inputFiles() + trend_df.inputFiles()
    )
    assert collect_positions(detail_df) == collect_positions(
        detail_report(utterances, REQUEST)
    )
    assert trend_df.collect() == trend_report(utterances, REQUEST).collect()


def test_deduplication_runs_after_filtering(utterances):
    assert collect_positions(
        detail_report(utterances, replace(REQUEST, topics=["M"]))
    ) == [(1, 2), (3, 1), (4, 1), (2, 2)]


def test_supports_single_ticker_group(utterances):
    assert collect_positions(
        detail_report(utterances, replace(REQUEST, groups=[("Solo", ["CCC"])]))
    ) == [(3, 1), (4, 1)]


def test_selects_highest_confidence_tag_and_breaks_ties_by_lowest_label(spark):
    tag_lists = [
        [("M", 0.95), ("E", 0.95)],
        [("A", 1.0), ("M", NAN)],
        [("A", None), ("E", 0.9)],
    ]
    rows = [
        passage(sequence=i, period="2020 Q2", tags=tags)
        for i, tags in enumerate(tag_lists)
    ]
    assert [
        row.topics for row in detail_report(table(spark, rows), REQUEST).collect()
    ] == ["E", "M", "E"]


def test_statistics_skip_missing_scores_but_keep_their_cells(utterances):
    stats_df = statistics.stats_by_group_topic(build_detail_facts(utterances, REQUEST))
    assert [
        tuple(row)
        for row in stats_df.select(
            PERIOD_COL, "group_name", "topics", *MEASURES
        ).collect()
    ] == [
        ("2020 Q2", "Tech", "E", 2.0, pytest.approx(math.sqrt(2)), 2),
        ("2020 Q4", "Energy", "A", 2.0, None, 1),
        ("2021 Q1", "Energy", "M", None, None, 0),
        ("2021 Q2", "Tech", "E", 1.0, None, 1),
        ("2021 Q3", "Energy", "M", 4.0, None, 1),
    ]


def test_row_with_null_calendar_column_is_in_detail_but_excluded_from_statistics(spark):
    facts_df = build_detail_facts(
        table(spark, [passage(period="2020 Q2", calendar_quarter=None)]), REQUEST
    )
    assert facts_df.count() == 1
    assert statistics.stats_by_topic(facts_df).isEmpty()


def test_topic_report_distinguishes_unscored_from_empty_quarters(utterances):
    report_rows = trend_report(
        utterances, replace(REQUEST, topics=["E", "M", "A", "Never"])
    ).collect()
    series_names = [
        f"{topic} {suffix}" for topic in "AEM" for suffix in ("Count", "Score AVG")
    ]
    assert [(row["series"], row[PERIOD_COL]) for row in report_rows] == [
        (name, quarter) for name in series_names for quarter in QUARTERS
    ]
    assert {
        key: value
        for key, value in points(report_rows).items()
        if key[0].startswith("M")
    } == {
        ("M Count", "2021 Q1"): 0.0,
        ("M Count", "2021 Q3"): 1.0,
        ("M Score AVG", "2021 Q3"): 4.0,
    }


def test_groups_with_same_name_are_merged_into_one_series(utterances):
    unnamed_groups_request = replace(
        REQUEST,
        groups=[("", ["AAA"]), ("", ["BBB"])],
        grouping="Groups",
        measure="count",
    )
    report_rows = trend_report(utterances, unnamed_groups_request).collect()
    assert {row["series"] for row in report_rows} == {" - count"}
    assert [row["value"] for row in report_rows] == [
        None,
        2.0,
        None,
        None,
        None,
        1.0,
        1.0,
        None,
    ]


def test_group_and_topic_report_includes_unobserved_combinations(utterances):
    report_rows = trend_report(
        utterances, replace(REQUEST, grouping="Topics and Groups", measure=STDDEV_COL)
    ).collect()
    expected_cells = [
        (group, topic, quarter)
        for group in ("Energy", "Tech")
        for topic in "AEM"
        for quarter in QUARTERS
    ]
    assert [
        (row["group_name"], row["topics"], row[PERIOD_COL]) for row in report_rows
    ] == expected_cells
    assert points(report_rows) == {
        ("Tech - E Score STD", "2020 Q2"): pytest.approx(math.sqrt(2))
    }


def test_series_slice_preserves_full_quarter_spine(utterances):
    slice_rows = series_slice(utterances, REQUEST, group="Energy", topic="A").collect()
    assert [row["value"] for row in slice_rows] == [
        None,
        None,
        None,
        2.0,
        None,
        None,
        None,
        None,
    ]
    assert series_slice(utterances, REQUEST, group="Tech").count() == 3 * len(QUARTERS)
    assert series_slice(utterances, REQUEST, topic="Never").isEmpty()


@pytest.mark.parametrize(
    ("change", "grouping"),
    list(
        zip(
            [{"groups": []}, {"topics": []}, {"start": "2021 Q3", "end": "2020 Q2"}],
            GROUPINGS,
        )
    ),
)
def test_empty_selection_returns_no_rows_and_preserves_schema(
    utterances, change, grouping
):
    request = replace(REQUEST, grouping=grouping, **change)
    detail_df = detail_report(utterances, request)
    trend_df = trend_report(utterances, request)
    assert (detail_df.collect(), tuple(detail_df.columns)) == ([], DETAIL_COLUMNS)
    assert (trend_df.collect(), trend_df.columns[-4:]) == (
        [],
        ["series", PERIOD_COL, "measure", "value"],
    )


def test_inconsistent_calendar_columns_aggregate_in_dense_panel_but_fail_gap_filling(
    spark,
):
    rows = [
        passage(period="2020 Q2"),
        passage(sequence=2, period="2020 Q2", score=3.0, calendar_quarter="Q3"),
    ]
    facts_df = build_detail_facts(table(spark, rows), REQUEST)
    assert collect_sorted_tuples(
        panel.build_dense_panel(facts_df, statistics.TOPIC_DIMS).dropna(),
        PERIOD_COL,
        "count",
    ) == [("2020 Q2", 2)]

    stats_df = statistics.stats_by_topic(facts_df)
    with pytest.raises(Exception, match="several rows for the panel cell"):
        panel.fill_quarter_gaps(
            stats_df, panel.build_quarter_spine(stats_df), statistics.TOPIC_DIMS
        ).collect()


def test_distinct_tickers_sorts_by_code_point_and_excludes_nulls(spark):
    tickers = ["b", None, "𝔸", "ﬁ", "B", "", "b", " b"]
    tickers_df = groups.distinct_tickers(
        table(spark, [passage(ticker=ticker) for ticker in tickers])
    )
    assert [row.ticker for row in tickers_df.collect()] == [
        "",
        " b",
        "B",
        "b",
        "ﬁ",
        "𝔸",
    ]


def test_whole_numbers_round_half_to_even_and_have_no_separators(spark):
    numbers_df = spark.createDataFrame(
        [(n,) for n in (2024.0, 2.5, 3.5, -1e7, -0.2, NAN, INF, None)], "year double"
    )
    formatted = [
        row.year for row in format_whole_numbers(numbers_df, ["year"]).collect()
    ]
    assert formatted == ["2024", "2", "4", "-10000000", "0", None, None, None]


def test_scan_accepts_named_table_with_extra_columns_and_different_numeric_types(
    spark, utterances
):
    column_overrides = {
        "audio_file": lit("none"),
        "sequence": col("sequence").cast("double"),
        "id": col("id").cast("int"),
    }
    utterances.withColumns(column_overrides).createOrReplaceTempView("labeled")
    detail_df = detail_report(scan_utterances(spark, "labeled"), REQUEST)
    assert (tuple(detail_df.columns), detail_df.count()) == (DETAIL_COLUMNS, 8)


def test_schema_error_lists_missing_columns(utterances):
    with pytest.raises(SchemaError, match="lacks the columns: speaker, topics"):
        detail_report(utterances.drop("topics", "speaker"), REQUEST)
