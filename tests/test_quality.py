"""Tests for data repairs and continuity checks, using hand-written rows with intentional data quality issues."""

from datetime import date

from callpulse.plans.quality import continuity, repairs
from callpulse.plans.trends.changes import like_for_like_trend
from callpulse.schema import CALENDAR_COLUMNS, PERIOD_COL, SCORE_COL
from tests.build import passage, table
from tests.compare import collect_sorted_tuples


def test_calendar_columns_are_repaired_from_highest_priority_source(spark):
    may_date = date(2020, 5, 1)
    cases = [
        ((2020, "Q1", "2020 Q1"), may_date, (2020, "Q1", "2020 Q1")),
        ((2020, "Q1", "q1-2020"), may_date, (2020, "Q1", "2020 Q1")),
        ((2020, "Q3", "2020 Q5"), may_date, (2020, "Q2", "2020 Q2")),
        ((None, "Q3", "2019Q4 "), None, (2019, "Q4", "2019 Q4")),
        ((2018, "Q3", None), None, (2018, "Q3", "2018 Q3")),
        ((2018, None, "soon"), None, (2018, None, "soon")),
    ]
    rows = [
        passage(call_id, date=call_date, **dict(zip(CALENDAR_COLUMNS, raw_values)))
        for call_id, (raw_values, call_date, _) in enumerate(cases)
    ]
    repaired_df = repairs.repair_calendar(table(spark, rows))
    assert [
        row[1:] for row in collect_sorted_tuples(repaired_df, "id", *CALENDAR_COLUMNS)
    ] == [expected for _, _, expected in cases]
    assert collect_sorted_tuples(
        repairs.suggest_calendar_repairs(repaired_df), "id", "repaired_quarter"
    ) == [(5, None)]


def test_unknown_labels_only_match_topics_within_edit_distance_limit(spark):
    catalog_df = spark.createDataFrame(
        [("Cash Flow",), ("Énergie",), ("IPO",)], "topic string"
    )
    labels = ["Cash Flow", "CASH_FLOW", "Csah Flow", "Energie", "IRS", "Weather", None]
    suggestions_df = repairs.suggest_topic_label_repairs(
        table(spark, [passage(tags=[(label, 0.9) for label in labels])]), catalog_df
    )
    assert collect_sorted_tuples(
        suggestions_df, "topic_label", "suggested_topic", "edit_distance"
    ) == [
        ("CASH_FLOW", "Cash Flow", 0),
        ("Csah Flow", "Cash Flow", 2),
        ("Energie", "Énergie", 1),
        ("IRS", None, None),
        ("Weather", None, None),
    ]


def test_adjacent_periods_are_not_flagged_as_overlap_or_gap(spark):
    a, b, c, d = (date(year, 1, 1) for year in (2010, 2011, 2012, 2013))
    periods = [("MEET", None, b), ("MEET", b, None), ("MEET", b, None), ("MEET", d, a)]
    periods += [
        ("GAP", a, b),
        ("GAP", c, d),
        ("OVER", None, None),
        ("OVER", None, a),
        ("OVER", c, None),
    ]
    companies_df = spark.createDataFrame(
        periods, "ticker string, valid_from date, valid_to date"
    )
    assert collect_sorted_tuples(continuity.audit_classifications(companies_df)) == [
        ("GAP", "gap", b, c, 0),
        ("OVER", "overlap", None, a, 2),
        ("OVER", "overlap", c, None, 2),
    ]


def test_rescaled_scores_are_detected_as_drift(spark):
    scales = {"2020 Q1": 1.0, "2020 Q2": 1.0, "2020 Q3": 1.6}
    rows = [
        passage(call_id, sequence, period=period, score=scale * sequence / 100)
        for call_id, (period, scale) in enumerate(scales.items())
        for sequence in range(300)
    ]
    (_, stable_psi), (_, rescaled_psi) = collect_sorted_tuples(
        continuity.compute_score_drift(table(spark, rows)),
        PERIOD_COL,
        "stability_index",
    )
    assert stable_psi == 0
    assert rescaled_psi > 0.25


def test_new_company_does_not_affect_like_for_like_trend(spark):
    scores = [
        ("A", "2020 Q1", 1.0),
        ("A", "2020 Q2", 1.5),
        ("B", "2020 Q2", 9.0),
        ("B", "2020 Q3", 8.0),
    ]
    rows = [("G", *row) for row in [*scores, ("A", "2020 Q4", 5.0)]]
    detail_df = spark.createDataFrame(
        rows,
        f"group_name string, ticker string, {PERIOD_COL} string, {SCORE_COL} double",
    )
    assert collect_sorted_tuples(
        like_for_like_trend(detail_df),
        PERIOD_COL,
        "matched_count",
        "mean_change",
        "total_change",
    ) == [
        ("2020 Q1", 0, None, 0.0),
        ("2020 Q2", 1, 0.5, 0.5),
        ("2020 Q3", 1, -1.0, -0.5),
        ("2020 Q4", 0, None, -0.5),
    ]
