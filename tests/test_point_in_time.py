"""Test point-in-time stress scores as of the start of each month."""

from datetime import date, datetime

import pytest

from callpulse import ReportRequest
from callpulse.plans.companies.point_in_time import compute_point_in_time_stress
from tests.build import INF, NAN, passage, table
from tests.compare import collect_sorted_tuples

REQUEST = ReportRequest([("Tech", ["AAA", "BBB"])], ["E"], "2020 Q1", "2020 Q4")
CALL_DAY = date(2020, 1, 15)


def loaded(month: int, day: int, **overrides) -> dict:
    return passage(
        **{"date": CALL_DAY, "created_at": datetime(2020, month, day), **overrides}
    )


def test_passage_is_included_from_month_after_load_until_one_year_after_call(spark):
    rows = [
        loaded(1, 16, id=1, score=1.0),
        loaded(1, 16, id=1, score=1.0),
        loaded(3, 1, id=2, score=4.0, date=date(2020, 2, 1)),
        loaded(1, 16, id=3, created_at=None),
        *(loaded(1, 16, id=4, score=score) for score in (None, NAN, INF)),
    ]
    overlap_months = [date(2020, month, 1) for month in range(4, 13)] + [
        date(2021, 1, 1)
    ]
    assert collect_sorted_tuples(
        compute_point_in_time_stress(table(spark, rows), REQUEST)
    ) == [
        ("AAA", date(2020, 2, 1), 1, 1.0, 1, CALL_DAY),
        ("AAA", date(2020, 3, 1), 1, 1.0, 1, CALL_DAY),
        *(("AAA", as_of, 2, 2.5, 2, date(2020, 2, 1)) for as_of in overlap_months),
        ("AAA", date(2021, 2, 1), 1, 4.0, 1, date(2020, 2, 1)),
    ]


def test_later_duplicate_supersedes_only_after_load_and_if_ranked_higher(spark):
    rows = [
        loaded(1, 16, sequence=5, text="same"),
        loaded(2, 10, sequence=9, text="same", ticker="BBB"),
        loaded(3, 10, sequence=3, text="same", ticker="BBB"),
        loaded(5, 10, sequence=1, text="same", date=None),
    ]
    snapshots = collect_sorted_tuples(
        compute_point_in_time_stress(table(spark, rows), REQUEST), "ticker", "as_of"
    )
    assert [(ticker, as_of.month) for ticker, as_of in snapshots] == [
        ("AAA", 2),
        ("AAA", 3),
        ("BBB", 4),
        ("BBB", 5),
    ]


def test_lookback_window_is_configurable_and_call_count_excludes_null_ids(spark):
    df = table(spark, [loaded(1, 16, id=None), loaded(2, 1, id=2)])
    assert collect_sorted_tuples(
        compute_point_in_time_stress(df, REQUEST, months=1)
    ) == [("AAA", date(2020, 2, 1), 1, 1.0, 0, CALL_DAY)]
    with pytest.raises(ValueError, match="at least one month"):
        compute_point_in_time_stress(df, REQUEST, months=0)
