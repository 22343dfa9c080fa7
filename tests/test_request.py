"""Tests for ReportRequest validation at construction time."""

import pytest

from callpulse import ReportRequest, SchemaError

REQUEST_CONFIG = {
    "groups": [{"name": "Tech", "tickers": ["AAA"]}],
    "topics": ["E"],
    "start": "2020 Q1",
    "end": "2021 Q4",
}


def test_missing_and_null_settings_use_defaults():
    request = ReportRequest.from_dict(
        {**REQUEST_CONFIG, "groups": [{"tickers": ["AAA"]}], "threshold": None}
    )
    assert request.groups == [("", ["AAA"])]
    assert (request.threshold, request.measure, request.grouping) == (
        0.9,
        "avg_fs_stress_score",
        "Topics",
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"start": "2020Q1"}, "quarter is written like"),
        ({"end": "2020 Q5"}, "quarter is written like"),
        ({"end": "2020 Q1\n"}, "quarter is written like"),
        ({"threshold": 90}, "from 0 to 1"),
        ({"threshold": float("nan")}, "from 0 to 1"),
        ({"threshold": "high"}, "from 0 to 1"),
        ({"measure": "median"}, "unknown measure 'median'"),
        ({"grouping": "topics"}, "unknown grouping 'topics'"),
        ({"topics": "E"}, "topics must be a list"),
        (
            {"groups": [{"name": "Tech", "tickers": "AAA"}]},
            "tickers of a group must be a list",
        ),
        ({"groups": ["AAA"]}, "groups must be a list of"),
        ({"treshold": 0.5}, "unknown settings: treshold"),
        ({"start": None}, "lacks the settings: start"),
    ],
)
def test_invalid_settings_are_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        ReportRequest.from_dict({**REQUEST_CONFIG, **change})


def test_group_and_topic_dataframes_must_have_required_columns(spark):
    with pytest.raises(
        SchemaError,
        match="table of groups lacks the columns: group_no, group_name, ticker",
    ):
        ReportRequest(spark.range(1), ["E"], "2020 Q1", "2020 Q4")
    with pytest.raises(SchemaError, match="table of topics lacks the columns: topic"):
        ReportRequest([], spark.range(1), "2020 Q1", "2020 Q4")
