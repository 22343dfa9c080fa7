"""Report request parameters: company groups, topics, quarter range, measure and grouping."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import DataFrame

from callpulse.functions.quarters import QUARTER_PATTERN
from callpulse.schema import COUNT_COL, STDDEV_COL, MEAN_COL, require_columns

DEFAULT_THRESHOLD = 0.9

# Short tag used for each measure in series names.
MEASURE_TAGS = {MEAN_COL: "AVG", STDDEV_COL: "STD", COUNT_COL: "count"}

BY_TOPIC = "Topics"
BY_GROUP = "Groups"
BY_TOPIC_AND_GROUP = "Topics and Groups"
GROUPINGS = (BY_TOPIC, BY_GROUP, BY_TOPIC_AND_GROUP)

NamedGroups = Sequence[tuple[str, Sequence[str]]]


def get_measure_tag(measure: str) -> str:
    """Return the short tag for a measure, or raise `ValueError` if the measure is unknown."""
    if measure not in MEASURE_TAGS:
        raise ValueError(
            f"unknown measure {measure!r}; choose one of {', '.join(MEASURE_TAGS)}"
        )
    return MEASURE_TAGS[measure]


def _is_list_of_names(values: object) -> bool:
    return isinstance(values, list | tuple | set) and all(
        isinstance(value, str | None) for value in values
    )


@dataclass(frozen=True)
class ReportRequest:
    """Parameters for one report, validated on construction.

    Empty groups, empty topics and a reversed range are valid and select no rows.

    Attributes:
        groups: `(name, tickers)` pairs in definition order or, for arbitrarily large lists,
            a DataFrame with `group_no`, `group_name` and `ticker`. A ticker belongs to the last
            group that lists it.
        topics: Topic labels, or a DataFrame with a `topic` column.
        start: First quarter, as `YYYY Qn`.
        end: Last quarter, inclusive.
        threshold: Minimum confidence score for a topic tag.
        measure: One of `MEASURE_TAGS`.
        grouping: One of `GROUPINGS`.
    """

    groups: NamedGroups | DataFrame
    topics: Sequence[str] | DataFrame
    start: str
    end: str
    threshold: float = DEFAULT_THRESHOLD
    measure: str = MEAN_COL
    grouping: str = BY_TOPIC

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if not (isinstance(bound, str) and re.fullmatch(QUARTER_PATTERN, bound)):
                raise ValueError(f"a quarter is written like '2020 Q1', not {bound!r}")
        if not (isinstance(self.threshold, int | float) and 0 <= self.threshold <= 1):
            raise ValueError(
                f"the threshold must be a number from 0 to 1, not {self.threshold!r}"
            )
        get_measure_tag(self.measure)
        if self.grouping not in GROUPINGS:
            raise ValueError(
                f"unknown grouping {self.grouping!r}; choose one of {', '.join(GROUPINGS)}"
            )
        if isinstance(self.groups, DataFrame):
            require_columns(
                self.groups, ("group_no", "group_name", "ticker"), "the table of groups"
            )
        elif not all(_is_list_of_names(tickers) for _, tickers in self.groups):
            raise ValueError("the tickers of a group must be a list of strings")
        if isinstance(self.topics, DataFrame):
            require_columns(self.topics, ("topic",), "the table of topics")
        elif not _is_list_of_names(self.topics):
            raise ValueError("the topics must be a list of strings")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "ReportRequest":
        """Build a request from parsed JSON, where each group is `{"name": ..., "tickers": [...]}`."""
        unknown_keys = sorted(set(settings) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(
                f"the request has unknown settings: {', '.join(unknown_keys)}"
            )
        missing_keys = [
            name
            for name in ("groups", "topics", "start", "end")
            if settings.get(name) is None
        ]
        if missing_keys:
            raise ValueError(
                f"the request lacks the settings: {', '.join(missing_keys)}"
            )
        groups = settings["groups"]
        if not isinstance(groups, list) or not all(
            isinstance(group, Mapping) for group in groups
        ):
            raise ValueError(
                'the groups must be a list of {"name": ..., "tickers": [...]}'
            )
        named_groups = [
            (group.get("name", ""), group.get("tickers", [])) for group in groups
        ]
        non_null_settings = {
            name: value for name, value in settings.items() if value is not None
        }
        return cls(**{**non_null_settings, "groups": named_groups})
