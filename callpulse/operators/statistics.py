"""Mean, sample standard deviation and count of the stress scores in each observed quarter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from callpulse.functions.scores import (
    score_stats,
    finalize_score_stats,
    merge_partial_stats,
    partial_score_stats,
)
from callpulse.schema import CALENDAR_COLUMNS, PERIOD_COL

TOPIC_DIMS = ("topics",)
GROUP_DIMS = ("group_name",)
GROUP_TOPIC_DIMS = ("group_name", "topics")


def compute_quarterly_stats(detail: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Compute the three measures grouped by quarter and `dims`.

    Rows with a null grouping key are dropped. A cell whose scores are all null or NaN is kept with a count of 0.
    """
    keys = [*CALENDAR_COLUMNS, *dims]
    return detail.dropna(subset=keys).groupBy(*keys).agg(*score_stats())


def sort_stats(stats: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Sort statistics chronologically, then by `dims`."""
    return stats.orderBy(PERIOD_COL, *dims, "calendar_year", "calendar_quarter")


def stats_by_topic(detail: DataFrame) -> DataFrame:
    """Return statistics per quarter and topic across all groups, sorted chronologically."""
    return sort_stats(compute_quarterly_stats(detail, TOPIC_DIMS), TOPIC_DIMS)


def stats_by_group(detail: DataFrame) -> DataFrame:
    """Return statistics per quarter and group across the selected topics, sorted chronologically."""
    return sort_stats(compute_quarterly_stats(detail, GROUP_DIMS), GROUP_DIMS)


def stats_by_group_topic(detail: DataFrame) -> DataFrame:
    """Return statistics per quarter, group and topic, sorted chronologically."""
    return sort_stats(
        compute_quarterly_stats(detail, GROUP_TOPIC_DIMS), GROUP_TOPIC_DIMS
    )


def stats_all_levels(detail: DataFrame) -> DataFrame:
    """Compute the measures and ticker count per quarter, per year and overall, by group, topic, both and neither.

    Columns outside a grouping set are null. Passages are pre-aggregated per ticker before expanding into the
    twelve grouping sets.
    """
    quarter_cols = ("calendar_year", "calendar_quarter")
    keys = (*quarter_cols, *GROUP_TOPIC_DIMS)
    grouping_sets = [
        (*time_cols, *dims)
        for time_cols in (quarter_cols, quarter_cols[:1], ())
        for dims in (GROUP_TOPIC_DIMS, GROUP_DIMS, TOPIC_DIMS, ())
    ]
    return (
        detail.dropna(subset=[*CALENDAR_COLUMNS, *GROUP_TOPIC_DIMS])
        .groupBy(*keys, "ticker")
        .agg(*partial_score_stats())
        .groupingSets(grouping_sets, *keys)
        .agg(*merge_partial_stats(), count_distinct("ticker").alias("ticker_count"))
        .select(*keys, *finalize_score_stats(), "ticker_count")
    )
