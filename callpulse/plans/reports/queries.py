"""Named queries for the standard report and the saved requests."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators import dedup, groups, panel, selection, statistics
from callpulse.plans.reports import batch, single
from callpulse.plans.standard import (
    read_selected_topics,
    build_standard_facts,
    standard_request,
)
from callpulse.request import BY_GROUP, BY_TOPIC, BY_TOPIC_AND_GROUP
from callpulse.schema import STDDEV_COL, MEAN_COL, PERIOD_COL
from callpulse.sources.tables import read_table, read_utterances


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers of the labeled table in ascending order, for use in group definitions.

    Variants that differ in case or whitespace are listed separately, because groups require an exact match.
    """
    return groups.distinct_tickers(read_utterances(spark, data_dir))


def group_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved group of each listed ticker and the number of other groups it overrides.

    The last group defined takes precedence. Use this to see why a company is missing from a group that lists it.
    """
    return groups.resolve_membership_with_overrides(
        read_table(spark, data_dir, "group_members")
    )


def topic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag, flagged by whether it passes the standard topic and threshold filters.

    Intended for analyzing the tagging itself, so duplicate rows and duplicate tags are retained.
    """
    utterances = read_utterances(spark, data_dir).select(
        "id", "sequence", "ticker", PERIOD_COL, "topics"
    )
    return selection.flag_qualifying_tags(
        utterances, read_selected_topics(spark, data_dir)
    )


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated labeled table, with the number of occurrences of each passage.

    Duplicates come from reloaded calls and from speakers repeating themselves. Company, call and speaker analyses
    count passages this way, regardless of their tags.
    """
    return dedup.distinct_passages(read_utterances(spark, data_dir))


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard report's deduplicated passages with their topic and group, in reading order.

    These rows underlie every metric in the report. Use them to drill down into a high-stress quarter.
    """
    return single.detail_report(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )


def call_sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard detail table for a deterministic 10% sample of calls.

    Previews a large report with a tenth of the shuffle volume. Multiply counts by `sample_weight` to estimate totals.
    """
    return single.call_sample_preview(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )


def topic_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics in the standard report, each with a stable legend slot.

    Charts map the six slots to colors, so a topic has the same color in every chart of a report.
    """
    return groups.assign_legend_slots(build_standard_facts(spark, data_dir))


def stats_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and count of scores per observed quarter and topic.

    All groups are pooled. Unlike a trend report, this does not fill missing quarters or drop malformed calendar values.
    """
    return statistics.stats_by_topic(build_standard_facts(spark, data_dir))


def stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and count of scores per observed quarter and group.

    The selected topics are pooled and passages are weighted equally, so companies with more passages contribute more.
    """
    return statistics.stats_by_group(build_standard_facts(spark, data_dir))


def stats_by_group_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and count of scores per observed quarter, group and topic.

    This is the most granular of the three groupings, and the one that the refresh and streaming jobs persist.
    """
    return statistics.stats_by_group_topic(build_standard_facts(spark, data_dir))


def stats_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics for every grouping by quarter, by year and overall, including totals.

    Dashboards can switch aggregation levels without rescanning the passages. A null in a key column means "all".
    """
    return statistics.stats_all_levels(build_standard_facts(spark, data_dir))


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three measures for every group, topic and quarter, with nulls where there are no passages.

    Intended for tools that expect a complete grid, such as heat maps and time-series models.
    """
    return panel.build_dense_panel(
        build_standard_facts(spark, data_dir), statistics.GROUP_TOPIC_DIMS
    )


def _build_trend_report(
    spark: SparkSession, data_dir: str, grouping: str, measure: str
) -> DataFrame:
    request = standard_request(spark, data_dir, grouping=grouping, measure=measure)
    return single.trend_report(read_utterances(spark, data_dir), request)


def topic_trend_report(
    spark: SparkSession, data_dir: str, measure: str = MEAN_COL
) -> DataFrame:
    """Return a stress series and a volume series per topic, including empty quarters.

    The volume is the sample size of each point and indicates how reliable it is.
    """
    return _build_trend_report(spark, data_dir, BY_TOPIC, measure)


def group_trend_report(
    spark: SparkSession, data_dir: str, measure: str = MEAN_COL
) -> DataFrame:
    """Return a stress series per company group, including empty quarters.

    All series share one time axis, so groups can be compared in a single chart.
    """
    return _build_trend_report(spark, data_dir, BY_GROUP, measure)


def group_topic_trend_report(
    spark: SparkSession, data_dir: str, measure: str = MEAN_COL
) -> DataFrame:
    """Return a stress series per company group and topic, including empty quarters.

    Every group has a series for every topic in the report, even if it has no passages on it, so that charts align
    across groups.
    """
    return _build_trend_report(spark, data_dir, BY_TOPIC_AND_GROUP, measure)


def report_submit(
    spark: SparkSession,
    data_dir: str,
    measure: str = MEAN_COL,
    grouping: str = BY_TOPIC,
) -> DataFrame:
    """Return the full standard report: the display-ready detail table and the selected trend.

    Both come from a single scan of the labeled table, so the chart is always consistent with the passages shown.
    The `report_part` column distinguishes the two.
    """
    request = standard_request(spark, data_dir, grouping=grouping, measure=measure)
    return single.whole_report(read_utterances(spark, data_dir), request)


def series_slice(
    spark: SparkSession,
    data_dir: str,
    group: str | None = "Defensive",
    topic: str | None = "Guidance | Outlook",
    measure: str = STDDEV_COL,
) -> DataFrame:
    """One measure of one group and topic, on the time axis of the whole panel.

    With None for the group or the topic, it returns all series of the other.
    """
    request = standard_request(spark, data_dir, measure=measure)
    return single.series_slice(read_utterances(spark, data_dir), request, group, topic)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved request with defaults applied and its validation error, if any.

    The batch and streaming jobs skip requests with a `problem`. Use this to tell the owner why.
    """
    return batch.validate_requests(read_table(spark, data_dir, "saved_requests"))


def request_detail_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail tables for all saved requests.

    All are built in one pass over the labeled table. Deduplication still runs per request, after its own filters.
    """
    return batch.build_request_details(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "saved_requests")
    )


def request_trend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend series for all saved requests, each with its own filters, measure and grouping.

    One pass over the labeled table refreshes every user's chart. Each request has its own time axis.
    """
    return batch.build_request_trends(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "saved_requests")
    )


def request_empty_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics, tickers and groups of each saved request that matched no passages.

    Use this to diagnose a missing series: a misspelled name, a topic that is always outranked by another tag, or a
    group whose tickers were reassigned to later groups.
    """
    return batch.find_empty_selections(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "saved_requests")
    )
