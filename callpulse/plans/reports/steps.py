"""Named queries that run individual report steps over the full table.

They expose each step's intermediate output, which helps when debugging an unexpected result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, quarter, year

from callpulse.functions import quarters
from callpulse.functions.scores import score_stats
from callpulse.operators import (
    dedup,
    detail,
    groups,
    panel,
    selection,
    series,
    statistics,
)
from callpulse.operators.statistics import GROUP_DIMS, GROUP_TOPIC_DIMS, TOPIC_DIMS
from callpulse.plans.reports import single
from callpulse.plans.standard import (
    STANDARD_END,
    STANDARD_START,
    read_selected_topics,
    build_standard_facts,
    standard_request,
)
from callpulse.request import BY_TOPIC, DEFAULT_THRESHOLD
from callpulse.schema import (
    CALENDAR_COLUMNS,
    COUNT_COL,
    STDDEV_COL,
    PERIOD_COL,
    SCALAR_COLUMNS,
    UTTERANCE_COLUMNS,
)
from callpulse.sources import tables
from callpulse.sources.tables import read_table, read_utterances
from callpulse.sources.workspace import materialize


def _read_scalar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_utterances(spark, data_dir).select(*SCALAR_COLUMNS)


def _read_confident_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.confident_tags(
        read_utterances(spark, data_dir), read_selected_topics(spark, data_dir)
    )


def _read_dated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_standard_facts(spark, data_dir).dropna(subset=list(CALENDAR_COLUMNS))


def scan_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the utterances table, validate its columns and replace the tag array with a tag count."""
    utterances = tables.scan_utterances(
        spark, tables.get_table_path(data_dir, "utterances"), needed=UTTERANCE_COLUMNS
    )
    return utterances.select(*SCALAR_COLUMNS, array_size("topics").alias("tag_count"))


def filter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose ticker belongs to at least one group."""
    return selection.filter_tickers(
        _read_scalar_columns(spark, data_dir),
        read_table(spark, data_dir, "group_members"),
    )


def filter_quarter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows within the standard quarter range."""
    return selection.filter_quarter_range(
        _read_scalar_columns(spark, data_dir), STANDARD_START, STANDARD_END
    )


def explode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per topic tag, with its call id and sequence number."""
    return selection.explode_topics(
        read_utterances(spark, data_dir).select("id", "sequence", "topics")
    )


def filter_topic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that meet the default confidence threshold."""
    return selection.filter_topic_score(
        explode_topics(spark, data_dir), DEFAULT_THRESHOLD
    )


def filter_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags for the selected topics, regardless of confidence."""
    return selection.filter_topic_labels(
        explode_topics(spark, data_dir), read_selected_topics(spark, data_dir)
    )


def project_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the confident tags for the selected topics to the detail schema, before deduplication."""
    return detail.project_detail(_read_confident_tags(spark, data_dir))


def dedup_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per passage, with its topic and confidence, across all companies and quarters."""
    return detail.project_detail(
        dedup.dedup_utterances(_read_confident_tags(spark, data_dir)), "topic_score"
    )


def assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row to its ticker's group, leaving the group null for unmatched tickers."""
    membership = groups.resolve_group_membership(
        read_table(spark, data_dir, "group_members")
    )
    return groups.assign_groups(_read_scalar_columns(spark, data_dir), membership)


def sort_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full utterances table in detail report order."""
    return detail.sort_detail(_read_scalar_columns(spark, data_dir))


def format_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each row's fiscal year and sequence number as display strings."""
    return detail.format_whole_numbers(_read_scalar_columns(spark, data_dir))


def quarter_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's stored quarter alongside the quarter derived from its call date."""
    date_quarter = quarters.quarter_key(year("date"), quarter("date"))
    return read_utterances(spark, data_dir).select(
        "id", "sequence", "date", PERIOD_COL, date_quarter.alias("date_quarter")
    )


def observed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct groups that have passages in the standard report."""
    return groups.sorted_distinct_values(
        build_standard_facts(spark, data_dir), "group_name"
    )


def sort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly statistics per company in chronological order."""
    return statistics.sort_stats(
        statistics.compute_quarterly_stats(
            build_standard_facts(spark, data_dir), ["ticker"]
        ),
        ["ticker"],
    )


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year in the standard report."""
    return panel.get_year_bounds(_read_dated_facts(spark, data_dir))


def quarter_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter spine for the standard report."""
    return panel.build_quarter_spine(_read_dated_facts(spark, data_dir))


def dimension_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of group, topic and quarter for the standard report."""
    distinct_keys = materialize(
        _read_dated_facts(spark, data_dir)
        .select(*GROUP_TOPIC_DIMS, "calendar_year")
        .distinct()
    )
    return panel.build_dimension_grid(
        distinct_keys, GROUP_TOPIC_DIMS, panel.build_quarter_spine(distinct_keys)
    )


def fill_quarter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three measures per topic and quarter, adding rows for missing quarters."""
    return panel.build_dense_panel(build_standard_facts(spark, data_dir), TOPIC_DIMS)


def slice_series(
    spark: SparkSession, data_dir: str, topic: str = "Guidance | Outlook"
) -> DataFrame:
    """Filter the dense panel to one topic, keeping all groups."""
    return series.slice_series(
        panel.build_dense_panel(
            build_standard_facts(spark, data_dir), GROUP_TOPIC_DIMS
        ),
        topic=topic,
    )


def select_measure(
    spark: SparkSession, data_dir: str, measure: str = STDDEV_COL
) -> DataFrame:
    """Return one measure per group and observed quarter, in long format."""
    return series.select_measure(
        _read_dated_facts(spark, data_dir)
        .groupBy(*GROUP_DIMS, PERIOD_COL)
        .agg(*score_stats()),
        measure,
    )


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly standard deviation of stress scores per topic."""
    return single.topic_trend(build_standard_facts(spark, data_dir), STDDEV_COL)


def topic_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly score counts per topic."""
    return single.topic_count_trend(build_standard_facts(spark, data_dir))


def group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly score counts per group."""
    return single.group_trend(build_standard_facts(spark, data_dir), COUNT_COL)


def group_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly standard deviation of stress scores per group and topic."""
    return single.group_topic_trend(build_standard_facts(spark, data_dir), STDDEV_COL)


def trend_report(
    spark: SparkSession,
    data_dir: str,
    grouping: str = BY_TOPIC,
    measure: str = STDDEV_COL,
) -> DataFrame:
    """Run the standard trend report for any grouping and measure (default: standard deviation and count per topic)."""
    request = standard_request(spark, data_dir, grouping=grouping, measure=measure)
    return single.trend_report(read_utterances(spark, data_dir), request)
