"""Sensitivity of report metrics to filters, single-topic assignment and late-arriving data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
    zeroifnull,
)

from callpulse.functions.quarters import quarter_index, quarter_index_from_date
from callpulse.functions.scores import score_stats, nan_to_null
from callpulse.operators.dedup import dedup_utterances, tag_ranking_window, tag_sort_key
from callpulse.operators.detail import build_detail_facts, filter_qualifying_tags
from callpulse.operators.groups import build_group_listings
from callpulse.operators.selection import (
    add_membership_flag,
    filter_valid_scores_and_quarters,
)
from callpulse.request import ReportRequest
from callpulse.schema import CALENDAR_COLUMNS, PASSAGE_KEY, PERIOD_COL, SCORE_COL

FUNNEL_STAGES = (
    "scanned",
    "ticker",
    "range",
    "tags",
    "confidence",
    "topic",
    "distinct",
    "counted",
)
THRESHOLDS = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def _count_rows_per_filter(utterances: DataFrame, request: ReportRequest) -> DataFrame:
    """Return one row with the count remaining after each report filter, from a single scan of three columns."""
    flagged = add_membership_flag(
        utterances,
        "ticker",
        build_group_listings(utterances.sparkSession, request.groups),
        "_member",
    )
    in_range = col("_member") & col(PERIOD_COL).between(request.start, request.end)
    tags = flagged.select(
        "_member",
        PERIOD_COL,
        posexplode_outer(when(in_range, col("topics"))).alias("_place", "_tag"),
    )
    tags = add_membership_flag(
        tags.withColumn("topic", col("_tag.label")),
        "topic",
        request.topics,
        "_selected",
    )
    is_first_position = zeroifnull("_place") == 0
    meets_threshold = col("_tag.score") >= request.threshold
    return tags.agg(
        count_if(is_first_position).alias("scanned"),
        count_if(is_first_position & col("_member")).alias("ticker"),
        count_if(is_first_position & in_range).alias("range"),
        count("_place").alias("tags"),
        count_if(meets_threshold).alias("confidence"),
        count_if(meets_threshold & col("_selected")).alias("topic"),
    )


def selection_funnel(utterances: DataFrame, request: ReportRequest) -> DataFrame:
    """Count the rows remaining after each of a report's `FUNNEL_STAGES`."""
    filter_counts = _count_rows_per_filter(utterances, request)
    has_calendar = (
        col("calendar_year").isNotNull() & col("calendar_quarter").isNotNull()
    )
    detail_counts = build_detail_facts(utterances, request).agg(
        count("*").alias("distinct"),
        count(when(has_calendar, nan_to_null())).alias("counted"),
    )
    filter_stages, detail_stages = (
        counts.unpivot([], counts.columns, "stage", "row_count")
        for counts in (filter_counts, detail_counts)
    )
    stage_number = array_position(lit(list(FUNNEL_STAGES)), col("stage")).cast("int")
    return filter_stages.unionByName(detail_stages).select(
        stage_number.alias("stage_no"), "stage", "row_count"
    )


def threshold_sweep(
    utterances: DataFrame,
    request: ReportRequest,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute volume and stress per topic and threshold, deduplicating separately for each threshold.

    The best tag for every threshold is selected in one aggregation, so each passage is shuffled only once.
    """
    tags = filter_qualifying_tags(
        utterances, replace(request, threshold=min(thresholds)), keep_text=False
    )
    best_tag_exprs = [
        struct(
            lit(float(threshold)).alias("threshold"),
            F.min(when(col("topic_score") >= threshold, tag_sort_key()))[
                "topic_label"
            ].alias("topics"),
        )
        for threshold in sorted(set(thresholds))
    ]
    return (
        tags.groupBy(*PASSAGE_KEY)
        .agg(array(*best_tag_exprs).alias("_winners"))
        .select(SCORE_COL, inline("_winners"))
        .dropna(subset="topics")
        .groupBy("threshold", "topics")
        .agg(count("*").alias("row_count"), *score_stats())
    )


def multi_topic_stats(utterances: DataFrame, request: ReportRequest) -> DataFrame:
    """Compute quarterly statistics that count a passage under each of its topics, plus the single-topic count."""
    passage_topics = dedup_utterances(
        filter_qualifying_tags(utterances, request, keep_text=False),
        per=["topic_label"],
    )
    return (
        passage_topics.withColumn(
            "_wins_overall", row_number().over(tag_ranking_window()) == 1
        )
        .dropna(subset=list(CALENDAR_COLUMNS))
        .groupBy(*CALENDAR_COLUMNS, col("topic_label").alias("topics"))
        .agg(
            *score_stats(),
            count(when(col("_wins_overall"), nan_to_null())).alias("single_topic_count")
        )
    )


def compute_late_data_restatement(detail: DataFrame) -> DataFrame:
    """Compare each group's quarterly mean as of quarter end with its current mean, which includes late data."""
    on_time_score = when(
        quarter_index_from_date("created_at") <= quarter_index(), col(SCORE_COL)
    )
    quarterly_stats = (
        filter_valid_scores_and_quarters(detail)
        .groupBy("group_name", PERIOD_COL)
        .agg(
            count(on_time_score).alias("first_count"),
            avg(on_time_score).alias("first_mean"),
            count("*").alias("final_count"),
            avg(SCORE_COL).alias("final_mean"),
        )
    )
    return quarterly_stats.withColumn(
        "restatement", col("final_mean") - col("first_mean")
    )
