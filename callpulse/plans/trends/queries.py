"""Named queries for additional trend analyses on the standard report's data."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.standard import build_standard_detail, build_standard_facts
from callpulse.plans.trends import (
    axes,
    certainty,
    changes,
    composition,
    distribution,
    robust,
)


def ticker_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quarterly time series per company, including quarters with no data.

    Each series spans only that company's own years, so newer companies aren't padded back to the report start.
    """
    return axes.ticker_trend(build_standard_facts(spark, data_dir))


def fiscal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series per group by fiscal quarter, including quarters with no data.

    This aligns companies by reporting period, such as fiscal year-end, rather than by call date.
    """
    return axes.fiscal_trend(build_standard_facts(spark, data_dir))


def speaker_title_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly stress by job title and passage type.

    Use it to compare, for example, a CFO's prepared remarks with their unscripted answers.
    """
    return axes.speaker_title_trend(build_standard_facts(spark, data_dir))


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-over-quarter and year-over-year change in mean stress per group and topic.

    The year-over-year change is unaffected by seasonality. A change is null if the comparison quarter has no scores.
    """
    return changes.compute_trend_changes(build_standard_facts(spark, data_dir))


def like_for_like_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's like-for-like (same companies) quarterly change in stress and its running total.

    Divergence from the group's overall trend indicates a change in composition rather than in stress.
    """
    return changes.like_for_like_trend(build_standard_facts(spark, data_dir))


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics over a trailing four-quarter window per group and topic.

    This smooths series with few passages per quarter. It pools the scores rather than averaging quarterly means.
    """
    return changes.rolling_trend(build_standard_facts(spark, data_dir))


def trend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's contribution to the quarterly change in its group's mean.

    Contributions sum to the total change, so the largest ones identify the companies to investigate first.
    """
    return changes.compute_change_contributions(build_standard_facts(spark, data_dir))


def company_weighted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group means with companies weighted equally, alongside the pooled means.

    A large difference between the two means, or a high `top_share`, indicates that one company dominates the group.
    """
    return composition.company_weighted_trend(build_standard_facts(spark, data_dir))


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's share of a group's passages per quarter, compared with its share across all groups.

    An `emphasis` above 1 means the group discusses the topic more than other groups do, regardless of stress.
    """
    return composition.compute_topic_share(build_standard_facts(spark, data_dir))


def top_stress_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-stress passages per topic and quarter.

    Use them to drill down into an unusual data point in a series.
    """
    return distribution.top_stress_passages(build_standard_detail(spark, data_dir))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and 90th percentile of stress per topic and quarter.

    These show whether a mean rose because the whole distribution shifted or because of a few very high scores.
    """
    return distribution.score_quantiles(build_standard_facts(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of stress per group and topic, for setting alert thresholds.

    Each estimate is an observed score close to the target rank. A row with null `topics` covers the whole group.
    """
    return distribution.approx_score_quantiles(build_standard_facts(spark, data_dir))


def robust_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an outlier-resistant mean of stress per topic and quarter.

    It equals the mean when scores are tightly clustered, so a difference from `mean_score` indicates outliers.
    """
    return robust.robust_topic_trend(build_standard_facts(spark, data_dir))


def group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test between groups per topic and year.

    This helps distinguish real differences from noise. Passages are assumed to be independent, which overstates
    significance for long calls.
    """
    return certainty.compare_groups(build_standard_facts(spark, data_dir))


def bootstrap_trend_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bootstrap confidence intervals for each topic's yearly mean, resampling whole calls.

    Passages within a call are correlated, so resampling individual passages would make the intervals too narrow.
    """
    return certainty.bootstrap_trend_intervals(build_standard_facts(spark, data_dir))
