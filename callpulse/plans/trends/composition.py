"""Breakdowns of each group's quarterly metrics by company and by topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from callpulse.functions.scores import count_and_mean
from callpulse.operators.selection import (
    filter_valid_quarters,
    filter_valid_scores_and_quarters,
)
from callpulse.operators.statistics import GROUP_TOPIC_DIMS
from callpulse.schema import COUNT_COL, PERIOD_COL, SCORE_COL


def company_weighted_trend(detail: DataFrame) -> DataFrame:
    """Return the pooled mean, equal-weighted company mean and highest-volume ticker per group and quarter."""
    top_ticker = F.min(struct(-col(COUNT_COL), "ticker"))["ticker"]
    return (
        filter_valid_scores_and_quarters(detail)
        .groupBy("group_name", PERIOD_COL, "ticker")
        .agg(*count_and_mean(), F.sum(SCORE_COL).alias("score_sum"))
        .groupBy("group_name", PERIOD_COL)
        .agg(
            count("*").alias("ticker_count"),
            (F.sum("score_sum") / F.sum(COUNT_COL)).alias("pooled_mean"),
            avg("mean_score").alias("equal_weight_mean"),
            top_ticker.alias("top_ticker"),
            (F.max(COUNT_COL) / F.sum(COUNT_COL)).alias("top_share"),
        )
    )


def compute_topic_share(detail: DataFrame) -> DataFrame:
    """Compute each topic's quarterly share of a group's passages, its share of all passages, and their ratio.

    The window functions run on aggregated data, so each quarter has at most one row per group and topic.
    """

    def total_rows_by(*partition_cols: str) -> Column:
        return F.sum("row_count").over(Window.partitionBy(PERIOD_COL, *partition_cols))

    return (
        filter_valid_quarters(detail)
        .groupBy(*GROUP_TOPIC_DIMS, PERIOD_COL)
        .agg(count("*").alias("row_count"))
        .repartition(PERIOD_COL)
        .withColumn("group_share", col("row_count") / total_rows_by("group_name"))
        .withColumn("overall_share", total_rows_by("topics") / total_rows_by())
        .withColumn("emphasis", col("group_share") / col("overall_share"))
    )
