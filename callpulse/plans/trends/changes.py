"""Period-over-period changes and rolling statistics. Offsets are in calendar quarters; gaps are never forward-filled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from callpulse.functions.quarters import quarter_key_from_index, quarter_index
from callpulse.functions.scores import (
    count_and_mean,
    finalize_score_stats,
    merge_partial_stats,
    partial_score_stats,
)
from callpulse.operators.joins import join_lookup
from callpulse.operators.selection import filter_valid_scores_and_quarters
from callpulse.operators.statistics import GROUP_TOPIC_DIMS
from callpulse.schema import COUNT_COL, PERIOD_COL, SCORE_COL
from callpulse.sources.workspace import materialize


def compute_trend_changes(detail: DataFrame) -> DataFrame:
    """Compute the quarter-over-quarter and year-over-year change in mean score per group and topic."""
    series_window = Window.partitionBy(*GROUP_TOPIC_DIMS).orderBy(quarter_index())

    def diff_from_lag(lag_quarters: int) -> Column:
        return col("mean_score") - F.max("mean_score").over(
            series_window.rangeBetween(-lag_quarters, -lag_quarters)
        )

    quarterly_stats = (
        filter_valid_scores_and_quarters(detail)
        .groupBy(*GROUP_TOPIC_DIMS, PERIOD_COL)
        .agg(*count_and_mean())
    )
    return quarterly_stats.withColumns(
        {"qoq_change": diff_from_lag(1), "yoy_change": diff_from_lag(4)}
    )


def like_for_like_trend(detail: DataFrame) -> DataFrame:
    """Compute each group's quarterly change across companies with scores in both quarters, and its running total.

    A pooled mean also shifts when companies enter, exit or change passage volume. The unweighted mean of matched
    companies' changes avoids these mix effects. Quarters with no matched companies add nothing to the total.
    """
    previous_quarter_window = (
        Window.partitionBy("group_name", "ticker")
        .orderBy(quarter_index())
        .rangeBetween(-1, -1)
    )
    cumulative_window = Window.partitionBy("group_name").orderBy(PERIOD_COL)
    return (
        filter_valid_scores_and_quarters(detail)
        .groupBy("group_name", "ticker", PERIOD_COL)
        .agg(avg(SCORE_COL).alias("mean"))
        .withColumn("change", col("mean") - F.max("mean").over(previous_quarter_window))
        .groupBy("group_name", PERIOD_COL)
        .agg(
            count("*").alias("ticker_count"),
            count("change").alias("matched_count"),
            avg("change").alias("mean_change"),
        )
        .withColumn(
            "total_change", zeroifnull(F.sum("mean_change").over(cumulative_window))
        )
    )


def rolling_trend(detail: DataFrame, window_quarters: int = 4) -> DataFrame:
    """Compute statistics over the trailing `window_quarters` per group and topic, from its first to its last quarter.

    Each quarter's partial aggregates are exploded to every quarter whose window includes it. Null placeholders
    continue up to the next observed quarter, so gaps longer than the window still produce rows.
    """
    series_window = Window.partitionBy(*GROUP_TOPIC_DIMS).orderBy("number")
    quarter_idx = col("number")
    last_quarter_idx = F.max(quarter_idx).over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    last_target_idx = least(
        greatest(
            quarter_idx + window_quarters - 1, lead(quarter_idx).over(series_window) - 1
        ),
        last_quarter_idx,
    )
    return (
        filter_valid_scores_and_quarters(detail)
        .groupBy(*GROUP_TOPIC_DIMS, quarter_index().alias("number"))
        .agg(struct(*partial_score_stats()).alias("sums"))
        .withColumn("reach", last_target_idx)
        .withColumn("target", explode(sequence("number", "reach")))
        .withColumn(
            "sums", when(col("target") - quarter_idx < window_quarters, col("sums"))
        )
        .select(*GROUP_TOPIC_DIMS, "target", "sums.*")
        .groupBy(*GROUP_TOPIC_DIMS, "target")
        .agg(
            count(COUNT_COL).cast("int").alias("quarters_with_data"),
            *merge_partial_stats(),
        )
        .fillna(0, subset=COUNT_COL)
        .select(
            *GROUP_TOPIC_DIMS,
            quarter_key_from_index("target").alias(PERIOD_COL),
            *finalize_score_stats(),
            "quarters_with_data",
        )
    )


def compute_change_contributions(detail: DataFrame) -> DataFrame:
    """Decompose the quarter-over-quarter change in a group's mean into additive per-company contributions.

    A company's weighted deviation is the sum of its scores' deviations from the group's previous mean, divided by
    the group's score count. Its contribution is this value for the current quarter minus that for the previous one.
    """
    lag = col("lag")
    ticker_totals = materialize(
        filter_valid_scores_and_quarters(detail)
        .groupBy("group_name", "ticker", quarter_index().alias("number"))
        .agg(count("*").alias("rows"), F.sum(SCORE_COL).alias("scores"))
        .withColumn("lag", explode(lit([0, 1])))
        .groupBy("group_name", "ticker", (col("number") + lag).alias("number"))
        .agg(
            F.sum((1 - lag) * col("rows")).alias(COUNT_COL),
            F.sum((1 - lag) * col("scores")).alias("sum"),
            F.sum(lag * col("rows")).alias("previous_count"),
            F.sum(lag * col("scores")).alias("previous_sum"),
        )
    )
    join_keys = ["group_name", "number"]
    group_totals = (
        ticker_totals.groupBy(*join_keys)
        .agg(
            *(
                F.sum(name).alias(f"group_{name}")
                for name in (COUNT_COL, "sum", "previous_count", "previous_sum")
            )
        )
        .filter("group_count > 0 AND group_previous_count > 0")
    )
    previous_mean = col("group_previous_sum") / col("group_previous_count")

    def weighted_deviation(count_col: str, sum_col: str) -> Column:
        return (col(sum_col) - col(count_col) * previous_mean) / col(
            f"group_{count_col}"
        )

    contribution = weighted_deviation(COUNT_COL, "sum") - weighted_deviation(
        "previous_count", "previous_sum"
    )
    return join_lookup(ticker_totals, group_totals, join_keys).select(
        "group_name",
        quarter_key_from_index("number").alias(PERIOD_COL),
        "ticker",
        COUNT_COL,
        "previous_count",
        contribution.alias("contribution"),
    )
