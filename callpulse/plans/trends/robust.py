"""Outlier-resistant mean of stress scores, using the Huber location estimator.

The Huber location is the level at which the residuals, each clipped to +/- `delta`, sum to zero. That sum is a
non-increasing, piecewise linear function of the level. Each score adds two breakpoints: it enters the inlier range
at `score - delta` and leaves it at `score + delta`. Running totals over the breakpoints define every segment, so the
root is solved exactly, without iterating and without holding all scores of a topic and quarter in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    min_by,
    try_divide,
    when,
)

from callpulse.operators.running import add_running_totals
from callpulse.operators.selection import filter_valid_scores_and_quarters
from callpulse.schema import COUNT_COL, PERIOD_COL, SCORE_COL

_CELL_KEY = ("topics", PERIOD_COL)


def _compute_huber_breakpoints(scores: DataFrame, delta: float) -> DataFrame:
    """Return one row per topic, quarter and breakpoint (`level`).

    `entered` and `left` count the scores that enter and leave the inlier range at the breakpoint, and `near_sum`
    is the resulting change in the sum of the inliers.
    """
    score, side = col(SCORE_COL), col("side")
    is_entry = side == -1
    return (
        scores.select(*_CELL_KEY, SCORE_COL, explode(lit([-1, 1])).alias("side"))
        .groupBy(*_CELL_KEY, (score + side * delta).alias("level"))
        .agg(
            count_if(is_entry).alias("entered"),
            count_if(~is_entry).alias("left"),
            F.sum(-side * score).alias("near_sum"),
            F.sum(when(is_entry, score)).alias("score_sum"),
        )
    )


def _near() -> Column:
    """Return the inlier count on the segment ending at the current breakpoint."""
    return col("entered_before") - col("left_before")


def _outlier_imbalance() -> Column:
    """Return the count of high outliers minus low outliers on the segment ending at the current breakpoint."""
    return col("entered_total") - col("entered_before") - col("left_before")


def _lowest_root(delta: float) -> Column:
    """Return an aggregate for the lowest root of the clipped residual sum, `intercept - inlier count * level`."""
    level = col("level")
    intercept = _outlier_imbalance() * delta + col("near_sum_before")
    is_last = col("left_before") + col("left") == col("left_total")
    root_reached = (intercept <= _near() * level) | is_last
    return min_by(
        least(try_divide(intercept, _near()), level), when(root_reached, level)
    )


def _zero_plateau_midpoint() -> Column:
    """Return an aggregate for the midpoint of the segment with no inliers and equal high and low outlier counts.

    The result is null if there is no such segment.
    """
    level = col("level")
    entered = col("entered")
    left = col("left")
    is_plateau_start = (_near() + entered == left) & (
        _outlier_imbalance() == entered + left
    )
    is_plateau_end = (_near() == 0) & (_outlier_imbalance() == 0)
    return (
        F.max(when(is_plateau_start, level)) + F.max(when(is_plateau_end, level))
    ) / 2


def robust_topic_trend(detail: DataFrame, delta: float = 1.0) -> DataFrame:
    """Compute the count, mean and Huber location of the finite scores per topic and quarter."""
    breakpoints = _compute_huber_breakpoints(
        filter_valid_scores_and_quarters(detail), delta
    )
    return (
        add_running_totals(
            breakpoints, _CELL_KEY, "level", ["entered", "left", "near_sum"]
        )
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("entered").alias(COUNT_COL),
            (F.sum("score_sum") / F.sum("entered")).alias("mean_score"),
            coalesce(_zero_plateau_midpoint(), _lowest_root(delta)).alias(
                "robust_mean"
            ),
        )
    )
