"""Stress score expressions: validity checks, report statistics and mergeable partial aggregates."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    isnan,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    try_sum,
    var_pop,
    when,
)

from callpulse.functions import ColumnOrName, as_column
from callpulse.schema import COUNT_COL, STDDEV_COL, MEAN_COL, SCORE_COL


def nan_to_null(score: ColumnOrName = SCORE_COL) -> Column:
    """Replace NaN scores with null so that aggregates skip them."""
    return when(~isnan(score), as_column(score))


def is_finite(score: ColumnOrName = SCORE_COL) -> Column:
    """Check that the score is neither NaN nor infinite. Returns null for null input."""
    return F.abs(score) < float("inf")


def finite_or_null(score: ColumnOrName = SCORE_COL) -> Column:
    """Return the score if it is finite, otherwise null."""
    return when(is_finite(score), as_column(score))


def score_stats(score: ColumnOrName = SCORE_COL) -> list[Column]:
    """Return mean, sample standard deviation and count aggregates, ignoring null and NaN scores."""
    value = nan_to_null(score)
    return [
        avg(value).alias(MEAN_COL),
        stddev_samp(value).alias(STDDEV_COL),
        F.count(value).alias(COUNT_COL),
    ]


def count_and_mean(score: ColumnOrName = SCORE_COL) -> list[Column]:
    """Return `count` and `mean_score` aggregates. Assumes the scores are finite."""
    return [F.count(score).alias(COUNT_COL), avg(score).alias("mean_score")]


def deterministic_mean(score: ColumnOrName = SCORE_COL) -> Column:
    """Compute an order-independent mean of finite scores, for results that depend on exact ties.

    Scores are summed as decimals with scale 24, falling back to doubles only on overflow (1e14 and above).
    """
    decimal_score = as_column(score).try_cast("decimal(38,24)")
    mean = when(
        F.count(decimal_score) == F.count(score),
        try_divide(try_sum(decimal_score), F.count(score)),
    )
    return coalesce(mean.cast("double"), avg(score))


def partial_score_stats(score: ColumnOrName = SCORE_COL) -> list[Column]:
    """Return partial aggregates of `score_stats`, for pre-aggregating before a join. Ignores null and NaN scores.

    `score_spread` is the sum of squared deviations from the mean. Merge the rows with `merge_partial_stats`, then
    compute the final statistics with `finalize_score_stats`.
    """
    value = nan_to_null(score)
    return [
        F.count(value).alias(COUNT_COL),
        coalesce(F.sum(value), lit(0.0)).alias("score_sum"),
        coalesce(var_pop(value) * F.count(value), lit(0.0)).alias("score_spread"),
        F.min(value).alias("least_score"),
        F.max(value).alias("greatest_score"),
    ]


def merge_partial_stats(over: WindowSpec | None = None) -> list[Column]:
    """Return aggregate or window expressions that merge `partial_score_stats` rows, keeping the column names.

    The merged spread is the within-group plus the between-group sum of squares. The latter needs a weighted variance,
    which Spark lacks, so it is derived from two covariances. Spark centres those incrementally, which avoids
    catastrophic cancellation.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    count = apply_window(F.sum(COUNT_COL))
    total = apply_window(F.sum("score_sum"))
    group_mean = try_divide("score_sum", COUNT_COL)
    sum_cov, count_cov = (
        apply_window(covar_pop(group_mean, name)) for name in ("score_sum", COUNT_COL)
    )
    ss_between = apply_window(F.count(group_mean)) * (
        sum_cov - try_divide(total, count) * count_cov
    )
    return [
        count.alias(COUNT_COL),
        total.alias("score_sum"),
        (apply_window(F.sum("score_spread")) + greatest(ss_between, lit(0.0))).alias(
            "score_spread"
        ),
        apply_window(F.min("least_score")).alias("least_score"),
        apply_window(F.max("greatest_score")).alias("greatest_score"),
    ]


def finalize_score_stats() -> list[Column]:
    """Compute `score_stats` from a `partial_score_stats` row. Identical scores have a stddev of exactly 0."""
    count = col(COUNT_COL)
    all_equal = col("greatest_score") - col("least_score") == 0
    stddev = when(
        count > 1,
        when(all_equal, 0.0).otherwise(sqrt(col("score_spread") / (count - 1))),
    )
    return [
        try_divide("score_sum", count).alias(MEAN_COL),
        stddev.alias(STDDEV_COL),
        count,
    ]
