"""Significance tests between groups and bootstrap confidence intervals for topic means."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    count,
    lit,
    nullifzero,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    var_samp,
    when,
    xxhash64,
)

from callpulse.functions.scores import is_finite
from callpulse.operators.joins import join_lookup
from callpulse.schema import COUNT_COL, SCORE_COL
from callpulse.sources.workspace import materialize

CALLS_PER_BLOCK = 2048

_CELL_KEY = ["topics", "calendar_year"]


def compare_groups(detail: DataFrame) -> DataFrame:
    """Run Welch's t-test for each pair of groups, per topic and year. Only summary statistics are self-joined."""
    variance = when(F.min(SCORE_COL) < F.max(SCORE_COL), var_samp(SCORE_COL)).otherwise(
        0.0
    )
    group_stats = materialize(
        detail.where(is_finite())
        .dropna(subset="calendar_year")
        .groupBy(*_CELL_KEY, col("group_name").alias("group"))
        .agg(
            count("*").alias(COUNT_COL),
            avg(SCORE_COL).alias("mean"),
            (variance / count("*")).alias("error"),
        )
        .where(col(COUNT_COL) >= 2)
    )
    stats_a, stats_b = (
        group_stats.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("group", COUNT_COL, "mean", "error")}
        )
        for side in "ab"
    )
    diff_variance = nullifzero(col("error_a") + col("error_b"))
    dof_term_a, dof_term_b = (
        (col(f"error_{side}") / diff_variance) ** 2 / (col(f"count_{side}") - 1)
        for side in "ab"
    )
    return (
        stats_a.join(stats_b, _CELL_KEY)
        .where("group_a < group_b")
        .select(
            *_CELL_KEY,
            *(
                f"{name}_{side}"
                for name in ("group", COUNT_COL, "mean")
                for side in "ab"
            ),
            ((col("mean_a") - col("mean_b")) / sqrt(diff_variance)).alias(
                "t_statistic"
            ),
            (1 / (dof_term_a + dof_term_b)).alias("degrees_of_freedom"),
        )
    )


def _assign_calls_to_blocks(detail: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Hash each topic-year's calls into blocks: arrays of up to roughly `block_size` `(id, rows, scores)` structs."""
    call_totals = materialize(
        detail.where(is_finite())
        .dropna(subset=["id", "calendar_year"])
        .groupBy(*_CELL_KEY, "id")
        .agg(count("*").alias("rows"), F.sum(SCORE_COL).alias("scores"))
    )
    topic_year_stats = call_totals.groupBy(*_CELL_KEY).agg(
        count("*").alias("call_count"),
        F.sum("rows").alias(COUNT_COL),
        (F.sum("scores") / F.sum("rows")).alias("mean_score"),
    )
    block_id = pmod(xxhash64(lit(seed), "id"), ceil(col("call_count") / block_size))
    return (
        join_lookup(call_totals, topic_year_stats, _CELL_KEY)
        .groupBy(*topic_year_stats.columns, block_id.alias("block"))
        .agg(sort_array(collect_list(struct("id", "rows", "scores"))).alias("calls"))
    )


def _bootstrap_totals(resamples: int, seed: int) -> Column:
    """Resample a block's calls with replacement and return the `rows` and `scores` totals for each resample."""

    @pandas_udf("rows array<long>, scores array<double>")
    def resample_blocks(
        seeds: pd.Series, row_counts: pd.Series, score_sums: pd.Series
    ) -> pd.DataFrame:
        totals = []
        for block_seed, block_counts, block_sums in zip(
            seeds.astype(np.uint64), row_counts, score_sums
        ):
            sample_indices = np.random.default_rng(block_seed).integers(
                len(block_counts), size=(resamples, len(block_counts))
            )
            totals.append(
                (
                    block_counts[sample_indices].sum(axis=1),
                    block_sums[sample_indices].sum(axis=1),
                )
            )
        return pd.DataFrame(totals, columns=["rows", "scores"])

    return resample_blocks(
        xxhash64(lit(seed), *_CELL_KEY, "block"), "calls.rows", "calls.scores"
    )


def bootstrap_trend_intervals(
    detail: DataFrame,
    resamples: int = 400,
    seed: int = 0,
    block_size: int = CALLS_PER_BLOCK,
) -> DataFrame:
    """Return each topic's yearly mean, standard error and 95% confidence interval from a seeded call-level bootstrap.

    Large topic-years are resampled in random blocks whose totals are summed. This preserves the variance, and
    no task holds more than one block. The interval is null for a topic-year with only one call.
    """
    resample_mean = when(col("call_count") > 1, col("mean"))
    grouping_cols = [*_CELL_KEY, "call_count", COUNT_COL, "mean_score"]
    return (
        _assign_calls_to_blocks(detail, block_size, seed)
        .withColumn("drawn", _bootstrap_totals(resamples, seed))
        .select(
            *grouping_cols,
            posexplode(arrays_zip("drawn.rows", "drawn.scores")).alias(
                "resample", "totals"
            ),
        )
        .groupBy(*grouping_cols, "resample")
        .agg((F.sum("totals.scores") / F.sum("totals.rows")).alias("mean"))
        .groupBy(*grouping_cols)
        .agg(
            stddev_samp(resample_mean).alias("std_error"),
            percentile(resample_mean, [0.025, 0.975]).alias("band"),
        )
        .withColumns({"band_low": col("band")[0], "band_high": col("band")[1]})
        .drop("band")
    )
