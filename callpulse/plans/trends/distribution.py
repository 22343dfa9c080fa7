"""Score distributions: top-scoring passages and quantiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    percentile_approx,
    row_number,
    when,
)

from callpulse.functions.scores import is_finite
from callpulse.operators.running import add_running_totals
from callpulse.operators.selection import filter_valid_scores_and_quarters
from callpulse.operators.statistics import GROUP_DIMS, GROUP_TOPIC_DIMS
from callpulse.schema import COUNT_COL, PERIOD_COL, SCORE_COL

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_CELL_KEY = ("topics", PERIOD_COL)


def top_stress_passages(detail: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` highest-stress passages per topic and quarter. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy(*_CELL_KEY).orderBy(
        desc(SCORE_COL), "id", "sequence", "speaker", "text"
    )
    return (
        filter_valid_scores_and_quarters(detail)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *_CELL_KEY,
            "place",
            "id",
            "sequence",
            "ticker",
            "group_name",
            "speaker",
            "text",
            SCORE_COL
        )
    )


def score_quantiles(
    detail: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per topic and quarter.

    Spark's `percentile` holds all distinct values of a key in one task's memory. To avoid that, this uses
    `add_running_totals` to find the rank range of each distinct score, then selects the required ranks.
    """
    score_counts = (
        filter_valid_scores_and_quarters(detail)
        .groupBy(*_CELL_KEY, SCORE_COL)
        .agg(count("*").alias("rows"))
    )
    ranked = add_running_totals(score_counts, _CELL_KEY, SCORE_COL, ["rows"])

    def score_at_rank(rank: Column) -> Column:
        return F.max(when(col("rows_before") <= rank, col(SCORE_COL)))

    def interpolate_quantile(fraction: float) -> Column:
        rank = (col("rows_total") - 1) * fraction
        lower = score_at_rank(floor(rank))
        upper = score_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*_CELL_KEY).agg(
        F.sum("rows").alias(COUNT_COL),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        )
    )


def approx_score_quantiles(
    detail: DataFrame,
    quantiles: Mapping[str, float] = TAIL_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate quantiles per group and topic, plus a rollup row per group with null `topics`.

    The relative rank error is 1 / `accuracy`.
    """
    estimates = percentile_approx(SCORE_COL, list(quantiles.values()), accuracy)
    return (
        detail.filter(is_finite())
        .groupingSets([GROUP_TOPIC_DIMS, GROUP_DIMS], *GROUP_TOPIC_DIMS)
        .agg(count("*").alias(COUNT_COL), estimates.alias("estimates"))
        .select(
            *GROUP_TOPIC_DIMS,
            COUNT_COL,
            *(col("estimates")[i].alias(name) for i, name in enumerate(quantiles))
        )
    )
