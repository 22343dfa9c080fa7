"""Quarterly company rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, size, when

from callpulse.functions.scores import deterministic_mean
from callpulse.operators.joins import join_lookup
from callpulse.operators.running import add_running_totals
from callpulse.operators.selection import filter_valid_scores_and_quarters
from callpulse.schema import COUNT_COL, PERIOD_COL
from callpulse.sources.workspace import materialize


def company_ranking(detail: DataFrame, min_scores: int = 5) -> DataFrame:
    """Rank companies by mean stress per quarter, overall and within their group. Ties share a rank.

    Each company is ranked in two scopes (`field`): all companies and its group. Ranks come from `add_running_totals`
    over each scope's distinct means, so no single task has to sort all companies in a quarter.
    """
    rank_scopes = array(array().cast("array<string>"), array("group_name"))
    company_stats = materialize(
        filter_valid_scores_and_quarters(detail)
        .groupBy("ticker", PERIOD_COL, "group_name")
        .agg(count("*").alias(COUNT_COL), deterministic_mean().alias("mean_score"))
        .filter(col(COUNT_COL) >= min_scores)
    ).withColumn("field", explode(rank_scopes))
    keys = [PERIOD_COL, "field", "mean_score"]
    running_counts = add_running_totals(
        company_stats.groupBy(*keys).agg(count("*").alias("tied")),
        keys[:2],
        "mean_score",
        ["tied"],
    )
    is_overall = size("field") == 0
    rank = (col("tied_total") - col("tied_before") - col("tied") + 1).cast("int")
    return (
        join_lookup(company_stats, running_counts, keys)
        .groupBy("ticker", PERIOD_COL, "group_name", COUNT_COL, "mean_score")
        .agg(
            F.max(when(is_overall, rank)).alias("overall_rank"),
            F.max(when(~is_overall, rank)).alias("group_rank"),
            F.max(when(is_overall, col("tied_before") / col("tied_total"))).alias(
                "share_below"
            ),
        )
    )
