"""Stress by sector and industry, using each company's classification as of the call date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from callpulse.functions.scores import (
    finalize_score_stats,
    merge_partial_stats,
    partial_score_stats,
)
from callpulse.operators.joins import join_lookup
from callpulse.operators.periods import join_validity_periods
from callpulse.plans.companies.history import select_company_scores
from callpulse.schema import COUNT_COL, PERIOD_COL
from callpulse.sources.workspace import materialize

_MIN_EPOCH_DAY = -(2**31)


def _sum_scores_with_classification(
    scores: DataFrame, companies: DataFrame, *keys: str
) -> DataFrame:
    """Compute `partial_score_stats` by ticker, date and `keys`, with the `sector` and `industry` valid on that date.

    Overlapping validity periods are resolved by latest start, then greatest sector and industry. Scores are
    pre-aggregated so that the lookup runs on a company's call dates rather than on individual passages.
    """
    daily_stats = materialize(
        scores.groupBy("ticker", "date", *keys).agg(*partial_score_stats())
    )
    periods = companies.withColumn("period", struct("valid_from", "sector", "industry"))
    classifications = join_validity_periods(daily_stats, periods, "ticker", "period")
    return join_lookup(daily_stats, classifications, ["ticker", "date"], "left").select(
        "*", "period.sector", "period.industry"
    )


def build_sector_listings(companies: DataFrame) -> DataFrame:
    """Convert sectors to group listings numbered by `valid_from`, so a ticker's latest sector takes precedence."""
    start_day = coalesce(unix_date("valid_from"), lit(_MIN_EPOCH_DAY))
    return companies.select(
        start_day.alias("group_no"), col("sector").alias("group_name"), "ticker"
    ).dropna()


def sector_trend(
    detail: DataFrame, companies: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute score statistics by sector, topic family and quarter. Unclassified passages have a null sector."""
    topic_families = catalog.select(col("topic").alias("topics"), "topic_family")
    scores = join_lookup(
        detail.dropna(subset=PERIOD_COL), topic_families, ["topics"], "left"
    )
    keys = ("sector", "topic_family", PERIOD_COL)
    stats = (
        _sum_scores_with_classification(scores, companies, "topic_family", PERIOD_COL)
        .groupBy(*keys)
        .agg(*merge_partial_stats())
    )
    return stats.select(*keys, *finalize_score_stats())


def industry_peer_gap(utterances: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare each company's quarterly mean with the pooled mean of the other companies in its industry.

    The company with the largest absolute sum is excluded from the industry total, since subtracting an extreme
    outlier would cause catastrophic cancellation. Its sum is added back for every other company's peer mean.
    """
    company_stats = materialize(
        _sum_scores_with_classification(
            select_company_scores(utterances), companies, PERIOD_COL
        )
        .dropna(subset="industry")
        .groupBy("ticker", "industry", PERIOD_COL)
        .agg(F.sum(COUNT_COL).alias(COUNT_COL), F.sum("score_sum").alias("score_sum"))
    )
    keys = ["industry", PERIOD_COL]
    largest = F.max(
        struct(F.abs("score_sum").alias("size"), "ticker", "score_sum")
    ).alias("largest")
    with_largest = join_lookup(
        company_stats, company_stats.groupBy(*keys).agg(largest), keys
    )
    is_largest = col("ticker") == col("largest.ticker")
    industry_stats = materialize(
        with_largest.groupBy(*keys, "largest").agg(
            (count("*") - 1).alias("peer_count"),
            F.sum(COUNT_COL).alias("all_count"),
            F.sum(when(~is_largest, col("score_sum"))).alias("rest_sum"),
        )
    )
    company_mean = col("score_sum") / col(COUNT_COL)
    peer_sum = col("rest_sum") + when(is_largest, 0.0).otherwise(
        col("largest.score_sum") - col("score_sum")
    )
    peer_mean = try_divide(peer_sum, col("all_count") - col(COUNT_COL))
    return join_lookup(company_stats, industry_stats, keys).select(
        "ticker",
        "industry",
        PERIOD_COL,
        COUNT_COL,
        company_mean.alias("own_mean"),
        "peer_count",
        peer_mean.alias("peer_mean"),
        (company_mean - peer_mean).alias("gap"),
    )
