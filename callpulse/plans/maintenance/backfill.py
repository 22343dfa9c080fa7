"""An additive summary by company, topic and quarter that can be rolled up to any grouping of companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, substring

from callpulse.functions.scores import (
    finalize_score_stats,
    merge_partial_stats,
    nan_to_null,
    partial_score_stats,
)
from callpulse.operators.detail import build_detail_facts
from callpulse.operators.groups import (
    assign_groups,
    build_group_listings,
    resolve_group_membership,
)
from callpulse.operators.selection import filter_valid_quarters
from callpulse.operators.statistics import GROUP_TOPIC_DIMS
from callpulse.plans.maintenance.ownership import require_same_selection
from callpulse.request import NamedGroups, ReportRequest
from callpulse.schema import COUNT_COL, PERIOD_COL
from callpulse.sources.versioned import VersionedTable

# The summary's keys and additive measures. The remaining columns are used by `regroup_summary`.
ADDITIVE_COLUMNS = (
    "ticker",
    "topics",
    PERIOD_COL,
    "row_count",
    COUNT_COL,
    "score_sum",
    "score_square_sum",
)


def compute_company_topic_sums(detail: DataFrame) -> DataFrame:
    """Compute the row count, `partial_score_stats` and sum of squared scores by ticker, topic and quarter."""
    grouped = filter_valid_quarters(detail).groupBy("ticker", "topics", PERIOD_COL)
    sum_of_squares = coalesce(F.sum(nan_to_null() * nan_to_null()), lit(0.0))
    return grouped.agg(
        count("*").alias("row_count"),
        *partial_score_stats(),
        sum_of_squares.alias("score_square_sum"),
    )


def backfill_company_topics(
    utterances: DataFrame, request: ReportRequest, target: VersionedTable
) -> list[str]:
    """Backfill the request's company-topic summary one year at a time and return the years committed by this run.

    Deduplication must span all years, so a single pass over the labeled table writes every year to a staging table
    inside `target`. Each year is then committed as a separate partition. A rerun skips committed years and takes the
    rest from staging without rereading the labeled table. Raises `ValueError` if `target` was built for a different
    request.
    """
    staging = VersionedTable(target.spark, target.folder.path("staged"))
    selection_marker = require_same_selection(staging, request)
    if not staging.exists():
        summary = compute_company_topic_sums(
            build_detail_facts(utterances, request)
        ).hint("rebalance", PERIOD_COL)
        staging.replace_parts(
            summary, substring(PERIOD_COL, 1, 4), mark=selection_marker
        )
    staged_partitions = staging.version().parts
    schema = staging.read([]).schema
    pending_years = sorted(staged_partitions.keys() - target.version().parts.keys())
    for year in pending_years:
        target.commit(
            target.version().parts | {year: f"staged/{staged_partitions[year]}"}, schema
        )
    if not target.exists():
        target.commit({}, schema)
    return pending_years


def regroup_summary(summary: DataFrame, groups: NamedGroups | DataFrame) -> DataFrame:
    """Roll up the summary to score statistics by group, topic and quarter for a new set of company groups.

    Only the summary is read, so trying different groups does not require scanning the labeled table.
    """
    membership = resolve_group_membership(
        build_group_listings(summary.sparkSession, groups)
    )
    keys = (*GROUP_TOPIC_DIMS, PERIOD_COL)
    return (
        assign_groups(summary, membership, how="inner")
        .groupBy(*keys)
        .agg(*merge_partial_stats())
        .select(*keys, *finalize_score_stats())
    )
