"""Resolution of historical tickers to current ones across renames and acquisitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from callpulse.functions.scores import (
    finalize_score_stats,
    merge_partial_stats,
    partial_score_stats,
)
from callpulse.operators.graph import follow_successors
from callpulse.operators.joins import join_lookup
from callpulse.plans.companies.history import select_company_scores
from callpulse.schema import PERIOD_COL


def resolve_ticker_lineage(changes: DataFrame) -> DataFrame:
    """Resolve every old and new ticker in `changes` to its `current_ticker` and the number of `hops` to reach it.

    Each ticker's latest change is used, with ties broken by the greatest new ticker. Cycles resolve to their
    lowest ticker, with null `hops`.
    """
    change = struct("changed_on", "new_ticker")
    endpoints = array(
        struct(col("old_ticker").alias("node"), change.alias("change")),
        struct(col("new_ticker").alias("node"), lit(None).alias("change")),
    )
    successors = (
        changes.filter(col("new_ticker") != col("old_ticker"))
        .select(inline(endpoints))
        .groupBy("node")
        .agg(F.max("change")["new_ticker"].alias("successor"))
    )
    return follow_successors(successors).select(
        col("node").alias("ticker"),
        col("end").alias("current_ticker"),
        col("hops").cast("int"),
    )


def renamed_company_trend(utterances: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute quarterly score statistics by current ticker, including data from all of its former tickers."""
    partial_stats = (
        select_company_scores(utterances)
        .groupBy("ticker", PERIOD_COL)
        .agg(*partial_score_stats())
    )
    return (
        join_lookup(partial_stats, resolve_ticker_lineage(changes), ["ticker"], "left")
        .groupBy(
            coalesce("current_ticker", "ticker").alias("current_ticker"), PERIOD_COL
        )
        .agg(count("*").alias("ticker_count"), *merge_partial_stats())
        .select("current_ticker", PERIOD_COL, "ticker_count", *finalize_score_stats())
    )
