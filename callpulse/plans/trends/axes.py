"""Score statistics by ticker, speaker title and fiscal quarter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    nullif,
    sequence,
    struct,
    trim,
    try_element_at,
)

from callpulse.functions.quarters import (
    QUARTER_NAMES,
    quarter_key_from_name,
    quarter_key_from_index,
    quarter_index,
)
from callpulse.functions.scores import score_stats
from callpulse.operators.panel import build_dense_panel
from callpulse.operators.selection import filter_valid_quarters
from callpulse.operators.statistics import GROUP_DIMS
from callpulse.schema import MEASURES, PERIOD_COL, SCORE_COL


def ticker_trend(detail: DataFrame) -> DataFrame:
    """Return a time series per company covering its first to last year in full, with nulls for missing quarters.

    Each company's statistics are collected into a map (at most one entry per quarter) to fill gaps without a join.
    """
    stats_by_ticker = (
        filter_valid_quarters(detail)
        .groupBy("ticker", quarter_index().alias("number"))
        .agg(*score_stats())
        .groupBy("ticker")
        .agg(
            map_from_entries(collect_list(struct("number", struct(*MEASURES)))).alias(
                "cells"
            ),
            F.min(col("number") - col("number") % 4).alias("first"),
            F.max(col("number") - col("number") % 4 + 3).alias("last"),
        )
    )
    return (
        stats_by_ticker.select(
            "ticker", "cells", explode(sequence("first", "last")).alias("number")
        )
        .select(
            "ticker",
            quarter_key_from_index("number").alias(PERIOD_COL),
            try_element_at("cells", "number").alias("cell"),
        )
        .select("ticker", PERIOD_COL, "cell.*")
    )


def fiscal_trend(detail: DataFrame) -> DataFrame:
    """Build a dense panel by group and the companies' reported fiscal quarter."""
    fiscal_detail = detail.filter(col("quarter").isin(*QUARTER_NAMES)).select(
        "group_name",
        SCORE_COL,
        col("year").alias("calendar_year"),
        col("quarter").alias("calendar_quarter"),
        quarter_key_from_name("year", "quarter").alias(PERIOD_COL),
    )
    return build_dense_panel(fiscal_detail, GROUP_DIMS).withColumnRenamed(
        PERIOD_COL, "fiscal_year_quarter"
    )


def speaker_title_trend(detail: DataFrame) -> DataFrame:
    """Aggregate scores by job title (lowercased and trimmed), passage type and quarter."""
    title_key = nullif(trim(lower("title")), lit("")).alias("title_key")
    return (
        filter_valid_quarters(detail)
        .groupBy(title_key, "label", PERIOD_COL)
        .agg(*score_stats())
    )
