"""Keyword trends and word-level analysis of stress scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    row_number,
    sqrt,
    when,
)

from callpulse.functions.scores import finite_or_null, is_finite
from callpulse.functions.text import distinct_words, matching_words
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.selection import filter_valid_quarters
from callpulse.schema import PERIOD_COL, SCORE_COL
from callpulse.sources.workspace import materialize

KEYWORDS = ("shortage", "layoffs", "restructuring", "impairment")

# Appended to every passage so that one aggregation also yields the totals. Real words are never empty.
_ALL_WORDS_SENTINEL = ""


def keyword_trend(
    utterances: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return distinct passage and ticker counts, passage share and mean stress score per keyword and quarter.

    Keywords are matched before deduplication, so the matches are shuffled instead of the full text.
    """
    with_matches = utterances.withColumn("found", matching_words("text", keywords))
    is_total = col("keyword") == _ALL_WORDS_SENTINEL
    total_passages = F.max("passage_count").over(Window.partitionBy(PERIOD_COL))
    return (
        filter_valid_quarters(
            select_earliest_copies(
                with_matches, ["ticker", PERIOD_COL, SCORE_COL], found=first("found")
            )
        )
        .withColumn("keyword", explode(array_append("found", _ALL_WORDS_SENTINEL)))
        .groupBy("keyword", PERIOD_COL)
        .agg(
            count("*").alias("passage_count"),
            count_distinct(when(~is_total, col("ticker"))).alias("ticker_count"),
            avg(finite_or_null()).alias("mean_score"),
        )
        .withColumn("passage_share", col("passage_count") / total_passages)
        .filter(~is_total)
        .select(
            "keyword",
            PERIOD_COL,
            "passage_count",
            "ticker_count",
            "passage_share",
            "mean_score",
        )
    )


def rank_stress_words(
    detail: DataFrame, top_n: int = 20, min_passages: int = 10
) -> DataFrame:
    """Return the `top_n` words per topic by mean stress above the topic mean, scaled by sqrt(passage count)."""
    word_stats = materialize(
        detail.filter(is_finite())
        .select(
            "topics",
            SCORE_COL,
            explode(array_append(distinct_words(), _ALL_WORDS_SENTINEL)).alias("word"),
        )
        .groupBy("topics", "word")
        .agg(count("*").alias("passage_count"), avg(SCORE_COL).alias("mean_score"))
        .filter(col("passage_count") >= min_passages)
    )
    is_total = col("word") == _ALL_WORDS_SENTINEL
    # One row per selected topic, so small enough to broadcast.
    topic_means = word_stats.filter(is_total).select(
        "topics", col("mean_score").alias("topic_mean")
    )
    rank_window = Window.partitionBy("topics").orderBy(desc("excess"), "word")
    return (
        word_stats.filter(~is_total)
        .join(broadcast(topic_means), "topics")
        .withColumn(
            "excess", (col("mean_score") - col("topic_mean")) * sqrt("passage_count")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("topics", "word", "place", "passage_count", "mean_score", "excess")
    )
