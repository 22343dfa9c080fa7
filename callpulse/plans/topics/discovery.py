"""Discover themes that are missing from the topic catalog.

A theme is a cluster of co-occurring words that are much more frequent in uncovered passages (those without
a confident catalog tag) than in covered ones. The number of themes is determined by the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from callpulse.functions.scores import finite_or_null
from callpulse.functions.text import distinct_words, text_digest
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.graph import follow_successors
from callpulse.operators.joins import join_lookup
from callpulse.operators.selection import filter_valid_quarters, with_catalog
from callpulse.request import DEFAULT_THRESHOLD
from callpulse.schema import PERIOD_COL, SCORE_COL
from callpulse.sources.workspace import materialize

# Thresholds for a novel word: document frequency in uncovered texts, and ratio of its uncovered to covered rate.
MIN_TEXTS = 5
MIN_NOVELTY = 5.0

# Thresholds for linking a word to a more frequent one: share of its texts where they co-occur, and lift over chance.
MIN_COOCCURRENCE_RATIO = 0.1
MIN_AFFINITY = 2.0

MIN_THEME_WORDS = 3
MAX_KEYWORDS = 8


def _flag_covered_passages(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate passages with non-null text, setting `covered` if any duplicate has a confident catalog tag."""

    def is_confident_catalog_tag(tag: Column) -> Column:
        return (tag["score"] >= DEFAULT_THRESHOLD) & array_contains(
            "catalog", tag["label"]
        )

    flagged = with_catalog(utterances.dropna(subset="text"), catalog).withColumn(
        "covered", exists("topics", is_confident_catalog_tag)
    )
    return select_earliest_copies(
        flagged,
        ["text", "ticker", PERIOD_COL, SCORE_COL],
        covered=count_if("covered") > 0,
    )


def _extract_novel_words(passages: DataFrame) -> DataFrame:
    """Return one row per uncovered text and novel word. Texts are deduplicated so boilerplate counts only once."""
    distinct_texts = materialize(
        passages.groupBy("text").agg(bool_or("covered").alias("covered"))
    )
    count_exprs = [count_if("covered"), count_if(~col("covered"))]
    total_covered, total_uncovered = distinct_texts.agg(*count_exprs).first()
    uncovered_rate = col("texts") / max(total_uncovered, 1)
    novel_words = (
        distinct_texts.select("covered", explode(distinct_words()).alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
        .toDF("word", "covered_texts", "texts")
        .filter(
            (col("texts") >= MIN_TEXTS)
            & (
                uncovered_rate * total_covered
                >= MIN_NOVELTY * (col("covered_texts") + 1)
            )
        )
        .select("word", "texts", uncovered_rate.alias("rate"))
    )
    uncovered_texts = distinct_texts.filter("NOT covered").withColumn(
        "digest", text_digest()
    )
    word_occurrences = uncovered_texts.select(
        "digest", explode(distinct_words()).alias("word")
    )
    return materialize(
        join_lookup(word_occurrences, materialize(novel_words), ["word"])
    )


def _cluster_words_into_themes(word_occurrences: DataFrame) -> DataFrame:
    """Cluster words into themes and return `(word, theme)`, naming each theme after its most frequent word.

    Within a text, each word is paired only with the novel word of highest document frequency, so the cost is linear
    in word occurrences. Each word links to its most frequent qualifying partner; the root of the links names the theme.
    """
    top_word_per_text = word_occurrences.groupBy("digest").agg(
        F.max(struct("texts", "word", "rate")).alias("lead")
    )
    cooccurrence_ratio = col("votes") / col("texts")
    is_strong_edge = (
        (col("lead.word") != col("word"))
        & (col("votes") > 1)
        & (
            cooccurrence_ratio
            >= greatest(lit(MIN_COOCCURRENCE_RATIO), MIN_AFFINITY * col("lead.rate"))
        )
    )
    edges = (
        word_occurrences.join(top_word_per_text, "digest")
        .groupBy("word", "texts", "lead")
        .agg(count("*").alias("votes"))
        .groupBy(col("word").alias("node"))
        .agg(
            F.max(when(is_strong_edge, struct("votes", "lead")))["lead"]["word"].alias(
                "successor"
            )
        )
    )
    word_themes = follow_successors(edges).select("node", "end").toDF("word", "theme")
    eligible_themes = (
        word_themes.groupBy("theme").count().filter(col("count") >= MIN_THEME_WORDS)
    )
    return join_lookup(word_themes, eligible_themes, ["theme"], "left_semi")


def _assign_text_themes(
    word_occurrences: DataFrame, word_themes: DataFrame
) -> DataFrame:
    """Return `(digest, theme)`, assigning each text to the theme with the most matching words."""
    return (
        join_lookup(word_occurrences, word_themes, ["word"])
        .groupBy("digest", "theme")
        .agg(count("*").alias("used"))
        .groupBy("digest")
        .agg(F.min(struct(-col("used"), "theme"))["theme"].alias("theme"))
    )


def _extract_theme_keywords(
    word_occurrences: DataFrame, text_themes: DataFrame
) -> DataFrame:
    """Return `(theme, keywords)`: the theme name, then the most frequent words that occur mostly in its texts."""
    is_theme_name = col("word") == col("theme")
    rank_window = Window.partitionBy("theme").orderBy(
        is_theme_name.desc(), desc("count"), "word"
    )
    return (
        word_occurrences.join(text_themes, "digest")
        .groupBy("theme", "word", "texts")
        .count()
        .filter(is_theme_name | (col("count") > col("texts") / 2))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= MAX_KEYWORDS)
        .groupBy("theme")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "word")))["word"], ", "
            ).alias("keywords")
        )
    )


def discover_topics(utterances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return passage count, ticker count, mean stress score and `keywords` per discovered `theme` and quarter.

    Each uncovered passage is assigned to the theme with the most matching words, or dropped if none match.
    """
    passages = materialize(_flag_covered_passages(utterances, catalog))
    word_occurrences = _extract_novel_words(passages)
    text_themes = materialize(
        _assign_text_themes(
            word_occurrences, materialize(_cluster_words_into_themes(word_occurrences))
        )
    )
    uncovered_passages = filter_valid_quarters(
        passages.filter("NOT covered")
    ).withColumn("digest", text_digest())
    quarterly_stats = (
        join_lookup(uncovered_passages, text_themes, ["digest"])
        .groupBy("theme", PERIOD_COL)
        .agg(
            count("*").alias("passage_count"),
            count_distinct("ticker").alias("ticker_count"),
            avg(finite_or_null()).alias("mean_score"),
        )
    )
    return quarterly_stats.join(
        _extract_theme_keywords(word_occurrences, text_themes), "theme"
    )
