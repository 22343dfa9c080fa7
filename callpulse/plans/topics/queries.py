"""Named queries for topic and keyword analysis."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.standard import build_standard_detail, build_standard_facts
from callpulse.plans.topics import discovery, relations, wording
from callpulse.sources.tables import read_table, read_utterances


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic pairs that co-occur in a passage, with the mean stress score of those passages.

    A `lift` above 1 means the topics co-occur more often than chance, and so compete when a passage is assigned one topic.
    """
    return relations.compute_topic_cooccurrence(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "topic_catalog")
    )


def topic_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of mean stress scores for each topic pair at lags of zero to four quarters.

    A high correlation at a positive lag suggests that `topic_a` may be a leading indicator of `topic_b`.
    """
    return relations.compute_topic_lead_lag(build_standard_facts(spark, data_dir))


def new_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics a company mentions after at least a year without mentioning them.

    A new mention can be a signal before the stress score moves. At least two passages are required.
    """
    return relations.find_new_topic_mentions(build_standard_facts(spark, data_dir))


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of calls, companies and speakers per topic, by year and overall.

    This distinguishes widely discussed topics from those repeated by a few. Estimates are usually within 3%.
    """
    return relations.approx_topic_reach(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "topic_catalog")
    )


def keyword_trend(
    spark: SparkSession, data_dir: str, keywords: str = " ".join(wording.KEYWORDS)
) -> DataFrame:
    """Return quarterly passage counts and mean stress scores for each of the space-separated `keywords`.

    Use this to track a subject that has no catalog topic. Matching is whole-word and case-insensitive.
    """
    return wording.keyword_trend(read_utterances(spark, data_dir), keywords.split())


def stress_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words associated with high stress scores in each topic.

    They suggest what is driving the stress. `excess` weights a word's effect by its frequency.
    """
    return wording.rank_stress_words(build_standard_detail(spark, data_dir))


def topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return themes found in passages that no catalog topic covers, with quarterly counts and mean stress scores.

    The themes are candidates for new catalog topics. `keywords` summarizes each one.
    """
    return discovery.discover_topics(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "topic_catalog")
    )
