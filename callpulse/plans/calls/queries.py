"""Named queries about calls and speakers."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.calls import baseline, identity, sequences, summary
from callpulse.sources.tables import read_utterances


def call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each call's size, mean stress and peak stress, comparing prepared remarks with answers.

    `peak_sequence` locates the highest-scoring passage. Higher stress in answers than in prepared remarks suggests
    difficult questions.
    """
    return summary.summarize_calls(read_utterances(spark, data_dir))


def call_stress_arc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stress by passage label for each tenth of a call.

    Provides a baseline for how stress typically develops, for example to assess a late rise in a single call.
    """
    return summary.call_stress_arc(read_utterances(spark, data_dir))


def question_answer_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate answer stress by questioner.

    Use it to identify the analysts whose questions prompt the most stressed answers.
    """
    return sequences.question_answer_stress(read_utterances(spark, data_dir))


def stress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive high-stress passages within a call.

    A single high score may be noise, whereas a sustained run indicates a difficult exchange.
    """
    return sequences.stress_episodes(read_utterances(spark, data_dir))


def speaker_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company speaker's stress in a call with that speaker's earlier calls.

    Typical stress varies by speaker, so `z_score` measures deviation from their own baseline. No later calls are used.
    """
    return baseline.speaker_baseline(read_utterances(spark, data_dir))


def speaker_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each call's speakers to people across name variants and tickers, with each person's baseline.

    Join to passages on `id`, `ticker` and `speaker` to track people rather than raw names. Officers with the same
    name at unrelated companies are not merged.
    """
    return identity.resolve_speaker_identities(read_utterances(spark, data_dir))
