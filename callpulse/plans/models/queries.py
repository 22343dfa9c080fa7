"""Named queries that fit a model and return its estimates."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.models import effects, imputation, tagger
from callpulse.plans.standard import build_standard_facts
from callpulse.sources.tables import read_table, read_utterances


def topic_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for every text, using a model trained on texts with high-confidence tags.

    The `unlabeled` rows are currently excluded from reports. The `test` rows come from held-out years and
    measure the model's accuracy.
    """
    return tagger.predict_topics(
        read_utterances(spark, data_dir), read_table(spark, data_dir, "topic_catalog")
    )


def stress_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a stress score for every passage from its text and context.

    The `unscored` rows are currently excluded from statistics. The `test` rows come from held-out years and
    measure the model's error.
    """
    return imputation.impute_stress_scores(read_utterances(spark, data_dir))


def speaker_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean stress of each quarter, topic and speaker, controlling for the other two factors.

    A new executive with higher baseline stress raises a raw mean on their own. The adjusted means remove that effect.
    """
    return effects.compute_speaker_adjusted_trend(build_standard_facts(spark, data_dir))
