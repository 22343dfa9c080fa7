"""Predict topics for passages without a valid tag, using a classifier trained on tagged passages."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    col,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from callpulse.functions.text import words
from callpulse.operators.joins import detect_hot_keys, estimate_num_partitions
from callpulse.operators.selection import with_catalog
from callpulse.plans.models.features import (
    FIRST_TEST_YEAR,
    TRAIN,
    hash_tokens,
    split_by_year,
    fit_count_vectorizer,
)
from callpulse.request import DEFAULT_THRESHOLD
from callpulse.sources.workspace import materialize

UNLABELED = "unlabeled"

_TEXT_KEY = ["id", "text"]


@dataclass(frozen=True)
class TopicModel:
    """Bag-of-words Naive Bayes classifier. Its size is at most the number of catalog topics times `NUM_HASH_BUCKETS`."""

    topics: list[str]
    counter: CountVectorizerModel
    classifier: NaiveBayesModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TopicModel":
        """Fit the model on a non-empty DataFrame with `text` and `known_topic` columns."""
        topics = sorted(
            row["known_topic"]
            for row in train_df.select("known_topic").distinct().collect()
        )
        label_index = array_position(lit(topics), col("known_topic")) - 1.0
        examples = train_df.select(
            hash_tokens(words()).alias("tokens"), label_index.alias("topic_no")
        )
        vectorizer = fit_count_vectorizer(examples)
        return cls(
            topics,
            vectorizer,
            NaiveBayes(labelCol="topic_no", smoothing=0.1).fit(
                vectorizer.transform(examples)
            ),
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add `predicted_topic` and its probability as `confidence`."""
        predictions = self.classifier.transform(
            self.counter.transform(texts.withColumn("tokens", hash_tokens(words())))
        )
        return predictions.select(
            *texts.columns,
            lit(self.topics)[col("prediction").cast("int")].alias("predicted_topic"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Aggregate the `best` tag and `last_year` per `(id, text)`, using fixed-size partitions.

    Most texts are unique, so map-side aggregation would only buffer a whole input split in memory. Only hot keys,
    whose duplicates would skew a partition, are pre-aggregated.
    """

    def merge_duplicates(texts: DataFrame) -> DataFrame:
        return texts.groupBy(*_TEXT_KEY).agg(
            F.min("best").alias("best"), F.max("last_year").alias("last_year")
        )

    num_partitions = estimate_num_partitions(df)
    if hot_keys := detect_hot_keys(df, _TEXT_KEY):
        is_hot_key = xxhash64(*_TEXT_KEY).isin(*hot_keys)
        df = df.filter(~is_hot_key).union(merge_duplicates(df.filter(is_hot_key)))
    return merge_duplicates(df.repartition(num_partitions, *_TEXT_KEY))


def labeled_texts(
    utterances: DataFrame, catalog: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return each distinct `(id, text)` with its highest-confidence catalog topic (`known_topic`) and `data_split`."""

    def is_valid_tag(tag: Column) -> Column:
        return tag["score"].between(DEFAULT_THRESHOLD, 1.0) & array_contains(
            "catalog", tag["label"]
        )

    sort_keys = transform(
        F.filter("topics", is_valid_tag),
        lambda tag: struct(-tag["score"], tag.label.alias("label")),
    )
    split = when(col("known_topic").isNull(), UNLABELED).otherwise(
        split_by_year("last_year", first_test_year)
    )
    best_tags = with_catalog(utterances.dropna(subset=_TEXT_KEY), catalog).select(
        *_TEXT_KEY,
        array_min(sort_keys).alias("best"),
        col("calendar_year").alias("last_year"),
    )
    texts = _deduplicate_texts(best_tags).withColumn("known_topic", col("best.label"))
    return texts.select(*_TEXT_KEY, "known_topic", split.alias("data_split"))


def predict_topics(
    utterances: DataFrame, catalog: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Fit a `TopicModel` on the train split and score `labeled_texts`. Predictions are null if the split is empty."""
    texts = materialize(labeled_texts(utterances, catalog, first_test_year))
    train_df = texts.filter(col("data_split") == TRAIN)
    if train_df.isEmpty():
        null_col = lit(None)
        return texts.withColumns(
            {
                "predicted_topic": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    return TopicModel.fit(train_df).predict(texts)
