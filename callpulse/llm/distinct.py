"""Deduplicate a corpus's texts before duplicate searches, and join the results back to the original rows.

Texts are keyed by their SHA-256 digest, never by `doc_id`. Each text is therefore processed once however many copies
it has, and null or duplicate ids are safe.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    first,
    monotonically_increasing_id,
    struct,
)

from callpulse.functions.text import text_digest
from callpulse.llm.columns import temp_column_name, text_or_empty
from callpulse.operators.joins import join_lookup
from callpulse.sources.workspace import materialize, materialize_and_cleanup

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared workspace and let Spark delete its shuffle files immediately.

    Otherwise shuffle files accumulate across steps until the application happens to run garbage collection.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def store_with_cleanup(
    build: Callable[..., DataFrame], df: DataFrame, *args: object
) -> DataFrame:
    """Materialize `build(df, *args)` as `store` does, then delete the intermediate tables it created."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_and_cleanup(build, df, *args)


def _text_digest_column() -> Column:
    return text_digest(text_or_empty())


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialize one `(digest, text, first_id, copies, text_id)` row per distinct text.

    `first_id` is the lowest `doc_id` among the copies. `text_id` is unique and increases with `first_id`, with nulls
    last and ties broken by digest.
    """
    hashed_docs = docs.select(
        _text_digest_column().alias("digest"), "doc_id", text_or_empty().alias("text")
    )
    text_ids = (
        hashed_docs.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .orderBy(asc_nulls_last("first_id"), "digest")
        .withColumn("text_id", monotonically_increasing_id())
    )
    return store(
        hashed_docs.groupBy("digest")
        .agg(first("text").alias("text"))
        .join(text_ids, "digest")
    )


def with_distinct_text_results(
    docs: DataFrame, search: Callable[[DataFrame], DataFrame], output_col: str
) -> DataFrame:
    """Add a struct column with the `first_id`, `copies` and search results of each row's text.

    `search` takes the output of `deduplicate_texts` and returns at most one row per `text_id`; result fields are null
    for texts it omits. It runs eagerly. Only its results remain in the shared workspace, and its intermediate tables
    are deleted.
    """

    def build_results_by_digest() -> DataFrame:
        texts = deduplicate_texts(docs)
        return texts.drop("text").join(search(texts), "text_id", "left").drop("text_id")

    results = materialize_and_cleanup(build_results_by_digest)
    join_key = temp_column_name("digest")
    lookup = results.select(
        col("digest").alias(join_key),
        struct(*results.drop("digest").columns).alias(output_col),
    )
    copy_counts = results.select(col("digest").alias(join_key), "copies")
    return join_lookup(
        docs.withColumn(join_key, _text_digest_column()),
        lookup,
        [join_key],
        skew_of=copy_counts,
        counted_in="copies",
    ).drop(join_key)
