"""Merge revisions (upserts and deletes) into the labeled table, keyed by `id` and `sequence`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_size, coalesce, col, desc, lit, row_number

from callpulse.operators.joins import join_lookup
from callpulse.schema import (
    REVISIONS_SCHEMA,
    SCALAR_COLUMNS,
    UTTERANCE_COLUMNS,
    require_columns,
)
from callpulse.sources.versioned import VersionedTable

POSITION_KEY = ["id", "sequence"]
UPSERT = "upsert"
DELETE = "delete"


def is_valid_revision() -> Column:
    """Return whether a revision has a complete key and a known `change_kind`. The result is never null."""
    has_key = col("id").isNotNull() & col("sequence").isNotNull()
    return coalesce(has_key & col("change_kind").isin(UPSERT, DELETE), lit(False))


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the distinct invalid revisions, which a merge skips and quarantines."""
    return revisions.filter(~is_valid_revision()).distinct()


def get_revised_keys(revisions: DataFrame) -> DataFrame:
    """Return the distinct keys of the valid revisions."""
    require_columns(revisions, REVISIONS_SCHEMA.names, "the table of revisions")
    return revisions.filter(is_valid_revision()).select(*POSITION_KEY).distinct()


def with_revision_id(utterances: DataFrame) -> DataFrame:
    """Select the utterance columns plus `revision_id`, which is null unless the input already has it."""
    require_columns(utterances, UTTERANCE_COLUMNS)
    revision_id = (
        col("revision_id")
        if "revision_id" in utterances.columns
        else lit(None).cast("long")
    )
    return utterances.select(*UTTERANCE_COLUMNS, revision_id.alias("revision_id"))


def get_upserted_rows(revisions: DataFrame) -> DataFrame:
    """Return the new row for each key whose latest valid revision is an upsert."""
    latest_first = Window.partitionBy(*POSITION_KEY).orderBy(
        desc("revised_at"), desc("revision_id")
    )
    latest = (
        revisions.filter(is_valid_revision())
        .withColumn("place", row_number().over(latest_first))
        .filter("place = 1")
    )
    return with_revision_id(latest.filter(col("change_kind") == UPSERT))


def get_unrevised_rows(df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows whose key has no valid revision.

    Only the revised keys are joined, so `df` is not shuffled as long as the keys can be broadcast.
    """
    return join_lookup(df, get_revised_keys(revisions), POSITION_KEY, "left_anti")


def apply_revisions(utterances: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the union of the labeled table's unrevised rows and the upserted rows."""
    return get_unrevised_rows(with_revision_id(utterances), revisions).unionByName(
        get_upserted_rows(revisions)
    )


def with_tag_counts(merged: DataFrame) -> DataFrame:
    """Return a flat view of a merged table, with `tag_count` in place of the `topics` array."""
    return merged.select(
        *SCALAR_COLUMNS, array_size("topics").alias("tag_count"), "revision_id"
    )


class RevisedTable:
    """Stores two tables under one folder: `merged` for the labeled table, `quarantine` for invalid revisions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.merged = VersionedTable(spark, f"{folder}/merged")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def merge(self, utterances: DataFrame, revisions: DataFrame) -> None:
        """Apply the revisions and store the result. Inputs are not modified; `utterances` may be the stored table."""
        merged = apply_revisions(utterances, revisions)
        self.quarantine.replace(get_invalid_revisions(revisions))
        self.merged.replace(merged)
