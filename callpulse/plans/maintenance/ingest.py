"""Exactly-once ingestion of the JSON lines feed."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, when, zeroifnull

from callpulse.operators.joins import join_lookup
from callpulse.schema import SCORE_COL, UTTERANCE_COLUMNS, require_columns
from callpulse.sources.feed import ACCEPTED, decode_lines
from callpulse.sources.versioned import VersionedTable
from callpulse.sources.workspace import materialize, scratch_scope

_PROVENANCE_COLUMNS = ("line_id", "file_name", "received_at")


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into accepted labeled rows and rejected lines with their `payload` and `status`.

    Both outputs keep the provenance columns. The lines are decoded once, eagerly.
    """
    is_accepted = col("status") == ACCEPTED
    decoded = materialize(
        decode_lines(lines).withColumn("payload", when(~is_accepted, col("payload")))
    )
    return (
        decoded.filter(is_accepted).select(*UTTERANCE_COLUMNS, *_PROVENANCE_COLUMNS),
        decoded.filter(~is_accepted).select(*_PROVENANCE_COLUMNS, "payload", "status"),
    )


class FeedStore:
    """Stores the feed in two tables under one folder: `accepted` for labeled rows, `quarantine` for rejected lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.accepted = VersionedTable(spark, f"{folder}/accepted")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def load(self, lines: DataFrame) -> None:
        """Append the lines that are not stored yet. Rows with the same `line_id` are assumed to be duplicates.

        Each line goes to exactly one table, so a load interrupted between the two writes completes on retry.
        """
        require_columns(lines, (*_PROVENANCE_COLUMNS, "payload"), "the feed")
        with scratch_scope():
            accepted, rejected = split_lines(self._new_lines(lines))
            _append_rows(self.accepted, accepted)
            _append_rows(self.quarantine, rejected)

    def _new_lines(self, lines: DataFrame) -> DataFrame:
        lines = lines.select(*_PROVENANCE_COLUMNS, "payload")
        id_dfs = [
            table.read().select("line_id")
            for table in (self.accepted, self.quarantine)
            if table.exists()
        ]
        if id_dfs:
            # A range filter on the stored ids lets the scan skip files from older deliveries.
            min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
            stored_ids = reduce(DataFrame.union, id_dfs).filter(
                col("line_id").between(min_id, max_id)
            )
            lines = join_lookup(lines, stored_ids, ["line_id"], "left_anti")
        return lines.distinct()

    def _stored_lines(self) -> DataFrame:
        accepted = self.accepted.read().withColumns(
            {"status": lit(ACCEPTED), "tag_count": array_size("topics")}
        )
        return accepted.unionByName(self.quarantine.read(), allowMissingColumns=True)

    def line_report(self) -> DataFrame:
        """Return one row per stored line with its status and, if it was accepted, its main fields."""
        value_cols = (
            "id",
            "sequence",
            "ticker",
            "date",
            "text",
            SCORE_COL,
            "created_at",
            "tag_count",
        )
        return self._stored_lines().select("line_id", "status", *value_cols)

    def file_report(self) -> DataFrame:
        """Count the stored lines and their tags by source file and status."""
        return (
            self._stored_lines()
            .groupBy("file_name", "status")
            .agg(
                count("*").alias("line_count"),
                F.sum(zeroifnull("tag_count")).alias("tag_count"),
            )
        )


def _append_rows(table: VersionedTable, df: DataFrame) -> None:
    if not table.exists() or not df.isEmpty():
        table.append(uuid.uuid4().hex, df)
