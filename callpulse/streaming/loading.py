"""Streaming ingestion of feed lines and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from callpulse.plans.maintenance.ingest import FeedStore
from callpulse.plans.maintenance.revisions import (
    DELETE,
    POSITION_KEY,
    is_valid_revision,
    with_revision_id,
)
from callpulse.schema import FEED_LINES_SCHEMA, REVISIONS_SCHEMA, UTTERANCE_COLUMNS
from callpulse.sources.workspace import materialize
from callpulse.streaming.job import StreamJob
from callpulse.streaming.sinks import UpsertTable


class FeedIngest(StreamJob):
    """Ingests JSON lines into a `FeedStore`, dropping duplicates no matter how late they arrive."""

    input_schema = FEED_LINES_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.feed = FeedStore(spark, output_dir)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.feed.load(batch_df)

    def read(self) -> DataFrame:
        return self.feed.file_report()


class RevisionUpsert(StreamJob):
    """Applies a stream of revisions to a copy of the utterances table.

    The state store keeps the latest revision per position key, including deletes, so an older revision that
    arrives out of order has no effect. Invalid revisions are deduplicated and written to `quarantine`.
    """

    input_schema = REVISIONS_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, utterances: DataFrame):
        super().__init__(spark, output_dir)
        self.utterances = utterances
        self.table = UpsertTable(spark, f"{output_dir}/table", POSITION_KEY)
        self.quarantine = UpsertTable(
            spark, f"{output_dir}/quarantine", ["revision_id"]
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        self.table.seed(with_revision_id(self.utterances))
        return super().start(stream_df, every)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quarantine_key = when(~is_valid_revision(), col("revision_id")).alias(
            "set_aside"
        )
        latest = max_by(
            struct(*REVISIONS_SCHEMA.names), struct("revised_at", "revision_id")
        )
        return (
            stream_df.groupBy(*POSITION_KEY, quarantine_key)
            .agg(latest.alias("latest"))
            .select("latest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self.quarantine.upsert(batch_df.filter(~is_valid_revision()), batch_id)
        is_deleted = (col("change_kind") == DELETE).alias("withdrawn")
        changes_df = batch_df.filter(is_valid_revision()).select(
            *UTTERANCE_COLUMNS, "revision_id", is_deleted
        )
        self.table.upsert(changes_df, batch_id, deleted="withdrawn")

    def read(self) -> DataFrame:
        return self.table.read()
