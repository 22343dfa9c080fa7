"""Incrementally updated reports: the detail table and the results of incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callpulse.functions.text import text_digest
from callpulse.operators.dedup import best_tag
from callpulse.operators.detail import project_detail, filter_qualifying_tags
from callpulse.plans.reports.batch import build_request_trends, validate_requests
from callpulse.request import ReportRequest
from callpulse.schema import PASSAGE_KEY, SAVED_REQUESTS_SCHEMA, SCORE_COL
from callpulse.streaming.job import KeyedAggregate, StreamJob
from callpulse.streaming.sinks import AppendTable


class DetailReport(KeyedAggregate):
    """Maintains a request's detail table. A higher-ranked duplicate replaces the stored passage, however late."""

    key = ("id", "speaker", "text_digest", SCORE_COL)

    def __init__(self, spark: SparkSession, output_dir: str, request: ReportRequest):
        super().__init__(spark, output_dir)
        self.request = request

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tags_df = filter_qualifying_tags(stream_df, self.request)
        best_tags_df = tags_df.groupBy(*PASSAGE_KEY).agg(
            best_tag("group_name").alias("best")
        )
        detail_df = project_detail(
            best_tags_df.select(*PASSAGE_KEY, "best.*"), "group_name"
        )
        return detail_df.withColumn("text_digest", text_digest())

    def read(self) -> DataFrame:
        return super().read().drop("text_digest")


class RequestReports(StreamJob):
    """Builds reports for incoming requests from a static utterances table, with one scan per micro-batch.

    Invalid requests are written to `refusals` with their validation error.
    """

    input_schema = SAVED_REQUESTS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str, utterances: DataFrame):
        super().__init__(spark, output_dir)
        self.utterances = utterances
        self.answers = AppendTable(spark, f"{output_dir}/answers")
        self.refusals = AppendTable(spark, f"{output_dir}/refusals")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.refusals.append(
            validate_requests(batch_df).dropna(subset="problem"), batch_id
        )
        self.answers.append(
            build_request_trends(self.utterances, batch_df).sortWithinPartitions(
                "request_id"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.answers.read()

    def answer(self, request_id: int) -> DataFrame:
        """Return one request's trend series. Files are sorted by `request_id`, so the scan skips most of each file."""
        return self.read().filter(col("request_id") == request_id)
