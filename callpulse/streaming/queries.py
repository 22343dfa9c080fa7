"""Named queries that run a streaming job over all available files of a table and return its result.

Each query keeps its tables and checkpoint under `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Rerunning with the same `output_dir` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.maintenance.revisions import with_tag_counts
from callpulse.plans.standard import standard_request
from callpulse.sources.tables import read_table, read_utterances, get_table_path
from callpulse.sources.workspace import make_scratch_path
from callpulse.streaming.alerts import StressAlerts
from callpulse.streaming.deliveries import DeliverySessions
from callpulse.streaming.loading import FeedIngest, RevisionUpsert
from callpulse.streaming.monitors import ArrivalMonitor, TickerList
from callpulse.streaming.reports import DetailReport, RequestReports
from callpulse.streaming.statistics import GroupTopicStats


def stream_ticker_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the list of selectable companies as passages arrive.

    This avoids a full table scan each time the company picker is opened.
    """
    job = TickerList(spark, output_dir or make_scratch_path(spark, "tickers"))
    return job.catch_up(get_table_path(data_dir, "utterances"))


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total, late, unscored and untagged passages per load date.

    This surfaces an upstream scorer or tagger failure on the day it occurs.
    """
    job = ArrivalMonitor(spark, output_dir or make_scratch_path(spark, "arrivals"))
    return job.catch_up(get_table_path(data_dir, "utterances"))


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's incoming passages into deliveries, splitting at gaps of over 30 minutes.

    Once a delivery's `last_at` is 30 minutes old, the load is complete and its reports can be refreshed.
    """
    job = DeliverySessions(spark, output_dir or make_scratch_path(spark, "deliveries"))
    return job.catch_up(get_table_path(data_dir, "utterances"))


def stream_stress_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a call from a company in `group_members` reaches three passages with very high stress.

    Each call raises one alert. Later passages update that alert, and reloaded passages are not double-counted.
    """
    job = StressAlerts(
        spark,
        output_dir or make_scratch_path(spark, "alerts"),
        read_table(spark, data_dir, "group_members"),
    )
    return job.catch_up(get_table_path(data_dir, "utterances"))


def stream_detail_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the standard detail table as passages arrive.

    After each micro-batch, the table matches the output of `detail_report` for the rows processed so far.
    """
    job = DetailReport(
        spark,
        output_dir or make_scratch_path(spark, "detail"),
        standard_request(spark, data_dir),
    )
    return job.catch_up(get_table_path(data_dir, "utterances"))


def stream_group_topic_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the standard statistics per quarter, group and topic as passages arrive.

    After each micro-batch, the table matches the output of `stats_by_group_topic` for the rows processed so far.
    Late data can update any quarter.
    """
    job = GroupTopicStats(
        spark,
        output_dir or make_scratch_path(spark, "statistics"),
        standard_request(spark, data_dir),
    )
    return job.catch_up(get_table_path(data_dir, "utterances"))


def stream_request_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build reports for saved requests as they arrive, and return all stored results.

    Requests in the same micro-batch share one scan of the utterances table. Invalid requests are recorded with
    their validation error.
    """
    job = RequestReports(
        spark,
        output_dir or make_scratch_path(spark, "answers"),
        read_utterances(spark, data_dir),
    )
    return job.catch_up(get_table_path(data_dir, "saved_requests"))


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest JSON feed lines as they arrive, and count them per file and status.

    The counts show which files need to be redelivered. Duplicate lines count once, no matter how late they arrive.
    """
    job = FeedIngest(spark, output_dir or make_scratch_path(spark, "feed"))
    return job.catch_up(get_table_path(data_dir, "feed_lines"))


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply revisions to a copy of the utterances table as they arrive, and return that copy.

    Revisions are ordered by event time, not arrival time, so a late upsert cannot undo a newer delete.
    """
    job = RevisionUpsert(
        spark,
        output_dir or make_scratch_path(spark, "revised"),
        read_utterances(spark, data_dir),
    )
    return with_tag_counts(
        job.catch_up(get_table_path(data_dir, "utterance_revisions"))
    )
