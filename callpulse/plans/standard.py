"""The standard report: all configured company groups and the selected catalog topics over a fixed quarter range."""

from pyspark.sql import DataFrame, SparkSession

from callpulse.operators.detail import build_detail_facts, build_detail_rows
from callpulse.request import ReportRequest
from callpulse.sources.tables import read_table, read_utterances

STANDARD_START = "2008 Q2"
STANDARD_END = "2024 Q3"


def read_selected_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog topics selected for the standard report."""
    return read_table(spark, data_dir, "topic_catalog").filter("selected")


def standard_request(spark: SparkSession, data_dir: str, **settings) -> ReportRequest:
    """Build the standard request for a data directory; `settings` override its threshold, measure or grouping."""
    groups = read_table(spark, data_dir, "group_members")
    return ReportRequest(
        groups,
        read_selected_topics(spark, data_dir),
        STANDARD_START,
        STANDARD_END,
        **settings
    )


def build_standard_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unsorted detail table for the standard request."""
    return build_detail_rows(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )


def build_standard_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unsorted detail table for the standard request, without the passage text."""
    return build_detail_facts(
        read_utterances(spark, data_dir), standard_request(spark, data_dir)
    )
