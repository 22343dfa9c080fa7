"""Atomically publish a request's detail table and three trend reports, and export the detail table as CSV."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from callpulse.functions.scores import nan_to_null
from callpulse.operators.detail import (
    build_detail_rows,
    format_whole_numbers,
    sort_detail,
)
from callpulse.plans.reports.single import (
    detail_report,
    group_topic_trend,
    group_trend,
    topic_and_count_trend,
)
from callpulse.request import ReportRequest
from callpulse.schema import SCORE_COL
from callpulse.sources.csv_files import MOST_FILES_IN_ORDER, read_csv, write_csv
from callpulse.sources.files import Folder
from callpulse.sources.versioned import VersionedTable
from callpulse.sources.workspace import scratch_scope

DETAIL_REPORT = "detail_report"
TREND_REPORTS = {
    "topic_trend_report": topic_and_count_trend,
    "group_trend_report": group_trend,
    "group_topic_trend_report": group_topic_trend,
}


def write_with_checksum(
    df: DataFrame, path: str, ignoring: Collection[str] = ()
) -> str:
    """Write `df` as Parquet and return an order-independent checksum that excludes the columns in `ignoring`."""
    columns = [name for name in df.columns if name not in ignoring]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    metrics = count("*").alias("rows"), F.sum(row_hash.cast("decimal(20,0)")).alias(
        "hash"
    )
    observation = Observation()
    df.observe(observation, *metrics).write.parquet(path)
    return f"{observation.get['rows']}:{observation.get['hash']}"


def _write_trends(detail: DataFrame, measure: str, folder: Folder) -> None:
    with scratch_scope():
        for name, build_trend in TREND_REPORTS.items():
            build_trend(detail, measure).write.parquet(folder.path(name))


def publish_reports(
    utterances: DataFrame, request: ReportRequest, output: str
) -> dict[str, str]:
    """Write the four outputs under `output`, commit them atomically, and return their paths.

    The labeled table is scanned once; the trends are computed from the written detail table. If the detail table
    and measure match the published version, the staged files are discarded and the paths are unchanged.
    """
    spark = utterances.sparkSession
    detail = detail_report(utterances, request)
    publication = VersionedTable(spark, output)
    staging = publication.draft()
    try:
        fingerprint = f"{request.measure}:{write_with_checksum(detail, staging.path(DETAIL_REPORT))}"
        has_changed = fingerprint != publication.version().mark
        if has_changed:
            _write_trends(
                spark.read.schema(detail.schema).parquet(staging.path(DETAIL_REPORT)),
                request.measure,
                staging,
            )
    except Exception:
        staging.discard()
        raise
    if has_changed:
        publication.commit(
            {
                name: f"{staging.name}/{name}"
                for name in (DETAIL_REPORT, *TREND_REPORTS)
            },
            mark=fingerprint,
        )
    else:
        staging.discard()
    return get_published_paths(spark, output)


def get_published_paths(spark: SparkSession, output: str) -> dict[str, str]:
    """Return the Parquet path of each output in the current published version."""
    publication = VersionedTable(spark, output)
    return {
        name: publication.folder.path(folder)
        for name, folder in publication.version().parts.items()
    }


def summarize_publication(spark: SparkSession, output: str) -> DataFrame:
    """Read back each published output and return its row count and the count and sum of its non-missing values."""

    def summarize_output(name: str, path: str) -> DataFrame:
        value = nan_to_null(SCORE_COL if name == DETAIL_REPORT else "value")
        return spark.read.parquet(path).agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            count(value).alias("value_count"),
            F.sum(value).alias("value_sum"),
        )

    return reduce(
        DataFrame.union,
        (
            summarize_output(*item)
            for item in get_published_paths(spark, output).items()
        ),
    )


def export_detail(
    utterances: DataFrame, request: ReportRequest, folder: str
) -> DataFrame:
    """Write the detail table as CSV to a new folder, with whole numbers formatted as integers, and read it back."""
    export_df = format_whole_numbers(
        sort_detail(
            build_detail_rows(utterances, request), most_partitions=MOST_FILES_IN_ORDER
        )
    )
    write_csv(export_df, folder)
    return read_csv(utterances.sparkSession, folder, export_df.schema)
