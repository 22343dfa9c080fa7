"""Readers for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from callpulse.schema import require_columns
from callpulse.sources.versioned import VersionedTable

VERSIONED = "versioned"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return read_path_or_table(spark, get_table_path(data_dir, table_name))


def read_path_or_table(
    spark: SparkSession, source: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `source` as a path if it contains a slash or ends in `.<file_format>`, otherwise as a catalog table.

    `file_format` is any format Spark supports, or `VERSIONED` for a table written by a maintenance job.
    """
    source = str(source)
    if file_format == VERSIONED:
        return VersionedTable(spark, source).read()
    if "/" in source or source.endswith(f".{file_format}"):
        return spark.read.format(file_format).load(source)
    return spark.table(source)


def scan_utterances(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    needed: Iterable[str] = (),
) -> DataFrame:
    """Read the labeled table by catalog name or path, and validate that it has the `needed` columns."""
    utterances = read_path_or_table(spark, source, file_format)
    require_columns(utterances, needed, source)
    return utterances


def read_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labeled table from `data_dir`."""
    return scan_utterances(spark, get_table_path(data_dir, "utterances"))
