"""Column names and schemas of the input tables, and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCORE_COL = "fs_stress_score"
PERIOD_COL = "calendar_year_quarter"
CALENDAR_COLUMNS = ("calendar_year", "calendar_quarter", PERIOD_COL)

# Deduplication key: rows that match on these columns are duplicates of the same passage.
PASSAGE_KEY = ("id", "speaker", "text", SCORE_COL)

MEAN_COL = "avg_fs_stress_score"
STDDEV_COL = "std_fs_stress_score"
COUNT_COL = "count"
MEASURES = (MEAN_COL, STDDEV_COL, COUNT_COL)

TAG_SCHEMA = StructType(
    [StructField("label", StringType()), StructField("score", DoubleType())]
)

UTTERANCES_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("sequence", LongType()),
        StructField("ticker", StringType()),
        StructField("label", StringType()),
        StructField("date", DateType()),
        StructField("quarter", StringType()),
        StructField("year", IntegerType()),
        StructField("speaker", StringType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField(SCORE_COL, DoubleType()),
        StructField("calendar_year", IntegerType()),
        StructField("calendar_quarter", StringType()),
        StructField(PERIOD_COL, StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("topics", ArrayType(TAG_SCHEMA)),
    ]
)

REVISIONS_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("change_kind", StringType()),
        StructField("revised_at", TimestampNTZType()),
        *UTTERANCES_SCHEMA,
    ]
)

FEED_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

TICKER_GROUP_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("tickers", ArrayType(StringType()))]
)

SAVED_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("submitted_at", TimestampNTZType()),
        StructField("ticker_groups", ArrayType(TICKER_GROUP_SCHEMA)),
        StructField("topics", ArrayType(StringType())),
        StructField("start_year", IntegerType()),
        StructField("start_quarter", StringType()),
        StructField("end_year", IntegerType()),
        StructField("end_quarter", StringType()),
        StructField("threshold", DoubleType()),
        StructField("measure", StringType()),
        StructField("grouping_by", StringType()),
    ]
)

UTTERANCE_COLUMNS = tuple(UTTERANCES_SCHEMA.names)
SCALAR_COLUMNS = UTTERANCE_COLUMNS[:-1]

# In a detail table, `topics` holds the passage's single topic rather than its array of tags.
DETAIL_COLUMNS = (*SCALAR_COLUMNS, "topics", "group_name")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the labeled table"
) -> None:
    """Raise `SchemaError` listing any of `columns` that are missing from `df`."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns: {', '.join(missing)}")


def require_schema(
    df: DataFrame, schema: StructType, table_name: str = "the labeled table"
) -> None:
    """Raise `SchemaError` unless `df` has every field in `schema` with a matching type."""
    require_columns(df, schema.names, table_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(
            f"{table_name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
