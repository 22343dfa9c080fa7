"""Parse JSON feed lines into rows of the labeled table."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    schema_of_variant,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from callpulse.schema import SCORE_COL, UTTERANCE_COLUMNS, UTTERANCES_SCHEMA

ACCEPTED = "accepted"

# Dates and timestamps are read as strings and then validated, because Spark's JSON reader parses them leniently.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERNS = {
    "date": _DATE_PATTERN,
    "created_at": _DATE_PATTERN + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?",
}

_RECORD_SCHEMA = StructType(
    [
        StructField(
            f.name, StringType() if f.name in _DATETIME_PATTERNS else f.dataType
        )
        for f in UTTERANCES_SCHEMA
    ]
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}

_RAW_SCORES_SCHEMA = f"{SCORE_COL} variant, topics array<struct<score: variant>>"


def _has_quoted_score(payload: Column) -> Column:
    """Check whether any score is a quoted string, such as "NaN", that Spark's JSON reader accepts as a number."""
    scores = from_json(payload, _RAW_SCORES_SCHEMA)

    def is_string(score: Column) -> Column:
        return schema_of_variant(score) == "STRING"

    # Also match Unicode escapes of ASCII characters, which could encode one of these strings.
    is_candidate = payload.rlike(r'"[+-]?(NaN|INF|Infinity)"|\\u00[2-7]')
    return is_candidate & (
        is_string(scores[SCORE_COL]) | exists(scores["topics"]["score"], is_string)
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse `payload` and add `status` plus the labeled table's columns, which are null unless the line is accepted.

    The status is the first match among `blank`, `malformed` (not exactly one JSON object, or a field has the
    wrong type), `no_key` (missing id or sequence) and `accepted`. Unknown fields are ignored.
    """
    payload = col("payload")

    # Spark stops parsing after the first object. To detect trailing content, wrap the line in an array and require
    # a sentinel as the next element. The sentinel and array key are random, so input lines cannot spoof them.
    sentinel = f"m{uuid.uuid4().hex}"
    wrapped = concat(
        lit(f'{{"{sentinel}":['), payload, lit(f',{{"text":"{sentinel}"}}]}}')
    )
    envelope = from_json(
        wrapped,
        StructType().add(sentinel, ArrayType(_RECORD_SCHEMA)).add("corrupt", "string"),
        _JSON_OPTIONS,
    )
    record, next_record = (get(col("_envelope")[sentinel], index) for index in (0, 1))
    values = {name: record[name] for name in UTTERANCE_COLUMNS}
    is_malformed = (
        col("_envelope.corrupt").isNotNull()
        | record.isNull()
        | ~next_record["text"].eqNullSafe(sentinel)
    )
    for name, pattern in _DATETIME_PATTERNS.items():
        values[name] = when(
            record[name].rlike(rf"\A{pattern}\z"),
            record[name].try_cast(UTTERANCES_SCHEMA[name].dataType),
        )
        is_malformed |= record[name].isNotNull() & values[name].isNull()

    status = (
        when(payload.isNull() | (trim(payload) == ""), "blank")
        .when(is_malformed | _has_quoted_score(payload), "malformed")
        .when(record["id"].isNull() | record["sequence"].isNull(), "no_key")
        .otherwise(ACCEPTED)
    )
    decoded_cols = (
        when(col("status") == ACCEPTED, value).alias(name)
        for name, value in values.items()
    )
    with_status = lines.withColumn("_envelope", envelope).withColumn("status", status)
    return with_status.select(*lines.columns, "status", *decoded_cols)
