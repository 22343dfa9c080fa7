"""Spreadsheet-compatible CSV reading and writing with lossless round trips.

Quotes are escaped by doubling, per RFC 4180. Null is written as an empty field and the empty string as `""`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark zero-pads part file numbers to five digits, so beyond this count the file names no longer sort in order.
MOST_FILES_IN_ORDER = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a directory that must not already exist. The part files, sorted by name, preserve row order."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on any header or field that doesn't match `schema`."""
    # Spark reads fields equal to `nullValue` as null, which by default includes `""`. A random sentinel avoids that.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=null_sentinel)
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        path
    )
