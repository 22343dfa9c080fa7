"""Helpers for adding columns to DataFrames with arbitrary column names."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as top-level columns, overwriting columns of the same name."""
    temp_col = temp_column_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
