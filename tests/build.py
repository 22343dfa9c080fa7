"""Helpers for building small test tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callpulse.schema import UTTERANCES_SCHEMA

NAN = float("nan")
INF = float("inf")


def passage(
    id=1,
    sequence=1,
    ticker="AAA",
    period="2020 Q1",
    speaker="s",
    text=None,
    score=1.0,
    tags=(("E", 0.95),),
    **fields,
) -> dict:
    """Build an utterances row. The default `text` varies with `sequence`; `period` fills the calendar columns."""
    return {
        "id": id,
        "sequence": sequence,
        "ticker": ticker,
        "speaker": speaker,
        "text": f"text {sequence}" if text is None else text,
        "fs_stress_score": score,
        "calendar_year": int(period[:4]),
        "calendar_quarter": period[-2:],
        "calendar_year_quarter": period,
        "topics": (
            None
            if tags is None
            else [{"label": label, "score": confidence} for label, confidence in tags]
        ),
        **fields,
    }


def make_arrow_table(
    rows: list[dict], schema: StructType = UTTERANCES_SCHEMA
) -> pa.Table:
    """Build an Arrow table from `rows`. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: list[dict], schema: StructType = UTTERANCES_SCHEMA
) -> DataFrame:
    """Build a DataFrame from `rows`. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_stream_input(input_dir: Path, name: str, arrow_table: pa.Table) -> None:
    """Atomically add a Parquet file to a stream's input directory by writing a hidden file and renaming it."""
    input_dir.mkdir(exist_ok=True)
    temp_path = input_dir / f".{name}"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(input_dir / f"{name}.parquet")


def list_relative_paths(directory: Path) -> set[str]:
    """Return the relative paths of all files and subdirectories under `directory`."""
    return {str(path.relative_to(directory)) for path in directory.rglob("*")}
