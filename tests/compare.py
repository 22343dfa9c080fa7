"""Helpers for comparing Spark results with reference SQL and with each other."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from callpulse.definitions import build_sql_definition

TABLES = (
    "utterances",
    "utterance_revisions",
    "feed_lines",
    "saved_requests",
    "group_members",
    "topic_catalog",
    "companies",
    "ticker_changes",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`.

    The tables are loaded first because Parquet statistics exclude NaN, which would make filter pushdown incorrect.
    """
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet(?)",
                    [str(files)],
                )
        return connection.sql(statement).to_arrow_table()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_first = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in non_float_first])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a 1e-9 tolerance for doubles."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    for got, want in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == want or all(map(_values_equal, got, want)), f"{got} != {want}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition of a named query in DuckDB."""
    return run_sql(build_sql_definition(name), data_dir)


def group_rows(rows: Iterable[Mapping], *keys: str) -> dict[tuple, list]:
    """Group rows by the columns in `keys`."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)
