"""Calendar quarter expressions: `YYYY Qn` keys, and consecutive integer indices for arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    format_string,
    lit,
    sequence,
    substring,
    transform,
    when,
)

from callpulse.functions import ColumnOrName, as_column
from callpulse.schema import PERIOD_COL

QUARTER_NAMES = ("Q1", "Q2", "Q3", "Q4")
QUARTER_PATTERN = "[0-9]{4} Q[1-4]"


def is_quarter_key(key: ColumnOrName = PERIOD_COL) -> Column:
    """Check whether `key` exactly matches the `YYYY Qn` format. Returns null for null input."""
    return as_column(key).rlike(rf"\A{QUARTER_PATTERN}\z")


def quarter_key(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Build a quarter key from a year and a quarter (1 to 4). Returns null if either is null."""
    return concat(
        as_column(year).cast("string"), lit(" Q"), as_column(quarter).cast("string")
    )


def quarter_key_from_name(year: ColumnOrName, quarter_name: ColumnOrName) -> Column:
    """Build a quarter key from a year and a quarter name such as `Q3`. Returns null if either is null."""
    return concat(as_column(year).cast("string"), lit(" "), quarter_name)


def has_valid_calendar() -> Column:
    """Check that a row's quarter key is well formed and matches its calendar year and quarter. Never null."""
    matches_calendar = col(PERIOD_COL) == quarter_key_from_name(
        "calendar_year", "calendar_quarter"
    )
    return coalesce(is_quarter_key() & matches_calendar, lit(False))


def quarter_keys_for_years(first_year: ColumnOrName, last_year: ColumnOrName) -> Column:
    """Return a chronological array of all quarter keys in the inclusive year range."""
    return flatten(
        transform(
            sequence(first_year, last_year),
            lambda year: array(
                *(quarter_key(year, lit(quarter)) for quarter in (1, 2, 3, 4))
            ),
        )
    )


def quarter_index(key: ColumnOrName = PERIOD_COL) -> Column:
    """Return the number of quarters since the start of year 0. The key must satisfy `is_quarter_key`."""
    return (
        substring(key, 1, 4).try_cast("int") * 4
        + substring(key, 7, 1).try_cast("int")
        - 1
    )


def quarter_index_from_date(date: ColumnOrName) -> Column:
    """Return the `quarter_index` of the quarter containing a date or timestamp."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_key_from_index(index: ColumnOrName) -> Column:
    """Convert a `quarter_index` back to a quarter key. Returns null for null input."""
    index = as_column(index)
    return when(
        index.isNotNull(), format_string("%04d Q%d", floor(index / 4), index % 4 + 1)
    )
