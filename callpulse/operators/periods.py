"""Point-in-time lookups against validity periods that may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, unix_date

from callpulse.operators.joins import join_lookup

_RANGE_BIN_DAYS = 128


def join_validity_periods(
    dates: DataFrame, periods: DataFrame, key: str, value: str
) -> DataFrame:
    """For each distinct `key` and `date` in `dates`, return the maximum `value` of the key's periods valid that day.

    A period is the half-open interval [`valid_from`, `valid_to`), where null means unbounded. Dates outside every
    period are dropped. `dates` is scanned twice.

    A naive range join compares every date of a key with every period, which explodes for keys with many of both.
    Instead, periods are first clipped to the fixed-width bins that contain dates. Within each bin, periods covering
    the same range are collapsed into one row and only then joined to that bin's dates.
    """
    bin_start = floor(col("_day") / _RANGE_BIN_DAYS) * _RANGE_BIN_DAYS
    dates = (
        dates.select(key, "date")
        .distinct()
        .withColumn("_day", unix_date("date"))
        .withColumn("_span", bin_start)
    )
    start = greatest(unix_date("valid_from"), "_span")
    end = least(unix_date("valid_to"), col("_span") + _RANGE_BIN_DAYS)
    clipped_periods = (
        join_lookup(periods, dates.select(key, "_span").distinct(), [key])
        .filter(start < end)
        .groupBy(key, "_span", start.alias("_first"), end.alias("_end"))
        .agg(F.max(value).alias(value))
    )
    return (
        dates.join(clipped_periods, [key, "_span"])
        .filter("_first <= _day AND _day < _end")
        .groupBy(key, "date")
        .agg(F.max(value).alias(value))
    )
