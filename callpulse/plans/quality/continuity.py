"""Detect input discontinuities that could be mistaken for real trends: missing quarters, gaps and score drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from callpulse.functions.quarters import quarter_key_from_index, quarter_index
from callpulse.functions.scores import is_finite
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.selection import filter_valid_quarters
from callpulse.schema import COUNT_COL, PERIOD_COL, SCORE_COL

# Histogram bins for comparing score distributions. The first and last bins are open-ended.
BIN_WIDTH = 0.5
NUM_BINS = 11


def call_gaps(utterances: DataFrame) -> DataFrame:
    """Return the quarter ranges with no calls between each ticker's first and last observed quarter."""
    current_index = col("number")
    previous_index = col("previous")
    return (
        filter_valid_quarters(utterances.dropna(subset="ticker"))
        .select("ticker", quarter_index().alias("number"))
        .distinct()
        .withColumn(
            "previous",
            lag(current_index).over(
                Window.partitionBy("ticker").orderBy(current_index)
            ),
        )
        .filter(current_index - previous_index > 1)
        .select(
            "ticker",
            quarter_key_from_index(previous_index + 1).alias("first_missing"),
            quarter_key_from_index(current_index - 1).alias("last_missing"),
            (current_index - previous_index - 1).alias("quarter_count"),
        )
    )


def audit_classifications(companies: DataFrame) -> DataFrame:
    """Return the date ranges where a ticker's validity periods have an `overlap` or a `gap`.

    As in the source table, `valid_to` is exclusive and a null bound is open-ended. Duplicate rows count once and
    empty periods are ignored. Only the dates on which the number of active periods changes are sorted.
    """
    start = col("valid_from")
    end = col("valid_to")
    period_count = col("period_count")
    boundary_events = array(
        struct(start.alias("day"), lit(1).alias("step")),
        struct(end.alias("day"), when(end.isNull(), 0).otherwise(-1).alias("step")),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    problem = when(period_count > 1, "overlap").when(
        (period_count == 0) & end.isNotNull(), "gap"
    )
    return (
        companies.filter(coalesce(start < end, lit(True)))
        .distinct()
        .select("ticker", inline(boundary_events))
        .groupBy("ticker", "day")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumns(
            {
                "valid_to": lead("day").over(ticker_window),
                "period_count": F.sum("step").over(ticker_window),
            }
        )
        .select(
            "ticker",
            problem.alias("problem"),
            col("day").alias("valid_from"),
            end,
            period_count,
        )
        .dropna(subset="problem")
    )


def compute_score_drift(utterances: DataFrame, lookback: int = 4) -> DataFrame:
    """Measure the drift of each quarter's score distribution against the previous `lookback` quarters.

    Uses the population stability index (PSI) over binned scores, with a pseudocount of 0.5 per bin.
    By convention, a value above 0.25 indicates a significant shift, such as a change of scoring model.
    """
    score_bin = floor(
        least(greatest(col(SCORE_COL) / BIN_WIDTH, lit(0.0)), lit(NUM_BINS - 1.0))
    )
    is_current = col("lag") == 0

    def count_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    def psi_term(bin_index: int) -> Column:
        current_share, baseline_share = (
            (count_rows(in_period & (col("band") == bin_index)) + 0.5)
            / (count_rows(in_period) + 0.5 * NUM_BINS)
            for in_period in (is_current, ~is_current)
        )
        return (current_share - baseline_share) * log(current_share / baseline_share)

    return (
        filter_valid_quarters(
            select_earliest_copies(
                utterances.filter(is_finite()), [PERIOD_COL, SCORE_COL]
            )
        )
        .groupBy(quarter_index().alias("number"), score_bin.alias("band"))
        .agg(count("*").alias("rows"))
        .withColumn("lag", explode(sequence(lit(0), lit(lookback))))
        .groupBy(quarter_key_from_index(col("number") + col("lag")).alias(PERIOD_COL))
        .agg(
            count_rows(is_current).alias(COUNT_COL),
            count_rows(~is_current).alias("baseline_count"),
            sum(map(psi_term, range(NUM_BINS))).alias("stability_index"),
        )
        .filter((col(COUNT_COL) > 0) & (col("baseline_count") > 0))
    )
