"""Point-in-time company stress, for backtests that must avoid look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lead,
    least,
    sequence,
    trunc,
)

from callpulse.functions.scores import is_finite
from callpulse.operators.dedup import tag_sort_key
from callpulse.operators.detail import filter_qualifying_tags
from callpulse.request import ReportRequest
from callpulse.schema import COUNT_COL, PASSAGE_KEY, SCORE_COL


def _month_start_after(date_col: str, months: int = 1) -> Column:
    return add_months(trunc(col(date_col).cast("date"), "month"), months)


def _deduplicate_point_in_time(tags: DataFrame) -> DataFrame:
    """Return each passage's deduplicated `ticker` and `date` for month starts from `known_from` to `known_until`.

    A null `known_until` is open-ended. Duplicates are first reduced to one row per load month, so window partitions
    are bounded by the number of months.
    """
    monthly_loads = tags.groupBy(
        *PASSAGE_KEY, _month_start_after("created_at").alias("known_from")
    )
    load_window = Window.partitionBy(*PASSAGE_KEY).orderBy("known_from")
    next_known_from = lead("known_from").over(load_window)
    return (
        monthly_loads.agg(F.min(tag_sort_key("ticker", "label", "date")).alias("best"))
        .withColumns(
            {
                "winner": F.min("best").over(load_window),
                "known_until": add_months(next_known_from, -1),
            }
        )
        .select(
            "id", SCORE_COL, "winner.ticker", "winner.date", "known_from", "known_until"
        )
    )


def compute_point_in_time_stress(
    utterances: DataFrame, request: ReportRequest, months: int = 12
) -> DataFrame:
    """Aggregate finite scores over the trailing `months` by ticker and month start `as_of`.

    Only rows loaded before `as_of` are deduplicated and counted, so late-arriving duplicates never change earlier
    results. Rows with a null `created_at` are ignored. If the row retained by deduplication has a null `date`, its
    passage is excluded from every window.

    Passages are pre-aggregated per call before being exploded into the months they contribute to.
    """
    if months < 1:
        raise ValueError(f"the window must be at least one month long, not {months!r}")
    valid_rows = utterances.filter(is_finite() & col("created_at").isNotNull())
    deduplicated = _deduplicate_point_in_time(
        filter_qualifying_tags(valid_rows, request, keep_text=False)
    ).dropna(subset="date")
    as_of_bounds = {
        "first": greatest("known_from", _month_start_after("date")),
        "last": least("known_until", _month_start_after("date", months)),
    }
    return (
        deduplicated.withColumns(as_of_bounds)
        .filter(col("first") <= col("last"))
        .groupBy("ticker", "id", *as_of_bounds)
        .agg(
            count("*").alias(COUNT_COL),
            F.sum(SCORE_COL).alias("score_sum"),
            F.max("date").alias("date"),
        )
        .withColumn(
            "as_of", explode(sequence("first", "last", expr("INTERVAL 1 MONTH")))
        )
        .groupBy("ticker", "as_of")
        .agg(
            F.sum(COUNT_COL).alias(COUNT_COL),
            (F.sum("score_sum") / F.sum(COUNT_COL)).alias("mean_score"),
            count_distinct("id").alias("call_count"),
            F.max("date").alias("last_call_date"),
        )
    )
