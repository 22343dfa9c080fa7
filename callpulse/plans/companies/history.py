"""Per-company time series analysis: spikes, change points and forecasts.

Passages are first aggregated to one row per company and quarter. Window partitions are therefore bounded by the
number of quarters, regardless of how many passages a company has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    pmod,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from callpulse.functions.quarters import quarter_key_from_index, quarter_index
from callpulse.functions.scores import count_and_mean, is_finite
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.selection import filter_valid_quarters
from callpulse.schema import COUNT_COL, PERIOD_COL, SCORE_COL

_TIE_TOLERANCE = 1e-9


def select_company_scores(utterances: DataFrame) -> DataFrame:
    """Select ticker, date, quarter and score of deduplicated passages with a ticker, valid quarter and finite score."""
    passages = select_earliest_copies(
        utterances.filter(is_finite()), ["ticker", "date", PERIOD_COL, SCORE_COL]
    )
    return filter_valid_quarters(passages).dropna(subset="ticker")


def _build_quarterly_series(utterances: DataFrame) -> DataFrame:
    quarterly_stats = (
        select_company_scores(utterances)
        .groupBy("ticker", PERIOD_COL)
        .agg(*count_and_mean())
    )
    return quarterly_stats.withColumn("number", quarter_index())


def detect_stress_spikes(
    utterances: DataFrame,
    min_scores: int = 5,
    lookback: int = 8,
    min_baseline: int = 4,
    min_z: float = 3.0,
) -> DataFrame:
    """Find quarters whose mean has a z-score of at least `min_z` against the company's prior `lookback` quarters."""
    lookback_window = (
        Window.partitionBy("ticker").orderBy("number").rangeBetween(-lookback, -1)
    )
    has_variance = F.min("mean_score").over(lookback_window) < F.max("mean_score").over(
        lookback_window
    )
    baseline_cols = {
        "baseline_quarters": count("*").over(lookback_window).cast("int"),
        "baseline_mean": avg("mean_score").over(lookback_window),
        "baseline_std": when(
            has_variance, stddev_samp("mean_score").over(lookback_window)
        ),
    }
    return (
        _build_quarterly_series(utterances)
        .filter(col(COUNT_COL) >= min_scores)
        .withColumns(baseline_cols)
        .withColumn(
            "z_score",
            try_divide(col("mean_score") - col("baseline_mean"), "baseline_std"),
        )
        .filter((col("baseline_quarters") >= min_baseline) & (col("z_score") >= min_z))
        .drop("number")
    )


def detect_change_points(
    utterances: DataFrame, min_points: int = 8, min_segment_length: int = 3
) -> DataFrame:
    """Find the split of each company's series into two constant-mean segments that minimizes squared error.

    This is equivalent to maximizing the between-segment sum of squares. Near ties resolve to the earliest split.
    """
    company_window = Window.partitionBy("ticker")
    before_window = company_window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = company_window.orderBy(desc("number")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_before = col("points_before")
    n_after = col("point_count") - n_before
    splits = (
        _build_quarterly_series(utterances)
        .select(
            "ticker",
            col(PERIOD_COL).alias("change_quarter"),
            count("*").over(company_window).cast("int").alias("point_count"),
            count("*").over(before_window).alias("points_before"),
            avg("mean_score").over(before_window).alias("mean_before"),
            avg("mean_score").over(after_window).alias("mean_after"),
        )
        .filter(
            (col("point_count") >= min_points)
            & (n_before >= min_segment_length)
            & (n_after >= min_segment_length)
        )
        .withColumn(
            "gain",
            n_before
            * n_after
            / col("point_count")
            * (col("mean_after") - col("mean_before")) ** 2,
        )
    )
    return (
        splits.withColumn("shortfall", F.max("gain").over(company_window) - col("gain"))
        .filter(col("shortfall") <= _TIE_TOLERANCE)
        .groupBy("ticker", "point_count")
        .agg(
            F.min(struct("change_quarter", "mean_before", "mean_after")).alias("split")
        )
        .select("ticker", "point_count", "split.*")
    )


def forecast_company_trends(utterances: DataFrame, min_points: int = 12) -> DataFrame:
    """Forecast each company's next four quarters using least squares with four seasonal intercepts and one slope.

    The fit has a closed form: the slope pools the four within-season regressions, and each season's
    line passes through its own mean point. Each season then yields exactly one of the four forecasts.
    """
    time_index = col("number")
    point_count = count("*")
    seasonal_stats = (
        _build_quarterly_series(utterances)
        .repartition("ticker")
        .groupBy("ticker", (time_index % 4).alias("season"))
        .agg(
            point_count.alias("points"),
            F.max(time_index).alias("last"),
            avg(time_index).alias("mean_time"),
            avg("mean_score").alias("level"),
            (covar_pop(time_index, "mean_score") * point_count).alias("covariation"),
            (var_pop(time_index) * point_count).alias("variation"),
        )
    )

    def per_company(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("ticker"))

    fit_cols = {
        "seasons": per_company(count("*")),
        "point_count": per_company(F.sum("points")).cast("int"),
        "following": per_company(F.max("last")) + 1,
        "slope": try_divide(
            per_company(F.sum("covariation")), per_company(F.sum("variation"))
        ),
    }
    target_index = col("following") + pmod(col("season") - col("following"), 4)
    forecast = col("level") + col("slope") * (target_index - col("mean_time"))
    return (
        seasonal_stats.withColumns(fit_cols)
        .filter((col("seasons") == 4) & (col("point_count") >= min_points))
        .select(
            "ticker",
            quarter_key_from_index(target_index).alias(PERIOD_COL),
            "point_count",
            "slope",
            forecast.alias("forecast"),
        )
    )
