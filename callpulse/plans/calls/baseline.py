"""Compare each company speaker's stress score with a baseline from their own earlier calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, try_divide

from callpulse.functions.scores import (
    is_finite,
    finalize_score_stats,
    merge_partial_stats,
    partial_score_stats,
)
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.joins import join_lookup
from callpulse.schema import COUNT_COL, STDDEV_COL, MEAN_COL, SCORE_COL
from callpulse.sources.workspace import materialize

COMPANY_LABELS = ("presentation", "answer")

_SPEAKER_DAY_KEY = ("ticker", "speaker", "date")


def speaker_baseline(utterances: DataFrame) -> DataFrame:
    """Return the mean score per speaker and call, the speaker's baseline from earlier days, and the z-score.

    The history is aggregated to one row per day first, so each window partition is bounded by the number of days.
    """
    keys = ["ticker", "speaker", "id", "date"]
    passages = select_earliest_copies(
        utterances.filter(is_finite()).dropna(subset=["id", "speaker"]),
        [*keys, "label", SCORE_COL],
    )
    call_stats = materialize(
        passages.filter(col("label").isin(*COMPANY_LABELS))
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*partial_score_stats())
    )
    prior_window = (
        Window.partitionBy("ticker", "speaker")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        call_stats.groupBy(*_SPEAKER_DAY_KEY)
        .agg(*merge_partial_stats())
        .select(*_SPEAKER_DAY_KEY, *merge_partial_stats(over=prior_window))
        .fillna(0, subset=COUNT_COL)
        .select(*_SPEAKER_DAY_KEY, *finalize_score_stats())
        .withColumnsRenamed(
            {COUNT_COL: "prior_count", MEAN_COL: "prior_mean", STDDEV_COL: "prior_std"}
        )
    )
    mean = col("score_sum") / col(COUNT_COL)
    z_score = try_divide(mean - col("prior_mean"), "prior_std")
    return join_lookup(call_stats, history, _SPEAKER_DAY_KEY).select(
        *keys,
        COUNT_COL,
        mean.alias("mean_score"),
        "prior_count",
        "prior_mean",
        "prior_std",
        z_score.alias("z_score")
    )
