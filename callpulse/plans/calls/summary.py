"""Call-level aggregates: summary metrics per call and the typical progression of stress during a call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, floor, struct, when

from callpulse.functions.scores import finite_or_null, is_finite, score_stats
from callpulse.operators.dedup import select_earliest_copies
from callpulse.operators.joins import join_lookup
from callpulse.schema import SCORE_COL


def summarize_calls(utterances: DataFrame) -> DataFrame:
    """Compute each call's size, mean and peak stress, and mean stress in prepared remarks and in answers.

    If a call's rows have conflicting tickers or dates, the minimum is used. `peak_sequence` is the first position
    with the peak score, or null if that score only occurs in rows without a position.
    """
    required_cols = ["id", "sequence", "ticker", "label", "date", "speaker", SCORE_COL]
    passages = select_earliest_copies(utterances.dropna(subset="id"), required_cols)
    score = finite_or_null()
    has_score_and_sequence = is_finite() & col("sequence").isNotNull()
    first_peak = F.min(
        when(has_score_and_sequence, struct((-score).alias("depth"), "sequence"))
    )
    return passages.groupBy("id").agg(
        F.min("ticker").alias("ticker"),
        F.min("date").alias("date"),
        count("*").alias("passage_count"),
        count_distinct("speaker").alias("speaker_count"),
        avg(score).alias("mean_score"),
        F.max(score).alias("peak_score"),
        when(-first_peak["depth"] == F.max(score), first_peak["sequence"]).alias(
            "peak_sequence"
        ),
        avg(when(col("label") == "presentation", score)).alias("presentation_mean"),
        avg(when(col("label") == "answer", score)).alias("answer_mean"),
    )


def call_stress_arc(utterances: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compute score statistics by passage label and `call_part` to show how stress develops during a call.

    Each call's position range is split into `num_buckets` equal-width buckets, numbered from 1.
    """
    sequenced = utterances.dropna(subset=["id", "sequence"])
    position = col("sequence").cast("double")
    call_bounds = sequenced.groupBy("id").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    bucket = (
        floor(
            (position - col("first")) * num_buckets / (col("last") - col("first") + 1)
        )
        + 1
    )
    return (
        join_lookup(
            select_earliest_copies(sequenced, ["id", "sequence", "label", SCORE_COL]),
            call_bounds,
            ["id"],
        )
        .groupBy("label", bucket.cast("int").alias("call_part"))
        .agg(*score_stats())
    )
