"""Estimate quarter and topic effects on stress while controlling for the speaker mix.

A score is modelled as the global mean plus speaker, topic and quarter effects, fitted by ridge regression.
The number of speakers is unbounded, so they are eliminated from the normal equations (Schur complement) in one
distributed pass. That leaves one equation per factor level, i.e. per selected topic or quarter. This system does
not grow with the data and is solved exactly. Speaker effects are then recovered by back-substitution.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    explode,
    lit,
    struct,
    when,
    zip_with,
)

from callpulse.operators.selection import filter_valid_scores_and_quarters
from callpulse.schema import COUNT_COL, PERIOD_COL, SCORE_COL
from callpulse.sources.workspace import materialize

_RESULT_SCHEMA = (
    "kind string, name string, count long, raw_mean double, adjusted_mean double"
)


def _totals() -> list[Column]:
    return [F.sum("rows").alias("rows"), F.sum("scores").alias("scores")]


def _build_factor_levels(topic_quarter_totals: pd.DataFrame) -> pd.DataFrame:
    """Return `kind`, `name`, `rows` and `scores` for each topic and then each quarter, indexed by level number."""
    melted = topic_quarter_totals.melt(
        ["rows", "scores"], ["topic", "quarter"], var_name="kind", value_name="name"
    )
    totals = melted.groupby(["kind", "name"], as_index=False).sum()
    return totals.sort_values(
        ["kind", "name"], ascending=[False, True], ignore_index=True
    )


def _get_level_names(levels: pd.DataFrame, kind: str) -> list[str]:
    return list(levels.loc[levels["kind"] == kind, "name"])


def _build_normal_equations(
    topic_quarter_totals: pd.DataFrame,
    levels: pd.DataFrame,
    mean: float,
    penalty: float,
) -> np.ndarray:
    """Build the normal equations for the topic and quarter levels, with the right-hand side as the last column."""
    topics = _get_level_names(levels, "topic")
    quarters = _get_level_names(levels, "quarter")
    cross_counts = (
        topic_quarter_totals.pivot(index="topic", columns="quarter", values="rows")
        .loc[topics, quarters]
        .fillna(0)
    )
    matrix = np.diag(levels["rows"] + float(penalty))
    matrix[: len(topics), len(topics) :] = cross_counts
    matrix[len(topics) :, : len(topics)] = cross_counts.T
    return np.column_stack([matrix, levels["scores"] - levels["rows"] * mean])


def _build_speaker_equations(
    cell_totals: DataFrame, levels: pd.DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Return each speaker's totals, `levels` and `counts`, diagonal term (`weight`) and right-hand side (`excess`)."""
    topics = _get_level_names(levels, "topic")
    quarters = _get_level_names(levels, "quarter")
    level_indices = array(
        array_position(lit(topics), col("topic")) - 1,
        array_position(lit(quarters), col("quarter")) - 1 + len(topics),
    )
    is_topic_level = col("level") < len(topics)
    return (
        cell_totals.withColumn("level", explode(level_indices))
        .groupBy("speaker", "level")
        .agg(*_totals())
        .groupBy("speaker")
        .agg(
            collect_list(struct("level", "rows")).alias("uses"),
            *(
                F.sum(when(is_topic_level, col(name))).alias(name)
                for name in ("rows", "scores")
            ),
        )
        .withColumns({"levels": col("uses.level"), "counts": col("uses.rows")})
        .withColumns(
            {
                "excess": col("scores") - col("rows") * mean,
                "weight": col("rows") + penalty,
            }
        )
        .drop("uses")
    )


def _compute_schur_correction(speakers: DataFrame, num_levels: int) -> np.ndarray:
    """Compute the term to subtract from the normal equations to eliminate the speaker effects."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((num_levels, num_levels + 1))
        for batch in batches:
            counts = np.zeros((len(batch), num_levels))
            row_indices = np.repeat(np.arange(len(batch)), batch["levels"].map(len))
            counts[row_indices, np.concatenate(batch["levels"])] = np.concatenate(
                batch["counts"]
            )
            total += (counts.T / batch["weight"].to_numpy()) @ np.column_stack(
                [counts, batch["excess"]]
            )
        yield pd.DataFrame({"entry": np.arange(total.size), "amount": total.ravel()})

    speaker_terms = speakers.select("levels", "counts", "excess", "weight")
    sums = (
        speaker_terms.mapInPandas(compute_partial_sums, "entry long, amount double")
        .groupBy("entry")
        .sum("amount")
    )
    return np.array([amount for _, amount in sorted(sums.collect())]).reshape(
        num_levels, num_levels + 1
    )


def compute_speaker_adjusted_trend(
    detail: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Return the raw and adjusted mean of each speaker, topic and quarter. `penalty` shrinks effects towards zero."""
    spark = detail.sparkSession
    cell_totals = materialize(
        filter_valid_scores_and_quarters(detail)
        .dropna(subset="speaker")
        .groupBy(
            "speaker", col("topics").alias("topic"), col(PERIOD_COL).alias("quarter")
        )
        .agg(F.count("*").alias("rows"), F.sum(SCORE_COL).alias("scores"))
    )
    topic_quarter_totals = (
        cell_totals.groupBy("topic", "quarter").agg(*_totals()).toArrow().to_pandas()
    )
    if topic_quarter_totals.empty:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    mean = float(
        topic_quarter_totals["scores"].sum() / topic_quarter_totals["rows"].sum()
    )
    levels = _build_factor_levels(topic_quarter_totals)
    speakers = materialize(_build_speaker_equations(cell_totals, levels, mean, penalty))
    equations = _build_normal_equations(
        topic_quarter_totals, levels, mean, penalty
    ) - _compute_schur_correction(speakers, len(levels))
    effects = np.linalg.solve(equations[:, :-1], equations[:, -1])

    level_means = levels.assign(
        raw_mean=levels["scores"] / levels["rows"], adjusted_mean=mean + effects
    )
    contributions = zip_with(
        "levels", "counts", lambda level, count: lit(effects)[level] * count
    )
    explained = aggregate(contributions, lit(0.0), lambda acc, x: acc + x)
    return speakers.select(
        lit("speaker").alias("kind"),
        col("speaker").alias("name"),
        col("rows").alias(COUNT_COL),
        (col("scores") / col("rows")).alias("raw_mean"),
        (mean + (col("excess") - explained) / col("weight")).alias("adjusted_mean"),
    ).union(spark.createDataFrame(pa.table(level_means.drop(columns="scores"))))
