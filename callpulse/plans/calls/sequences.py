"""Order-dependent analysis within a call: matching answers to questions and detecting high-stress runs.

Calls can be arbitrarily long, so no window partition holds an entire call. Positions are first processed in blocks
of `block_size` sequence numbers, and only results at block boundaries are combined across blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from callpulse.functions.scores import is_finite
from callpulse.operators.dedup import select_earliest_copies
from callpulse.schema import SCORE_COL

BLOCK_SIZE = 4096


def _block_id(sequence: Column, block_size: int) -> Column:
    return call_function("div", sequence, lit(block_size))


def _answer_aggs() -> list[Column]:
    return [
        F.sum("answers").alias("answers"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    ]


def _aggregate_qa_by_position(utterances: DataFrame) -> DataFrame:
    """Return each position's question as `asked`, a `(sequence, speaker)` struct, and its answer score aggregates."""
    passages = select_earliest_copies(
        utterances.dropna(subset="id"),
        ["id", "sequence", "label", "speaker", SCORE_COL],
    )
    is_question = col("label") == "question"
    is_answer = (col("label") == "answer") & is_finite()
    answer_score = when(is_answer, col(SCORE_COL))
    return (
        passages.filter(col("sequence").isNotNull() & (is_question | is_answer))
        .groupBy("id", "sequence")
        .agg(
            F.min(when(is_question, struct("sequence", "speaker"))).alias("asked"),
            count(answer_score).alias("answers"),
            F.sum(answer_score).alias("total"),
            F.max(answer_score).alias("peak"),
        )
    )


def _aggregate_answers_by_block(positions: DataFrame, block_size: int) -> DataFrame:
    """Aggregate answers by block and `question`, which is null up to and including a block's first question."""
    block_window = Window.partitionBy("id", "block")
    preceding_window = block_window.orderBy("sequence").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        positions.withColumn("block", _block_id(col("sequence"), block_size))
        .withColumns(
            {
                "question": F.max("asked").over(preceding_window),
                "last_in_block": F.max("asked").over(block_window),
            }
        )
        .groupBy("id", "block", "question", "last_in_block")
        .agg(*_answer_aggs())
    )


def _forward_fill_questions(answers: DataFrame) -> DataFrame:
    """Fill each block's single null `question` with the last question from the preceding blocks.

    Every other row has a distinct question, so it forms a single-row window partition.
    """
    preceding_window = (
        Window.partitionBy("id", "question")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return answers.withColumn(
        "question", coalesce("question", F.max("last_in_block").over(preceding_window))
    )


def question_answer_stress(
    utterances: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute answer counts and stress scores per questioner.

    Each answer is attributed to the last preceding question. Ties on position go to the speaker that sorts first.
    """
    answers = _forward_fill_questions(
        _aggregate_answers_by_block(_aggregate_qa_by_position(utterances), block_size)
    )
    return (
        answers.filter(col("question.speaker").isNotNull() & (col("answers") > 0))
        .groupBy("id", col("question.speaker").alias("questioner"))
        .agg(count_distinct("question.sequence").alias("questions"), *_answer_aggs())
        .groupBy("questioner")
        .agg(
            count("*").alias("call_count"),
            F.sum("questions").alias("question_count"),
            F.sum("answers").alias("answer_count"),
            (F.sum("total") / F.sum("answers")).alias("mean_answer_score"),
            F.max("peak").alias("max_answer_score"),
        )
    )


def _find_high_stress_positions(utterances: DataFrame, threshold: float) -> DataFrame:
    """Return positions whose maximum score is at least `threshold`, each as a run of length one."""
    return (
        utterances.filter(is_finite() & (col(SCORE_COL) >= threshold))
        .dropna(subset=["id", "sequence"])
        .groupBy("id", col("sequence").alias("first_sequence"))
        .agg(F.max(SCORE_COL).alias("peak_score"))
        .withColumns(
            {"last_sequence": col("first_sequence"), "total": col("peak_score")}
        )
    )


def _merge_adjacent_runs(runs: DataFrame, scope: Column) -> DataFrame:
    """Merge contiguous runs within the same call and `scope` (gaps and islands)."""
    scope_window = Window.partitionBy("id", "scope").orderBy("first_sequence")
    is_contiguous = lag("last_sequence").over(scope_window) + 1 == col("first_sequence")
    return (
        runs.withColumn("scope", scope)
        .withColumn("starts", when(is_contiguous, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(scope_window))
        .groupBy("id", "scope", "run")
        .agg(
            F.min("first_sequence").alias("first_sequence"),
            F.max("last_sequence").alias("last_sequence"),
            F.sum("total").alias("total"),
            F.max("peak_score").alias("peak_score"),
        )
        .drop("scope", "run")
    )


def stress_episodes(
    utterances: DataFrame,
    threshold: float = 3.0,
    min_length: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find runs of at least `min_length` consecutive positions in a call whose maximum scores reach `threshold`."""
    first = col("first_sequence")
    last = col("last_sequence")
    length = last - first + 1
    runs = _merge_adjacent_runs(
        _find_high_stress_positions(utterances, threshold),
        scope=_block_id(first, block_size),
    )

    # Runs that touch no block boundary are complete. The rest share a null scope so they can merge across blocks.
    is_complete = _block_id(try_subtract(first, lit(1)), block_size) == _block_id(
        try_add(last, lit(1)), block_size
    )
    candidate_runs = runs.filter(
        when(is_complete, length >= min_length).otherwise(True)
    )
    return (
        _merge_adjacent_runs(candidate_runs, scope=when(is_complete, first))
        .filter(length >= min_length)
        .withColumns({"position_count": length, "mean_score": col("total") / length})
        .select("id", first, last, "position_count", "mean_score", "peak_score")
    )
