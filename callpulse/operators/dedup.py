"""Passage deduplication.

Duplicates share the same `PASSAGE_KEY`, where null equals null and NaN equals NaN. The row to keep is always
chosen by a total order, so results do not depend on input order. Spark also applies that order before the
shuffle, so each input task shuffles one row per passage, regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnan, row_number, struct, when

from callpulse.functions.text import text_digest
from callpulse.schema import PASSAGE_KEY, SCALAR_COLUMNS, require_columns

# The columns used to rank duplicates, starting with `sequence`.
_RANKING_COLUMNS = tuple(name for name in SCALAR_COLUMNS if name not in PASSAGE_KEY)


def replace_text_with_digest(df: DataFrame) -> DataFrame:
    """Replace `text` with its digest, for use before a shuffle that only compares texts."""
    return df.withColumn("text", text_digest())


def tag_ranking_window(per: Sequence[str] = (), ties: Sequence[str] = ()) -> WindowSpec:
    """Return a window ranking a passage's tags by earliest copy, highest score, lowest label, then other columns."""
    return Window.partitionBy(*PASSAGE_KEY, *per).orderBy(
        "sequence", desc("topic_score"), "topic_label", *_RANKING_COLUMNS[1:], *ties
    )


def tag_sort_key(*extra_columns: str) -> Column:
    """Return a struct of the leading sort keys of `tag_ranking_window`, then `extra_columns`. Lowest ranks first."""
    return struct(
        "sequence",
        (~isnan("topic_score")).alias("_is_number"),
        (-col("topic_score")).alias("_doubt"),
        "topic_label",
        *extra_columns,
    )


def best_tag(*extra_columns: str, among: str | None = None) -> Column:
    """Aggregate to the first row in `tag_ranking_window` order, optionally only where the `among` column is true.

    Use this for streams, where Spark cannot rank, and for jobs that need the best tag of several subsets of a passage.
    """
    sort_key = tag_sort_key(*_RANKING_COLUMNS[1:], *extra_columns)
    return F.min(when(col(among), sort_key) if among else sort_key)


def dedup_utterances(tags: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep the top-ranked tag, and so one copy and one topic, for each passage and value of the `per` columns."""
    return (
        tags.withColumn("_place", row_number().over(tag_ranking_window(per)))
        .filter("_place = 1")
        .drop("_place")
    )


def select_earliest_copies(
    utterances: DataFrame, columns: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Select `columns` from each passage's earliest copy, regardless of tags, plus `aggregations` over all copies.

    Only the ranking columns that can affect the result are read, and the full text is shuffled only if requested.
    """
    last_index = max(
        (index for index, name in enumerate(_RANKING_COLUMNS) if name in columns),
        default=0,
    )
    ranking_columns = _RANKING_COLUMNS[: last_index + 1]
    require_columns(utterances, (*PASSAGE_KEY, *ranking_columns))
    df = utterances if "text" in columns else replace_text_with_digest(utterances)
    return (
        df.groupBy(*PASSAGE_KEY)
        .agg(
            F.min(struct(*ranking_columns)).alias("_first"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select(
            *(name if name in PASSAGE_KEY else f"_first.{name}" for name in columns),
            *aggregations,
        )
    )


def distinct_passages(utterances: DataFrame) -> DataFrame:
    """Return the scalar columns of each passage's earliest copy, and its number of `copies`."""
    return select_earliest_copies(utterances, SCALAR_COLUMNS, copies=count("*"))
