"""The detail table: the passages that match a request, each with one topic and one group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from callpulse.functions.text import format_as_integer
from callpulse.operators.dedup import dedup_utterances, replace_text_with_digest
from callpulse.operators.groups import (
    assign_groups,
    build_group_listings,
    resolve_group_membership,
)
from callpulse.operators.joins import can_broadcast, get_shuffle_partitions
from callpulse.operators.selection import (
    confident_tags,
    filter_quarter_range,
    filter_tickers,
)
from callpulse.request import ReportRequest
from callpulse.schema import (
    PASSAGE_KEY,
    SCALAR_COLUMNS,
    UTTERANCE_COLUMNS,
    require_columns,
)


def filter_qualifying_tags(
    utterances: DataFrame, request: ReportRequest, keep_text: bool = True
) -> DataFrame:
    """Return one row per tag that passes all of the request's filters, with `group_name`. Duplicates are kept.

    A single join both filters the tickers and adds their group names. It runs before the tags are exploded, or last
    if the membership table is too large to broadcast, to minimize the data shuffled.

    If `keep_text` is false, `text` holds a digest.
    """
    require_columns(utterances, UTTERANCE_COLUMNS)
    filtered_df = filter_quarter_range(
        utterances.select(*UTTERANCE_COLUMNS), request.start, request.end
    )
    if not isinstance(request.groups, DataFrame):
        filtered_df = filter_tickers(
            filtered_df, [ticker for _, tickers in request.groups for ticker in tickers]
        )

    def extract_tags(passages: DataFrame) -> DataFrame:
        tags = confident_tags(passages, request.topics, request.threshold)
        return tags if keep_text else replace_text_with_digest(tags)

    membership = resolve_group_membership(
        build_group_listings(utterances.sparkSession, request.groups)
    )
    if can_broadcast(membership):
        return extract_tags(assign_groups(filtered_df, membership, how="inner"))
    return assign_groups(
        extract_tags(filtered_df), membership, how="inner", skew_of=filtered_df
    )


def project_detail(tags: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the scalar columns, the tag's label as `topics`, and any `extra_columns`."""
    return tags.select(
        *SCALAR_COLUMNS, col("topic_label").alias("topics"), *extra_columns
    )


def build_detail_rows(utterances: DataFrame, request: ReportRequest) -> DataFrame:
    """Build the unsorted detail table.

    Deduplication runs after filtering, so the earliest qualifying copy is kept.
    """
    return project_detail(
        dedup_utterances(filter_qualifying_tags(utterances, request)), "group_name"
    )


def dedup_tags_to_facts(tags: DataFrame) -> DataFrame:
    """Deduplicate the output of `filter_qualifying_tags` into detail rows without `text`."""
    return project_detail(dedup_utterances(tags), "group_name").drop("text")


def build_detail_facts(utterances: DataFrame, request: ReportRequest) -> DataFrame:
    """Build the detail rows without `text`, keeping it out of the shuffle. This is the input for statistics."""
    return dedup_tags_to_facts(
        filter_qualifying_tags(utterances, request, keep_text=False)
    )


def sort_detail(detail: DataFrame, most_partitions: int | None = None) -> DataFrame:
    """Sort by calendar year, calendar quarter, call and position, nulls first, into at most `most_partitions`.

    A hash of the passage key breaks ties. This makes the order deterministic and lets a skewed sort key span tasks.
    """
    sort_keys = (
        "calendar_year",
        "calendar_quarter",
        "id",
        "sequence",
        xxhash64(*PASSAGE_KEY),
    )
    if most_partitions and get_shuffle_partitions(detail) > most_partitions:
        return detail.repartitionByRange(
            most_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    return detail.orderBy(*sort_keys)


def format_whole_numbers(
    df: DataFrame, columns: Sequence[str] = ("year", "sequence")
) -> DataFrame:
    """Format the given columns as strings without decimals or separators."""
    return df.withColumns({name: format_as_integer(name) for name in columns})
