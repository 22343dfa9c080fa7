"""Suggest and apply corrections for invalid values. Reports use exact matching, so these values exclude passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    upper,
    when,
    year,
)

from callpulse.functions.quarters import (
    has_valid_calendar,
    is_quarter_key,
    quarter_key_from_name,
    quarter_key,
)
from callpulse.functions.text import normalize_ticker
from callpulse.operators.groups import resolve_group_membership
from callpulse.operators.joins import join_lookup
from callpulse.operators.selection import explode_topics, with_catalog
from callpulse.request import DEFAULT_THRESHOLD
from callpulse.schema import CALENDAR_COLUMNS, PERIOD_COL


def _normalize_quarter_key() -> Column:
    """Normalize keys such as `2019Q3`, `2019-q3` or `Q3 2019` to `2019 Q3`, or null if they cannot be parsed."""
    compact = upper(regexp_replace(PERIOD_COL, "[^0-9A-Za-z]", ""))
    year_first = regexp_replace(compact, "^(Q[1-4])([0-9]{4})$", "$2$1")
    return when(
        year_first.rlike("^[0-9]{4}Q[1-4]$"), replace(year_first, lit("Q"), lit(" Q"))
    )


def _infer_quarter() -> Column:
    """Return a struct of the row's inferred `quarter` and its `source`, or null if none can be inferred."""

    def null_if_invalid(key: Column) -> Column:
        return when(is_quarter_key(key), key)

    def build_candidate(quarter: Column, source: str) -> Column:
        return when(
            quarter.isNotNull(),
            struct(quarter.alias("quarter"), lit(source).alias("source")),
        )

    from_key = _normalize_quarter_key()
    from_columns = null_if_invalid(
        quarter_key_from_name("calendar_year", "calendar_quarter")
    )
    from_date = null_if_invalid(quarter_key(year("date"), F.quarter("date")))
    return coalesce(
        build_candidate(when(from_key == from_columns, from_key), "key_and_columns"),
        build_candidate(from_date, "date"),
        build_candidate(from_key, "key"),
        build_candidate(from_columns, "columns"),
    )


def suggest_calendar_repairs(utterances: DataFrame) -> DataFrame:
    """Return the rows with missing, malformed or inconsistent calendar columns, each with its inferred quarter.

    The normalized key takes precedence if it matches the year and quarter columns. Otherwise the fallback order is
    the call date, the key, then the columns.
    """
    inferred = _infer_quarter()
    repair_cols = inferred["quarter"].alias("repaired_quarter"), inferred[
        "source"
    ].alias("repair_source")
    return utterances.filter(~has_valid_calendar()).select(
        "id", "sequence", "date", *CALENDAR_COLUMNS, *repair_cols
    )


def repair_calendar(utterances: DataFrame) -> DataFrame:
    """Apply the corrections from `suggest_calendar_repairs`. Rows whose quarter cannot be inferred are unchanged."""
    repaired_key = col("_repaired")
    repaired_values = (
        substring(repaired_key, 1, 4).cast("int"),
        substring(repaired_key, 6, 2),
        repaired_key,
    )
    return (
        utterances.withColumn(
            "_repaired", when(~has_valid_calendar(), _infer_quarter()["quarter"])
        )
        .withColumns(
            {
                name: coalesce(value, name)
                for name, value in zip(CALENDAR_COLUMNS, repaired_values)
            }
        )
        .drop("_repaired")
    )


def suggest_topic_label_repairs(
    utterances: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the labels missing from the catalog, with their tag counts and closest fuzzy-matched topic, if any.

    Matching ignores case, whitespace and punctuation. The Levenshtein distance is limited to `max_edits` and to one
    edit per four characters of the topic. Tags are aggregated first, so only distinct labels are compared.
    """
    label = col("topic_label")

    def normalize(name: Column) -> Column:
        return regexp_replace(lower(name), r"[^\p{L}\p{N}]", "")

    def fuzzy_match(topic: Column) -> Column:
        distance = levenshtein(normalize(label), normalize(topic), max_edits)
        is_match = distance.between(0, length(normalize(topic)) / 4)
        return when(is_match, struct(distance.alias("edits"), topic.alias("topic")))

    label_counts = (
        explode_topics(utterances.select("topics"))
        .groupBy(label)
        .agg(
            count("*").alias("tag_count"),
            count_if(col("topic_score") >= DEFAULT_THRESHOLD).alias("confident_tags"),
        )
    )
    best_match = array_min(transform("catalog", fuzzy_match))
    return (
        with_catalog(label_counts, catalog)
        .filter(~array_contains("catalog", label))
        .select(
            *label_counts.columns,
            best_match["topic"].alias("suggested_topic"),
            best_match["edits"].alias("edit_distance")
        )
    )


def find_ticker_variants(utterances: DataFrame, listings: DataFrame) -> DataFrame:
    """Return unmatched tickers that differ from a group member only in case or whitespace, with row and call counts."""
    membership = resolve_group_membership(listings)
    ticker_lookup = membership.groupBy(normalize_ticker().alias("plain")).agg(
        F.min(struct(col("ticker").alias("listed_ticker"), "group_name")).alias(
            "listing"
        )
    )
    unmatched_tickers = (
        utterances.groupBy("ticker")
        .agg(count("*").alias("row_count"), count_distinct("id").alias("call_count"))
        .join(membership, "ticker", "left_anti")
        .withColumn("plain", normalize_ticker())
    )
    return join_lookup(unmatched_tickers, ticker_lookup, ["plain"]).select(
        "ticker", "listing.*", "row_count", "call_count"
    )
