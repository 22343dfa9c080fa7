"""Data quality audits of the labeled table. Each scans the table once, without deduplicating it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping,
    lit,
    posexplode_outer,
    size,
    sort_array,
    when,
    zeroifnull,
)

from callpulse.functions.quarters import (
    is_quarter_key,
    quarter_key_from_name,
    quarter_index,
    quarter_index_from_date,
)
from callpulse.functions.scores import nan_to_null
from callpulse.operators.dedup import replace_text_with_digest
from callpulse.operators.panel import build_quarter_spine
from callpulse.request import DEFAULT_THRESHOLD
from callpulse.schema import PASSAGE_KEY, PERIOD_COL
from callpulse.sources.workspace import materialize


def compute_quarter_coverage(utterances: DataFrame) -> DataFrame:
    """Count rows, calls, tickers, scores and tagged rows per quarter of the table's years, zero-filling empty ones."""
    count_exprs = {
        "row_count": count("*"),
        "call_count": count_distinct("id"),
        "ticker_count": count_distinct("ticker"),
        "scored_rows": count(nan_to_null()),
        "tagged_rows": count_if(size("topics") > 0),
    }
    year_range = array(F.min("calendar_year"), F.max("calendar_year")).alias("_years")
    counts = materialize(
        utterances.groupBy(PERIOD_COL).agg(
            year_range, *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    spine = build_quarter_spine(counts.select(explode("_years").alias("calendar_year")))
    return (
        spine.join(counts.drop("_years"), PERIOD_COL, "left")
        .fillna(0)
        .orderBy(PERIOD_COL)
    )


def audit_calendar(utterances: DataFrame) -> DataFrame:
    """Count rows per call and calendar problem. Trends drop these rows or assign them to the wrong quarter."""
    expected_key = quarter_key_from_name("calendar_year", "calendar_quarter")
    problem = (
        when(expected_key.isNull() | col(PERIOD_COL).isNull(), "missing")
        .when(~is_quarter_key(), "malformed")
        .when(col(PERIOD_COL) != expected_key, "columns_disagree")
        .when(quarter_index_from_date("date") != quarter_index(), "date_outside")
    )
    return (
        utterances.select("id", "sequence", problem.alias("problem"))
        .dropna(subset="problem")
        .groupBy("id", "problem")
        .agg(count("*").alias("row_count"), F.min("sequence").alias("first_sequence"))
    )


def audit_tags(
    utterances: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return catalog membership and tag quality counts for every label in the data or the catalog.

    Tags are sorted within each row, so a duplicate label is counted at its second occurrence without needing a row ID.
    """
    label = col("_tag.label")
    score = col("_tag.score")

    def matches_previous(offset: int) -> Column:
        return (col("_place") >= offset) & label.eqNullSafe(
            get("_sorted", col("_place") - offset)["label"]
        )

    label_stats = (
        utterances.select(sort_array("topics").alias("_sorted"))
        .select("_sorted", posexplode_outer("_sorted").alias("_place", "_tag"))
        .dropna(subset="_place")
        .groupBy(label.alias("topic_label"))
        .agg(
            count("*").alias("tag_count"),
            count_if(score.isNull()).alias("null_scores"),
            count_if(~score.between(0.0, 1.0)).alias("bad_scores"),
            count_if(score.between(threshold, 1.0)).alias("confident_tags"),
            count_if(matches_previous(1) & ~matches_previous(2)).alias(
                "repeated_in_rows"
            ),
        )
    )
    catalog_labels = catalog.select(
        col("topic").alias("topic_label"), lit(True).alias("known")
    )
    return (
        catalog_labels.join(label_stats, "topic_label", "full").fillna(0).fillna(False)
    )


def call_integrity_audit(utterances: DataFrame) -> DataFrame:
    """Count duplicate rows, distinct tickers, and null, duplicate or missing sequence numbers per call.

    Passages, sequence numbers and tickers are aggregated with grouping sets, so a large call does not cause skew.
    """
    by_sequence = grouping("sequence") == 0
    by_ticker = grouping("ticker") == 0
    grouping_set = (
        when(by_sequence, "position").when(by_ticker, "ticker").otherwise("passage")
    )
    counts = (
        replace_text_with_digest(utterances.dropna(subset="id"))
        .groupingSets(
            [PASSAGE_KEY, ("id", "sequence"), ("id", "ticker")],
            *PASSAGE_KEY,
            "sequence",
            "ticker"
        )
        .agg(grouping_set.alias("kind"), count("*").alias("rows"))
    )
    row_count = col("rows")
    has_sequence = col("sequence").isNotNull()
    is_passage = col("kind") == "passage"
    is_position = col("kind") == "position"
    missing_count = (
        F.max("sequence").cast("decimal(20,0)")
        - F.min("sequence")
        + 1
        - count("sequence")
    )
    return counts.groupBy("id").agg(
        F.sum(when(is_passage, row_count)).alias("row_count"),
        F.sum(when(is_passage, row_count - 1)).alias("surplus_rows"),
        F.sum(when(is_position & ~has_sequence, row_count).otherwise(0)).alias(
            "unplaced_rows"
        ),
        count_if(has_sequence & (row_count > 1)).alias("doubled_positions"),
        zeroifnull(missing_count).try_cast("long").alias("missing_positions"),
        count("ticker").alias("ticker_count"),
    )
