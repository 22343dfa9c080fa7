"""Filters for passages by company, quarter and topic tag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit

from callpulse.functions.quarters import is_quarter_key
from callpulse.functions.scores import is_finite
from callpulse.operators.joins import cross_join_totals, join_lookup
from callpulse.request import DEFAULT_THRESHOLD
from callpulse.schema import PERIOD_COL

FilterValues = Sequence[str] | DataFrame


def _filter_by_values(
    df: DataFrame, column: str, values: FilterValues, lookup_col: str
) -> DataFrame:
    if isinstance(values, DataFrame):
        lookup = values.select(col(lookup_col).alias(column))
        return join_lookup(df, lookup, [column], "left_semi")
    return df.filter(col(column).isin(list(values)))


def filter_tickers(df: DataFrame, tickers: FilterValues) -> DataFrame:
    """Keep the rows for `tickers`: a list, which is pushed down to the scan, or a DataFrame with a `ticker` column."""
    return _filter_by_values(df, "ticker", tickers, "ticker")


def filter_quarter_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep the rows whose quarter key is lexicographically between `start` and `end`; this prunes partitions."""
    return df.filter(col(PERIOD_COL).between(start, end))


def explode_topics(df: DataFrame) -> DataFrame:
    """Explode `topics` into one row per tag, replacing it with `topic_label` and `topic_score`."""
    fields = {"topic_label": col("_tag.label"), "topic_score": col("_tag.score")}
    return (
        df.withColumn("_tag", explode("topics"))
        .withColumns(fields)
        .drop("topics", "_tag")
    )


def filter_topic_score(tags: DataFrame, threshold: float) -> DataFrame:
    """Keep the tags whose confidence is at least `threshold`. Null scores are dropped and NaN scores are kept."""
    return tags.filter(col("topic_score") >= float(threshold))


def filter_topic_labels(tags: DataFrame, labels: FilterValues) -> DataFrame:
    """Keep the tags whose label is an exact match in `labels`: a list, or a DataFrame with a `topic` column."""
    return _filter_by_values(tags, "topic_label", labels, "topic")


def confident_tags(
    df: DataFrame, labels: FilterValues, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per tag whose label is in `labels` and whose confidence is at least `threshold`."""
    return filter_topic_labels(
        filter_topic_score(explode_topics(df), threshold), labels
    )


def add_membership_flag(
    df: DataFrame, column: str, values: FilterValues, flag_col: str
) -> DataFrame:
    """Add a non-null `flag_col`: whether `column` is in `values`, a list or a DataFrame with that same column."""
    if not isinstance(values, DataFrame):
        return df.withColumn(
            flag_col, coalesce(col(column).isin(list(values)), lit(False))
        )
    lookup = values.select(column).distinct().withColumn(flag_col, lit(True))
    return join_lookup(df, lookup, [column], "left").fillna(False, subset=flag_col)


def flag_qualifying_tags(
    df: DataFrame, labels: FilterValues, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per tag, with `qualifies` indicating whether `confident_tags` would keep it."""
    tags = add_membership_flag(
        explode_topics(df).withColumn("topic", col("topic_label")),
        "topic",
        labels,
        "qualifies",
    )
    meets_threshold = coalesce(col("topic_score") >= threshold, lit(False))
    return tags.withColumn("qualifies", col("qualifies") & meets_threshold).drop(
        "topic"
    )


def with_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `catalog`, a small array of all catalog topics, so a row's tags can be processed without exploding them."""
    return cross_join_totals(df, catalog.agg(collect_set("topic").alias("catalog")))


def filter_valid_quarters(df: DataFrame) -> DataFrame:
    """Keep the rows with a well-formed quarter key, which quarter arithmetic requires."""
    return df.filter(is_quarter_key())


def filter_valid_scores_and_quarters(df: DataFrame) -> DataFrame:
    """Keep the rows that have a finite score and a well-formed quarter key."""
    return df.filter(is_finite() & is_quarter_key())
