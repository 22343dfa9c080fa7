"""Company group membership, and the distinct values in a table or report."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, row_number, struct

from callpulse.operators.joins import join_lookup
from callpulse.request import NamedGroups

LEGEND_SLOTS = 6

_LISTING_SCHEMA = pa.schema(
    [("group_no", pa.int32()), ("group_name", pa.string()), ("ticker", pa.string())]
)


def build_group_listings(
    spark: SparkSession, groups: NamedGroups | DataFrame
) -> DataFrame:
    """The groups of a request as one `(group_no, group_name, ticker)` row per listing."""
    if isinstance(groups, DataFrame):
        return groups
    listings = [
        {"group_no": group_no, "group_name": name, "ticker": ticker}
        for group_no, (name, tickers) in enumerate(groups, start=1)
        for ticker in tickers
    ]
    return spark.createDataFrame(pa.Table.from_pylist(listings, _LISTING_SCHEMA))


def resolve_group_membership(
    listings: DataFrame, per: tuple[str, ...] = ()
) -> DataFrame:
    """Return each ticker's last group as `(ticker, group_no, group_name)`, breaking ties by the greatest name."""
    last_group = F.max(struct("group_no", "group_name"))
    return (
        listings.groupBy(*per, "ticker")
        .agg(last_group.alias("_last"))
        .select(*per, "ticker", "_last.*")
    )


def resolve_membership_with_overrides(listings: DataFrame) -> DataFrame:
    """Like `resolve_group_membership`, plus `overridden_groups`: the count of other group names listing the ticker."""
    return (
        listings.groupBy("ticker")
        .agg(
            F.max(struct("group_no", "group_name")).alias("_last"),
            (count_distinct("group_name") - 1).alias("overridden_groups"),
        )
        .select("ticker", "_last.*", "overridden_groups")
    )


def assign_groups(
    df: DataFrame,
    membership: DataFrame,
    how: str = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add `group_name` by joining on `ticker`. Unmatched rows get null, or are dropped if `how="inner"`."""
    return join_lookup(
        df, membership.select("ticker", "group_name"), ["ticker"], how, skew_of=skew_of
    )


def sorted_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, sorted ascending by code point."""
    return df.select(column).dropna().distinct().orderBy(column)


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the sorted distinct tickers from which groups can be formed."""
    return sorted_distinct_values(df, "ticker")


def assign_legend_slots(detail: DataFrame, num_slots: int = LEGEND_SLOTS) -> DataFrame:
    """Number a report's topics in sorted order and assign them round-robin to `num_slots` legend slots.

    The unpartitioned window holds only one row per selected topic, regardless of the report's size.
    """
    topic_index = row_number().over(Window.orderBy("topics")) - 1
    topics = detail.select("topics").distinct().withColumn("topic_no", topic_index)
    return topics.withColumn("slot", col("topic_no") % num_slots)
