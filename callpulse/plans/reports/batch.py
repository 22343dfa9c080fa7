"""Process a table of saved requests in one pass over the labeled table.

Computation is keyed by a digest of each request's `content` rather than by its ID. Identical requests saved by many
users are therefore computed once, and only the result rows are replicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from callpulse.functions.quarters import QUARTER_NAMES, quarter_key_from_name
from callpulse.functions.text import text_digest
from callpulse.operators.dedup import dedup_utterances, replace_text_with_digest
from callpulse.operators.detail import project_detail
from callpulse.operators.groups import resolve_group_membership
from callpulse.operators.joins import (
    can_broadcast,
    join_lookup,
    estimate_num_partitions,
)
from callpulse.operators.panel import build_dense_panel
from callpulse.operators.selection import (
    explode_topics,
    filter_quarter_range,
    filter_topic_score,
)
from callpulse.operators.series import (
    build_measure_point,
    unpivot_to_series,
    build_count_point,
)
from callpulse.operators.statistics import GROUP_TOPIC_DIMS
from callpulse.request import (
    BY_GROUP,
    BY_TOPIC,
    DEFAULT_THRESHOLD,
    GROUPINGS,
    MEASURE_TAGS,
)
from callpulse.schema import (
    MEAN_COL,
    MEASURES,
    PERIOD_COL,
    UTTERANCE_COLUMNS,
    require_columns,
)
from callpulse.sources.workspace import materialize

_SETTING_COLUMNS = ("start_key", "end_key", "threshold", "measure", "grouping_by")

# Upper bound on the size of an exploded request row, excluding its topic, ticker and group name.
_ESTIMATED_ROW_BYTES = 160
# Maximum number of identical requests that share one computed detail row.
_OWNERS_PER_ROW = 64


def _range_bound_key(prefix: str) -> Column:
    year = col(f"{prefix}_year")
    quarter = col(f"{prefix}_quarter")
    return when(
        year.between(1000, 9999) & quarter.isin(*QUARTER_NAMES),
        quarter_key_from_name(year, quarter),
    )


def _distinct_non_null(values: Column) -> Column:
    return array_distinct(array_compact(coalesce(values, array())))


def _normalize_and_validate(requests: DataFrame) -> DataFrame:
    """Apply defaults, deduplicate `tickers` and `wanted_topics`, and add the first validation error as `problem`."""
    normalized = requests.select(
        "request_id",
        "ticker_groups",
        _range_bound_key("start").alias("start_key"),
        _range_bound_key("end").alias("end_key"),
        coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold"),
        coalesce("measure", lit(MEAN_COL)).alias("measure"),
        coalesce("grouping_by", lit(BY_TOPIC)).alias("grouping_by"),
        _distinct_non_null(flatten(array_compact("ticker_groups.tickers"))).alias(
            "tickers"
        ),
        _distinct_non_null(col("topics")).alias("wanted_topics"),
    )
    problem = (
        when(col("start_key").isNull() | col("end_key").isNull(), "bad_period")
        .when(~col("threshold").between(0.0, 1.0), "bad_threshold")
        .when(~col("measure").isin(*MEASURES), "bad_measure")
        .when(~col("grouping_by").isin(*GROUPINGS), "bad_grouping")
        .when(col("start_key") > col("end_key"), "reversed_range")
        .when(size("tickers") == 0, "no_tickers")
        .when(size("wanted_topics") == 0, "no_topics")
    )
    return normalized.withColumn("problem", problem)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with defaults applied and its first validation error, if any, as `problem`."""
    count_cols = size("tickers").alias("ticker_count"), size("wanted_topics").alias(
        "topic_count"
    )
    return _normalize_and_validate(requests).select(
        "request_id", *_SETTING_COLUMNS, *count_cols, "problem"
    )


def _materialize_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests from `_normalize_and_validate`, with a `content` digest.

    They are materialized so that validation runs once and every downstream use sees the same snapshot.
    """
    content_digest = text_digest(
        to_json(struct("ticker_groups", "wanted_topics", *_SETTING_COLUMNS))
    )
    return materialize(
        _normalize_and_validate(requests).withColumn("content", content_digest)
    ).filter(col("problem").isNull())


def _fan_out_to_requests(results: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Replicate the results for every request with the same digest, replacing `content` with `request_id`."""
    joined = join_lookup(
        results,
        valid_requests.select("content", "request_id"),
        ["content"],
        skewed=False,
    )
    return joined.select("request_id", *results.columns).drop("content")


def _compute_request_bounds(valid_requests: DataFrame) -> Row:
    """Return the overall quarter range, the minimum threshold and size estimates for the exploded request lists."""

    def total_bytes(values: str) -> Column:
        return octet_length(concat_ws("", values)).cast("long")

    num_tickers, num_topics = (
        size(name).cast("long") for name in ("tickers", "wanted_topics")
    )
    topic_bytes = num_topics * _ESTIMATED_ROW_BYTES + total_bytes("wanted_topics")
    ticker_bytes = num_tickers * (16 + total_bytes("ticker_groups.name")) + total_bytes(
        "tickers"
    )
    return valid_requests.agg(
        F.min("start_key").alias("start"),
        F.max("end_key").alias("end"),
        zeroifnull(F.min("threshold")).alias("threshold"),
        zeroifnull(F.sum(topic_bytes)).alias("topic_bytes"),
        zeroifnull(F.sum(ticker_bytes)).alias("ticker_bytes"),
        zeroifnull(F.sum(num_tickers * topic_bytes + num_topics * ticker_bytes)).alias(
            "pair_bytes"
        ),
    ).first()


def _explode_requests(
    valid_requests: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each request into one row per `ticker` and `topic_label`, with the ticker's `group_name`."""
    base_cols = ("start_key", "end_key", "threshold", *passthrough_cols)
    request_cols = (*base_cols, "wanted_topics")
    listings = valid_requests.select(
        *request_cols, posexplode("ticker_groups").alias("group_no", "_group")
    ).select(
        *request_cols,
        "group_no",
        col("_group.name").alias("group_name"),
        explode("_group.tickers").alias("ticker"),
    )
    exploded = resolve_group_membership(listings, request_cols).withColumn(
        "topic_label", explode("wanted_topics")
    )
    return exploded.drop("wanted_topics", "group_no")


def _select_best_tags(
    utterances: DataFrame,
    valid_requests: DataFrame,
    bounds: Row,
    per: Sequence[str],
    keep_text: bool,
) -> DataFrame:
    """Select the top-ranked tag of each matching passage, partitioned by the `per` columns, which include `content`.

    Rows that match no request are filtered out before exploding tags, where that needs no shuffle. Tags are
    then joined to requests on both ticker and topic.
    """
    require_columns(utterances, UTTERANCE_COLUMNS)
    in_range_rows = filter_quarter_range(
        utterances.select(*UTTERANCE_COLUMNS), bounds.start, bounds.end
    )
    candidates = in_range_rows.filter(array_max("topics.score") >= bounds.threshold)
    requested_tickers = valid_requests.select(explode("tickers").alias("ticker"))
    if can_broadcast(requested_tickers, bounds.ticker_bytes):
        candidates = join_lookup(
            candidates,
            requested_tickers,
            ["ticker"],
            "left_semi",
            lookup_bytes=bounds.ticker_bytes,
        )
    tags = filter_topic_score(explode_topics(candidates), bounds.threshold)
    matched_tags = join_lookup(
        tags if keep_text else replace_text_with_digest(tags),
        _explode_requests(valid_requests, per),
        ["ticker", "topic_label"],
        skew_of=explode_topics(in_range_rows),
        lookup_bytes=bounds.pair_bytes,
        tasks=estimate_num_partitions(in_range_rows),
    )
    in_request_range = col(PERIOD_COL).between(col("start_key"), col("end_key"))
    return dedup_utterances(
        matched_tags.filter(
            in_request_range & (col("topic_score") >= col("threshold"))
        ),
        per,
    )


def _group_requests_by_content(valid_requests: DataFrame) -> DataFrame:
    """Materialize one row per `content` digest and chunk (`part`) of requests, collecting their IDs in `owners`."""
    row_number = F.row_number().over(
        Window.partitionBy("content").orderBy("request_id")
    )
    chunked = valid_requests.withColumn("part", ceil(row_number / _OWNERS_PER_ROW))
    group_cols = [name for name in chunked.columns if name != "request_id"]
    return materialize(
        chunked.groupBy(*group_cols).agg(
            collect_list(struct("request_id")).alias("owners")
        )
    )


def build_request_details(utterances: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the detail table for every valid request, identified by `request_id`.

    Request IDs are carried along with the tags to avoid another shuffle of the result rows and their text.
    """
    valid_requests = _materialize_valid_requests(requests)
    per = ["content", "part", "owners"]
    best_tags = _select_best_tags(
        utterances,
        _group_requests_by_content(valid_requests),
        _compute_request_bounds(valid_requests),
        per,
        keep_text=True,
    )
    details = project_detail(best_tags, "group_name", "owners")
    return details.select(inline("owners"), "*").drop("owners")


def build_request_trends(utterances: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the trend report for every valid request. Dimensions that a request does not group by are null."""
    valid_requests = _materialize_valid_requests(requests)
    bounds = _compute_request_bounds(valid_requests)
    per = ["content", "measure", "grouping_by"]
    by_topic = col("grouping_by") == BY_TOPIC
    by_group = col("grouping_by") == BY_GROUP
    facts = (
        _select_best_tags(utterances, valid_requests, bounds, per, keep_text=False)
        .filter(by_topic | col("group_name").isNotNull())
        .withColumn("group_name", when(~by_topic, col("group_name")))
        .withColumn("topics", when(~by_group, col("topic_label")))
    )
    panel = build_dense_panel(facts, GROUP_TOPIC_DIMS, per, bounds.topic_bytes)
    measure_tag = coalesce(
        *(when(col("measure") == name, tag) for name, tag in MEASURE_TAGS.items())
    )
    measure_value = coalesce(
        *(when(col("measure") == name, col(name).cast("double")) for name in MEASURES)
    )
    points = build_measure_point(GROUP_TOPIC_DIMS, measure_tag, measure_value), when(
        by_topic, build_count_point()
    )
    return _fan_out_to_requests(
        unpivot_to_series(panel, ["content", *GROUP_TOPIC_DIMS], *points),
        valid_requests,
    )


def _explode_selections() -> Column:
    """Explode a normalized request into one `(kind, selection)` row per distinct topic, ticker and group name."""

    def to_selections(kind: str, values: Column) -> Column:
        return transform(
            values,
            lambda value: struct(lit(kind).alias("kind"), value.alias("selection")),
        )

    groups = to_selections("group", _distinct_non_null(col("ticker_groups.name")))
    return inline(
        concat(
            to_selections("topic", col("wanted_topics")),
            to_selections("ticker", col("tickers")),
            groups,
        )
    )


def find_empty_selections(utterances: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested topics, tickers and group names that have no rows in the request's detail table."""
    valid_requests = _materialize_valid_requests(requests)
    requested = valid_requests.select("request_id", "content", _explode_selections())
    matched = (
        _select_best_tags(
            utterances,
            valid_requests,
            _compute_request_bounds(valid_requests),
            ["content"],
            keep_text=False,
        )
        .select(
            "content",
            col("topic_label").alias("topic"),
            "ticker",
            col("group_name").alias("group"),
        )
        .unpivot("content", ["topic", "ticker", "group"], "kind", "selection")
        .distinct()
    )
    return join_lookup(
        requested, matched, matched.columns, "left_anti", skewed=False
    ).drop("content")
