"""Detail and trend reports for a single report request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from callpulse.operators.detail import (
    build_detail_facts,
    build_detail_rows,
    format_whole_numbers,
    sort_detail,
)
from callpulse.operators.panel import build_dense_panel
from callpulse.operators.series import (
    build_measure_point,
    select_measure,
    slice_series,
    unpivot_to_series,
    build_count_point,
)
from callpulse.operators.statistics import GROUP_DIMS, GROUP_TOPIC_DIMS, TOPIC_DIMS
from callpulse.request import (
    BY_GROUP,
    BY_TOPIC,
    BY_TOPIC_AND_GROUP,
    ReportRequest,
    get_measure_tag,
)
from callpulse.schema import MEAN_COL, PERIOD_COL
from callpulse.sources.workspace import materialize

_SAMPLE_BUCKETS = 1_000_000


def _sort_and_format_detail(detail: DataFrame, for_display: bool) -> DataFrame:
    sorted_detail = sort_detail(detail)
    return format_whole_numbers(sorted_detail) if for_display else sorted_detail


def detail_report(
    utterances: DataFrame, request: ReportRequest, for_display: bool = False
) -> DataFrame:
    """Return the deduplicated, sorted passages matching the request, with their topic and group.

    `for_display` formats `year` and `sequence` as strings without decimals or separators.
    """
    return _sort_and_format_detail(build_detail_rows(utterances, request), for_display)


def call_sample_preview(
    utterances: DataFrame, request: ReportRequest, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return detail rows for a deterministic sample of whole calls, with a `sample_weight` for scaling up totals.

    Calls are sampled by hashing their id. Duplicates share that id, so sampling can run before all other steps.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"the share of calls must be above 0 and at most 1, not {share!r}"
        )
    hash_bucket = pmod(xxhash64(lit(seed), "id"), _SAMPLE_BUCKETS)
    sampled_utterances = utterances.filter(
        col("id").isNotNull() & (hash_bucket < share * _SAMPLE_BUCKETS)
    )
    return build_detail_rows(sampled_utterances, request).withColumn(
        "sample_weight", lit(1 / share)
    )


def _selected_measure_point(dims: Sequence[str], measure: str) -> Column:
    return build_measure_point(dims, lit(get_measure_tag(measure)), col(measure))


def _build_trend(detail: DataFrame, dims: Sequence[str], *points: Column) -> DataFrame:
    panel = build_dense_panel(detail.dropna(subset=list(dims)), dims)
    return unpivot_to_series(panel, dims, *points).orderBy(*dims, "series", PERIOD_COL)


def topic_trend(detail: DataFrame, measure: str = MEAN_COL) -> DataFrame:
    """Return one time series of `measure` per topic, aggregated across all groups."""
    return _build_trend(
        detail, TOPIC_DIMS, _selected_measure_point(TOPIC_DIMS, measure)
    )


def topic_count_trend(detail: DataFrame) -> DataFrame:
    """Return one time series of score counts per topic."""
    return _build_trend(detail, TOPIC_DIMS, build_count_point())


def topic_and_count_trend(detail: DataFrame, measure: str = MEAN_COL) -> DataFrame:
    """Compute `topic_trend` and `topic_count_trend` in a single pass over the detail rows."""
    return _build_trend(
        detail,
        TOPIC_DIMS,
        _selected_measure_point(TOPIC_DIMS, measure),
        build_count_point(),
    )


def group_trend(detail: DataFrame, measure: str = MEAN_COL) -> DataFrame:
    """Return one time series of `measure` per group, aggregated across the selected topics."""
    return _build_trend(
        detail, GROUP_DIMS, _selected_measure_point(GROUP_DIMS, measure)
    )


def group_topic_trend(detail: DataFrame, measure: str = MEAN_COL) -> DataFrame:
    """Return one time series of `measure` per group and topic, including combinations with no data."""
    return _build_trend(
        detail, GROUP_TOPIC_DIMS, _selected_measure_point(GROUP_TOPIC_DIMS, measure)
    )


_TREND_BUILDERS = {
    BY_TOPIC: topic_and_count_trend,
    BY_GROUP: group_trend,
    BY_TOPIC_AND_GROUP: group_topic_trend,
}


def trend_report(utterances: DataFrame, request: ReportRequest) -> DataFrame:
    """Return the time series for the requested measure and grouping, with nulls for missing quarters."""
    return _TREND_BUILDERS[request.grouping](
        build_detail_facts(utterances, request), request.measure
    )


def detail_and_trend(
    utterances: DataFrame, request: ReportRequest, for_display: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build `detail_report` and `trend_report` from a single, eager pass over the utterances table."""
    detail = materialize(build_detail_rows(utterances, request))
    return _sort_and_format_detail(detail, for_display), _TREND_BUILDERS[
        request.grouping
    ](detail, request.measure)


def whole_report(utterances: DataFrame, request: ReportRequest) -> DataFrame:
    """Union the display-formatted results of `detail_and_trend`, with `report_part` set to `detail` or `trend`.

    Detail rows come first. Each part keeps its sort order and has nulls in the columns specific to the other.
    """
    detail, trend = detail_and_trend(utterances, request, for_display=True)
    return detail.select(lit("detail").alias("report_part"), "*").unionByName(
        trend.withColumn("report_part", lit("trend")), allowMissingColumns=True
    )


def series_slice(
    utterances: DataFrame,
    request: ReportRequest,
    group: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Return the requested measure filtered by group, topic or both, over the full panel's quarter range."""
    panel = build_dense_panel(
        build_detail_facts(utterances, request).dropna(subset="group_name"),
        GROUP_TOPIC_DIMS,
    )
    return select_measure(slice_series(panel, group, topic), request.measure).orderBy(
        *GROUP_TOPIC_DIMS, PERIOD_COL
    )
