"""Dense panels: one row per series and quarter, with nulls for missing observations.

`panel_keys` names the columns that identify independent panels, such as the request in a batch of requests.

The first dimension stays distributed and may have any cardinality. The other dimensions and the quarters are
exploded from arrays, so their cardinality must be bounded, as it is for selected topics and the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    map_from_entries,
    raise_error,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from callpulse.functions.quarters import is_quarter_key, quarter_keys_for_years
from callpulse.functions.scores import score_stats
from callpulse.operators.joins import (
    cross_join_totals,
    join_lookup,
    get_shuffle_partitions,
)
from callpulse.schema import CALENDAR_COLUMNS, MEASURES, PERIOD_COL
from callpulse.sources.workspace import materialize


def get_year_bounds(stats: DataFrame, panel_keys: Sequence[str] = ()) -> DataFrame:
    """Return the minimum and maximum `calendar_year` as `first_year` and `last_year`."""
    year = col("calendar_year").cast("int")
    return stats.groupBy(*panel_keys).agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year")
    )


def build_quarter_spine(stats: DataFrame, panel_keys: Sequence[str] = ()) -> DataFrame:
    """Return all four quarters of every year within `get_year_bounds`, or no rows for empty input."""
    quarters = quarter_keys_for_years("first_year", "last_year")
    return get_year_bounds(stats, panel_keys).select(
        *panel_keys, explode(quarters).alias(PERIOD_COL)
    )


def _dimension_value_aggs(dims: Sequence[str]) -> list[Column]:
    """Return aggregates that collect the distinct values, including null, of each dimension after the first."""
    return [collect_set(struct(dim)).alias(f"_all_{dim}") for dim in dims[1:]]


def _join_axes(
    df: DataFrame,
    axes: DataFrame,
    panel_keys: Sequence[str],
    axes_bytes: int | None = None,
) -> DataFrame:
    """Join each row to `axes`, which has one row per panel."""
    if panel_keys:
        return join_lookup(df, axes, panel_keys, skewed=False, lookup_bytes=axes_bytes)
    return cross_join_totals(df, axes)


def _join_spine_and_dimension_values(
    df: DataFrame,
    stats: DataFrame,
    spine: DataFrame,
    dims: Sequence[str],
    panel_keys: Sequence[str],
) -> DataFrame:
    """Add the `_quarters` array from `spine` and the `_dimension_value_aggs` arrays from `stats`."""
    df = _join_axes(
        df,
        spine.groupBy(*panel_keys).agg(collect_set(PERIOD_COL).alias("_quarters")),
        panel_keys,
    )
    return (
        _join_axes(
            df, stats.groupBy(*panel_keys).agg(*_dimension_value_aggs(dims)), panel_keys
        )
        if dims[1:]
        else df
    )


def _explode_dimension_values(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Explode each row into every combination of the values in its `_dimension_value_aggs` arrays."""
    for dim in dims[1:]:
        df = df.select("*", inline(f"_all_{dim}"))
    return df


def build_dimension_grid(
    stats: DataFrame,
    dims: Sequence[str],
    spine: DataFrame,
    panel_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the Cartesian product of each dimension's observed values and the quarters of `spine`."""
    with_axes = _join_spine_and_dimension_values(
        stats.select(*panel_keys, dims[0]).distinct(), stats, spine, dims, panel_keys
    )
    return _explode_dimension_values(with_axes, dims).select(
        *panel_keys, *dims, explode("_quarters").alias(PERIOD_COL)
    )


def _collect_cells(value_cols: Sequence[str]) -> Column:
    """Collect a series' cells into an array. Malformed quarters match no spine, so skipping them keeps it bounded."""
    return collect_list(when(is_quarter_key(), struct(PERIOD_COL, *value_cols))).alias(
        "_cells"
    )


def _group_by_first_dimension(
    series: DataFrame, dims: Sequence[str], panel_keys: Sequence[str]
) -> DataFrame:
    """Return one row per value of the first dimension. `_cells` becomes a map keyed by any other dimensions."""
    if not dims[1:]:
        return series
    entries = collect_list(struct(struct(*dims[1:]), "_cells"))
    return series.groupBy(*panel_keys, dims[0]).agg(
        map_from_entries(entries).alias("_cells")
    )


def _explode_to_dense_rows(
    df: DataFrame,
    dims: Sequence[str],
    panel_keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Explode the output of `_group_by_first_dimension`, already joined to its axes, into one row per panel cell."""
    keys = [*panel_keys, *dims]
    series = _explode_dimension_values(df, dims)
    cells = (
        coalesce(try_element_at("_cells", struct(*dims[1:])), array())
        if dims[1:]
        else col("_cells")
    )
    cells_in_spine = F.filter(
        cells, lambda cell: array_contains("_quarters", cell[PERIOD_COL])
    )

    def empty_cell(quarter: Column) -> Column:
        return struct(
            quarter.alias(PERIOD_COL), *(lit(None).alias(name) for name in value_cols)
        )

    observed = col("_cells")[PERIOD_COL]
    filled = concat(
        "_cells", transform(array_except("_quarters", observed), empty_cell)
    )
    duplicate_error = concat(
        lit("several rows for the panel cell of a quarter in "), to_json(struct(*keys))
    )
    validated = when(
        size(array_distinct(observed)) < size(observed), raise_error(duplicate_error)
    ).otherwise(filled)
    return series.withColumn("_cells", cells_in_spine).select(*keys, inline(validated))


def fill_quarter_gaps(
    stats: DataFrame,
    spine: DataFrame,
    dims: Sequence[str],
    panel_keys: Sequence[str] = (),
) -> DataFrame:
    """Align `stats` to the grid of `build_dimension_grid`. Added cells are null in all non-key columns, even counts.

    Rows outside the spine are dropped. Duplicate rows for a cell fail the job, since the cell's value is ambiguous.
    Only observed cells are shuffled; gaps are filled per series afterwards.
    """
    value_cols = [
        name for name in stats.columns if name not in (*panel_keys, *dims, PERIOD_COL)
    ]
    grouped = _group_by_first_dimension(
        stats.groupBy(*panel_keys, *dims).agg(_collect_cells(value_cols)),
        dims,
        panel_keys,
    )
    return _explode_to_dense_rows(
        _join_spine_and_dimension_values(grouped, stats, spine, dims, panel_keys),
        dims,
        panel_keys,
        value_cols,
    )


def build_dense_panel(
    detail: DataFrame,
    dims: Sequence[str],
    panel_keys: Sequence[str] = (),
    axes_bytes: int | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the three measures for every combination of `dims` and quarter, over the full years `detail` spans.

    Rows with a null in any of the three calendar columns are dropped; the rest are grouped by their quarter key.
    `detail` is scanned once, eagerly. The materialized cells are then read once for all axes and once for the series.
    With `panel_keys`, `axes_bytes` bounds the size of all panels' keys and other dimensions for the broadcast check.
    Any `extra_aggs` become columns after the measures and are likewise null in the gaps.
    """
    year = col("calendar_year").cast("int")
    year_aggs = F.min(year).alias("first_year"), F.max(year).alias("last_year")
    value_cols = [*MEASURES, *extra_aggs]
    aggregates = [
        *score_stats(),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    ]
    cells = materialize(
        detail.dropna(subset=list(CALENDAR_COLUMNS))
        .groupBy(*panel_keys, *dims, PERIOD_COL)
        .agg(*aggregates, *year_aggs)
    )
    year_bounds = F.min("first_year").alias("first_year"), F.max("last_year").alias(
        "last_year"
    )
    axes = cells.groupBy(*panel_keys).agg(*year_bounds, *_dimension_value_aggs(dims))
    # Fix the partition count: AQE would coalesce by input size, which is far smaller than the dense output.
    series = (
        cells.repartition(get_shuffle_partitions(cells), *panel_keys, dims[0])
        .groupBy(*panel_keys, *dims)
        .agg(_collect_cells(value_cols))
    )
    with_axes = _join_axes(
        _group_by_first_dimension(series, dims, panel_keys),
        axes,
        panel_keys,
        axes_bytes,
    )
    return _explode_to_dense_rows(
        with_axes.withColumn(
            "_quarters", quarter_keys_for_years("first_year", "last_year")
        ),
        dims,
        panel_keys,
        value_cols,
    )
