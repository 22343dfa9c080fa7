"""Chart-ready series in long format: one row per point, with the series name, measure tag and value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, concat_ws, explode, lit, struct

from callpulse.request import MEASURE_TAGS, get_measure_tag
from callpulse.schema import COUNT_COL, MEASURES, PERIOD_COL


def slice_series(
    panel: DataFrame, group: str | None = None, topic: str | None = None
) -> DataFrame:
    """Filter a dense panel to one group, one topic or one group-topic pair, keeping the gap rows."""
    if group is not None:
        panel = panel.filter(col("group_name") == group)
    if topic is not None:
        panel = panel.filter(col("topics") == topic)
    return panel


def select_measure(panel: DataFrame, measure: str) -> DataFrame:
    """Replace the three measure columns with `measure`, the selected measure's tag, and its `value`."""
    tag = lit(get_measure_tag(measure))
    return panel.withColumns(
        {"measure": tag, "value": col(measure).cast("double")}
    ).drop(*MEASURES)


def _point(series_name: Column, tag: Column, value: Column) -> Column:
    return struct(
        series_name.alias("series"),
        tag.alias("measure"),
        value.cast("double").alias("value"),
    )


def build_measure_point(dims: Sequence[str], tag: Column, value: Column) -> Column:
    """Build a cell's point in the series `<group> - <tag>`, `<topic> Score <tag>` or `<group> - <topic> Score <tag>`.

    Missing or null dimensions are omitted from the series name.
    """
    separators = {"group_name": " - ", "topics": " Score "}
    prefixes = [concat(dim, lit(separators[dim])) for dim in dims]
    return _point(concat_ws("", *prefixes, tag), tag, value)


def build_count_point() -> Column:
    """Build a cell's point in the series `<topic> Count`."""
    return _point(
        concat("topics", lit(" Count")), lit(MEASURE_TAGS[COUNT_COL]), col(COUNT_COL)
    )


def unpivot_to_series(
    panel: DataFrame, keys: Sequence[str], *points: Column
) -> DataFrame:
    """Unpivot `panel` into one row per cell and non-null point."""
    return (
        panel.select(*keys, PERIOD_COL, explode(array(*points)).alias("_point"))
        .filter(col("_point").isNotNull())
        .select(*keys, "_point.series", PERIOD_COL, "_point.measure", "_point.value")
    )
