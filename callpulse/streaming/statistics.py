"""Incremental quarterly statistics, with retractions when a late duplicate moves a passage to another cell."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    greatest,
    inline,
    lit,
    log2,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from callpulse.functions.scores import finite_or_null, nan_to_null
from callpulse.operators.dedup import dedup_utterances, tag_ranking_window
from callpulse.operators.detail import filter_qualifying_tags
from callpulse.operators.statistics import GROUP_TOPIC_DIMS
from callpulse.request import ReportRequest
from callpulse.schema import (
    CALENDAR_COLUMNS,
    COUNT_COL,
    STDDEV_COL,
    MEAN_COL,
    PASSAGE_KEY,
)
from callpulse.sources.versioned import VersionedTable
from callpulse.sources.workspace import materialize
from callpulse.streaming.job import StreamJob
from callpulse.streaming.sinks import AppendTable

_CELL_KEY = (*CALENDAR_COLUMNS, *GROUP_TOPIC_DIMS)
_ENTERS, _LEAVES = 1, -1


class GroupTopicStats(StreamJob):
    """Maintains a request's statistics per (quarter, group, topic) cell, using only each micro-batch's deltas.

    The `moves` table is a changelog of passages inserted into a cell or retracted when a higher-ranked duplicate
    arrives. Each cell stores sums of score offsets from the nearest power of two (the anchor), separately per
    anchor. This lets scores be added and retracted without outliers or infinities corrupting the other sums.
    """

    def __init__(self, spark: SparkSession, output_dir: str, request: ReportRequest):
        super().__init__(spark, output_dir)
        self.request = request
        self.moves = AppendTable(spark, f"{output_dir}/moves", sorted_by="id")
        self.table = VersionedTable(spark, f"{output_dir}/table")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_qualifying_tags(stream_df, self.request, keep_text=False)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.version().mark == batch_id:
            return
        sums_df = _compute_anchored_deltas(
            self.moves.append(self._moves_of(batch_df), batch_id)
        )
        if self.table.exists():
            sums_df = sums_df.unionByName(
                self.table.read().select(*_CELL_KEY, inline("anchors"))
            )
        self.table.replace(_compute_statistics(sums_df), mark=batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("anchors")

    def _moves_of(self, batch_df: DataFrame) -> DataFrame:
        new_df = dedup_utterances(batch_df).withColumn("step", lit(_ENTERS))
        if not self.moves.exists():
            return new_df
        new_df = materialize(new_df)
        # A passage's top-ranked changelog row is the one currently aggregated, and it takes precedence in a tie.
        current_df = dedup_utterances(
            self.moves.find(new_df.select(*PASSAGE_KEY))
        ).withColumn("step", lit(_LEAVES))
        new_ranks_first = (
            first("step").over(tag_ranking_window(ties=["step"])) == _ENTERS
        )
        return (
            new_df.unionByName(current_df)
            .withColumn("moves", new_ranks_first)
            .filter("moves")
            .drop("moves")
        )


def _compute_anchored_deltas(changelog_df: DataFrame) -> DataFrame:
    """Compute each changelog row's signed contribution to its cell's sums. Unscored rows have a null anchor."""
    anchor = signum(nan_to_null()) * 2 ** rint(
        log2(greatest(F.abs(nan_to_null()), lit(1.0)))
    )
    sign = col("step")
    offset = zeroifnull(finite_or_null() - anchor)
    valid_df = changelog_df.withColumnRenamed("topic_label", "topics").dropna(
        subset=list(_CELL_KEY)
    )
    return valid_df.select(
        *_CELL_KEY,
        anchor.alias("anchor"),
        sign.alias("rows"),
        (sign * offset).alias("offsets"),
        (sign * offset * offset).alias("squares"),
    )


def _compute_statistics(sums_df: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and count of each non-empty cell, with per-anchor sums in `anchors`."""
    sum_cols = ("rows", "offsets", "squares")
    anchor, row_count, offset_sum, square_sum = (
        col(name) for name in ("anchor", *sum_cols)
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    count = F.sum(when(anchor.isNotNull(), row_count).otherwise(0))
    shift = anchor - col(MEAN_COL)
    sum_sq_dev = greatest(
        F.sum(square_sum + 2 * shift * offset_sum + row_count * shift * shift), lit(0.0)
    )
    return (
        sums_df.groupBy(*_CELL_KEY, "anchor")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .filter(row_count > 0)
        .withColumn(
            MEAN_COL,
            try_divide(
                F.sum(row_count * anchor + offset_sum).over(cell_window),
                count.over(cell_window),
            ),
        )
        .groupBy(*_CELL_KEY)
        .agg(
            first(MEAN_COL).alias(MEAN_COL),
            when(count > 1, sqrt(sum_sq_dev / (count - 1))).alias(STDDEV_COL),
            count.alias(COUNT_COL),
            collect_list(struct("anchor", *sum_cols)).alias("anchors"),
        )
    )
