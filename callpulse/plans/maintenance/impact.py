"""Impact analysis of pending revisions on a report, for use when approving or announcing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, posexplode, when

from callpulse.functions.scores import nan_to_null
from callpulse.operators.dedup import best_tag
from callpulse.operators.detail import filter_qualifying_tags
from callpulse.operators.joins import join_lookup
from callpulse.operators.statistics import GROUP_TOPIC_DIMS
from callpulse.plans.maintenance.revisions import (
    POSITION_KEY,
    get_revised_keys,
    get_upserted_rows,
)
from callpulse.request import ReportRequest
from callpulse.schema import CALENDAR_COLUMNS, PASSAGE_KEY

_STATES = ("before", "after")
_TOLERANCE = 1e-9


def revision_impact(
    utterances: DataFrame, revisions: DataFrame, request: ReportRequest
) -> DataFrame:
    """Return the (quarter, group, topic) cells whose count or mean the revisions would change. Nothing is written.

    The labeled table is scanned once. Each tag is flagged as present before the revisions, after them or both, so
    a single aggregation selects each passage's best tag in both states.
    """
    revised_keys = get_revised_keys(revisions).withColumn("after", lit(False))
    current_tags = filter_qualifying_tags(
        utterances, request, keep_text=False
    ).withColumn("before", lit(True))
    upserted_tags = filter_qualifying_tags(
        get_upserted_rows(revisions), request, keep_text=False
    )
    flagged_tags = join_lookup(
        current_tags, revised_keys, POSITION_KEY, "left", skew_of=utterances
    )
    tags = flagged_tags.unionByName(upserted_tags, allowMissingColumns=True).fillna(
        True, subset="after"
    )

    best_tags = array(
        *(best_tag("group_name", among=state) for state in _STATES)
    ).alias("winners")
    scores = (
        when(col("state") == index, nan_to_null()).alias(state)
        for index, state in enumerate(_STATES)
    )
    grouping_cols = [*CALENDAR_COLUMNS, *GROUP_TOPIC_DIMS]
    return (
        tags.groupBy(*PASSAGE_KEY)
        .agg(best_tags)
        .select("*", posexplode("winners").alias("state", "winner"))
        .select("winner.*", col("winner.topic_label").alias("topics"), *scores)
        .dropna(subset=grouping_cols)
        .groupBy(*grouping_cols)
        .agg(
            count("before").alias("count_before"),
            count("after").alias("count_after"),
            avg("before").alias("mean_before"),
            avg("after").alias("mean_after"),
        )
        .withColumn("mean_change", col("mean_after") - col("mean_before"))
        .filter(
            (col("count_before") != col("count_after"))
            | (F.abs(nan_to_null("mean_change")) > _TOLERANCE)
        )
    )
