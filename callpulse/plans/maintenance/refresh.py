"""Incremental refresh of stored quarterly statistics as revisions arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, when

from callpulse.functions.quarters import is_quarter_key
from callpulse.operators.detail import build_detail_facts
from callpulse.operators.joins import semi_join, anti_join
from callpulse.operators.selection import filter_quarter_range
from callpulse.operators.statistics import GROUP_TOPIC_DIMS, compute_quarterly_stats
from callpulse.plans.maintenance.ownership import (
    require_same_selection,
    compute_selection_fingerprint,
)
from callpulse.plans.maintenance.revisions import apply_revisions, is_valid_revision
from callpulse.request import ReportRequest
from callpulse.schema import PERIOD_COL, REVISIONS_SCHEMA, require_columns
from callpulse.sources.versioned import VersionedTable
from callpulse.sources.workspace import materialize, scratch_scope

MALFORMED_PARTITION = "irregular"


def _quarter_partition_key() -> Column:
    """Return the partition key, such as `2020Q1`. Malformed quarters share one key to bound the partition count."""
    return when(is_quarter_key(), replace(PERIOD_COL, lit(" "))).otherwise(
        MALFORMED_PARTITION
    )


def _write_quarter_partitions(
    facts: DataFrame,
    store: VersionedTable,
    fingerprint: str,
    partitions: list[str] | None = None,
) -> None:
    num_writers = facts.sparkSession.sparkContext.defaultParallelism
    stats = compute_quarterly_stats(facts, GROUP_TOPIC_DIMS).repartition(
        num_writers, _quarter_partition_key()
    )
    store.replace_parts(stats, _quarter_partition_key(), partitions, fingerprint)


def _get_revision_log(store: VersionedTable) -> VersionedTable:
    return VersionedTable(store.spark, store.folder.path("revisions"))


def _append_revision_log(revisions: DataFrame, store: VersionedTable) -> DataFrame:
    """Append new valid revisions and return the full log. `since` is the store version when a revision was logged."""
    require_columns(revisions, REVISIONS_SCHEMA.names, "the table of revisions")
    log = _get_revision_log(store)
    new_revisions = revisions.filter(is_valid_revision()).select(
        *REVISIONS_SCHEMA.names
    )
    if log.exists():
        new_revisions = anti_join(
            new_revisions, log.read().select("revision_id"), skewed=False
        )
    if not log.exists() or not new_revisions.isEmpty():
        log.append(
            str(log.version().number),
            new_revisions.withColumn("since", lit(store.version().number)),
        )
    return log.read()


def build_stats(
    utterances: DataFrame, request: ReportRequest, store: VersionedTable
) -> None:
    """Write the request's statistics by group and topic, partitioned by quarter, and reset the revision log."""
    log = _get_revision_log(store)
    if log.exists():
        log.commit({}, log.read().schema)
    _write_quarter_partitions(
        build_detail_facts(utterances, request),
        store,
        compute_selection_fingerprint(store.spark, request),
    )


def refresh_stats(
    utterances: DataFrame,
    revisions: DataFrame,
    request: ReportRequest,
    store: VersionedTable,
) -> list[str]:
    """Apply `revisions` to statistics built from `utterances`, and return the overwritten partitions.

    The store logs every valid revision it receives, so later calls may pass only new revisions or the full history.
    Raises `ValueError` if the store was built for a different request.

    Only quarters in which a newly revised call has or had rows are recomputed. This requires all rows of the calls
    in those quarters, because deduplication may keep a passage's copy from another quarter. Those calls are found
    from ids and quarters alone, and all other rows are filtered out at the scan. All partitions are replaced in a
    single commit.
    """

    def get_call_partitions(df: DataFrame) -> DataFrame:
        return filter_quarter_range(df, request.start, request.end).select(
            "id", _quarter_partition_key().alias("part")
        )

    def collect_partitions(call_ids: DataFrame) -> list[str]:
        return sorted(
            partition
            for partition, in semi_join(call_partitions, call_ids, skewed=False)
            .select("part")
            .distinct()
            .collect()
        )

    fingerprint = require_same_selection(store, request)
    all_revisions = _append_revision_log(revisions, store)
    pending_revisions = all_revisions.filter(col("since") == store.version().number)
    if pending_revisions.isEmpty():
        return []
    with scratch_scope():
        call_partitions = materialize(
            get_call_partitions(utterances)
            .union(get_call_partitions(all_revisions))
            .distinct()
        )
        stale_partitions = collect_partitions(pending_revisions.select("id"))
        call_ids = call_partitions.filter(col("part").isin(stale_partitions)).select(
            "id"
        )
        candidate_rows = utterances.filter(
            _quarter_partition_key().isin(collect_partitions(call_ids))
        )
        call_rows = semi_join(candidate_rows, call_ids)
        facts = build_detail_facts(
            apply_revisions(call_rows, semi_join(all_revisions, call_ids)), request
        )
        _write_quarter_partitions(
            facts.filter(_quarter_partition_key().isin(stale_partitions)),
            store,
            fingerprint,
            stale_partitions,
        )
    return stale_partitions
