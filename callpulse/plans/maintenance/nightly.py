"""Nightly job: ingest the feed, apply revisions, and atomically publish the new labeled table and its panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from callpulse.operators.detail import build_detail_facts
from callpulse.operators.joins import semi_join, anti_join
from callpulse.operators.panel import build_dense_panel
from callpulse.operators.selection import add_membership_flag
from callpulse.operators.statistics import GROUP_TOPIC_DIMS
from callpulse.plans.maintenance.ingest import split_lines
from callpulse.plans.maintenance.ownership import compute_selection_fingerprint
from callpulse.plans.maintenance.publish import get_published_paths, write_with_checksum
from callpulse.plans.maintenance.revisions import (
    apply_revisions,
    get_revised_keys,
    get_invalid_revisions,
)
from callpulse.request import ReportRequest
from callpulse.schema import (
    STDDEV_COL,
    FEED_LINES_SCHEMA,
    MEAN_COL,
    UTTERANCE_COLUMNS,
    require_columns,
)
from callpulse.sources.files import Folder
from callpulse.sources.versioned import VersionedTable
from callpulse.sources.workspace import materialize, scratch_scope

UTTERANCES_OUTPUT = "utterances"
PANEL_OUTPUT = "panel"
QUARANTINED_LINES = "quarantined_lines"
QUARANTINED_REVISIONS = "quarantined_revisions"
OUTPUTS = (UTTERANCES_OUTPUT, PANEL_OUTPUT, QUARANTINED_LINES, QUARANTINED_REVISIONS)


def _find_new_call_ids(
    utterances: DataFrame, accepted: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return ingested or revised ids not in `utterances`, which is not shuffled unless very many ids arrive."""
    incoming_ids = materialize(
        accepted.select("id").union(get_revised_keys(revisions).select("id")).distinct()
    )
    return materialize(
        anti_join(
            incoming_ids, semi_join(utterances.select("id"), incoming_ids), skewed=False
        )
    )


def _build_panel(
    utterances: DataFrame, new_call_ids: DataFrame, request: ReportRequest
) -> DataFrame:
    facts = add_membership_flag(
        build_detail_facts(utterances, request), "id", new_call_ids, "is_new"
    )
    return build_dense_panel(
        facts,
        GROUP_TOPIC_DIMS,
        new_call_count=count_distinct(when(col("is_new"), col("id"))),
    )


def _write_outputs(
    utterances: DataFrame,
    lines: DataFrame,
    revisions: DataFrame,
    request: ReportRequest,
    folder: Folder,
) -> str:
    """Write the `OUTPUTS` and return a deterministic fingerprint of their content."""
    spark = utterances.sparkSession
    accepted, rejected = split_lines(lines.select(*FEED_LINES_SCHEMA.names).distinct())
    combined = utterances.select(*UTTERANCE_COLUMNS).unionByName(
        accepted.select(*UTTERANCE_COLUMNS)
    )
    merged = apply_revisions(combined, revisions).select(*UTTERANCE_COLUMNS)
    tables = {
        UTTERANCES_OUTPUT: merged,
        QUARANTINED_LINES: rejected,
        QUARANTINED_REVISIONS: get_invalid_revisions(revisions),
    }
    checksums = [
        write_with_checksum(df, folder.path(name)) for name, df in tables.items()
    ]

    written = spark.read.schema(merged.schema).parquet(folder.path(UTTERANCES_OUTPUT))
    panel = _build_panel(
        written, _find_new_call_ids(utterances, accepted, revisions), request
    )
    # Mean and stddev are determined by the table and selection, but their floating-point error depends on row order.
    checksums.append(
        write_with_checksum(
            panel, folder.path(PANEL_OUTPUT), ignoring=(MEAN_COL, STDDEV_COL)
        )
    )
    return f"{compute_selection_fingerprint(spark, request)}, contents {' '.join(checksums)}"


def run_nightly(
    utterances: DataFrame,
    lines: DataFrame,
    revisions: DataFrame,
    request: ReportRequest,
    output: str,
) -> dict[str, DataFrame]:
    """Append accepted lines to the labeled table, apply the revisions to the result, and publish it with its panel.

    The panel is the request's dense panel by group and topic. Its `new_call_count` counts the calls in each cell
    that were not in `utterances`. Rejected lines and invalid revisions go to separate quarantine tables.

    All four `OUTPUTS` are committed atomically under `output` and returned via `read_nightly_outputs`. The inputs
    are not modified, so an interrupted run can be retried. If the outputs match the published version, nothing is
    committed. To continue from a previous run's table, pass only the lines received since that run.
    """
    require_columns(utterances, UTTERANCE_COLUMNS)
    require_columns(lines, FEED_LINES_SCHEMA.names, "the feed")
    publication = VersionedTable(utterances.sparkSession, output)
    current_version = publication.version()
    staging = publication.draft()
    try:
        with scratch_scope():
            fingerprint = _write_outputs(utterances, lines, revisions, request, staging)
    except Exception:
        staging.discard()
        raise
    if fingerprint == current_version.mark:
        staging.discard()
    else:
        publication.commit(
            {name: f"{staging.name}/{name}" for name in OUTPUTS}, mark=fingerprint
        )
    return read_nightly_outputs(utterances.sparkSession, output)


def read_nightly_outputs(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the `OUTPUTS` of the latest completed run by name, or an empty dict if no run has completed."""
    return {
        name: spark.read.parquet(path)
        for name, path in get_published_paths(spark, output).items()
    }
