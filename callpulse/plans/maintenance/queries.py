"""Named queries for the load, revision, aggregation and publishing jobs.

Jobs that write data return what they stored. They write under `output`, which defaults to a new folder under
`spark.checkpoint.dir`.
"""

import zlib

from pyspark.sql import DataFrame, SparkSession

from callpulse.plans.companies.classification import build_sector_listings
from callpulse.plans.maintenance import (
    backfill,
    impact,
    load,
    nightly,
    publish,
    refresh,
)
from callpulse.plans.maintenance.ingest import FeedStore
from callpulse.plans.maintenance.revisions import RevisedTable, with_tag_counts
from callpulse.plans.standard import build_standard_facts, standard_request
from callpulse.sources.tables import read_table, read_utterances
from callpulse.sources.versioned import VersionedTable
from callpulse.sources.workspace import make_scratch_path


def report_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the standard detail table and its three trend reports, and summarize the four outputs.

    The commit is atomic, so readers always see all four outputs from the same run. Republishing unchanged input
    is a no-op.
    """
    output = output or make_scratch_path(spark, "publication")
    publish.publish_reports(
        read_utterances(spark, data_dir), standard_request(spark, data_dir), output
    )
    return publish.summarize_publication(spark, output)


def detail_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the standard detail table as CSV, and read the files back.

    The files are meant for spreadsheets; the round trip shows that no values are lost. `output` must not exist yet.
    """
    output = output or make_scratch_path(spark, "export")
    return publish.export_detail(
        read_utterances(spark, data_dir), standard_request(spark, data_dir), output
    )


def feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the JSON lines feed, quarantine invalid lines, and return each line's status.

    Invalid lines do not fail the job and can be inspected later. Redelivered lines are skipped.
    """
    store = FeedStore(spark, output or make_scratch_path(spark, "feed"))
    store.load(read_table(spark, data_dir, "feed_lines"))
    return store.line_report()


def utterance_table_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load valid passages into a catalog table partitioned by quarter, and count loaded and quarantined rows.

    Partition pruning lets reports read only the quarters they need. Rows without a key, a ticker or a valid
    quarter are quarantined unchanged.
    """
    output = output or make_scratch_path(spark, "load")
    # By default each data folder gets its own table, which the next load of that folder replaces.
    table = table or f"utterances_{zlib.crc32(str(data_dir).encode()):08x}"
    load.load_utterances(read_utterances(spark, data_dir), table, output)
    return load.summarize_load(spark, table, output)


def utterance_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the revisions into a copy of the labeled table, and return that copy.

    The latest revision for each (`id`, `sequence`) key replaces or deletes its rows, and is recorded in `revision_id`.
    """
    table = RevisedTable(spark, output or make_scratch_path(spark, "revised"))
    table.merge(
        read_utterances(spark, data_dir),
        read_table(spark, data_dir, "utterance_revisions"),
    )
    return with_tag_counts(table.merged.read())


def feed_to_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed lines and revisions into a copy of the labeled table, and publish its dense panel.

    This is the nightly job. Readers see the table and panel from the same run, and `new_call_count` shows which
    cells include calls that were not previously in the table.
    """
    output = output or make_scratch_path(spark, "nightly")
    utterances = read_utterances(spark, data_dir)
    request = standard_request(spark, data_dir)
    lines, revisions = (
        read_table(spark, data_dir, name)
        for name in ("feed_lines", "utterance_revisions")
    )
    return nightly.run_nightly(utterances, lines, revisions, request, output)[
        nightly.PANEL_OUTPUT
    ]


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures in the standard report that the pending revisions would change.

    Run this before merging to see which published figures will need to be restated.
    """
    utterances = read_utterances(spark, data_dir)
    revisions = read_table(spark, data_dir, "utterance_revisions")
    return impact.revision_impact(
        utterances, revisions, standard_request(spark, data_dir)
    )


def stats_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the standard statistics if they are missing, then overwrite the quarters affected by revisions.

    Revisions mostly affect recent calls, so older partitions are left as is. The result matches a full rebuild.
    """
    utterances = read_utterances(spark, data_dir)
    request = standard_request(spark, data_dir)
    store = VersionedTable(spark, output or make_scratch_path(spark, "statistics"))
    if not store.exists():
        refresh.build_stats(utterances, request, store)
    refresh.refresh_stats(
        utterances, read_table(spark, data_dir, "utterance_revisions"), request, store
    )
    return store.read()


def company_topic_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the additive summary by company, topic and quarter, one year at a time.

    Its rows can be rolled up to any group of companies, as in `regrouped_stats`. An interrupted run resumes with
    the unfinished years.
    """
    store = VersionedTable(spark, output or make_scratch_path(spark, "company-topics"))
    backfill.backfill_company_topics(
        read_utterances(spark, data_dir), standard_request(spark, data_dir), store
    )
    return store.read().select(*backfill.ADDITIVE_COLUMNS)


def regrouped_stats(
    spark: SparkSession, data_dir: str, summary: str | None = None
) -> DataFrame:
    """Return the standard statistics regrouped by each company's latest sector, from a backfilled `summary` if given.

    Unlike `sector_trend`, this attributes a company's entire history to its current sector.
    """
    if summary:
        sums = VersionedTable(spark, summary).read()
    else:
        sums = backfill.compute_company_topic_sums(
            build_standard_facts(spark, data_dir)
        )
    return backfill.regroup_summary(
        sums, build_sector_listings(read_table(spark, data_dir, "companies"))
    )
