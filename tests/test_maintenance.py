"""Test the output, crash recovery and idempotency of the maintenance jobs."""

import csv
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql.functions import lit, raise_error

from callpulse import (
    ReportRequest,
    SchemaError,
    detail_report,
    scan_utterances,
    trend_report,
)
from callpulse.plans.maintenance import backfill, load, publish, refresh
from callpulse.plans.maintenance.ingest import FeedStore
from callpulse.plans.maintenance.revisions import RevisedTable, with_tag_counts
from callpulse.plans.standard import standard_request
from callpulse.request import GROUPINGS
from callpulse.schema import (
    DETAIL_COLUMNS,
    MEAN_COL,
    PERIOD_COL,
    REVISIONS_SCHEMA,
    UTTERANCE_COLUMNS,
)
from callpulse.sources.tables import read_table, read_utterances
from callpulse.sources.versioned import VersionedTable
from tests.build import list_relative_paths, passage, table
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_tuples

REQUEST = ReportRequest([("Tech", ["AAA", "BBB"])], ["E", "M"], "2019 Q1", "2022 Q4")


class SimulatedCrash(BaseException):
    """Simulate process termination, bypassing any cleanup in `except Exception` handlers."""


@contextmanager
def stopped_at_commit(number: int):
    """Crash the enclosed job at commit `number` (1-based), leaving that commit's data written but uncommitted."""
    original_commit = VersionedTable.commit
    commit_counter = count(1)

    def commit_or_crash(*args, **kwargs):
        if next(commit_counter) == number:
            raise SimulatedCrash
        original_commit(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedTable, "commit", commit_or_crash)
        yield


def make_revision(number: int, change_kind: str, row: dict) -> dict:
    return {
        "revision_id": number,
        "change_kind": change_kind,
        "revised_at": datetime(2025, 1, 1),
        **row,
    }


def test_publish_writes_all_four_reports_and_is_idempotent(spark, tmp_path):
    utterances_df = table(
        spark,
        [passage(1), passage(2, ticker="BBB", period="2021 Q3", tags=[("M", 1.0)])],
    )
    report_paths = publish.publish_reports(utterances_df, REQUEST, tmp_path)
    assert_same_rows(
        spark.read.parquet(report_paths[publish.DETAIL_REPORT]),
        detail_report(utterances_df, REQUEST),
    )
    for name, grouping in zip(publish.TREND_REPORTS, GROUPINGS):
        expected_df = trend_report(utterances_df, replace(REQUEST, grouping=grouping))
        assert_same_rows(spark.read.parquet(report_paths[name]), expected_df)

    files = list_relative_paths(tmp_path)
    assert publish.publish_reports(utterances_df, REQUEST, tmp_path) == report_paths
    assert list_relative_paths(tmp_path) == files


def test_interrupted_publish_keeps_previous_version_and_completes_on_restart(
    spark, tmp_path
):
    def read_published_sums() -> list[float]:
        return [
            total
            for _, total in collect_sorted_tuples(
                publish.summarize_publication(spark, tmp_path),
                "output_name",
                "value_sum",
            )
        ]

    publish.publish_reports(table(spark, [passage(score=2.0)]), REQUEST, tmp_path)
    rescored_df = table(spark, [passage(score=5.0)])
    with stopped_at_commit(1):
        publish.publish_reports(rescored_df, REQUEST, tmp_path)
    assert read_published_sums() == [2.0, 2.0, 2.0, 3.0]
    publish.publish_reports(rescored_df, REQUEST, tmp_path)
    assert read_published_sums() == [5.0, 5.0, 5.0, 6.0]


def test_schema_mismatch_fails_before_writing(spark, tmp_path):
    utterances_df = table(spark, [passage()])
    with pytest.raises(SchemaError, match="lacks the columns: title"):
        publish.publish_reports(utterances_df.drop("title"), REQUEST, tmp_path)
    with pytest.raises(SchemaError, match="year is string, not int"):
        load.load_utterances(
            utterances_df.withColumn("year", lit("2020")), "never_loaded", tmp_path
        )
    assert list_relative_paths(tmp_path) == set()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("most_files", [3, 1000])
def test_export_preserves_row_order_across_files_sorted_by_name(
    spark, awkward_dir, tmp_path, monkeypatch, most_files
):
    monkeypatch.setattr(publish, "MOST_FILES_IN_ORDER", most_files)
    utterances_df = read_utterances(spark, awkward_dir)
    request = standard_request(spark, awkward_dir)
    publish.export_detail(utterances_df, request, str(tmp_path / "export"))
    files = sorted(tmp_path.glob("export/*.csv"))
    exported_rows = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as csv_file:
            reader = csv.DictReader(csv_file)
            assert tuple(reader.fieldnames) == DETAIL_COLUMNS
            exported_rows += [
                (row["id"], row["sequence"], row["text"]) for row in reader
            ]
    detail_rows = (
        detail_report(utterances_df, request).select("id", "sequence", "text").collect()
    )
    assert 1 < len(files) <= most_files
    assert exported_rows == [
        tuple("" if value is None else str(value) for value in row)
        for row in detail_rows
    ]


def test_feed_lines_load_exactly_once_across_overlaps_crashes_and_reruns(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "feed_lines")
    store = FeedStore(spark, tmp_path)
    store.load(lines_df.filter("line_id % 3 = 1"))
    with stopped_at_commit(2):
        store.load(lines_df)
    store.load(lines_df)
    files = list_relative_paths(tmp_path)
    store.load(lines_df)
    assert list_relative_paths(tmp_path) == files
    assert_same_rows(
        store.line_report(), run_reference_query("feed_ingest", awkward_dir)
    )
    assert tuple(store.accepted.read().columns[:16]) == UTTERANCE_COLUMNS
    assert (
        store.quarantine.read().select(*lines_df.columns).exceptAll(lines_df).isEmpty()
    )


def test_reload_overwrites_table_and_quarantine(spark, tmp_path):
    load.load_utterances(
        table(spark, [passage(period="2019 Q1"), passage(id=None)]),
        "loaded_twice",
        tmp_path,
    )
    rows = [passage(period="2020 Q2")] * 2 + [
        passage(7, ticker=None),
        passage(8, calendar_quarter="Q4"),
    ]
    load.load_utterances(table(spark, rows), "loaded_twice", tmp_path)

    assert [
        column.name
        for column in spark.catalog.listColumns("loaded_twice")
        if column.isPartition
    ] == [PERIOD_COL]
    stored_df = scan_utterances(spark, "loaded_twice").select(*UTTERANCE_COLUMNS)
    assert stored_df.collect() == table(spark, rows[:2]).collect()
    quarantined_df = load.quarantine(spark, tmp_path).read()
    assert collect_sorted_tuples(quarantined_df, "id", "text", "outcome") == [
        (7, "text 1", "no_ticker"),
        (8, "text 1", "bad_period"),
    ]


def test_crash_during_table_registration_keeps_previous_table(
    spark, tmp_path, monkeypatch
):
    def crash(_):
        raise SimulatedCrash

    load.load_utterances(table(spark, [passage(1)]), "default.loaded_once", tmp_path)
    monkeypatch.setattr(spark.catalog, "recoverPartitions", crash)
    with pytest.raises(SimulatedCrash):
        load.load_utterances(
            table(spark, [passage(2)]), "default.loaded_once", tmp_path
        )
    assert collect_sorted_tuples(spark.table("loaded_once"), "id") == [(1,)]


def test_load_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        load.load_utterances(table(spark, [passage()]), "managed", tmp_path)
    assert spark.table("managed").count() == 1


def test_revision_merge_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    utterances_df = read_utterances(spark, awkward_dir)
    revisions_df = read_table(spark, awkward_dir, "utterance_revisions")
    revised_table = RevisedTable(spark, tmp_path)
    revised_table.merge(utterances_df, revisions_df.limit(0))
    with stopped_at_commit(2):
        revised_table.merge(revised_table.merged.read(), revisions_df)
    assert revised_table.merged.read().count() == utterances_df.count()
    for _ in range(2):
        revised_table.merge(revised_table.merged.read(), revisions_df)
        assert_same_rows(
            with_tag_counts(revised_table.merged.read()),
            run_reference_query("utterance_upsert", awkward_dir),
        )
    valid_condition = "id IS NOT NULL AND change_kind IN ('upsert', 'delete')"
    invalid_df = revisions_df.subtract(revisions_df.filter(valid_condition))
    assert collect_sorted_tuples(
        revised_table.quarantine.read(), "revision_id"
    ) == collect_sorted_tuples(invalid_df, "revision_id")


def test_refresh_rewrites_only_partitions_of_revised_calls(spark, tmp_path):
    rows = [
        passage(1, period="2019 Q1"),
        passage(2, period="2020 Q1", score=2.0),
        passage(3, 1, period="2021 Q1", text="twice", score=3.0),
        passage(3, 2, period="2021 Q2", text="twice", score=3.0, tags=[("M", 0.9)]),
        passage(4, 1, period="2022 Q1", text="twice", score=4.0),
        passage(4, 2, period="2021 Q2", text="twice", score=4.0),
    ]
    moved_row = passage(2, period="2020 Q3", score=2.5)
    deleted_key = {"id": 3, "sequence": 1}
    revisions_df = table(
        spark,
        [
            make_revision(1, "upsert", moved_row),
            make_revision(2, "delete", deleted_key),
        ],
        REVISIONS_SCHEMA,
    )
    utterances_df = table(spark, rows)
    store = VersionedTable(spark, tmp_path)
    refresh.build_stats(utterances_df, REQUEST, store)
    initial_partitions = store.version().parts
    with stopped_at_commit(1):
        refresh.refresh_stats(utterances_df, revisions_df, REQUEST, store)
    assert store.version().parts == initial_partitions

    for rewritten_partitions in (["2020Q1", "2020Q3", "2021Q1", "2021Q2"], []):
        assert (
            refresh.refresh_stats(utterances_df, revisions_df, REQUEST, store)
            == rewritten_partitions
        )
        assert collect_sorted_tuples(store.read(), PERIOD_COL, "topics", MEAN_COL) == [
            ("2019 Q1", "E", 1.0),
            ("2020 Q3", "E", 2.5),
            ("2021 Q2", "M", 3.0),
            ("2022 Q1", "E", 4.0),
        ]
    assert dict(store.version().parts.items() & initial_partitions.items()).keys() == {
        "2019Q1",
        "2022Q1",
    }


def test_revision_batches_accumulate_despite_interrupted_refresh(spark, tmp_path):
    def apply_revision(number: int, change_kind: str, row: dict) -> list[tuple]:
        refresh.refresh_stats(
            utterances_df,
            table(spark, [make_revision(number, change_kind, row)], REVISIONS_SCHEMA),
            REQUEST,
            store,
        )
        return collect_sorted_tuples(store.read(), PERIOD_COL, "count")

    rows = [passage(1, 1), passage(1, 2), passage(1, 3), passage(2, period="2019 Q1")]
    utterances_df = table(spark, rows)
    store = VersionedTable(spark, tmp_path)
    refresh.build_stats(utterances_df, REQUEST, store)
    moved_row = passage(1, 1, period="2021 Q1")
    assert apply_revision(1, "upsert", moved_row) == [
        ("2019 Q1", 1),
        ("2020 Q1", 2),
        ("2021 Q1", 1),
    ]
    with stopped_at_commit(2):
        apply_revision(2, "delete", {"id": 2, "sequence": 1})
    assert apply_revision(3, "delete", {"id": 1, "sequence": 2}) == [
        ("2020 Q1", 1),
        ("2021 Q1", 1),
    ]
    assert apply_revision(4, "delete", {"id": 1, "sequence": 1}) == [("2020 Q1", 1)]


@pytest.mark.parametrize(
    "other", [{"topics": ["E"]}, {"groups": [("Tech", ["AAA"])]}, {"threshold": 0.5}]
)
def test_backfill_rejects_store_built_for_different_request(spark, tmp_path, other):
    utterances_df = table(spark, [passage()])
    store = VersionedTable(spark, tmp_path)
    backfill.backfill_company_topics(utterances_df, REQUEST, store)
    assert (
        backfill.backfill_company_topics(
            utterances_df, replace(REQUEST, topics=["M", "E"]), store
        )
        == []
    )
    with pytest.raises(ValueError, match="another request"):
        backfill.backfill_company_topics(
            utterances_df, replace(REQUEST, **other), store
        )


def test_resumed_backfill_skips_completed_years_and_supports_regrouping(
    spark, tmp_path
):
    rows = [
        passage(1, 1, period="2019 Q4", text="twice", score=2.0),
        passage(1, 2, period="2020 Q1", text="twice", score=2.0),
        passage(2, period="2020 Q1", score=3.0),
        passage(3, ticker="BBB", period="2021 Q1", score=None),
    ]
    utterances_df = table(spark, rows)
    store = VersionedTable(spark, tmp_path)
    with stopped_at_commit(3):
        backfill.backfill_company_topics(utterances_df, REQUEST, store)
    assert list(store.version().parts) == ["2019"]
    unreadable_df = utterances_df.filter(raise_error("read again").isNull())
    assert backfill.backfill_company_topics(unreadable_df, REQUEST, store) == [
        "2020",
        "2021",
    ]
    assert backfill.backfill_company_topics(utterances_df, REQUEST, store) == []
    assert collect_sorted_tuples(store.read(), *backfill.ADDITIVE_COLUMNS) == [
        ("AAA", "E", "2019 Q4", 1, 1, 2.0, 4.0),
        ("AAA", "E", "2020 Q1", 1, 1, 3.0, 9.0),
        ("BBB", "E", "2021 Q1", 1, 0, 0.0, 0.0),
    ]
    regrouped_df = backfill.regroup_summary(store.read(), [("New", ["BBB"])])
    assert collect_sorted_tuples(regrouped_df) == [
        ("New", "E", "2021 Q1", None, None, 0)
    ]
