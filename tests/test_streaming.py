"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from callpulse import ReportRequest
from callpulse.plans.standard import standard_request
from callpulse.schema import MEASURES, REVISIONS_SCHEMA, SAVED_REQUESTS_SCHEMA
from callpulse.sources.tables import read_table, read_utterances, get_table_path
from callpulse.sources.versioned import VersionedTable
from callpulse.streaming.alerts import StressAlerts
from callpulse.streaming.deliveries import DeliverySessions
from callpulse.streaming.loading import FeedIngest, RevisionUpsert
from callpulse.streaming.monitors import ArrivalMonitor, TickerList
from callpulse.streaming.reports import DetailReport, RequestReports
from callpulse.streaming.sinks import UpsertTable
from callpulse.streaming.statistics import GroupTopicStats
from tests.build import INF, make_arrow_table, write_stream_input, passage, table
from tests.compare import collect_sorted_tuples

BATCHES = 3
REQUEST = ReportRequest([("Tech", ["AAA"])], ["E", "M"], "2020 Q1", "2020 Q4")


def watched_companies(spark, data_dir):
    return read_table(spark, data_dir, "group_members")


# Query name -> (source table, job class, loaders for the job's static inputs).
STREAMS = {
    "stream_request_reports": ("saved_requests", RequestReports, [read_utterances]),
    "stream_delivery_sessions": ("utterances", DeliverySessions, []),
    "stream_group_topic_stats": ("utterances", GroupTopicStats, [standard_request]),
    "stream_revision_upsert": (
        "utterance_revisions",
        RevisionUpsert,
        [read_utterances],
    ),
    "stream_stress_alerts": ("utterances", StressAlerts, [watched_companies]),
    "stream_feed_ingest": ("feed_lines", FeedIngest, []),
    "stream_detail_report": ("utterances", DetailReport, [standard_request]),
    "stream_ticker_list": ("utterances", TickerList, []),
    "stream_arrival_monitor": ("utterances", ArrivalMonitor, []),
}


@pytest.fixture(scope="module")
def rough_runs(spark, awkward_dir, tmp_path_factory):
    """Run each stream with a failure injected after every new commit; return futures of (result, restart count)."""
    original_commit = VersionedTable.commit
    seen_commits = set()

    def commit_then_fail(self, parts, schema=None, mark=None):
        original_commit(self, parts, schema, mark)
        if (
            commit_key := (self.folder.root, frozenset(parts), mark)
        ) not in seen_commits:
            seen_commits.add(commit_key)
            raise RuntimeError("stopped on purpose")

    def run_with_restarts(name, work_dir):
        source_table, job_class, input_loaders = STREAMS[name]
        arrow_table = pq.read_table(get_table_path(awkward_dir, source_table))
        batch_size = math.ceil(arrow_table.num_rows / BATCHES)
        for i in range(BATCHES):
            write_stream_input(
                work_dir / "inbox",
                f"file{i}",
                arrow_table.slice(i * batch_size, batch_size),
            )
        static_inputs = [loader(spark, awkward_dir) for loader in input_loaders]
        for restarts in range(20):
            try:
                return (
                    job_class(spark, str(work_dir), *static_inputs).catch_up(
                        str(work_dir / "inbox"), files_per_batch=1
                    ),
                    restarts,
                )
            except Exception as error:
                if "stopped on purpose" not in str(error):
                    raise
        pytest.fail("the stream never caught up")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        return {
            name: pool.submit(run_with_restarts, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.fixture
def send(tmp_path):
    """Return a function that sends rows to a job as one micro-batch and returns the job's result."""

    def send_batch(job, *rows: dict):
        input_dir = tmp_path / "inbox"
        write_stream_input(
            input_dir,
            f"file{len(list(input_dir.glob('*')))}",
            make_arrow_table(list(rows), job.input_schema),
        )
        return job.catch_up(str(input_dir))

    return send_batch


def at(minutes: float) -> datetime:
    return datetime(2020, 2, 1) + timedelta(minutes=minutes)


def test_higher_priority_duplicate_retracts_passage_from_previous_aggregate(
    spark, tmp_path, send
):
    job = GroupTopicStats(spark, str(tmp_path), REQUEST)
    finite_fields = {"text": "calm", "score": 1.1}
    infinite_fields = {"text": "endless", "score": INF}
    first_df = send(
        job,
        passage(1, 5, **finite_fields),
        passage(2, 5, **finite_fields),
        passage(1, 6, **infinite_fields),
    )
    assert collect_sorted_tuples(first_df, "topics", MEASURES[0], "count") == [
        ("E", INF, 3)
    ]
    second_df = send(job, passage(1, 1, tags=[("M", 0.9)], **infinite_fields))
    assert collect_sorted_tuples(second_df, "topics", *MEASURES) == [
        ("E", 1.1, 0.0, 2),
        ("M", INF, None, 1),
    ]
    third_df = send(job, passage(1, 0, calendar_year=None, **infinite_fields))
    assert collect_sorted_tuples(third_df, "topics") == [("E",)]


def get_input_rows_by_stage(spark) -> dict[int, int]:
    """Return the number of rows read from files by each of the session's most recent stages."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        spark_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(200)
    )
    return {
        stages.apply(i).stageId(): stages.apply(i).inputRecords()
        for i in range(stages.size())
    }


@pytest.mark.parametrize(
    ("job", "arguments"),
    [(GroupTopicStats, [REQUEST]), (StressAlerts, [["AAA"]]), (DeliverySessions, [])],
)
def test_small_batch_does_not_scan_unaffected_history(
    spark, tmp_path, send, job, arguments
):
    def make_call_passage(call_id: int) -> dict:
        return passage(call_id, score=4.0, created_at=at(60 * call_id))

    job_instance = job(spark, str(tmp_path), *arguments)
    send(job_instance, *map(make_call_passage, range(20_000)))
    last_stage_id = max(get_input_rows_by_stage(spark))
    send(job_instance, make_call_passage(20_001), make_call_passage(20_002))
    assert (
        2
        <= sum(
            row_count
            for stage_id, row_count in get_input_rows_by_stage(spark).items()
            if stage_id > last_stage_id
        )
        < 200
    )


def test_late_row_merges_two_delivery_sessions(spark, tmp_path, send):
    job = DeliverySessions(spark, str(tmp_path))
    assert (
        send(
            job,
            *(
                passage(call_id, created_at=at(minutes))
                for call_id, minutes in [(1, 0), (2, 60), (2, 90.01)]
            ),
        ).count()
        == 3
    )
    merged_df = send(job, passage(1, created_at=at(30)))
    assert collect_sorted_tuples(merged_df) == [
        ("AAA", at(0), at(60), 3, 2),
        ("AAA", at(90.01), at(90.01), 1, 1),
    ]


def test_alert_fires_on_third_stressed_passage_and_updates_on_later_ones(
    spark, tmp_path, send
):
    def make_passage(sequence: int, minutes: int, score: float = 3.5) -> dict:
        return passage(sequence=sequence, score=score, created_at=at(minutes))

    job = StressAlerts(spark, str(tmp_path), ["AAA"])
    assert send(
        job,
        make_passage(1, 10),
        make_passage(2, 20),
        make_passage(2, 25),
        make_passage(3, 26, 3.4),
    ).isEmpty()
    assert collect_sorted_tuples(send(job, make_passage(4, 30))) == [
        (1, "AAA", at(30), 3, 3.5)
    ]
    assert collect_sorted_tuples(send(job, make_passage(5, 0, 6.0))) == [
        (1, "AAA", at(20), 4, 6.0)
    ]


def test_stale_upsert_does_not_restore_deleted_row(spark, tmp_path, send):
    def make_revision(revision_id: int, operation: str, minutes: int) -> dict:
        return dict(
            zip(REVISIONS_SCHEMA.names, (revision_id, operation, at(minutes))),
            **passage(1),
        )

    job = RevisionUpsert(
        spark, str(tmp_path), table(spark, [passage(1), passage(1), passage(2)])
    )
    assert collect_sorted_tuples(
        send(job, make_revision(1, "delete", 20), make_revision(3, "review", 30)), "id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        send(job, make_revision(2, "upsert", 10), make_revision(3, "review", 30)), "id"
    ) == [(2,)]
    assert collect_sorted_tuples(job.quarantine.read(), "revision_id") == [(3,)]


def test_reports_are_read_by_request_id_and_rejections_record_the_reason(
    spark, tmp_path, send
):
    def make_saved_request(request_id: int, measure: str) -> dict:
        groups = [{"name": "Tech", "tickers": ["AAA"]}]
        values = (
            request_id,
            at(0),
            groups,
            ["E"],
            2020,
            "Q1",
            2020,
            "Q4",
            None,
            measure,
            "Groups",
        )
        return dict(zip(SAVED_REQUESTS_SCHEMA.names, values))

    job = RequestReports(spark, str(tmp_path), table(spark, [passage(score=2.0)]))
    send(
        job,
        make_saved_request(1, "count"),
        make_saved_request(2, "median"),
        make_saved_request(3, None),
    )
    assert [
        value
        for _, value in collect_sorted_tuples(
            job.answer(3), "calendar_year_quarter", "value"
        )
    ] == [2.0, None, None, None]
    assert collect_sorted_tuples(job.refusals.read(), "request_id", "problem") == [
        (2, "bad_measure")
    ]


def test_supports_partitioned_input_directory(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table(spark, [passage(), passage(ticker="BBB")]).write.partitionBy(
        "ticker"
    ).parquet(input_dir)
    assert collect_sorted_tuples(
        TickerList(spark, str(tmp_path)).catch_up(input_dir), "ticker", "row_count"
    ) == [("AAA", 1), ("BBB", 1)]


def test_running_stream_output_is_readable_between_batches(spark, tmp_path):
    job = TickerList(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    write_stream_input(input_dir, "first", make_arrow_table([passage()]))
    query = job.start(job.arrivals(str(input_dir)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(job.read(), "ticker", "row_count") == [("AAA", 1)]
        write_stream_input(
            input_dir, "second", make_arrow_table([passage(), passage(ticker="BBB")])
        )
        query.processAllAvailable()
        assert collect_sorted_tuples(job.read(), "ticker", "row_count") == [
            ("AAA", 2),
            ("BBB", 1),
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("settled_rows", [3, 50_000])
def test_compaction_preserves_rows_and_limits_part_count(spark, tmp_path, settled_rows):
    sink = UpsertTable(spark, tmp_path, ["id"], fold_every=2)
    sink.seed(
        spark.range(0, settled_rows, numPartitions=1).selectExpr(
            "id", "'seed' AS value"
        )
    )
    batches = [
        [(0, "a", False), (1, None, True)],
        [(0, "b", False), (None, "c", False)],
        [(2, None, True)],
    ]
    batches += [[(2, "d", False)], [(None, "e", False)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            sink.upsert(
                spark.createDataFrame(rows, "id long, value string, gone boolean"),
                batch_id,
                deleted="gone",
            )
    assert collect_sorted_tuples(sink.read().filter("id IS NULL OR id < 3")) == [
        (None, "e"),
        (0, "b"),
        (2, "d"),
    ]
    assert sink.read().count() == settled_rows
    assert len(sink.storage.version().parts) <= 3
