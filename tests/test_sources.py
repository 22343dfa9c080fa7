"""Tests for feed decoding, CSV I/O, versioned tables and the shared checkpoint directory."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from callpulse.sources import workspace
from callpulse.sources.csv_files import read_csv, write_csv
from callpulse.sources.feed import decode_lines
from callpulse.sources.files import Folder
from callpulse.sources.versioned import VersionedTable
from tests.build import INF, NAN
from tests.compare import assert_same_rows, collect_sorted_tuples

# Synthetic feed lines; most are intentionally invalid.
KEY = '"id": 1, "sequence": 2'
LINES = {
    "blank": [None, "", "   "],
    "malformed": [
        "try again later",
        "\t",
        "null",
        "17",
        f"{{{KEY}",
        f"[{{{KEY}}}]",
        f"{{{KEY}}} and more",
        f"{{{KEY}}},{{{KEY}}}",
        f"{{{KEY}}},null]}} junk",
        f'{{{KEY}}},null],"more":[1',
        f'{{}}],"records":[{{{KEY}}}',
        rf'{{{KEY}, "fs_stress_score": "\u004eaN"}}',
        rf'{{{KEY}, "topics": [{{"score": "Infinit\u0079"}}]}}',
        "{'id': 1, 'sequence': 2}",
        '{"id": "one", "sequence": 2}',
        '{"id": 1.5, "sequence": 2}',
        '{"year": "soon"}',
        f'{{{KEY}, "fs_stress_score": "NaN"}}',
        f'{{{KEY}, "fs_stress_score": true}}',
        f'{{{KEY}, "date": "2023-02-30"}}',
        f'{{{KEY}, "date": "2023"}}',
        f'{{{KEY}, "date": 19000}}',
        f'{{{KEY}, "created_at": "2023-01-01T25:00:00"}}',
        f'{{{KEY}, "topics": "none"}}',
        f'{{{KEY}, "topics": {{"label": "E"}}}}',
        f'{{{KEY}, "topics": [{{"label": "E", "score": "high"}}]}}',
    ],
    "no_key": [
        "{}",
        '{"id": 1}',
        '{"id": null, "sequence": 2}',
        '{"ID": 1, "sequence": 2}',
    ],
    "accepted": [
        f" {{{KEY}}} ",
        f'{{"audio": {{"id": "x"}}, "text": "NaN", "topics": [null], "date": null, {KEY}}}',
    ],
}


def test_decode_lines_assigns_expected_status(spark):
    rows = [(status, line) for status, lines in LINES.items() for line in lines]
    decoded_rows = decode_lines(
        spark.createDataFrame(rows, "expected string, payload string")
    ).collect()
    assert [(row.status, row.payload) for row in decoded_rows] == rows
    assert all((row.id == 1) == (row.status == "accepted") for row in decoded_rows)


def test_accepted_values_are_decoded_without_trimming(spark):
    fields = r'"text": " café\n📈 ", "date": "2024-02-29", "created_at": "2024-03-01T02:03:04.000005"'
    row = decode_lines(
        spark.createDataFrame([(f"{{{KEY}, {fields}}}",)], "payload string")
    ).first()
    assert (row.text, row.date, row.created_at) == (
        " café\n📈 ",
        date(2024, 2, 29),
        datetime(2024, 3, 1, 2, 3, 4, 5),
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b,"c',
        "\\",
        '\\"',
        "a\r\nb\rc\nd\n",
        "\r",
        "#",
        "null",
        "\ufeff市场 📈",
    ]
    texts += ["a\x00b", "\t", "long, " * 20_000]
    scores = [None, NAN, INF, -INF, 0.1 + 0.2, 5e-324]
    timestamps = [None, datetime(2024, 3, 31, 2, 30, 0, 1), datetime(1, 1, 1)]
    rows = [
        (text, i, scores[i % 6], timestamps[i % 3], text)
        for i, text in enumerate(texts)
    ]
    source_df = spark.createDataFrame(
        rows, "first string, number int, score double, at timestamp_ntz, last string"
    )
    write_csv(source_df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), source_df.schema), source_df
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).select(
                when(col("id") < 99, 1).otherwise(raise_error("disk full"))
            )
        )
    assert VersionedTable(spark, tmp_path).read().count() == 3

    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    assert any(
        snapshot_df.inputFiles()[0].count(folder) for folder in table.unused_folders()
    )
    assert not any(
        table.read().inputFiles()[0].count(folder) for folder in table.unused_folders()
    )


def test_in_progress_write_is_not_marked_unused_and_fails_on_commit_conflict(
    spark, tmp_path
):
    slow_writer = VersionedTable(spark, tmp_path)
    fast_writer = VersionedTable(spark, tmp_path)
    staging_dir = slow_writer.draft()
    spark.range(1).write.parquet(staging_dir.root)
    assert fast_writer.unused_folders() == []

    fast_writer.replace(spark.range(2))
    with pytest.raises(FileExistsError, match="another writer"):
        slow_writer.commit({"mine": staging_dir.name})
    assert (slow_writer.read().count(), fast_writer.unused_folders()) == (
        2,
        [staging_dir.root],
    )


def test_append_compacts_parts_without_losing_rows(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for i in range(9):
        table.append(f"part{i}", spark.range(i, i + 1, numPartitions=1), most_parts=3)
    reopened_table = VersionedTable(spark, tmp_path)
    assert len(reopened_table.version().parts) <= 3
    assert collect_sorted_tuples(reopened_table.read()) == [(i,) for i in range(9)]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table has been written"):
        VersionedTable(spark, tmp_path).read()


def test_committed_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("version", "second")
    assert folder.read_text("version") == "first"


def test_intermediate_results_are_stored_in_checkpoint_dir_until_scope_exits(spark):
    def materialize_and_get_path() -> Path:
        return Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )

    unscoped_path = materialize_and_get_path()
    with workspace.scratch_scope():
        scoped_path = materialize_and_get_path()
        assert scoped_path.is_relative_to(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
        assert scoped_path.exists()
    assert (unscoped_path.exists(), scoped_path.exists()) == (True, False)


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
