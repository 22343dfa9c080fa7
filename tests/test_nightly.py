"""End-to-end tests of the nightly job, from feed lines and revisions to the published table and panel."""

import json
from datetime import datetime

import pytest

from callpulse.plans.maintenance import nightly
from callpulse.schema import (
    FEED_LINES_SCHEMA,
    MEAN_COL,
    PERIOD_COL,
    REVISIONS_SCHEMA,
    UTTERANCE_COLUMNS,
)
from tests.build import list_relative_paths, passage, table
from tests.compare import collect_sorted_tuples
from tests.test_maintenance import REQUEST, make_revision, stopped_at_commit


def make_feed_line(line_id: int, payload: dict | str) -> dict:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "line_id": line_id,
        "file_name": "night.json",
        "received_at": datetime(2026, 1, 1),
        "payload": text,
    }


@pytest.fixture(scope="module")
def inputs(spark):
    existing_rows = [passage(1, score=1.0), passage(2, ticker="UNLISTED")]
    lines = [
        make_feed_line(1, passage(1, score=1.0)),
        make_feed_line(2, passage(2, 2, score=2.0)),
        make_feed_line(2, passage(2, 2, score=2.0)),
        make_feed_line(3, passage(3, score=9.0)),
        make_feed_line(4, passage(4, score=9.0)),
        # Synthetic example of a truncated JSON line.
        make_feed_line(5, '{"id": 5, "seq'),
    ]
    revisions = [
        make_revision(1, "upsert", passage(3, score=6.0)),
        make_revision(2, "delete", {"id": 4, "sequence": 1}),
        make_revision(3, "upsert", passage(6, period="2020 Q3", score=None)),
        make_revision(4, "review", passage(1, score=9.0)),
    ]
    return (
        table(spark, existing_rows),
        table(spark, lines, FEED_LINES_SCHEMA),
        table(spark, revisions, REVISIONS_SCHEMA),
    )


def test_nightly_run_publishes_all_outputs_and_is_idempotent(inputs, tmp_path):
    outputs = nightly.run_nightly(*inputs, REQUEST, tmp_path)
    assert outputs[nightly.UTTERANCES_OUTPUT].columns == list(UTTERANCE_COLUMNS)
    assert collect_sorted_tuples(
        outputs[nightly.UTTERANCES_OUTPUT], "id", "sequence"
    ) == [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (6, 1)]
    assert collect_sorted_tuples(
        outputs[nightly.PANEL_OUTPUT], PERIOD_COL, MEAN_COL, "count", "new_call_count"
    ) == [
        ("2020 Q1", 3.0, 3, 1),
        ("2020 Q2", None, None, None),
        ("2020 Q3", None, 0, 1),
        ("2020 Q4", None, None, None),
    ]
    assert collect_sorted_tuples(
        outputs[nightly.QUARANTINED_LINES], "line_id", "status"
    ) == [(5, "malformed")]
    assert collect_sorted_tuples(
        outputs[nightly.QUARANTINED_REVISIONS], "revision_id"
    ) == [(4,)]

    files = list_relative_paths(tmp_path)
    nightly.run_nightly(*(df.repartition(3) for df in inputs), REQUEST, tmp_path)
    assert list_relative_paths(tmp_path) == files


@pytest.mark.usefixtures("as_on_a_cluster")
def test_interrupted_nightly_run_keeps_previous_outputs_and_completes_on_restart(
    spark, inputs, tmp_path
):
    def read_published_count_and_mean() -> tuple[int, float]:
        outputs = nightly.read_nightly_outputs(spark, tmp_path)
        return (
            outputs[nightly.UTTERANCES_OUTPUT].count(),
            outputs[nightly.PANEL_OUTPUT].dropna(subset=MEAN_COL).first()[MEAN_COL],
        )

    existing_df, lines_df, revisions_df = inputs
    nightly.run_nightly(
        existing_df, lines_df.limit(0), revisions_df.limit(0), REQUEST, tmp_path
    )
    with stopped_at_commit(1):
        nightly.run_nightly(*inputs, REQUEST, tmp_path)
    assert read_published_count_and_mean() == (2, 1.0)
    nightly.run_nightly(*inputs, REQUEST, tmp_path)
    assert read_published_count_and_mean() == (6, 3.0)
