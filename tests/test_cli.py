"""Tests for the command-line interface."""

import json
import re

import pytest

from callpulse.catalog import get_all_queries
from callpulse.cli import main
from callpulse.sources.tables import get_table_path
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_tuples

GROUPS = [{"name": "Mine", "tickers": ["HOT"]}]
REQUEST = {
    "groups": GROUPS,
    "topics": ["Margins"],
    "start": "2020 Q1",
    "end": "2020 Q4",
}

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def asking(awkward_dir, tmp_path):
    """Return a factory that writes a request file and builds the --source and --request arguments."""

    def build_args(**overrides) -> list[str]:
        path = tmp_path / "request.json"
        path.write_text(json.dumps(REQUEST | overrides))
        return [
            "--source",
            get_table_path(awkward_dir, "utterances"),
            "--request",
            str(path),
        ]

    return build_args


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_describe_prints_description_and_settings(capsys):
    main(["describe", "series_slice"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("One measure of one group and topic")
    assert "--set measure (default: std_fs_stress_score)" in stdout


def test_tickers_reads_table_by_name(spark, capsys):
    spark.range(3).selectExpr("concat('T', id % 2) AS ticker").createOrReplaceTempView(
        "symbols"
    )
    main(["tickers", "--source", "symbols"])
    assert re.findall("T[0-9]", capsys.readouterr().out) == ["T0", "T1"]


def test_trend_prints_requested_series(asking, capsys):
    main(["trend", *asking(grouping="Groups", measure="count")])
    assert capsys.readouterr().out.count("Mine - count") >= 4


def test_submit_saves_detail_and_trend(spark, asking, tmp_path):
    output_path = str(tmp_path / "report")
    main(["submit", *asking(grouping="Groups", measure="count"), "--save", output_path])
    parts_df = (
        spark.read.parquet(output_path).select("report_part", "series").distinct()
    )
    assert collect_sorted_tuples(parts_df) == [
        ("detail", None),
        ("trend", "Mine - count"),
    ]


def test_detail_saves_standard_request_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "detail")
    main(
        [
            "detail",
            "--source",
            get_table_path(awkward_dir, "utterances"),
            "--standard",
            awkward_dir,
            "--save",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_query("detail_report", awkward_dir),
    )


def test_publish_prints_output_paths(spark, asking, tmp_path, capsys):
    main(["publish", *asking(), "--output", str(tmp_path / "out")])
    output_paths = json.loads(capsys.readouterr().out)
    assert len(output_paths) == 4
    assert collect_sorted_tuples(
        spark.read.parquet(output_paths["group_trend_report"])
        .select("series")
        .distinct()
    ) == [("Mine - AVG",)]


def test_export_writes_csv(asking, tmp_path):
    main(["export", *asking(), "--output", str(tmp_path / "out")])
    assert (
        next(tmp_path.glob("out/*.csv"))
        .read_text(encoding="utf-8")
        .startswith("id,sequence,ticker,")
    )


def test_run_passes_settings_to_named_query(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "out")
    main(
        [
            "run",
            "keyword_trend",
            "--data",
            awkward_dir,
            "--set",
            "keywords",
            "CAFÉ thank caf",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path).select("keyword").distinct()
    ) == [("café",), ("thank",)]


def test_trend_reads_versioned_table_written_by_upsert(
    awkward_dir, asking, tmp_path, capsys
):
    main(
        [
            "run",
            "utterance_upsert",
            "--data",
            awkward_dir,
            "--set",
            "output",
            str(tmp_path / "revised"),
        ]
    )
    main(
        [
            "trend",
            *asking(),
            "--source",
            str(tmp_path / "revised/merged"),
            "--format",
            "versioned",
        ]
    )
    assert "Margins Count" in capsys.readouterr().out


def complaint(capsys, *args: str) -> str:
    with pytest.raises(SystemExit, match="2"):
        main(args)
    return capsys.readouterr().err


def test_invalid_input_exits_with_error_before_writing_output(
    asking, awkward_dir, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path / "out")]
    assert "unknown measure 'median'" in complaint(
        capsys, "publish", *asking(measure="median"), *output_args
    )
    for source, expected in (
        ("companies", "lacks the columns: id"),
        ("absent", "does not exist"),
    ):
        assert expected in complaint(
            capsys,
            "publish",
            *asking(),
            "--source",
            get_table_path(awkward_dir, source),
            *output_args
        )
    assert "absent.json" in complaint(
        capsys, "publish", *asking(), "--request", "absent.json", *output_args
    )
    assert "unknown query" in complaint(capsys, "run", "tickers", "--data", awkward_dir)
    assert "has no setting 'x'" in complaint(
        capsys, "run", "ticker_list", "--data", awkward_dir, "--set", "x", "1"
    )
    assert "letters only" in complaint(
        capsys, "run", "keyword_trend", "--data", awkward_dir, "--set", "keywords", "("
    )
    assert not (tmp_path / "out").exists()
