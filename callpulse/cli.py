"""Command-line interface: `python -m callpulse <command>`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from callpulse.catalog import find_query, get_all_queries, get_query_defaults
from callpulse.operators.groups import distinct_tickers
from callpulse.plans.maintenance.publish import export_detail, publish_reports
from callpulse.plans.reports.single import detail_report, trend_report, whole_report
from callpulse.plans.standard import standard_request
from callpulse.request import ReportRequest
from callpulse.schema import UTTERANCE_COLUMNS
from callpulse.session import build_session
from callpulse.sources.tables import VERSIONED, scan_utterances

_TRUNCATE_WIDTH = 60


def _load_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, ReportRequest]:
    if args.request:
        request = ReportRequest.from_dict(
            json.loads(Path(args.request).read_text(encoding="utf-8"))
        )
    else:
        request = standard_request(spark, args.standard)
    return (
        scan_utterances(spark, args.source, args.format, needed=UTTERANCE_COLUMNS),
        request,
    )


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=_TRUNCATE_WIDTH)


def _cmd_list(args: argparse.Namespace) -> None:
    for name, query in sorted(get_all_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _cmd_describe(args: argparse.Namespace) -> None:
    query = find_query(args.query)
    print(inspect.getdoc(query))
    for name, default in get_query_defaults(query).items():
        print(f"--set {name} (default: {default})")


def _cmd_run(args: argparse.Namespace) -> None:
    query = find_query(args.query)
    settings = dict(args.set)
    defaults = get_query_defaults(query)
    if unknown := sorted(set(settings) - set(defaults)):
        raise ValueError(
            f"{args.query} has no setting {unknown[0]!r}; it has: {', '.join(defaults) or 'none'}"
        )
    _save_or_show(query(build_session(), args.data, **settings), args)


def _cmd_tickers(args: argparse.Namespace) -> None:
    _save_or_show(
        distinct_tickers(
            scan_utterances(
                build_session(), args.source, args.format, needed=["ticker"]
            )
        ),
        args,
    )


def _cmd_detail(args: argparse.Namespace) -> None:
    _save_or_show(
        detail_report(*_load_inputs(build_session(), args), args.for_display), args
    )


def _cmd_trend(args: argparse.Namespace) -> None:
    _save_or_show(trend_report(*_load_inputs(build_session(), args)), args)


def _cmd_submit(args: argparse.Namespace) -> None:
    _save_or_show(whole_report(*_load_inputs(build_session(), args)), args)


def _cmd_publish(args: argparse.Namespace) -> None:
    print(
        json.dumps(
            publish_reports(*_load_inputs(build_session(), args), args.output), indent=2
        )
    )


def _cmd_export(args: argparse.Namespace) -> None:
    export_detail(*_load_inputs(build_session(), args), args.output)


def _build_parser() -> argparse.ArgumentParser:
    source_opts = argparse.ArgumentParser(add_help=False)
    source_opts.add_argument(
        "--source", required=True, help="catalog name or path of the labeled table"
    )
    source_opts.add_argument(
        "--format",
        default="parquet",
        help=f"file format of a path, or {VERSIONED} for a job's table",
    )

    input_opts = argparse.ArgumentParser(add_help=False, parents=[source_opts])
    request_group = input_opts.add_mutually_exclusive_group(required=True)
    request_group.add_argument(
        "--request", metavar="FILE", help="JSON file with the request"
    )
    request_group.add_argument(
        "--standard", metavar="DATA", help="data folder whose standard request to use"
    )

    result_opts = argparse.ArgumentParser(add_help=False)
    result_opts.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    result_opts.add_argument(
        "--rows", type=int, default=20, help="rows to show if the result isn't saved"
    )

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument("--output", required=True, metavar="FOLDER")

    parser = argparse.ArgumentParser(
        prog="callpulse", description="Stress trends in company calls."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(action=handler)
        return subparser

    add_command(
        "tickers",
        _cmd_tickers,
        "the tickers from which groups can be formed",
        source_opts,
        result_opts,
    )
    detail_parser = add_command(
        "detail",
        _cmd_detail,
        "the passages that a request selects",
        input_opts,
        result_opts,
    )
    detail_parser.add_argument(
        "--for-display",
        action="store_true",
        help="give year and sequence as plain text",
    )
    add_command(
        "trend",
        _cmd_trend,
        "the quarterly series of a request",
        input_opts,
        result_opts,
    )
    add_command(
        "submit",
        _cmd_submit,
        "the passages and the series of a request, from one pass",
        input_opts,
        result_opts,
    )
    add_command(
        "publish",
        _cmd_publish,
        "write the detail table and all three trend reports",
        input_opts,
        output_opts,
    )
    add_command(
        "export", _cmd_export, "write the detail table as CSV", input_opts, output_opts
    )
    add_command("list", _cmd_list, "list the named queries")
    add_command(
        "describe", _cmd_describe, "tell what a named query is for, and its settings"
    ).add_argument("query")
    run_parser = add_command(
        "run", _cmd_run, "run a named query on a data folder", result_opts
    )
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="folder with one <table>.parquet per table",
    )
    run_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a query's setting",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Print an error and exit with status 2 if the request or source is invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callpulse").setLevel(logging.INFO)
    try:
        args.action(args)
    except (ValueError, OSError, AnalysisException) as error:
        parser.error(str(error))
