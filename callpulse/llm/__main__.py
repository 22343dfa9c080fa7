"""Run a corpus query on a data directory: `python -m callpulse.llm QUERY --data FOLDER [--save FOLDER]`."""

import argparse
import inspect

from callpulse.catalog import get_module_queries
from callpulse.llm import queries
from callpulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Run a query and show its first rows, or save the full result as Parquet."""
    registry = get_module_queries(queries)
    query_help = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in registry.items()
    )
    parser = argparse.ArgumentParser(
        "callpulse.llm",
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("query", choices=registry, metavar="QUERY")
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="folder with one <table>.parquet per table",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    args = parser.parse_args(argv)
    result_df = registry[args.query](build_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
