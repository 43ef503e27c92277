"""Apply an operator to the corpus tables in a folder and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rostersync.llm import queries
from rostersync.plans.catalog import discover_jobs
from rostersync.session import build_session
from rostersync.sources.workspace import discarding_intermediates


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m rostersync.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_jobs(queries).items():
        query_parser = subparsers.add_parser(name, help=inspect.getdoc(query))
        query_parser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the tables, as <name>.parquet",
        )
        query_parser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        query_parser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = build_session()
    with discarding_intermediates(spark):
        if "output_dir" in inspect.signature(args.query).parameters:
            args.query(spark, args.input, output_dir=args.output)
        else:
            args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
