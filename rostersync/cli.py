"""Keep a directory of accounts and groups in line with HR records."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rostersync.plans import catalog
from rostersync.plans.database import database_exchange, database_sync
from rostersync.session import build_session
from rostersync.settings import SyncSettings
from rostersync.sources.database import Database
from rostersync.sources.tables import Tables
from rostersync.sources.workspace import discarding_intermediates
from rostersync.streaming import monitoring, provisioning, snapshot
from rostersync.streaming.job import arrivals

# Maps each streaming job name to its builder and the tables it reads as streams.
STREAM_JOBS = {
    "new_accounts": (provisioning.new_accounts, ["employees"]),
    "unique_logins": (provisioning.unique_logins, ["employees"]),
    "member_additions": (provisioning.member_additions, ["employees"]),
    "user_snapshot": (snapshot.user_snapshot, ["dir_entries"]),
    "monthly_hires": (monitoring.monthly_hires, ["employees"]),
    "pending_accounts": (monitoring.pending_accounts, ["employees", "person_san"]),
}
DATABASE_JOBS = {"sync": database_sync, "exchange": database_exchange}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.command == "describe":
        _describe_job(catalog.JOBS[args.job])
    else:
        _start_job(args)


def _start_job(args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rostersync").setLevel(logging.INFO)
    settings = SyncSettings(args.run_date, args.run_number, **args.site)
    spark = build_session(conf=dict(args.conf))
    with discarding_intermediates(spark):
        result = args.start(spark, args, settings)
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show(truncate=60)


def _list_jobs() -> None:
    for module in catalog.MODULES:
        print(f"\n{_get_summary(module)}")
        for name, job in catalog.discover_jobs(module).items():
            print(f"  {name:26}{_get_summary(job)}")


def _describe_job(job: catalog.Job) -> None:
    print(_get_description(job))
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, int | float | date):
            print(f"\nDefault: --set {name}={parameter.default}")


def _get_description(obj: object) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _get_summary(obj: object) -> str:
    return _get_description(obj).splitlines()[0]


def _call_with_supported_kwargs(
    job: Callable[..., Any], *args: object, **kwargs: object
) -> Any:
    """Call a job, passing only the keyword arguments that its signature declares."""
    parameters = inspect.signature(job).parameters
    return job(
        *args, **{name: value for name, value in kwargs.items() if name in parameters}
    )


def _run_batch_job(
    spark: SparkSession, args: argparse.Namespace, settings: SyncSettings
) -> DataFrame:
    job = partial(catalog.JOBS[args.job], **dict(args.set))
    return _call_with_supported_kwargs(
        job, spark, args.input, settings=settings, output_dir=args.output
    )


def _run_stream_job(
    spark: SparkSession, args: argparse.Namespace, settings: SyncSettings
) -> DataFrame:
    build_job, stream_tables = STREAM_JOBS[args.job]
    streams = (
        arrivals(spark, f"{args.landing}/{table}", table) for table in stream_tables
    )
    return _call_with_supported_kwargs(
        build_job,
        *streams,
        Tables.at(spark, args.input),
        args.output,
        settings=settings,
    ).catch_up()


def _run_database_job(
    spark: SparkSession, args: argparse.Namespace, settings: SyncSettings
) -> DataFrame:
    database = Database(spark, **args.connection)
    return _call_with_supported_kwargs(
        DATABASE_JOBS[args.job],
        database,
        args.input,
        settings=settings,
        output_dir=args.output,
    )


def _load_toml(path: str) -> dict[str, Any]:
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_job_parameter(text: str) -> tuple[str, Any]:
    """Parse a job parameter with a TOML value, e.g. ``days=30`` or ``stored_on=2020-03-02``."""
    name, value = _parse_key_value(text)
    return name, tomllib.loads(f"value = {value}")["value"]


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    add_option = common.add_argument
    add_option(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the input tables, as <name>.parquet",
    )
    add_option(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the job keeps its state and what it writes",
    )
    add_option(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the day of the run",
    )
    add_option(
        "--run-number",
        type=int,
        default=1,
        metavar="N",
        help="tells runs of one day apart (default: 1)",
    )
    add_option(
        "--site",
        type=_load_toml,
        default={},
        metavar="FILE",
        help="the directory's layout, as TOML",
    )
    add_option(
        "--result",
        metavar="FOLDER",
        help="write the returned table here, instead of showing its first rows",
    )
    add_option(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="rostersync", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' takes")

    describe_parser = subparsers.add_parser(
        "describe", help="tell what a job does and returns"
    )
    describe_parser.add_argument(
        "job", choices=catalog.JOBS, metavar="JOB", help="a name from 'rostersync list'"
    )

    run_parser = subparsers.add_parser("run", parents=[common], help="run a batch job")
    run_parser.add_argument(
        "job", choices=catalog.JOBS, metavar="JOB", help="a name from 'rostersync list'"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_job_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.set_defaults(start=_run_batch_job)

    stream_parser = subparsers.add_parser(
        "stream", parents=[common], help="process the files that have arrived, and stop"
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="where files arrive, under <table>/",
    )
    stream_parser.set_defaults(start=_run_stream_job)

    database_parser = subparsers.add_parser(
        "database", parents=[common], help="run a job on tables in a database"
    )
    database_parser.add_argument("job", choices=DATABASE_JOBS)
    database_parser.add_argument(
        "--connection",
        required=True,
        type=_load_toml,
        metavar="FILE",
        help="JDBC details, as TOML",
    )
    database_parser.set_defaults(start=_run_database_job)
    return parser
