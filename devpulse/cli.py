"""Command-line interface. Each command returns an exit code so schedulers can detect failures."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from devpulse import catalog, schemas
from devpulse.operators.constraints import ConstraintViolation
from devpulse.options import BadOption, parse_options
from devpulse.plans.csv_loads import CSV_LOADS
from devpulse.plans.imports import import_table
from devpulse.plans.run import Run, RunMismatch
from devpulse.plans.run_all import JOBS, SCHEDULED_JOBS, run_jobs
from devpulse.quality.stored import check_required_columns, check_table_keys
from devpulse.session import build_session, cached
from devpulse.sources.csv_files import write_csv
from devpulse.sources.tables import TableNotReady
from devpulse.sources.views import publish_views, register_views
from devpulse.streaming.landing import land_responses
from devpulse.streaming.runner import Pace


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _create_session(args: Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _output_result(df: DataFrame, args: Namespace) -> None:
    if not args.save:
        df.show(args.rows, truncate=False)
    elif args.format == "csv":
        write_csv(df, args.save)
    else:
        df.write.save(args.save, args.format)


def _print_reject_counts(current_run: Run, job: str) -> None:
    for reason, count in current_run.reject_counts(job).items():
        print(f"  rejected as {reason}: {count}")


def list_queries(args: Namespace) -> int:
    """List all queries with their descriptions."""
    for title, queries in catalog.QUERY_GROUPS.items():
        print(title)
        for query in queries:
            print(f"  {query.__name__:33}{_get_doc_summary(query)}")
    return 0


def land(args: Namespace) -> int:
    """Ingest fetched responses from an inbox directory into the landed tables."""
    land_responses(_create_session(args), args.inbox, args.data)
    return 0


def import_dump(args: Namespace) -> int:
    """Create a stored table or the language map from a CSV dump with a header."""
    import_table(_create_session(args), args.data, args.table, args.csv)
    return 0


def load(args: Namespace) -> int:
    """Load an external CSV extract into a stored table using that table's conflict policy."""
    current_run = Run.start(
        _create_session(args), args.data, args.out or args.data, args.run_id
    )
    csv_load = CSV_LOADS[args.table](current_run, args.csv)
    print(f"{args.table}: {csv_load.load()}")
    _print_reject_counts(current_run, csv_load.job)
    return 0


def run(args: Namespace) -> int:
    """Run the given jobs (default: the five scheduled jobs) in dependency order."""
    spark = _create_session(args)
    out_dir = args.out or args.data
    current_run = Run.start(
        spark, args.data, out_dir, args.run_id, args.first_day, args.last_day
    )
    results = run_jobs(
        current_run, args.jobs or SCHEDULED_JOBS, args.retries, args.retry_delay
    )
    for name, result in results.items():
        print(
            f"{name}: {result.outcome}" + (f" ({result.error})" if result.error else "")
        )
        _print_reject_counts(current_run, name)
    if args.publish_to:
        publish_views(spark, args.publish_to, args.data, out_dir)
    return 1 if any(result.error for result in results.values()) else 0


def stream(args: Namespace) -> int:
    """Run a stream over the available data, or with --interval until it is stopped."""
    trigger = Pace(interval=args.interval, state_partitions=args.state_partitions)
    stream_job = catalog.STREAMS[args.name](
        _create_session(args), args.data, args.out or args.data, trigger
    )
    _output_result(stream_job.result() if args.show_only else stream_job.run(), args)
    return 0


def query(args: Namespace) -> int:
    """Show or save a query's result. Any side outputs are temporary unless --out is set."""
    query_fn = args.queries[args.name]
    options = parse_options(
        query_fn, dict(args.set) | ({"out_dir": args.out} if args.out else {})
    )
    _output_result(query_fn(_create_session(args), args.data, **options), args)
    return 0


def sql(args: Namespace) -> int:
    """Run a Spark SQL statement against the tables."""
    spark = _create_session(args)
    register_views(spark, args.data, args.out)
    _output_result(spark.sql(args.statement), args)
    return 0


def check(args: Namespace) -> int:
    """Validate the stored tables, failing on missing required columns or key violations."""
    spark, exit_code = _create_session(args), 0
    for check_fn, passed_col in (
        (check_required_columns, "is_present"),
        (check_table_keys, "is_valid"),
    ):
        with cached(check_fn(spark, args.data)) as report:
            report.show(truncate=False)
            if not report.where(~report[passed_col]).isEmpty():
                exit_code = 1
    return exit_code


def _build_data_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--data", required=True, help="folder of the landed and stored tables"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def _build_output_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--save", metavar="FOLDER", help="write all rows to this new folder instead"
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return parser


def build_query_parser(
    queries: Mapping[str, Callable[..., DataFrame]],
) -> ArgumentParser:
    """Build the argument parser for a command that runs one of ``queries``."""
    parser = ArgumentParser(
        add_help=False,
        parents=[_build_data_options_parser(), _build_output_options_parser()],
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help=", ".join(queries)
    )
    parser.add_argument(
        "--out", help="keep the tables, files or models that it writes here"
    )
    parser.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    parser.set_defaults(command=query, queries=queries)
    return parser


def build_parser() -> ArgumentParser:
    """Build the top-level parser. The selected subcommand's handler is stored in ``command``."""
    data_parser = _build_data_options_parser()
    output_parser = _build_output_options_parser()
    out_dir_parser = ArgumentParser(add_help=False)
    out_dir_parser.add_argument(
        "--out", help="folder of the tables that jobs write (default: --data)"
    )

    parser = ArgumentParser(
        prog="devpulse", description="Jobs and reports on developer activity."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_doc_summary(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", list_queries)
    add_command("check", check, data_parser)
    add_command("land", land, data_parser).add_argument(
        "inbox", help="folder with one folder per response table"
    )
    add_command("sql", sql, data_parser, out_dir_parser, output_parser).add_argument(
        "statement"
    )

    subparser = add_command("import", import_dump, data_parser)
    subparser.add_argument("table", choices=[*schemas.KEYS, "language_tags"])
    subparser.add_argument("csv", help="a file, or a folder of files")

    subparser = add_command("load", load, data_parser, out_dir_parser)
    subparser.add_argument("table", choices=CSV_LOADS)
    subparser.add_argument("csv", help="a file, or a folder of files")
    subparser.add_argument(
        "--run-id", help="the same files load once per id (default: today)"
    )

    subparser = add_command("run", run, data_parser, out_dir_parser)
    subparser.add_argument(
        "jobs", nargs="*", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )
    subparser.add_argument(
        "--run-id", help="give it again to resume (default: today and the days)"
    )
    subparser.add_argument(
        "--first-day", type=date.fromisoformat, help="first run_date to read"
    )
    subparser.add_argument(
        "--last-day", type=date.fromisoformat, help="last run_date to read"
    )
    subparser.add_argument(
        "--retries", type=int, default=3, help="further attempts at a failed job"
    )
    subparser.add_argument(
        "--retry-delay", type=float, default=300, help="seconds between attempts"
    )
    subparser.add_argument(
        "--publish-to", metavar="DATABASE", help="keep catalog views there"
    )

    subparser = add_command(
        "stream", stream, data_parser, out_dir_parser, output_parser
    )
    subparser.add_argument("name", choices=catalog.STREAMS)
    subparser.add_argument(
        "--interval", help="time between batches, such as '10 minutes'"
    )
    subparser.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )
    subparser.add_argument(
        "--show-only", action="store_true", help="show the result so far"
    )

    add_command("query", query, build_query_parser(catalog.QUERIES))
    return parser


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> int:
    """Run the command in ``argv`` and return its exit code."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("devpulse").setLevel(logging.INFO)
    try:
        return args.command(args)
    except (
        TableNotReady,
        ConstraintViolation,
        FileExistsError,
        RunMismatch,
        BadOption,
    ) as error:
        print(f"devpulse: {error}", file=sys.stderr)
        return 1
