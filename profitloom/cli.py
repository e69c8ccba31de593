"""Command line: run a job, apply a load to a stored table, or follow the ledger as a stream."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from profitloom.assumptions import DEFAULTS, Assumptions
from profitloom.errors import MissingSourceError, SchemaError
from profitloom.registry import FULL_RUNS, JOBS, LOADS, STREAMS
from profitloom.session import session_builder
from profitloom.storage.sinks import COMPRESSIONS, FILE_FORMATS, write_export
from profitloom.storage.workspace import temporary_tables
from profitloom.streaming.feed import FILES_PER_BATCH, LedgerFeed

log = logging.getLogger(__name__)

# Maps each configurable job parameter to its CLI flag.
_JOB_OPTIONS = {
    "data_dir": "--data-dir",
    "assumptions": "--assumptions",
    "cutoff": "--cutoff",
    "warehouse": "--warehouse",
    "date_formats": "--date-format",
    "roles": "--roles",
    "compression": "--compression",
}


def _parse_assumptions(text: str) -> Assumptions:
    try:
        return Assumptions(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="profitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    def add_command(name: str, jobs: dict, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "job", choices=jobs, metavar="JOB", help="see the list command"
        )
        subparser.add_argument("--data-dir", help="folder of the raw tables")
        subparser.add_argument("--output-dir", required=True, help="folder to write to")
        example = json.dumps({"dead_stock_days": DEFAULTS.dead_stock_days})
        subparser.add_argument(
            "--assumptions", type=_parse_assumptions, help=f"JSON, such as {example}"
        )
        subparser.add_argument(
            "--date-format",
            dest="date_formats",
            action="append",
            help="another format of order dates, such as dd/MM/yyyy; may be repeated",
        )
        subparser.set_defaults(jobs=jobs)
        return subparser

    run_parser = add_command("run", JOBS, "run a batch job and write its result")
    run_parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    run_parser.add_argument(
        "--compression", choices=COMPRESSIONS, help="of exported order lines"
    )
    run_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day that a model can't see"
    )
    run_parser.add_argument("--warehouse", help="name of the schema to load")
    run_parser.add_argument(
        "--roles", type=json.loads, help='JSON, such as {"price_column": "NetPrice"}'
    )

    add_command("load", LOADS, "merge the input into a stored table")

    stream_parser = add_command(
        "stream", STREAMS, "keep a stored table current from ledger files"
    )
    stream_parser.add_argument(
        "--feed", required=True, help="folder in which ledger files arrive"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--partitions", type=int, help="of the state; fixed at the first start"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser


def _describe_jobs() -> None:
    for command, jobs in {"run": JOBS, "load": LOADS, "stream": STREAMS}.items():
        for name, job in jobs.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, args: argparse.Namespace, options: dict) -> None:
    job = args.jobs[args.job]
    if args.command == "stream":
        feed = LedgerFeed(
            spark, args.feed, args.files_per_batch, args.interval, args.partitions
        )
        job(feed, **options).awaitTermination()
    elif args.command == "load":
        job(spark, **options)
    elif args.job in FULL_RUNS:
        job(spark, **options).show(truncate=False)
    else:
        result = job(spark, **options)
        write_export(result, args.output_dir, f"{args.job}_result", args.format)


def _get_job_options(parser: argparse.ArgumentParser, args: argparse.Namespace) -> dict:
    job_params = inspect.signature(args.jobs[args.job]).parameters
    options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name, None))
    }
    for name in options.keys() - job_params.keys():
        parser.error(f"{args.job} takes no {_JOB_OPTIONS[name]}")
    if "data_dir" in job_params and "data_dir" not in options:
        parser.error(f"{args.job} needs --data-dir")
    if "output_dir" in job_params:
        options["output_dir"] = args.output_dir
    return options


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _describe_jobs()
        return 0
    options = _get_job_options(parser, args)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("profitloom").setLevel(logging.INFO)
    spark = session_builder(args.job).getOrCreate()
    try:
        with temporary_tables(spark):
            _run_job(spark, args, options)
    except (MissingSourceError, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0
