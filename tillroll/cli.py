"""Command-line interface for listing jobs, running them and locating their output."""

import argparse
import json
import logging
import os
from collections.abc import Sequence

from tillroll.registry import JOBS, get_job_options, get_job_summary
from tillroll.session import build_session
from tillroll.sources.schemas import SchemaError
from tillroll.sources.store import Store
from tillroll.sources.stored_table import StoredTable
from tillroll.streaming.runner import CheckpointMissingError, Pace


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("".join(map(_describe_job, JOBS)), end="")
        return
    if args.command == "where":
        print(StoredTable(build_session("local[1]"), args.output).location)
        return
    options = _parse_job_options(parser, args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        _run_job(args, options)
    except (SchemaError, CheckpointMissingError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Music store analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its options")
    where_parser = subparsers.add_parser(
        "where", help="print the plain Parquet folder of a saved result"
    )
    where_parser.add_argument(
        "output", metavar="FOLDER", help="the folder that it was saved under"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job and show the first rows of its result"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'tillroll list'"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", metavar="FOLDER", help="folder with <table>.<format>"
    )
    source_group.add_argument(
        "--from-namespace", metavar="NAME", help="namespace with the tables"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "orc", "csv"), default="parquet"
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="where to save the result"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="OPTION=VALUE",
        help="an option of the job, such as country=Norland, k=10 or edges=[50,200]",
    )
    run_parser.add_argument(
        "--every", metavar="INTERVAL", help="streams: keep running, e.g. '1 minute'"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="streams: batch size"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    # spark-submit sets this environment variable and has already configured the master.
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    run_parser.add_argument("--master", default=None if is_spark_submit else "local[*]")
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected OPTION=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict:
    supported_options = get_job_options(JOBS[args.job])
    options = dict(args.set)
    for name in options.keys() - supported_options.keys():
        parser.error(f"{args.job} has no option {name!r}")
    if "pace" in supported_options:
        if args.input is None or args.format != "parquet":
            parser.error("a stream needs --input with Parquet files")
        options["pace"] = Pace(args.files_per_batch, args.every)
    elif args.every or args.files_per_batch:
        parser.error(f"{args.job} is not a stream")
    if "output" in supported_options and args.output:
        options["output"] = args.output
    return options


def _describe_job(name: str) -> str:
    options = [
        option
        for option in get_job_options(JOBS[name])
        if option not in ("output", "pace")
    ]
    heading = f"{name} [{', '.join(options)}]" if options else name
    return f"{heading}\n    {get_job_summary(JOBS[name])}\n"


def _run_job(args: argparse.Namespace, options: dict) -> None:
    spark = build_session(args.master)
    if args.from_namespace:
        source = Store.from_namespace(spark, args.from_namespace)
    elif args.format != "parquet":
        source = Store.from_folder(spark, args.input, file_format=args.format)
    else:
        source = args.input
    result = JOBS[args.job](spark, source, **options)
    if args.output and "output" not in options:
        result = StoredTable(spark, args.output).replace(result).read()
    if args.show:
        result.show(args.show, truncate=40)
