"""The command line: ``python -m clickmill <command> --help`` describes each command."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.plans.cleaning.clean import CleaningRules
from clickmill.plans.cleaning.publish import publish_days
from clickmill.plans.identity.mixed import MIXED_POLICIES
from clickmill.plans.ingestion import deliveries
from clickmill.plans.ingestion.extracts import (
    DIMENSIONS,
    audit_extracts,
    get_extract_path,
    load_extracts,
    read_order_items,
)
from clickmill.plans.ingestion.nightly import ingest_day, ingest_export
from clickmill.plans.ingestion.schedule import run_days
from clickmill.schemas import DELIVERED_EVENT_SCHEMA, ORDER, ORDER_CHANGE_SCHEMA
from clickmill.session import build_session
from clickmill.sources.drop_folder import list_event_files, read_event_lines
from clickmill.sources.filesystem import configure_storage, s3a_settings
from clickmill.sources.metrics import read_run_counts
from clickmill.sources.tables import read_table, write_table
from clickmill.streaming.hourly_quality import start_hourly_quality
from clickmill.streaming.ingest import start_ingest
from clickmill.streaming.order_status import start_order_status
from clickmill.streaming.purchase_match import start_purchase_match
from clickmill.streaming.runner import BYTES_PER_TRIGGER, RunOptions, read_arrivals
from clickmill.streaming.session_identity import start_session_identity
from clickmill.streaming.valid_events import start_valid_events

QUERY_PACKAGES = (
    "clickmill.plans.cleaning",
    "clickmill.plans.identity",
    "clickmill.plans.ingestion",
    "clickmill.plans.quality",
    "clickmill.plans.behaviour",
    "clickmill.plans.commerce",
    "clickmill.plans.warehouse",
    "clickmill.models",
)

# Each stream's start function, and the tables whose new files it reads.
STREAMS = {
    "valid_events": (start_valid_events, ["web_events"]),
    "hourly_quality": (start_hourly_quality, ["web_events"]),
    "session_identity": (start_session_identity, ["web_events"]),
    "order_status": (start_order_status, ["order_updates"]),
    "purchase_match": (start_purchase_match, ["web_events", "store_orders"]),
}
STREAMED_TABLES = {
    "web_events": DELIVERED_EVENT_SCHEMA,
    "store_orders": ORDER,
    "order_updates": ORDER_CHANGE_SCHEMA,
}

# How the text of a query's parameter is read, by the type of its default. Others stay text.
PARAMETER_PARSERS = {date: date.fromisoformat, int: int}

Command = Callable[[SparkSession, argparse.Namespace], None]


def get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that the modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries of all ``QUERY_PACKAGES``, by name."""
    return get_public_functions(
        *(import_module(f"{package}.queries") for package in QUERY_PACKAGES)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and publish the event files of the day before the run date."""
    day = ingest_day(
        spark, args.run_date, args.input, args.output, rules=_build_cleaning_rules(args)
    )
    print(
        f"{day.batch_date}: {day.rows_in} rows read, {day.rows_out} written to {day.folder}"
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and publish one CSV export of events as a single batch."""
    run = ingest_export(
        spark, args.run_date, args.input, args.output, _build_cleaning_rules(args)
    )
    print(f"{run.rows_in} rows read, {run.rows_out} written to {run.folder}")


def counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the row and null counts that the runs of a date stored, before and after cleaning."""
    of_run = read_run_counts(spark, args.input).filter(col("run_date") == args.run_date)
    of_run.orderBy("job", "column_name").show(of_run.count(), truncate=False)


def schedule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do the nightly runs of a range of dates, each with the files that came in time."""
    report = run_days(
        spark,
        args.first,
        args.last,
        args.input,
        args.output,
        rules=_build_cleaning_rules(args),
        retry_delay=timedelta(seconds=args.retry_seconds),
    )
    _show_daily_report(report.orderBy("run_date"), args)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each day that has received new or late files since the last time."""
    job = start_ingest(
        spark,
        args.input,
        args.output,
        _build_cleaning_rules(args),
        RunOptions(args.every),
    )
    job.awaitTermination()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table current from the files that are added to a folder of tables."""
    start_job, arriving = STREAMS[args.name]
    read = partial(read_arrivals, spark, bytes_per_trigger=args.bytes_per_trigger)
    inputs = [
        read(f"{args.input}/{table}.parquet", STREAMED_TABLES[table])
        for table in arriving
    ]
    if start_job is start_order_status:
        inputs.insert(0, read_table(spark, args.input, "store_orders"))
    run = RunOptions(args.every, args.state_partitions)
    start_job(*inputs, args.output, run).awaitTermination()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean every batch_date of a Parquet table of events into a partitioned table."""
    publish_days(
        spark.read.parquet(args.input), args.output, _build_cleaning_rules(args)
    )


def arrivals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which days' event files have arrived."""
    days = deliveries.summarize_daily_arrivals(
        list_event_files(spark, args.input), args.first, args.last
    )
    _show_daily_report(days.orderBy("batch_date"), args)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the headers of event files and quarantine their malformed lines."""
    lines = read_event_lines(spark, args.input, args.day)
    write_table(deliveries.check_headers(lines), f"{args.output}/headers")
    write_table(deliveries.find_malformed_lines(lines), f"{args.output}/quarantine")


def extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV extracts of users, orders, products and order items as a folder of tables."""
    load_extracts(spark, args.input, args.output)
    write_table(
        read_order_items(spark, args.input), f"{args.output}/store_order_items.parquet"
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the CSV extracts of users, orders and products, and store and show the report."""
    locations = (
        getattr(args, name) or get_extract_path(args.input, name) for name in DIMENSIONS
    )
    report = audit_extracts(spark, *locations, args.output)
    report.orderBy(*report.columns).show(report.count(), truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of tables, and store or preview its result."""
    function = discover_queries()[args.name]
    given = dict(args.set) | ({"output_root": args.output} if args.output else {})
    result = function(spark, args.input, **_parse_parameters(function, given))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="clickmill")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, *option_sets: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for add_options in (_common_options, *option_sets):
            add_options(command)
        return command

    writing = (_output_option, _cleaning_options)
    add(ingest, *writing, _run_date_option)
    add(export, *writing, _run_date_option)
    add(counts, _run_date_option)
    add(schedule, *writing, _range_options).add_argument(
        "--retry-seconds", type=int, default=30
    )
    add(watch, *writing, _every_option)
    streamed = add(stream, _output_option, _every_option)
    streamed.add_argument("name", choices=list(STREAMS))
    streamed.add_argument(
        "--state-partitions", type=int, help="fixed at the first start"
    )
    streamed.add_argument(
        "--bytes-per-trigger",
        type=int,
        default=BYTES_PER_TRIGGER,
        help="most input in one batch",
    )
    add(backfill, *writing)
    add(arrivals, _range_options)
    add(check, _output_option).add_argument(
        "--day", type=date.fromisoformat, help="default: all"
    )
    add(extracts, _output_option)
    audited = add(audit, _output_option)
    for name in DIMENSIONS:
        audited.add_argument(
            f"--{name}", help=f"file or folder; default: <input>/tables/{name}"
        )
    named, queries = add(query), discover_queries()
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in queries.items()
    )
    named.add_argument(
        "name", choices=list(queries), metavar="name", help="one of those below"
    )
    named.add_argument(
        "--output", help="where a query that stores tables is to keep them"
    )
    named.add_argument(
        "--set",
        type=setting,
        action="append",
        default=[],
        help="a parameter, as name=value",
    )
    named.add_argument(
        "--save", help="new folder for the returned rows; default: show a preview"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf))
    if args.s3_endpoint:
        configure_storage(spark, s3a_settings(args.s3_endpoint))
    try:
        args.run(spark, args)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _common_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--input", required=True, help="folder or URI to read from")
    command.add_argument(
        "--s3-endpoint", help="reach s3a:// URIs here, with the host's role"
    )
    command.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )


def _output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder or URI to write to")


def _run_date_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--run-date", type=date.fromisoformat, required=True)


def _every_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )


def _range_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first date"
    )
    command.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last date"
    )


def _cleaning_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--respell", action="store_true", help="repair misspelt values first"
    )
    command.add_argument("--mixed", choices=list(MIXED_POLICIES), default="keep")
    command.add_argument(
        "--assign-leftovers", action="store_true", help="impute every session"
    )
    command.add_argument(
        "--clean-always", action="store_true", help="pass no batch through"
    )


def setting(text: str) -> tuple[str, str]:
    """Split ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


def _parse_parameters(
    function: Callable, texts: Mapping[str, str]
) -> dict[str, object]:
    declared = list(inspect.signature(function).parameters.values())[2:]
    readers = {p.name: PARAMETER_PARSERS.get(type(p.default), str) for p in declared}
    if unknown := sorted(texts.keys() - readers.keys()):
        raise SystemExit(f"{function.__name__} takes {list(readers)}, not {unknown}")
    return {name: readers[name](text) for name, text in texts.items()}


def _build_cleaning_rules(args: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        respell=args.respell,
        mixed=args.mixed,
        assign_leftovers=args.assign_leftovers,
        clean_always=args.clean_always,
    )


def _show_daily_report(report: DataFrame, args: argparse.Namespace) -> None:
    report.show((args.last - args.first).days + 1, truncate=False)
