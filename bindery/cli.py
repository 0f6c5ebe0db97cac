"""Clean and publish a book publisher's feeds."""

import argparse
import inspect
import json
import logging
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_date
from pyspark.sql.streaming import StreamingQuery

from bindery import queries
from bindery.defaults import TRAFFIC_START
from bindery.jobs import daily, upkeep
from bindery.jobs.lookups import DATABASE_FEEDS, with_databases
from bindery.plans.mail.messages import REPORT_SENDER
from bindery.plans.promos.grid import EXTRA_TABS
from bindery.schemas import FEED_SCHEMAS
from bindery.scratch import release_scratch
from bindery.session import session_builder
from bindery.sinks.jdbc import JdbcTable
from bindery.sinks.tables import Warehouse
from bindery.sources.documents import Connector
from bindery.sources.feeds import FeedReader, make_feed_reader, read_feed, watch_feed
from bindery.sources.files import watch_folder
from bindery.sources.jdbc import Connection
from bindery.streaming import arrivals, deals, mail, subscribers, traffic

STREAMS = (
    "traffic_reports",
    "file_arrivals",
    "traffic_totals",
    "deal_matches",
    "report_mail",
    "subscriber_state",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_summaries(getattr(queries, name) for name in queries.__all__))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bindery").setLevel(logging.INFO)
    builder = session_builder()
    if args.command != "query":
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    try:
        return args.handler(spark, args)
    finally:
        release_scratch(spark)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.create(spark, args.database, args.warehouse)


def _build_daily_run(
    spark: SparkSession, args: argparse.Namespace, feeds: FeedReader
) -> daily.DailyRun:
    feeds = with_databases(feeds, spark, **ChainMap(*reversed(args.lookups)))
    if args.operational:
        operational = partial(JdbcTable, spark, connection=args.operational)
    else:
        name = f"{args.database}_operational"
        root = f"{args.warehouse}/operational"
        operational = Warehouse.create(spark, name, root).table
    return daily.DailyRun(
        args.run_day,
        feeds,
        _create_warehouse(spark, args),
        operational,
        analytical=args.analytical
        and partial(JdbcTable, spark, connection=args.analytical),
        traffic_start=args.traffic_start,
        check_period=args.check_period,
        extra_tabs=tuple(args.extra_tabs),
        report_sender=args.report_sender,
        check_isbn=args.check_isbn,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    feeds = daily.feeds_of_day(
        _create_warehouse(spark, args), args.data, args.run_day, **dict(args.input)
    )
    outcomes_df = daily.run_daily_feeds(_build_daily_run(spark, args, feeds), args.jobs)
    outcomes_df = outcomes_df.filter(col("job").isin(*args.jobs))
    outcomes_df.select("job", "outcome", "n_rows", "n_columns", "detail").show(
        truncate=60
    )
    return 1 if daily.failures(outcomes_df) else 0


def _update(spark: SparkSession, args: argparse.Namespace) -> int:
    run = _build_daily_run(
        spark, args, make_feed_reader(spark, args.data, **dict(args.input))
    )
    for name in args.names:
        upkeep.UPDATES[name](run)
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    query = getattr(queries, args.name)
    if args.run_day and "run_day" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} does not depend on the run day")
    result_df = query(
        spark, args.data, **({"run_day": args.run_day} if args.run_day else {})
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=40)
    return 0


def _watch(spark: SparkSession, args: argparse.Namespace) -> int:
    _start_stream(spark, args).awaitTermination()
    return 0


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    warehouse = _create_warehouse(spark, args)
    sink_options = {
        "target": warehouse.table(args.stream),
        "checkpoint": warehouse.folder(f"checkpoints/{args.stream}"),
        "every": args.every,
    }
    # A stream can run past a month boundary, so run_day defaults to each micro-batch's current date.
    date_range = {
        "start": args.traffic_start,
        "run_day": args.run_day or current_date(),
    }
    stream_files = partial(
        watch_folder, spark, args.folder, files_per_batch=args.files_per_batch
    )
    stream_feed = partial(
        watch_feed, spark, args.folder, files_per_batch=args.files_per_batch
    )
    match args.stream:
        case "traffic_reports":
            return traffic.start_report_loads(
                stream_files(), **sink_options, **date_range
            )
        case "file_arrivals":
            return arrivals.start_arrival_log(stream_files(), **sink_options)
        case "traffic_totals":
            return traffic.start_product_totals(
                stream_feed("traffic_rows"), **sink_options
            )
        case "deal_matches":
            pricing_df = read_feed(spark, args.data, "pricing")
            return deals.start_deal_matching(
                stream_feed("deal_rows"), pricing_df, **sink_options
            )
        case "report_mail":
            messages_df = stream_feed("mail_messages")
            return mail.start_report_watch(
                messages_df, **sink_options, sender=args.report_sender
            )
        case _:
            return subscribers.start_profile_updates(
                stream_feed("subscriber_rows"), **sink_options
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bindery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    query_parser = subparsers.add_parser("query", help="run one query on a data folder")
    query_parser.set_defaults(handler=_query)
    query_parser.add_argument("name", choices=queries.__all__, metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the data folder")
    query_parser.add_argument(
        "--run-day", type=date.fromisoformat, help="the day to take as today"
    )
    query_parser.add_argument(
        "--out", help="a new folder for the result; by default some rows are shown"
    )

    run_parser = subparsers.add_parser(
        "run", help="publish the day's feeds, or resume a stopped run"
    )
    run_parser.set_defaults(handler=_run)
    run_parser.add_argument("--jobs", nargs="+", choices=daily.JOBS, default=daily.JOBS)
    _add_job_options(run_parser)

    update_parser = subparsers.add_parser(
        "update",
        help="run further jobs on the published tables",
        epilog=_format_summaries(upkeep.UPDATES.values()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    update_parser.set_defaults(handler=_update)
    update_parser.add_argument(
        "names", nargs="+", choices=upkeep.UPDATES, metavar="NAME"
    )
    _add_job_options(update_parser)

    watch_parser = subparsers.add_parser(
        "watch", help="process what has arrived in a folder"
    )
    watch_parser.add_argument("stream", choices=STREAMS)
    watch_parser.add_argument("folder", help="the folder to watch")
    _add_publishing_options(watch_parser)
    watch_parser.set_defaults(handler=_watch, run_day=None)
    watch_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    watch_parser.add_argument("--files-per-batch", type=int)
    return parser


def _add_publishing_options(parser: argparse.ArgumentParser) -> None:
    add_option = parser.add_argument
    add_option("--data", required=True, help="the data folder")
    add_option(
        "--warehouse",
        required=True,
        help="the folder for tables, CSV copies and checkpoints",
    )
    add_option("--database", default="feeds", help="the catalog database to publish to")
    add_option("--run-day", type=date.fromisoformat, default=date.today())
    add_option("--traffic-start", type=date.fromisoformat, default=TRAFFIC_START)
    add_option("--report-sender", default=REPORT_SENDER)


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    _add_publishing_options(parser)
    add_option = parser.add_argument
    add_option("--input", type=_input, action="append", default=[], metavar="FEED=PATH")
    add_option(
        "--connector",
        type=_connector,
        action="append",
        dest="input",
        metavar="COLLECTION=FILE",
        help="read a document collection from the source and with the options in this file",
    )
    add_option(
        "--lookups",
        type=_lookups,
        action="append",
        default=[],
        metavar="[FEED=]FILE",
        help="connection file: read pricing, retail_catalog or both there",
    )
    add_option(
        "--analytical",
        type=_connection,
        help="connection file: publish analysts' tables there",
    )
    add_option(
        "--operational",
        type=_connection,
        help="connection file: publish shop tables there",
    )
    add_option(
        "--extra-tabs",
        nargs="*",
        default=EXTRA_TABS,
        help="older workbook tabs to read",
    )
    add_option("--no-period-check", dest="check_period", action="store_false")
    add_option("--check-isbn", help="the book whose links are logged as a spot check")


def _format_summaries(functions: Iterable[Callable]) -> str:
    return "\n".join(
        f"{f.__name__:28}{inspect.getdoc(f).splitlines()[0]}" for f in functions
    )


def _input(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in FEED_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected FEED=PATH, with a feed out of {list(FEED_SCHEMAS)}"
        )
    return name, path


def _connector(text: str) -> tuple[str, Connector]:
    name, _, path = text.partition("=")
    if name not in ("books", "newsletter_books"):
        raise argparse.ArgumentTypeError("expected books=FILE or newsletter_books=FILE")
    return name, _load_json_config(Connector, path)


def _lookups(text: str) -> dict[str, Connection]:
    name, _, path = text.partition("=")
    if name in DATABASE_FEEDS:
        return {name: _connection(path)}
    return dict.fromkeys(DATABASE_FEEDS, _connection(text))


def _connection(path: str) -> Connection:
    return _load_json_config(Connection, path)


def _load_json_config[T](config_cls: type[T], path: str) -> T:
    """Load a config object from a JSON file, which keeps passwords off the command line."""
    try:
        return config_cls(**json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        message = f"{path} is no {config_cls.__name__.lower()} file: {error}"
        raise argparse.ArgumentTypeError(message) from error
