"""The command line: ``python -m tickloom <command>``, or the same through ``spark-submit``."""

import argparse
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import MAX_CONCURRENT_REQUESTS, POLL_INTERVAL
from tickloom.functions.times import exchange_now
from tickloom.jobs import archive_load, ingest, reports, tape
from tickloom.jobs.compaction import CompactHistory
from tickloom.jobs.polling import Poller, store_polls
from tickloom.jobs.records import IngestRecords, Sink
from tickloom.plans.registry import discover_queries
from tickloom.session import build_session
from tickloom.sinks.catalog import RunDatabases, TickTable
from tickloom.sinks.files import write_symbol_csv
from tickloom.sinks.jdbc import SqlDatabase, SqlRunHistory
from tickloom.sinks.partitioned import write_runs
from tickloom.sources.live import LiveSource, start_polling_query
from tickloom.sources.service import TradeService, fetch_watchlists
from tickloom.sources.symbol_file import read_symbol_file
from tickloom.sources.tables import Tables
from tickloom.sources.transports import HttpTransport, TransportLike
from tickloom.streaming.views import VIEWS, open_view

Args = argparse.Namespace


def _bearer(variable: str | None) -> dict[str, str]:
    return {"Authorization": f"Bearer {os.environ[variable]}"} if variable else {}


def _build_transport(args: Args) -> TransportLike:
    return pkgutil.resolve_name(args.transport) if args.transport else HttpTransport()


def _service(args: Args) -> TradeService:
    return TradeService(
        args.url,
        _build_transport(args),
        _bearer(args.token_env),
        args.max_concurrency,
        args.max_tries,
        args.backoff,
    )


def _load_watchlists(spark: SparkSession, args: Args, run_ts: datetime) -> DataFrame:
    accounts = dict(enumerate(map(_bearer, args.account_token_env or [None])))
    return fetch_watchlists(
        spark, args.watchlist_url, accounts, run_ts, _build_transport(args)
    )


def _resolve_run_time(args: Args) -> datetime:
    return (args.run_time or exchange_now()).replace(microsecond=0)


def _build_sql_history(spark: SparkSession, args: Args) -> SqlRunHistory | None:
    if not args.jdbc_url_env:
        return None
    return SqlRunHistory(
        spark, SqlDatabase(os.environ[args.jdbc_url_env]), args.table_per_symbol
    )


def _build_ingest(spark: SparkSession, args: Args, *own_sinks: Sink) -> ingest.Ingest:
    sql = _build_sql_history(spark, args)
    sinks = [*own_sinks, sql.write] if sql else own_sinks
    records = IngestRecords(spark, args.data)
    databases = RunDatabases(spark, records.history, args.database_prefix)
    return ingest.Ingest(
        _service(args), databases, records, sinks, vars(args).get("first")
    )


def ingest_watchlist(spark: SparkSession, args: Args) -> None:
    """Fetch the trades of watched symbols into a new database for the run."""
    run_ts = _resolve_run_time(args)
    _build_ingest(spark, args).from_watchlists(
        _load_watchlists(spark, args, run_ts), run_ts
    )


def ingest_file(spark: SparkSession, args: Args) -> None:
    """Fetch the trades of a symbol file into a table, CSV files and an object store."""
    run_ts = _resolve_run_time(args)
    lines = read_symbol_file(spark, args.symbol_file, run_ts)
    _build_ingest(spark, args).from_symbol_file(
        lines, args.csv_folder, args.store, run_ts
    )


def poll(spark: SparkSession, args: Args) -> None:
    """Poll the service at an interval and store every poll as its own snapshot."""
    records = IngestRecords(spark, args.data)
    interval = None if args.once else args.interval
    source = LiveSource(spark, _service(args), records.landing)
    poller = Poller(source, records)

    def poll_now(run_ts: datetime, name: str) -> None:
        if args.symbol_file:
            poller.from_symbol_file(
                read_symbol_file(spark, args.symbol_file, run_ts), name
            )
        else:
            poller.from_watchlists(_load_watchlists(spark, args, run_ts), name)

    table = TickTable(spark, args.table, f"{args.data}/table")
    sinks = [table.write, partial(write_runs, root=records.history)]
    targets = {"sql": _build_sql_history(spark, args), "csv_to": args.csv_to}
    polling = start_polling_query(
        spark, poll_now, f"{args.data}/checkpoints/poll", interval
    )
    if args.once:
        polling.awaitTermination()
    checkpoint = f"{args.data}/checkpoints/store"
    storing = store_polls(
        source.read_stream(), sinks, records, checkpoint, interval, **targets
    )
    if args.once:
        storing.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def resume(spark: SparkSession, args: Args) -> None:
    """Finish a stopped or faulty ingest without fetching anything that was answered."""
    sinks = [lambda ticks: write_symbol_csv(ticks, *args.csv_to)] if args.csv_to else []
    _build_ingest(spark, args, *sinks).resume(args.run_time)


def load_archive(spark: SparkSession, args: Args) -> None:
    """Load the CSV archive into one typed history table."""
    tables = Tables(spark, args.data)
    archive_load.load_archive(
        spark, args.archive or tables.files, tables.calendar, args.target
    )


def build_tape(spark: SparkSession, args: Args) -> None:
    """Build the ordered record of trades from everything collected."""
    tables = Tables(spark, args.data)
    tape.build_tape(
        tables.files, tables.ticks, tables.responses, tables.calendar, args.target
    )


def merge_runs(spark: SparkSession, args: Args) -> None:
    """Merge the runs that have landed since the last call into the stored record of trades."""
    tables = Tables(spark, args.data)
    ledger = tape.TradeLedger(spark, args.target, tables.calendar)
    ledger.follow(
        tables.stream("api_responses"), f"{args.target}/checkpoint"
    ).awaitTermination()


def compact(spark: SparkSession, args: Args) -> None:
    """Copy the run history into a store that holds each tick once, and show what that saves."""
    tables = Tables(spark, args.data)
    history = CompactHistory(spark, args.target, tables.calendar)
    history.add(tables.ticks)
    history.report().orderBy("trade_date", ascending=False).show()


def follow(spark: SparkSession, args: Args) -> None:
    """Keep a live view, such as latest prices or error rates, current as data lands."""
    view = open_view(args.view, Tables(spark, args.data), f"{args.target}/rows")
    view.start(
        f"{args.target}/checkpoint", None if args.once else args.interval
    ).awaitTermination()
    view.read().show(truncate=60)


def report(spark: SparkSession, args: Args) -> None:
    """Write the monitoring table with one row per run."""
    tables = Tables(spark, args.data)
    reports.write_run_report(
        tables.listed, tables.responses, tables.events, args.target
    )


def query(spark: SparkSession, args: Args) -> None:
    """Run a named query, and show its first rows or write all of them."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("trade service").add_argument
    add(
        "--url",
        required=True,
        help="page address with {symbol}, {page} and {size} fields",
    )
    add(
        "--token-env", help="environment variable that holds the service's bearer token"
    )
    add("--transport", help="module:name of a transport to use instead of HTTP")
    add(
        "--max-concurrency",
        type=int,
        default=MAX_CONCURRENT_REQUESTS,
        help="requests at once",
    )
    add(
        "--max-tries",
        type=int,
        default=TradeService.max_tries,
        help="tries per request",
    )
    add(
        "--backoff",
        type=float,
        default=TradeService.backoff_seconds,
        help="first wait in seconds",
    )


def _add_account_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--account-token-env",
        action="append",
        help="environment variable that holds an account's bearer token; may be repeated",
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", default=POLL_INTERVAL, help="time between triggers"
    )
    parser.add_argument(
        "--once", action="store_true", help="do what is due now and stop"
    )


def _add_sql_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group(
        "SQL database, with one schema per run"
    ).add_argument
    add(
        "--jdbc-url-env",
        help="environment variable with the JDBC URL of a database to also load",
    )
    add(
        "--table-per-symbol",
        action="store_true",
        help="data_<symbol> instead of one table",
    )


def _add_sink_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database-prefix", default="", help="text before each database's name"
    )
    _add_sql_options(parser)


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="now by default"
    )
    parser.add_argument(
        "--first", type=int, help="make a trial run with this many symbols"
    )
    _add_service_options(parser)
    _add_sink_options(parser)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Collect and analyse trades."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, target: bool = False) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        added.add_argument(
            "--data", required=True, help="the collector's folder of tables"
        )
        if target:
            added.add_argument(
                "--target", required=True, help="folder for what the job writes"
            )
        return added

    options = command(ingest_watchlist)
    options.add_argument("--watchlist-url", required=True)
    _add_account_option(options)
    _add_ingest_options(options)

    options = command(ingest_file)
    options.add_argument(
        "--symbol-file", required=True, help="text with one symbol per line"
    )
    options.add_argument("--csv-folder", required=True)
    options.add_argument(
        "--store", required=True, help="folder or bucket, such as s3://bucket"
    )
    _add_ingest_options(options)

    options = command(poll)
    symbols = options.add_mutually_exclusive_group(required=True)
    symbols.add_argument("--symbol-file")
    symbols.add_argument("--watchlist-url")
    _add_account_option(options)
    options.add_argument(
        "--table", default="polled_ticks", help="catalog table for the ticks"
    )
    options.add_argument(
        "--csv-to", nargs="+", default=(), help="folders or buckets for CSV files"
    )
    _add_trigger_options(options)
    _add_service_options(options)
    _add_sql_options(options)

    options = command(resume)
    options.add_argument("--run-time", type=datetime.fromisoformat, required=True)
    options.add_argument(
        "--csv-to", nargs="+", help="folders or buckets for the run's CSV files"
    )
    _add_service_options(options)
    _add_sink_options(options)

    options = command(load_archive, target=True)
    options.add_argument(
        "--archive", help="archive folder; the table snapshot_files by default"
    )

    for job in (build_tape, merge_runs, compact, report):
        command(job, target=True)

    options = command(follow, target=True)
    options.add_argument("view", choices=VIEWS)
    _add_trigger_options(options)

    options = command(query)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("--output", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
