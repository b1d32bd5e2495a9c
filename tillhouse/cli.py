"""Command-line interface. Each command runs one job and exits with 1 if data fails validation."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse import invoice, queries, tables
from tillhouse.errors import TableNotFoundError, ValidationError
from tillhouse.jobs import (
    exchange,
    ingest,
    layouts,
    merge,
    run,
    screening,
    summary,
    transform,
)
from tillhouse.jobs.archive import archive_log
from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.retry import DEFAULT_RETRY, RetryPolicy
from tillhouse.jobs.star import build_star, merge_into_star
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import invoices, loading, monitoring
from tillhouse.streaming.runner import read_parquet_stream

Options = argparse.Namespace
Command = Callable[[Options], int | None]

_TABLES = {table.name: table for table in tables.INPUT_TABLES}

# Input table and job for each stream. `_LISTED_STREAMS` also require a manifest table (--listing).
_STREAMS = {
    "latest-invoices": (tables.RAW, invoices.track_latest_invoices),
    "daily-revenue": (tables.RAW, invoices.track_daily_revenue),
    "load-quality": (tables.BACKLOG_RAW, invoices.track_load_quality),
    "failures": (tables.LOG, monitoring.watch_failures),
    "stalled-ingests": (tables.LOG, monitoring.watch_ingests),
}
_LISTED_STREAMS = {
    "csv-lines": (tables.CSV_LINES, loading.ingest_lines),
    "loads": (tables.BACKLOG_RAW, loading.merge_loads),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return options.command(options) or 0
    except (ValidationError, TableNotFoundError, FileNotFoundError) as error:
        print(f"FAILED: {error}", file=sys.stderr)
        return 1


def _run(options: Options) -> int:
    """Ingest, transform and report on each file in the given order."""
    warehouse = _get_warehouse(options)
    loads = ingest.create_loads(warehouse, options.files, options.at)
    reports = run.process_deliveries(
        warehouse, loads, retry=_build_retry_policy(options)
    )
    print(*reports, sep="\n")
    return int(any(report.error for report in reports))


def _ingest(options: Options) -> None:
    """Overwrite the raw table from a plain or compressed CSV file, or a directory of them."""
    warehouse = _get_warehouse(options)
    result = _build_retry_policy(options).run(
        lambda: ingest.ingest_file(warehouse, options.file, options.at)
    )
    print(f"ingested run_id={result.run_id} raw_cnt={result.raw_cnt}")


def _repair(options: Options) -> None:
    """Fix misspelled values in the raw table and replace placeholder ids with unique ids."""
    screening.repair_raw(_get_warehouse(options), options.placeholders)


def _transform(options: Options) -> None:
    """Clean the raw table and merge it into the fact table."""
    warehouse = _get_warehouse(options)
    result = _build_retry_policy(options).run(
        lambda: transform.transform_load(warehouse, options.at)
    )
    print(
        f"loaded run_id={result.run_id} staging_cnt={result.staging_cnt} dw_cnt={result.totals.dw_cnt}"
    )


def _report(options: Options) -> None:
    """Print the row count of each layer and the total revenue."""
    print(run.report(_get_warehouse(options)))


def _backfill(options: Options) -> int:
    """Apply the pending loads in the backlog. Also resumes an interrupted run."""
    warehouse = _get_warehouse(options)
    outcomes = _build_retry_policy(options).run(
        lambda: backfill(warehouse, quarantine=options.quarantine)
    )
    for outcome in outcomes:
        print(
            f"{outcome.load.file_name}: {outcome.verdict} staging_cnt={outcome.staging_cnt}"
        )
    return int(any(outcome.error for outcome in outcomes))


def _restore(options: Options) -> None:
    """Roll back the loads whose batch time is after the given timestamp."""
    merge.restore_fact(_get_warehouse(options), options.as_of)


def _stream(options: Options) -> None:
    """Stream Parquet files from a landing directory, resuming from the last checkpoint."""
    if (options.name in _LISTED_STREAMS) != bool(options.listing):
        sys.exit(
            f"--listing is needed by {' and '.join(_LISTED_STREAMS)}, and only by them"
        )
    table, start_query = (_STREAMS | _LISTED_STREAMS)[options.name]
    warehouse = _get_warehouse(options)
    listing_args = [options.listing] if options.listing else []
    stream_df = read_parquet_stream(warehouse.spark, table, options.landing)
    start_query(
        stream_df, *listing_args, warehouse, interval=options.interval
    ).awaitTermination()


def _preflight(options: Options) -> int:
    """Validate files for ingestion without loading them."""
    outcomes = ingest.check_files(_get_spark(options), options.files)
    for outcome in outcomes:
        print(
            f"{outcome.load.file_name}: {outcome.error or f'{outcome.raw_cnt} sound records'}"
        )
    return int(any(outcome.error for outcome in outcomes))


def _adopt(options: Options) -> None:
    """Register existing Parquet data as a table without copying it."""
    _get_warehouse(options).adopt({_TABLES[options.table]: options.paths})


def _layout(options: Options) -> None:
    """Rewrite the fact table in a different storage layout, which later merges preserve."""
    layouts_by_name = {
        "plain": layouts.Plain(),
        "monthly": layouts.Monthly(),
        "bucketed": layouts.Bucketed(options.buckets),
    }
    layouts.change_layout(_get_warehouse(options), layouts_by_name[options.kind])


def _summarize(options: Options) -> None:
    """Materialize the daily revenue summary, which later merges keep up to date."""
    summary.store_daily_revenue(_get_warehouse(options))


def _star(options: Options) -> None:
    """Build a star schema from the fact table, or merge the staging table into the existing one."""
    if options.merge:
        merge_into_star(_get_warehouse(options), options.at)
    else:
        build_star(_get_warehouse(options))


def _archive_log(options: Options) -> None:
    """Move runs that ended before the cutoff to the monthly archive and compact the log."""
    archive_log(_get_warehouse(options), options.cutoff)


def _export_csv(options: Options) -> None:
    """Export the fact table to a new directory in the source CSV format."""
    exchange.export_csv(_get_warehouse(options).read(tables.FACT), options.folder)


def _export_database(options: Options) -> None:
    """Copy the fact table to a database, or merge the staging table into the database table."""
    warehouse = _get_warehouse(options)
    database = _get_database(options)
    if options.merge:
        staging_df = warehouse.read(tables.STAGING)
        exchange.merge_into_database(staging_df, database, options.table, options.at)
    else:
        exchange.copy_to_database(warehouse.read(tables.FACT), database, options.table)


def _import_database(options: Options) -> None:
    """Initialize a new warehouse from a fact table in a database."""
    warehouse = _get_warehouse(options)
    database = _get_database(options)
    exchange.import_from_database(
        warehouse, database, options.table, options.split_column
    )


def _unused(options: Options) -> None:
    """List directories that the latest snapshots no longer reference. Nothing is deleted."""
    print(*_get_warehouse(options).unused_folders(options.keep), sep="\n")


def _query(options: Options) -> None:
    """Run a named query against a warehouse or a directory of Parquet tables."""
    result_df = queries.catalog()[options.name](_get_spark(options), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _queries(options: Options) -> None:
    """List the named queries."""
    for name, query in queries.catalog().items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument("--retries", type=int, default=DEFAULT_RETRY.retries)
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=DEFAULT_RETRY.delay_seconds,
        metavar="SECONDS",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *, warehouse: bool = True, batch_time: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if warehouse:
            subparser.add_argument("warehouse", help="root folder of the warehouse")
        if batch_time:
            subparser.add_argument(
                "--at", type=_parse_timestamp, help="batch time in UTC; by default now"
            )
        return subparser

    add_command("run", _run, batch_time=True).add_argument("files", nargs="+")
    add_command("ingest", _ingest, batch_time=True).add_argument("file")
    add_command("repair", _repair).add_argument(
        "--placeholders", nargs="*", metavar="ID", default=invoice.PLACEHOLDER_IDS
    )
    add_command("transform", _transform, batch_time=True)
    add_command("report", _report)
    add_command("backfill", _backfill).add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty invoices aside and load the rest",
    )
    add_command("restore", _restore).add_argument("as_of", type=_parse_timestamp)
    add_command("preflight", _preflight, warehouse=False).add_argument(
        "files", nargs="+"
    )

    subparser = add_command("stream", _stream)
    subparser.add_argument("name", choices=_STREAMS | _LISTED_STREAMS)
    subparser.add_argument("landing")
    subparser.add_argument(
        "--listing", help="Parquet table of the files or loads that will arrive"
    )
    subparser.add_argument(
        "--interval", help="keep running, at an interval such as '1 minute'"
    )

    subparser = add_command("adopt", _adopt)
    subparser.add_argument("table", choices=_TABLES)
    subparser.add_argument("paths", nargs="+")

    subparser = add_command("layout", _layout)
    subparser.add_argument("kind", choices=["plain", "monthly", "bucketed"])
    subparser.add_argument("--buckets", type=int, default=256)

    add_command("summarize", _summarize)
    add_command("star", _star, batch_time=True).add_argument(
        "--merge", action="store_true", help="merge only the staged batch"
    )
    add_command("archive-log", _archive_log).add_argument(
        "cutoff", type=_parse_timestamp
    )
    add_command("export-csv", _export_csv).add_argument("folder")

    subparser = add_command("export-database", _export_database, batch_time=True)
    _add_database_arguments(subparser)
    subparser.add_argument(
        "--merge", action="store_true", help="send only the staged batch"
    )

    subparser = add_command("import-database", _import_database)
    _add_database_arguments(subparser)
    subparser.add_argument(
        "--split-column", default="date", help="column whose ranges are read apart"
    )

    add_command("unused", _unused).add_argument(
        "--keep", type=int, default=100, metavar="RELEASES"
    )

    subparser = add_command("query", _query, warehouse=False)
    subparser.add_argument("name", choices=queries.catalog(), metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    add_command("queries", _queries, warehouse=False)
    return parser


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("url", help="JDBC URL")
    parser.add_argument("table")
    parser.add_argument(
        "--properties", type=Path, help="JSON file with the user and password"
    )
    parser.add_argument("--connections", type=int, default=Database.connections)


def _parse_timestamp(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def _get_spark(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _get_warehouse(options: Options) -> Warehouse:
    return Warehouse(_get_spark(options), options.warehouse)


def _get_database(options: Options) -> Database:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return Database(_get_spark(options), options.url, properties, options.connections)


def _build_retry_policy(options: Options) -> RetryPolicy:
    return RetryPolicy(options.retries, options.retry_delay)
