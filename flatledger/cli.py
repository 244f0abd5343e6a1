"""The command line: ``python -m flatledger <command> --help``."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flatledger import schemas
from flatledger.operators.audit import audit_history
from flatledger.operators.reports import (
    BIG_CITY_RENTS,
    CLASSIC_RENTS,
    monthly_price_report,
)
from flatledger.operators.tracker import load_status
from flatledger.plans import backup, daily, merging, sql
from flatledger.plans.replica import replicate, compact_replica
from flatledger.plans.rollback import roll_back
from flatledger.plans.snapshots import take_snapshots
from flatledger.plans.staging import purge_staging
from flatledger.queries import all_queries
from flatledger.session import build_session
from flatledger.sources.offers import JsonFeed, OfferSource, StoredPages
from flatledger.sources.store import ConcurrentWriteError, Store
from flatledger.sources.tables import read_start_urls, use_all_cores
from flatledger.sources.warehouse import Warehouse
from flatledger.streaming.landing import stage_landing_files

_MAX_DISPLAY_ROWS = 100
_EXPECTED_ERRORS = (
    ConcurrentWriteError,
    FileExistsError,
    backup.IncompleteBackupError,
    merging.IncompleteStagingError,
    schemas.DefinitionError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A resulting table is shown, or written as Parquet with ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    crawl_parts = [
        getattr(args, name, None) for name in ("pages", "start_urls", "places")
    ]
    if any(crawl_parts) and not all(crawl_parts):
        parser.error("--pages, --start-urls and --places go together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flatledger").setLevel(logging.INFO)

    try:
        result = args.command(build_session(), args)
    except _EXPECTED_ERRORS as refusal:
        raise SystemExit(f"stopped: {refusal}") from refusal
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from existing Parquet tables and CSV snapshots, without copying them."""
    warehouse = Warehouse(spark, args.warehouse).adopt(
        args.staging, args.history, args.tracker
    )
    if args.snapshots:
        warehouse.adopt_snapshots(args.snapshots)


def _partition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an adopted staging table into a folder per source and day, which queries can prune."""
    copied = Warehouse(spark, args.warehouse).partition_staging()
    print(f"source-days: {len(copied)}, rows: {sum(copied.values())}")


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one day's CSV snapshots, replacing earlier ones."""
    for source in _resolve_sources(spark, args):
        take_snapshots(Warehouse(spark, args.warehouse), source, args.day)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one day through snapshot, staging and merge, skipping what is done."""
    _exit_on_failure(
        daily.run_day(
            Warehouse(spark, args.warehouse), _resolve_sources(spark, args), args.day
        )
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish the outstanding work of all days."""
    _exit_on_failure(
        daily.run_outstanding(
            Warehouse(spark, args.warehouse), _resolve_sources(spark, args)
        )
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the snapshot files that land in a folder, each exactly once."""
    warehouse = Warehouse(spark, args.warehouse)
    stage_landing_files(args.folder, warehouse, args.every).awaitTermination()


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the history with that of everything in staging."""
    merging.rebuild_history(Warehouse(spark, args.warehouse), args.force)


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fold late days into the history, and show the versions that changed."""
    return merging.repair_late_days(Warehouse(spark, args.warehouse))


def _rollback(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Undo all merges after a day, and show the versions whose last sighting is gone."""
    report = roll_back(Warehouse(spark, args.warehouse), args.day)
    print(
        f"undone: {len(report.undone)}, of them without staged rows: {len(report.unstaged)}"
    )
    return report.guessed


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show what a range of days did to the history, or export it with --output."""
    return Warehouse(spark, args.warehouse).ledger().changes(args.first, args.last)


def _replicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a separate copy of the history, or bring it up to date from the changes since."""
    replica = Store(spark, args.copy)
    applied = replicate(Warehouse(spark, args.warehouse), replica)
    if args.settle:
        compact_replica(replica)
    for (day, change), count in sorted(applied.items()):
        print(day, change, count)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather the history's files, optionally in another number of buckets."""
    merging.compact_history(Warehouse(spark, args.warehouse), args.buckets)


def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove safely merged days from staging."""
    return purge_staging(Warehouse(spark, args.warehouse), args.keep_days).orderBy(
        "source", "ds"
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files and folders that the warehouse no longer needs."""
    for path in Warehouse(spark, args.warehouse).unused_paths():
        print(path)


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the load state of each source and day, latest first."""
    warehouse = Warehouse(spark, args.warehouse)
    return load_status(warehouse.tracker(), warehouse.staging()).orderBy(
        "ds", ascending=False
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the price history, or export it with --output."""
    return Warehouse(spark, args.warehouse).history()


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the versions that break a rule of the history."""
    return audit_history(Warehouse(spark, args.warehouse).history())


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a month's rent report."""
    history = Warehouse(spark, args.warehouse).history()
    segment = BIG_CITY_RENTS if args.year else CLASSIC_RENTS
    report = monthly_price_report(history, args.month, args.year, segment)
    return report.orderBy("city", "area_category")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query on the tables offers, offer_changes, etl_tracker and stg_<source>."""
    return sql.query_warehouse(
        Warehouse(spark, args.warehouse), args.text, dict(args.set)
    )


def _backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Dump all tables as compressed text into a dated subfolder."""
    print(backup.create_backup(Warehouse(spark, args.warehouse), args.folder, args.day))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a backup and fill an empty warehouse from it."""
    backup.restore(args.backup, Warehouse(spark, args.warehouse))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return all_queries()[args.name](spark, args.data_dir)


def _resolve_sources(
    spark: SparkSession, args: argparse.Namespace
) -> list[OfferSource]:
    sources: list[OfferSource] = []
    if args.pages:
        start_lines = read_start_urls(spark, args.start_urls)
        places = spark.read.schema(schemas.PLACES).parquet(args.places)
        pages = use_all_cores(
            spark.read.schema(schemas.PAGES).parquet(args.pages), "page_id"
        )
        filter_cities = not args.all_cities
        sources.append(
            StoredPages(start_lines, places, pages, args.page_limit, filter_cities)
        )
    if args.feed:
        sources.append(
            JsonFeed(spark.read.schema(schemas.FEED_RECORDS).parquet(args.feed))
        )
    return sources


def _exit_on_failure(report: daily.RunReport) -> None:
    steps = ("extracted", "staged", "failed", "merged")
    print(", ".join(f"{step}: {len(getattr(report, step))}" for step in steps))
    report.row_counts().orderBy("ds", "source").show(_MAX_DISPLAY_ROWS)
    if report.failed:
        raise SystemExit(
            f"not staged: {', '.join(day.file_name for day in report.failed)}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flatledger", description="Track flat prices."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        subparser.set_defaults(command=command)
        return subparser

    warehouse, sources, day, table = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument("warehouse", help="folder of the warehouse")
    sources.add_argument("--pages", help="Parquet table of stored result pages")
    sources.add_argument("--start-urls", help="text file with one listing URL per line")
    sources.add_argument("--places", help="Parquet table of crawl settings per place")
    sources.set_defaults(page_limit=None)
    sources.add_argument(
        "--all-cities", action="store_true", help="turn the city filter off"
    )
    sources.add_argument("--feed", help="Parquet table of JSON records")
    day.add_argument(
        "--day",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="default: today",
    )
    table.add_argument("--output", help="new folder for the whole result, as Parquet")

    adopt = add(_adopt, warehouse)
    for option in ("--staging", "--history", "--tracker", "--snapshots"):
        adopt.add_argument(option, metavar="PATH")
    add(_partition, warehouse)
    extract = add(_extract, warehouse, sources, day)
    extract.add_argument(
        "--page-limit", type=int, help="a trial of so many pages; never loaded"
    )
    add(_run, warehouse, sources, day)
    add(_resume, warehouse, sources)
    watch = add(_watch, warehouse)
    watch.add_argument("folder", help="folder in which snapshots appear")
    watch.add_argument(
        "--every", help='keep looking, as in "5 minutes"; default: look once'
    )
    rebuild = add(_rebuild, warehouse)
    rebuild.add_argument(
        "--force", action="store_true", help="even if days have been purged"
    )
    add(_repair, warehouse, table)
    rollback = add(_rollback, warehouse, table)
    rollback.add_argument(
        "day", type=dt.date.fromisoformat, help="the last day that stays merged"
    )
    changes = add(_changes, warehouse, table)
    changes.add_argument("--first", type=dt.date.fromisoformat, default=dt.date.min)
    changes.add_argument("--last", type=dt.date.fromisoformat, default=dt.date.max)
    delivery = add(_replicate, warehouse)
    delivery.add_argument("copy", help="folder of the copy")
    delivery.add_argument(
        "--settle", action="store_true", help="rewrite every changed month"
    )
    add(_compact, warehouse).add_argument("--buckets", type=int)
    add(_purge, warehouse, table).add_argument("--keep-days", type=int, default=3)
    add(_unused, warehouse)
    add(_status, warehouse, table)
    add(_history, warehouse, table)
    add(_audit, warehouse, table)
    report = add(_report, warehouse, table)
    report.add_argument("--month", type=int, choices=range(1, 13), required=True)
    report.add_argument(
        "--year", type=int, help="without it, that month of all years together"
    )
    ad_hoc = add(_sql, warehouse, table)
    ad_hoc.add_argument("text", help="the query")
    ad_hoc.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="bind :NAME",
    )
    add(_backup, warehouse, day).add_argument(
        "folder", help="folder that holds the backups"
    )
    add(_restore, warehouse).add_argument("backup", help="folder of one backup")
    query = add(_query, table)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="folder of the input tables")
    return parser
