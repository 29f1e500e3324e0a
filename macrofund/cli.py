"""The command line: one command per job, for any scheduler to call."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from macrofund.catalog import QUERIES, TABLES
from macrofund.dashboards import funds as fund_cards
from macrofund.dashboards import macro as macro_cards
from macrofund.dashboards.filters import filter_by_type_and_period
from macrofund.jobs.bootstrap import bootstrap_bronze
from macrofund.jobs.daily import daily_update
from macrofund.jobs.headline import files_to_headline
from macrofund.jobs.refresh import catch_up_late_reports, refresh_layers, register_views
from macrofund.jobs.registry import ingest_registry
from macrofund.jobs.reports import (
    backfill_reports,
    ingest_previous_month,
    ingest_report_lines,
)
from macrofund.jobs.series import ingest_series
from macrofund.plans.dataset import Dataset
from macrofund.plans.models import MODELS
from macrofund.quality.freshness import check_freshness
from macrofund.quality.reports import find_suspect_dates
from macrofund.quality.suite import find_failing_rows, run_data_tests
from macrofund.session import build_session
from macrofund.sources.delimited import Dialect
from macrofund.sources.inputs import read_deliveries
from macrofund.sources.series import SeriesSource, benchmark_catalog, feed_source
from macrofund.storage.database import SETTINGS_PREFIX, Database
from macrofund.storage.warehouse import Warehouse
from macrofund.storage.year_ranges import summarize_ranges, write_by_range
from macrofund.streaming import daily, ingest, totals

CARDS = {card.__name__: card for card in (*macro_cards.CARDS, *fund_cards.CARDS)}

# Each stream with the kind of input that its inbox holds.
STREAMS = {
    "report-archives": (ingest.stream_report_archives, "report_archives"),
    "registry-lines": (ingest.stream_registry_lines, "registry_lines"),
    "reject-counts": (ingest.stream_reject_counts, "report_lines"),
    "fund-daily": (daily.stream_fund_daily, "daily_reports"),
    "fund-monthly": (totals.stream_fund_monthly, "daily_reports"),
    "manager-flows": (totals.stream_manager_flows, "daily_reports"),
}

PARTITIONED_TABLES = {
    f"{spec.layer}.{spec.name}": spec for spec in TABLES if spec.partitioning
}

_MAX_DISPLAY_ROWS = 60


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if a check has the grade 'error'."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("macrofund").setLevel(logging.INFO)
    result = options.run(Warehouse(spark or build_session(), options.folder), options)
    if result is None:
        return 0
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    is_check = options.run in (_test, _freshness)
    return int(is_check and not result.filter("status = 'error'").isEmpty())


def _adopt(warehouse: Warehouse, options: Namespace) -> None:
    """Start bronze from input tables that were loaded elsewhere."""
    bootstrap_bronze(warehouse, Dataset(warehouse.spark, options.inputs))


def _ingest_series(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load the macro series up to today."""
    added = ingest_series(
        warehouse, *_get_series_inputs(warehouse, options), options.today
    )
    return added.groupBy("series_code").count()


def _ingest_registry(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Merge registry files into the stored registry."""
    files = _read_registry_files(warehouse, options)
    return ingest_registry(warehouse, files, dialect=_build_dialect(options))


def _ingest_month(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load the report archives of the previous month."""
    archives = options.archives
    dialect = _build_dialect(options)
    return ingest_previous_month(
        warehouse, archives, options.today, dialect=dialect
    ).archives


def _backfill(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load the report archives of a range of years."""
    reading = {"every_member": options.every_member, "dialect": _build_dialect(options)}
    load = backfill_reports(
        warehouse, options.archives, *options.years, options.today, **reading
    )
    return load.archives


def _update(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load the benchmarks, the registry and last month's reports, and refresh all tables."""
    files = _read_registry_files(warehouse, options), options.archives
    return daily_update(
        warehouse, *_get_series_inputs(warehouse, options), *files, options.today
    )


def _ingest_lines(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load report lines that are already split into fields, and quarantine the invalid ones."""
    lines = read_deliveries(warehouse.spark.read, options.lines, "report_lines")
    return ingest_report_lines(warehouse, lines)


def _write_ranges(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Copy the bronze reports into one historical block and one partition per later year."""
    write_by_range(warehouse, warehouse.bronze("reports"))
    return summarize_ranges(warehouse)


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the silver and gold tables."""
    refresh_layers(
        warehouse, domain=options.domain, layer=options.layer, full_refresh=options.full
    )


def _catch_up(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Add to silver the late reports that the lookback has missed."""
    return catch_up_late_reports(warehouse, loaded_since=options.loaded_since)


def _headline(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load all files, rebuild all tables and show the share of funds that beat the policy rate."""
    files = options.archives, _read_registry_files(warehouse, options)
    return files_to_headline(warehouse, *files, *options.years, options.today)


def _test(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Run the data tests on the silver and gold tables."""
    return run_data_tests(lambda name: MODELS[name].read(warehouse))


def _failures(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """List the rows that fail a data test."""
    return find_failing_rows(lambda name: MODELS[name].read(warehouse))


def _check_dates(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the bronze reports with impossible or doubtful dates."""
    return find_suspect_dates(warehouse.bronze("reports"), options.today)


def _scan(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Read a stored table from a date on, without touching its earlier partitions."""
    return warehouse.table(PARTITIONED_TABLES[options.table]).read_since(options.start)


def _freshness(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Grade the age of each bronze source."""
    return check_freshness(warehouse.bronze, options.as_of)


def _card(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Show a dashboard card. The filters apply to the fund cards."""
    card = CARDS[options.name]
    if card in macro_cards.CARDS:
        return card(MODELS["macro_monthly"].read(warehouse))
    months = MODELS["fund_monthly"].read(warehouse)
    return card(
        filter_by_type_and_period(months, options.types, options.start, options.end)
    )


def _sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run Spark SQL over the silver and gold tables."""
    register_views(warehouse)
    return warehouse.spark.sql(options.statement)


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Copy a silver or gold table to the configured relational database."""
    database = Database.from_settings(warehouse.spark)
    if database is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the database to publish to.")
    database.publish(MODELS[options.table].read(warehouse), options.to or options.table)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a table current from the files that arrive in an inbox."""
    start, kind = STREAMS[options.name]
    arrivals = read_deliveries(warehouse.spark.readStream, options.inbox, kind)
    start(warehouse, arrivals, options.every).awaitTermination()


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Merge the small files that appends leave, and print the folders that are no longer used."""
    for spec in TABLES:
        table = warehouse.table(spec)
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _query(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a named query straight on a folder of input tables."""
    return QUERIES[options.name](warehouse.spark, options.folder)


def _get_series_inputs(
    warehouse: Warehouse, options: Namespace
) -> tuple[DataFrame, SeriesSource]:
    spark = warehouse.spark
    source = feed_source(
        read_deliveries(spark.read, options.feed, "series_feed"), options.today
    )
    if options.catalog:
        return read_deliveries(spark.read, options.catalog, "series_catalog"), source
    return benchmark_catalog(spark), source


def _build_dialect(options: Namespace) -> Dialect:
    return Dialect(options.separator, options.encoding)


def _read_registry_files(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return read_deliveries(warehouse.spark.read, options.registry, "registry_files")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("macrofund", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    shared = {
        "--archives": {"required": True, "help": "landing folder of report archives"},
        "--registry": {"required": True, "help": "landing folder of registry files"},
        "--years": {
            "required": True,
            "type": int,
            "nargs": 2,
            "metavar": ("FIRST", "LAST"),
        },
        "--today": {"default": date.today(), "help": "the run date", **day},
        "--feed": {"required": True, "help": "Parquet table of observations"},
        "--catalog": {
            "help": "Parquet table of the series; the three benchmarks by default"
        },
        "--separator": {
            "default": Dialect.separator,
            "help": "of the fields in CSV files",
        },
        "--encoding": {"default": Dialect.encoding, "help": "of the CSV files"},
    }
    dialect = ("--separator", "--encoding")

    def command(run: Callable, *flags: str, folder: str = "warehouse") -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        one = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        one.set_defaults(run=run)
        one.add_argument("folder", metavar=folder)
        one.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        for flag in flags:
            one.add_argument(flag, **shared[flag])
        return one.add_argument

    command(_adopt)("--inputs", required=True, help="folder of input tables")
    command(_ingest_series, "--feed", "--catalog", "--today")
    command(_ingest_registry, "--registry", *dialect)
    command(_ingest_month, "--archives", "--today", *dialect)
    command(_update, "--feed", "--catalog", "--registry", "--archives", "--today")
    add = command(_backfill, "--archives", "--years", "--today", *dialect)
    add(
        "--every-member",
        action="store_true",
        help="read all CSV members, not only the first",
    )
    command(_ingest_lines)(
        "--lines", required=True, help="Parquet table of raw report lines"
    )
    command(_write_ranges)
    add = command(_refresh)
    add("--domain", choices=["macro", "funds"])
    add("--layer", choices=["silver", "gold"])
    add(
        "--full",
        action="store_true",
        help="rebuild the silver reports too, as after a backfill",
    )
    command(_catch_up)(
        "--loaded-since", help="look only at reports loaded from this day on", **day
    )
    command(_headline, "--archives", "--registry", "--years", "--today")
    command(_test)
    command(_failures)
    command(_check_dates, "--today")
    add = command(_scan)
    add(
        "table",
        choices=PARTITIONED_TABLES,
        metavar="table",
        help=", ".join(PARTITIONED_TABLES),
    )
    add("--start", **day)
    command(_freshness)("--as-of", type=datetime.fromisoformat, help="a time in UTC")
    add = command(_card)
    add("name", choices=CARDS, metavar="name", help=", ".join(CARDS))
    add("--types", nargs="+")
    add("--start", **day)
    add("--end", **day)
    command(_sql)("statement")
    add = command(_publish)
    add("table", choices=MODELS, metavar="table", help=", ".join(MODELS))
    add("--to", help="the table's name in the database, optionally with its schema")
    add = command(_stream)
    add("name", choices=STREAMS, metavar="name", help=", ".join(STREAMS))
    add("--inbox", required=True)
    add("--every", help="keep running and poll at this interval, such as '5 minutes'")
    command(_compact)
    add = command(_query, folder="inputs")
    add("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    return parser
