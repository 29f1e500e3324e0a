"""Sandboxed runs of the batch jobs.

Each function creates a temporary warehouse from a folder of input tables, runs one job against it
and returns the job's output. The input folder is never modified.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macrofund.functions.dates import audit_timestamp
from macrofund.jobs import bootstrap, daily, headline, refresh, registry, series
from macrofund.plans.dataset import Dataset
from macrofund.plans.funds import deduplicate_reports_by_month
from macrofund.plans.models import MODELS
from macrofund.quality import suite
from macrofund.quality.reports import find_suspect_dates
from macrofund.sources.landing import stage_deliveries, staged_file_position
from macrofund.sources.series import feed_source
from macrofund.storage.database import Database
from macrofund.storage.merges import lookback_cutoff
from macrofund.storage.scratch import materialize
from macrofund.storage.warehouse import OBSERVATIONS, REGISTRY, REPORTS, Warehouse
from macrofund.storage.year_ranges import summarize_ranges, write_by_range

RUN_DATE = date(2025, 2, 5)
EARLIER_MERGES = (date(2024, 7, 1), date(2024, 10, 1))


def _create_sandbox(spark: SparkSession, folder: str) -> tuple[Warehouse, Dataset]:
    return Warehouse.temporary(spark), Dataset(spark, folder)


def ingest_series(
    spark: SparkSession,
    folder: str,
    run_dates: Sequence[date] = (date(2024, 10, 15), date(2025, 2, 7)),
) -> DataFrame:
    """Ingest the data published as of each run date and return the stored observations."""
    warehouse, dataset = _create_sandbox(spark, folder)
    catalog = dataset.input("series_catalog")
    feed = dataset.input("series_feed")
    bootstrap.adopt_benchmarks(warehouse, dataset, catalog)
    for today in run_dates:
        series.ingest_series(
            warehouse, catalog, feed_source(feed, published_by=today), today
        )
    return warehouse.table(OBSERVATIONS).read().drop("ingested_at", "source_api")


def table_scan(
    spark: SparkSession, folder: str, start: date | None = None
) -> DataFrame:
    """Read bronze reports from `start` onward, defaulting to the next merge's lookback cutoff."""
    warehouse, dataset = _create_sandbox(spark, folder)
    bootstrap.adopt_reports(warehouse, dataset)
    table = warehouse.table(REPORTS)
    return table.read_since(start or lookback_cutoff(table))


def range_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reports partitioned by year range and summarize each partition."""
    warehouse, dataset = _create_sandbox(spark, folder)
    write_by_range(warehouse, dataset.reports_by_month(), is_split=True)
    return summarize_ranges(warehouse)


def _run_incremental_merges(
    warehouse: Warehouse, dataset: Dataset, prior_run_dates: Sequence[date]
) -> None:
    """Merge the reports ingested before each prior run date into silver, then merge all reports."""
    silver = MODELS["fund_reports"]
    reports = dataset.input("daily_reports")
    for batch in [
        *(reports.filter(col("ingested_at") < day) for day in prior_run_dates),
        reports,
    ]:
        silver.store(
            warehouse, silver.build(deduplicate_reports_by_month(batch)), is_split=True
        )


def incremental_lookback_merge(
    spark: SparkSession, folder: str, prior_run_dates: Sequence[date] = EARLIER_MERGES
) -> DataFrame:
    """Return the silver reports after several incremental merges with a 30-day lookback."""
    warehouse, dataset = _create_sandbox(spark, folder)
    _run_incremental_merges(warehouse, dataset, prior_run_dates)
    return MODELS["fund_reports"].read(warehouse).drop("transformed_at")


def catch_up_late_reports(
    spark: SparkSession, folder: str, prior_run_dates: Sequence[date] = EARLIER_MERGES
) -> DataFrame:
    """Backfill and return the late-arriving reports that incremental merges into silver miss."""
    warehouse, dataset = _create_sandbox(spark, folder)
    _run_incremental_merges(warehouse, dataset, prior_run_dates)
    inserted = refresh.catch_up_late_reports(
        warehouse, dataset.reports_by_month(), min(prior_run_dates)
    )
    return inserted.drop("transformed_at")


def refresh_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build all silver and gold tables and summarize each one."""
    warehouse, dataset = _create_sandbox(spark, folder)
    refresh.refresh_layers(warehouse, dataset.bronze_by_month, is_split=True)
    return refresh.summarize_layers(warehouse)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build all silver and gold tables and run every data test declared for them."""
    warehouse, dataset = _create_sandbox(spark, folder)
    refresh.refresh_layers(warehouse, dataset.bronze_by_month, is_split=True)
    return suite.run_data_tests(lambda name: MODELS[name].read(warehouse))


def data_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Build all silver and gold tables and return every row that fails a data test."""
    warehouse, dataset = _create_sandbox(spark, folder)
    refresh.refresh_layers(warehouse, dataset.bronze_by_month, is_split=True)
    return suite.find_failing_rows(lambda name: MODELS[name].read(warehouse))


def daily_update(
    spark: SparkSession, folder: str, today: date = date(2025, 2, 7)
) -> DataFrame:
    """Summarize each table of a populated warehouse before and after a daily load and refresh."""
    warehouse, dataset = _create_sandbox(spark, folder)
    bootstrap.bootstrap_bronze(warehouse, dataset)
    refresh.refresh_layers(warehouse)
    source = feed_source(dataset.input("series_feed"), published_by=today)
    files = dataset.input("registry_files"), dataset.input("report_archives")
    return daily.daily_update(
        warehouse, dataset.input("series_catalog"), source, *files, today
    )


def files_to_headline(
    spark: SparkSession,
    folder: str,
    start_year: int = 2000,
    end_year: int = 2024,
    today: date = RUN_DATE,
) -> DataFrame:
    """Ingest all downloaded files and return the monthly share of funds beating the policy rate."""
    warehouse, dataset = _create_sandbox(spark, folder)
    bootstrap.bootstrap_bronze(warehouse, dataset)
    archives = dataset.input("report_archives")
    files = dataset.input("registry_files")
    return headline.files_to_headline(
        warehouse, archives, files, start_year, end_year, today
    )


def publish_to_database(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Publish the fund-month table to a database twice and read back the result.

    `database` defaults to the configured database, falling back to an in-process one.
    """
    warehouse, dataset = _create_sandbox(spark, folder)
    database = database or Database.from_settings(spark) or Database.in_process(spark)
    gold = MODELS["fund_monthly"]
    gold.store(warehouse, dataset.model("fund_monthly"))
    df = gold.read(warehouse).drop("transformed_at")
    database.publish(df, "fund_monthly")
    database.publish(df, "fund_monthly")
    return database.read("fund_monthly", split_on="ano_mes")
