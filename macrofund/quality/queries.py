"""Entry points that run the data-quality checks on a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from macrofund.plans.dataset import Dataset
from macrofund.quality import freshness, reports, series, suite


def check_freshness(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 2, 5, 12)
) -> DataFrame:
    """Check the freshness of each bronze source's latest load."""
    return freshness.check_freshness(Dataset(spark, folder).bronze, as_of)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each report column by month."""
    return reports.count_missing_values(Dataset(spark, folder).input("daily_reports"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (fund, date) keys and show whether their values conflict."""
    return reports.find_duplicate_reports(Dataset(spark, folder).input("daily_reports"))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find registry status and exclusivity values that are not in the accepted lists."""
    return suite.find_unaccepted_registry_values(
        Dataset(spark, folder).input("fund_registry")
    )


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find funds that file reports but are not registered as active."""
    dataset = Dataset(spark, folder)
    return reports.find_unlisted_funds(
        dataset.input("daily_reports"), dataset.input("fund_registry")
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each fund's reports, treating dates with a policy rate as business days."""
    dataset = Dataset(spark, folder)
    return reports.find_reporting_gaps(
        dataset.input("daily_reports"), dataset.input("selic_daily")
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize arrival lag and count the reports that the incremental merge would miss."""
    return reports.summarize_late_arrivals(Dataset(spark, folder).reports())


def flow_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports whose net assets do not reconcile with price and flows to within 1%."""
    return reports.find_unreconciled_assets(Dataset(spark, folder).reports())


def series_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored observations later revised at the source. Loads never pick up these revisions."""
    dataset = Dataset(spark, folder)
    return series.find_revisions(
        dataset.input("series_feed"), dataset.input("series_catalog")
    )
