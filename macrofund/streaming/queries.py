"""Replay-based test runs of the streaming queries.

Each function replays an input table through one stream into a temporary warehouse, restarting the
stream between batches, and returns its output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macrofund.jobs.bootstrap import adopt_registry
from macrofund.plans.dataset import Dataset
from macrofund.sources.inputs import read_input
from macrofund.storage.warehouse import REGISTRY, REPORTS, Warehouse
from macrofund.streaming import daily, ingest, totals
from macrofund.streaming.runner import replay


def stream_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all archives in sequential batches and return the bronze reports."""
    warehouse = Warehouse.temporary(spark)
    archives_df = read_input(spark, folder, "report_archives")
    replay(archives_df, "archive_id", partial(ingest.stream_report_archives, warehouse))
    return warehouse.table(REPORTS).read().drop("ingested_at")


def stream_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all snapshot lines and return the updated registry."""
    warehouse = Warehouse.temporary(spark)
    adopt_registry(warehouse, Dataset(spark, folder))
    lines_df = read_input(spark, folder, "registry_lines")
    replay(lines_df, "line_id", partial(ingest.stream_registry_lines, warehouse))
    return warehouse.table(REGISTRY).read()


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all report lines and return the hourly line and reject counts with alert flags."""
    warehouse = Warehouse.temporary(spark)
    lines_df = read_input(spark, folder, "report_lines")
    replay(lines_df, "line_id", partial(ingest.stream_reject_counts, warehouse))
    return warehouse.table(ingest.HOURLY_REJECTS).read()


def stream_fund_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all reports to compute daily fund returns."""
    warehouse = Warehouse.temporary(spark)
    reports_df = read_input(spark, folder, "daily_reports").select(
        *daily.DAILY_INPUT_COLUMNS
    )
    replay(reports_df, "report_id", partial(daily.stream_fund_daily, warehouse))
    return warehouse.table(daily.LIVE_FUND_DAILY).read()


def stream_fund_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all reports to compute each fund's monthly return, net flow and mean net assets."""
    warehouse = Warehouse.temporary(spark)
    reports_df = read_input(spark, folder, "daily_reports").select(
        *totals.MONTHLY_INPUT_COLUMNS
    )
    replay(reports_df, "report_id", partial(totals.stream_fund_monthly, warehouse))
    return (
        warehouse.table(totals.LIVE_FUND_MONTHLY).read().select(*totals.MONTHLY_FIELDS)
    )


def stream_manager_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all reports to compute each manager's weekly net flow."""
    warehouse = Warehouse.temporary(spark)
    adopt_registry(warehouse, Dataset(spark, folder))
    reports_df = read_input(spark, folder, "daily_reports").select(
        *totals.FLOW_INPUT_COLUMNS
    )
    replay(reports_df, "report_id", partial(totals.stream_manager_flows, warehouse))
    return warehouse.table(totals.LIVE_MANAGER_FLOWS).read()
