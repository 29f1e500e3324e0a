"""End-to-end pipeline from downloaded files to the headline metric."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from macrofund.dashboards.filters import filter_with_alpha
from macrofund.dashboards.funds import percent_beating_rate
from macrofund.jobs.parallel import side_by_side
from macrofund.jobs.refresh import refresh_layers
from macrofund.jobs.registry import ingest_registry
from macrofund.jobs.reports import backfill_reports
from macrofund.plans.models import MODELS
from macrofund.storage.warehouse import Warehouse


def files_to_headline(
    warehouse: Warehouse,
    archives: DataFrame | str,
    registry_files: DataFrame,
    start_year: int,
    end_year: int,
    today: date,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load the report archives and registry files, and rebuild every table.

    A full refresh is required because backfilled reports fall outside the incremental lookback
    window. Returns the monthly share of funds that beat the policy rate.
    """
    with side_by_side(warehouse.spark) as submit:
        submit(
            backfill_reports, warehouse, archives, start_year, end_year, today, run_at
        )
        submit(ingest_registry, warehouse, registry_files, run_at)
    refresh_layers(warehouse, full_refresh=True, run_at=run_at)
    return (
        filter_with_alpha(MODELS["fund_monthly"].read(warehouse))
        .groupBy("ano_mes")
        .agg(
            count("*").alias("funds"),
            count_distinct("gestor").alias("managers"),
            percent_beating_rate(),
        )
        .orderBy("ano_mes")
    )
