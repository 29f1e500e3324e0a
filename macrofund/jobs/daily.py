"""Daily incremental update of a populated warehouse."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from macrofund.jobs.parallel import side_by_side
from macrofund.jobs.refresh import refresh_layers, summarize_layers
from macrofund.jobs.registry import ingest_registry
from macrofund.jobs.reports import ingest_previous_month
from macrofund.jobs.series import ingest_benchmarks
from macrofund.plans.models import MODELS
from macrofund.sources.series import SeriesSource
from macrofund.storage.warehouse import REGISTRY, REPORTS, Warehouse


def daily_update(
    warehouse: Warehouse,
    catalog: DataFrame,
    series_source: SeriesSource,
    registry_files: DataFrame,
    archives: DataFrame | str,
    today: date,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load new observations, registry files and last month's reports, and refresh every table.

    The three loads run concurrently, and each table waits only for its upstream dependencies. If
    a step fails, its downstream tables are left unchanged, the others finish, and the error is
    raised. Returns a summary of each table, including its row count before the update.
    """
    counts_before = [
        warehouse.table(model.spec)
        .read()
        .agg(lit(name).alias("table_name"), count("*").alias("rows_before"))
        for name, model in MODELS.items()
    ]
    with side_by_side(warehouse.spark) as submit:
        benchmarks_future = submit(
            ingest_benchmarks, warehouse, catalog, series_source, today, run_at
        )
        futures_by_table = {
            REGISTRY.name: submit(ingest_registry, warehouse, registry_files, run_at),
            REPORTS.name: submit(
                ingest_previous_month, warehouse, archives, today, run_at
            ),
        }

        def read_bronze_after_load(name: str) -> DataFrame:
            futures_by_table.get(name, benchmarks_future).result()
            return warehouse.bronze(name)

        refresh_layers(warehouse, read_bronze_after_load, run_at=run_at)
    return reduce(DataFrame.unionByName, counts_before).join(
        summarize_layers(warehouse), "table_name"
    )
