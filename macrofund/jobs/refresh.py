"""Refresh jobs for the silver and gold tables."""

import logging
from collections.abc import Callable
from concurrent.futures import Future
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from macrofund.functions.dates import audit_timestamp
from macrofund.jobs.parallel import side_by_side
from macrofund.plans.models import MODELS, Model
from macrofund.storage.merges import insert_if_absent
from macrofund.storage.warehouse import REPORTS, Warehouse

# Per table: the column that gives its date range and the column summed as its control total.
CONTROL_COLUMNS = {
    "policy_rate_daily": ("date", "taxa_anual"),
    "inflation_monthly": ("date", "acumulado_12m"),
    "fx_daily": ("date", "variacao_diaria_pct"),
    "macro_monthly": ("date", "selic_real"),
    "macro_daily": ("date", "selic_real"),
    "active_funds": ("dt_ini_ativ", "taxa_adm"),
    "fund_reports": ("dt_comptc", "captacao_liquida"),
    "fund_daily": ("dt_comptc", "rentabilidade_diaria_pct"),
    "fund_monthly": ("ano_mes", "alpha_selic"),
}

log = logging.getLogger(__name__)


def refresh_layers(
    warehouse: Warehouse,
    bronze_reader: Callable[[str], DataFrame] | None = None,
    *,
    domain: str | None = None,
    layer: str | None = None,
    full_refresh: bool = False,
    is_split: bool = False,
    run_at: datetime | None = None,
) -> list[str]:
    """Rebuild all tables, optionally filtered by `domain` and `layer`, and return their names.

    Silver reads from the warehouse's bronze layer unless `bronze_reader` is given. Gold reads
    stored tables. Each build waits for its upstream builds; independent builds run concurrently.
    If a build fails, its downstream tables are skipped, the rest finish, and the error is raised.

    Set `is_split` to skip a shuffle when `bronze_reader` returns reports partitioned by month.
    """
    read_source = bronze_reader or partial(_read_bronze, warehouse)
    selected_models = {
        name: model
        for name, model in MODELS.items()
        if domain in (None, model.domain) and layer in (None, model.spec.layer)
    }
    if not selected_models:
        raise ValueError(f"No table belongs to domain {domain!r} and layer {layer!r}.")

    def build(model: Model, upstream: list[Future]) -> None:
        for future in upstream:
            future.result()
        inputs = [
            MODELS[n].read(warehouse) if n in MODELS else read_source(n)
            for n in model.inputs
        ]
        # Stored bronze reports already use the same monthly partitioning as silver.
        is_partitioned = (is_split or bronze_reader is None) and model.inputs == (
            REPORTS.name,
        )
        df = (model.build_from_stored or model.build)(*inputs)
        model.store(
            warehouse, df, run_at, full_refresh=full_refresh, is_split=is_partitioned
        )
        log.info("%s: refreshed", model.spec.name)

    builds: dict[str, Future] = {}
    with side_by_side(warehouse.spark) as submit:
        for name, model in selected_models.items():
            builds[name] = submit(
                build, model, [builds[n] for n in model.inputs if n in builds]
            )
    return list(builds)


def _read_bronze(warehouse: Warehouse, name: str) -> DataFrame:
    if name == REPORTS.name:
        return warehouse.table(REPORTS).read_in_pieces()
    return warehouse.bronze(name)


def catch_up_late_reports(
    warehouse: Warehouse,
    reports: DataFrame | None = None,
    loaded_since: date | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Insert bronze reports that missed the lookback window into silver and return them.

    Unlike a full refresh, this rewrites no existing rows. `loaded_since` limits the input to
    reports ingested on or after that date. `reports` defaults to the warehouse's bronze reports.
    """
    silver = MODELS["fund_reports"]
    reports = warehouse.bronze("reports") if reports is None else reports
    if loaded_since:
        reports = reports.filter(col("ingested_at") >= loaded_since)
    df = silver.build(reports).withColumn("transformed_at", audit_timestamp(run_at))
    return insert_if_absent(warehouse.table(silver.spec), df).added


def summarize_layers(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date range and control total of each stored table."""
    summaries = [
        MODELS[name]
        .read(warehouse)
        .agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.sum(measure_col).cast(DecimalType(38, 6)).alias("total"),
        )
        for name, (date_col, measure_col) in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each built table as a temp view of the same name and return the names."""
    table_names = [
        name for name, model in MODELS.items() if warehouse.table(model.spec).exists()
    ]
    for name in table_names:
        MODELS[name].read(warehouse).createOrReplaceTempView(name)
    return table_names
