"""Incremental aggregates per fund-month and manager-week, from reports in `report_id` order.

Each fund's row for a period includes `days`, a bitmask of the days already aggregated. This is
enough to deduplicate resent reports however late they arrive, so the reports need not be retained,
and the aggregates and deduplication state are committed in a single write. Only rows changed by a
batch are written.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, lit, max_by, min_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from macrofund.dashboards.funds import manager_label
from macrofund.functions import exact
from macrofund.functions.dates import day_bit, month_start, week_start
from macrofund.functions.finance import net_flow
from macrofund.operators.merge import upsert_by_key
from macrofund.plans.funds import (
    active_funds,
    enrich_with_registry,
    first_loaded,
    monthly_return,
)
from macrofund.schemas import (
    DATE,
    FUND_MONTH_KEY,
    LONG,
    MONEY,
    PRICE,
    RETURN_PCT,
    TEXT,
    columns,
)
from macrofund.storage.scratch import materialize
from macrofund.storage.table import Table, TableSpec, by_month
from macrofund.storage.warehouse import REGISTRY, Warehouse
from macrofund.streaming.runner import start_stream

_TOTAL_TYPE = DecimalType(33, 6)

# Input report columns required by each stream.
FLOW_INPUT_COLUMNS = ("report_id", "cnpj_fundo", "dt_comptc", "captc_dia", "resg_dia")
MONTHLY_INPUT_COLUMNS = (*FLOW_INPUT_COLUMNS, "vl_quota", "vl_patrim_liq")

MONTHLY_FIELDS = {
    "cnpj_fundo": TEXT,
    "ano_mes": DATE,
    "reports": LONG,
    "vl_quota_inicial": PRICE,
    "vl_quota_final": PRICE,
    "rentabilidade_mes_pct": RETURN_PCT,
    "captacao_liquida_acumulada": MONEY,
    "vl_patrim_liq_medio": MONEY,
}
LIVE_FUND_MONTHLY = TableSpec(
    "live",
    "fund_monthly",
    columns(
        **MONTHLY_FIELDS,
        days=LONG,
        first_date=DATE,
        last_date=DATE,
        assets_total=_TOTAL_TYPE,
        assets_count=LONG,
    ),
    FUND_MONTH_KEY,
    by_month("ano_mes"),
)
LIVE_FUND_FLOWS = TableSpec(
    "live",
    "fund_flows",
    columns(
        cnpj_fundo=TEXT, week_start=DATE, gestor=TEXT, days=LONG, net_flow=_TOTAL_TYPE
    ),
    ("cnpj_fundo", "week_start"),
    by_month("week_start"),
)
LIVE_MANAGER_FLOWS = TableSpec(
    "live",
    "manager_flows",
    columns(gestor=TEXT, week_start=DATE, reports=LONG, net_flow=_TOTAL_TYPE),
    ("gestor", "week_start"),
    by_month("week_start"),
)


def stream_fund_monthly(
    warehouse: Warehouse, offered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each fund's month-to-date return, net flow and mean net assets."""
    input_df = offered.select(*MONTHLY_INPUT_COLUMNS)
    process_batch = partial(add_to_months, warehouse.table(LIVE_FUND_MONTHLY))
    return start_stream(warehouse, "fund_monthly", input_df, process_batch, every)


def stream_manager_flows(
    warehouse: Warehouse, offered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each manager's weekly net flow."""
    input_df = offered.select(*FLOW_INPUT_COLUMNS)
    return start_stream(
        warehouse, "manager_flows", input_df, partial(add_to_weeks, warehouse), every
    )


def add_to_months(table: Table, offered: DataFrame) -> None:
    """Merge the batch's unprocessed reports into the fund-month aggregates."""
    offered = offered.withColumn("ano_mes", month_start("dt_comptc"))
    existing_df = table.read(table.periods_of(offered))
    new_df = _filter_new_reports(offered, existing_df, "ano_mes")
    if new_df.isEmpty():
        return
    partial_aggs_df = new_df.select(
        *FUND_MONTH_KEY,
        "days",
        col("dt_comptc").alias("first_date"),
        col("dt_comptc").alias("last_date"),
        col("vl_quota").alias("vl_quota_inicial"),
        col("vl_quota").alias("vl_quota_final"),
        net_flow().alias("captacao_liquida_acumulada"),
        col("vl_patrim_liq").alias("assets_total"),
        col("vl_patrim_liq").isNotNull().cast(LONG).alias("assets_count"),
    )
    sum_cols = ("captacao_liquida_acumulada", "assets_total", "assets_count")
    monthly_df = (
        existing_df.join(new_df, list(FUND_MONTH_KEY), "left_semi")
        .unionByName(partial_aggs_df, allowMissingColumns=True)
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            bit_or("days").alias("days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            min_by("vl_quota_inicial", "first_date").alias("vl_quota_inicial"),
            max_by("vl_quota_final", "last_date").alias("vl_quota_final"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    metrics = {
        "reports": bit_count("days"),
        "rentabilidade_mes_pct": monthly_return(),
        "vl_patrim_liq_medio": exact.mean_from_total(
            col("assets_total"), col("assets_count"), MONEY
        ),
    }
    table.amend(monthly_df.withColumns(metrics))


def add_to_weeks(warehouse: Warehouse, offered: DataFrame) -> None:
    """Merge the batch's unprocessed reports into fund-week aggregates and roll them up by manager.

    A fund-week is attributed to the manager listed in the registry when its first report arrives.
    Fund-weeks are committed last, so after a failure between the two writes the same reports remain
    unprocessed and a retry produces the same totals.
    """
    fund_flows = warehouse.table(LIVE_FUND_FLOWS)
    offered = offered.withColumn("week_start", week_start("dt_comptc"))
    existing_df = fund_flows.read(fund_flows.periods_of(offered))
    new_df = _filter_new_reports(offered, existing_df, "week_start").withColumn(
        "net_flow", net_flow()
    )
    if new_df.isEmpty():
        return
    fund_key = list(LIVE_FUND_FLOWS.key)
    manager_key = list(LIVE_MANAGER_FLOWS.key)
    matched_df = existing_df.join(new_df, fund_key, "left_semi")
    flow_sum = F.sum("net_flow").alias("net_flow")
    weekly_df = (
        matched_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*fund_key)
        .agg(bit_or("days").alias("days"), flow_sum)
        .join(
            matched_df.select(*fund_key, col("gestor").alias("counted_for")),
            fund_key,
            "left",
        )
    )
    weekly_df = enrich_with_registry(
        weekly_df, active_funds(warehouse.table(REGISTRY).read())
    )
    weekly_df = weekly_df.withColumn("gestor", coalesce("counted_for", manager_label()))
    weekly_df = materialize(weekly_df.select(*existing_df.columns), "weeks")

    merged_df = upsert_by_key(existing_df, weekly_df, fund_key)
    totals_df = merged_df.groupBy(*manager_key).agg(
        F.sum(bit_count("days")).alias("reports"), flow_sum
    )
    changed_df = weekly_df.select(*manager_key).distinct()
    warehouse.table(LIVE_MANAGER_FLOWS).amend(
        totals_df.join(changed_df, manager_key, "left_semi")
    )
    fund_flows.amend(weekly_df)


def _filter_new_reports(
    offered: DataFrame, existing_df: DataFrame, period_col: str
) -> DataFrame:
    """Return the first report per fund-day not yet in `existing_df`, with its day bit as `days`."""
    processed_df = existing_df.select(
        "cnpj_fundo", period_col, col("days").alias("counted")
    )
    new_df = (
        first_loaded(offered)
        .withColumn("days", day_bit("dt_comptc", period_col))
        .join(processed_df, ["cnpj_fundo", period_col], "left")
        .filter(col("days").bitwiseAND(coalesce("counted", lit(0))) == 0)
    )
    return materialize(new_df, "new")
