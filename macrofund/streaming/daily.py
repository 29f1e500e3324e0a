"""Incrementally compute daily fund returns from reports that arrive in `report_id` order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lag,
    lit,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from macrofund.functions.dates import month_start
from macrofund.plans.funds import (
    daily_return,
    first_loaded,
    fund_history_window,
    fund_reports,
    with_previous_price,
)
from macrofund.plans.models import MODELS
from macrofund.schemas import (
    DATE,
    FUND_MONTH_KEY,
    REPORT_FIELDS,
    REPORT_KEY,
    TEXT,
    columns,
)
from macrofund.storage.scratch import materialize
from macrofund.storage.table import TableSpec, by_month
from macrofund.storage.warehouse import Warehouse
from macrofund.streaming.runner import start_stream

# Input report columns required by the stream.
DAILY_INPUT_COLUMNS = ("report_id", *REPORT_FIELDS)

LIVE_FUND_DAILY = TableSpec(
    "live",
    "fund_daily",
    StructType(
        [f for f in MODELS["fund_daily"].spec.schema if f.name != "transformed_at"]
    ),
    REPORT_KEY,
    by_month("dt_comptc"),
)
# Sorted index of the months in which each fund has reported. Used to locate the reports before and
# after a new one, across gaps of any length, without scanning the full history.
LIVE_REPORTED_MONTHS = TableSpec(
    "live",
    "reported_months",
    columns(cnpj_fundo=TEXT, months=ArrayType(DATE)),
    ("cnpj_fundo",),
)


def stream_fund_daily(
    warehouse: Warehouse, offered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps the live daily returns consistent with the gold table."""
    input_df = offered.select(*DAILY_INPUT_COLUMNS)
    return start_stream(
        warehouse, "fund_daily", input_df, partial(add_days, warehouse), every
    )


def add_days(warehouse: Warehouse, offered: DataFrame) -> None:
    """Insert the batch's new fund-days and recompute the return of the report following each."""
    table = warehouse.table(LIVE_FUND_DAILY)
    existing_df = table.read(table.periods_of(offered))
    new_df = fund_reports(first_loaded(offered)).join(
        existing_df, list(REPORT_KEY), "left_anti"
    )
    new_df = materialize(
        new_df.select(*(c for c in new_df.columns if c in existing_df.columns)), "new"
    )
    if new_df.isEmpty():
        return

    affected_df = _track_affected_months(warehouse, new_df)
    history_df = table.read(
        table.periods_of(affected_df.withColumnRenamed("ano_mes", "dt_comptc"))
    )
    history_df = history_df.withColumn("ano_mes", month_start("dt_comptc"))
    combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
        history_df.join(affected_df, list(FUND_MONTH_KEY), "left_semi"),
        allowMissingColumns=True,
    )
    is_changed = col("is_new") | lag("is_new").over(fund_history_window())
    changed_df = (
        with_previous_price(combined_df)
        .withColumn("changes", is_changed)
        .filter("changes")
    )
    table.amend(changed_df.withColumn("rentabilidade_diaria_pct", daily_return()))


def _track_affected_months(warehouse: Warehouse, new_df: DataFrame) -> DataFrame:
    """Return the fund-months in `new_df`, plus the previous and next reported month for each.

    Updates the month index first. The update is idempotent, so it is safe to retry after a failure.
    """
    index = warehouse.table(LIVE_REPORTED_MONTHS)
    months = sort_array(collect_set(month_start("dt_comptc")))
    if not index.exists():
        history_df = warehouse.table(LIVE_FUND_DAILY).read()
        index.replace(history_df.groupBy("cnpj_fundo").agg(months.alias("months")))

    incoming_df = new_df.groupBy("cnpj_fundo").agg(months.alias("offered"))
    funds_df = incoming_df.join(
        index.read().withColumnRenamed("months", "noted"), "cnpj_fundo", "left"
    )
    merged_months = coalesce(sort_array(array_union("noted", "offered")), "offered")
    funds_df = materialize(funds_df.withColumn("months", merged_months), "funds")
    changed_df = funds_df.filter("months IS DISTINCT FROM noted")
    if not changed_df.isEmpty():
        index.amend(changed_df)

    position = array_position("months", col("month")).cast("int") - 1
    affected_months = array_compact(
        array(*(get("months", position + i) for i in (-1, 0, 1)))
    )
    exploded_df = funds_df.withColumn("month", explode("offered"))
    return exploded_df.select("cnpj_fundo", explode(affected_months).alias("ano_mes"))
