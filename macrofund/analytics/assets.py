"""Net asset time series: a business-day panel and a month-over-month bridge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType

from macrofund.functions.dates import month_start
from macrofund.operators.timeseries import date_ordered_window, join_as_of
from macrofund.plans.funds import fund_history_window
from macrofund.schemas import FUND_MONTH_KEY, REPORT_KEY
from macrofund.storage.scratch import materialize

FORWARD_FILL_COLUMNS = ("vl_quota", "vl_patrim_liq", "nr_cotst")

_TOTAL_TYPE = DecimalType(38, 6)


def build_calendar_panel(reports: DataFrame, business_days: DataFrame) -> DataFrame:
    """Return one row per fund and business day, from the fund's first report to its last.

    `FORWARD_FILL_COLUMNS` are forward-filled with no staleness limit. Business days are indexed and
    each report is exploded over the indices up to the next report, which avoids cross joining
    funds with the calendar.
    """
    calendar = business_days.select(
        "date", row_number().over(date_ordered_window()).alias("number")
    )
    as_of_index = coalesce("number", lit(0))
    prev_index = as_of_index - col("date").eqNullSafe(col("dt_comptc")).cast("int")
    spans = join_as_of(
        reports.select(*REPORT_KEY, *FORWARD_FILL_COLUMNS), "dt_comptc", calendar
    ).select(
        "cnpj_fundo",
        col("dt_comptc").alias("report_date"),
        *(
            last(name, ignorenulls=True).over(fund_history_window()).alias(name)
            for name in FORWARD_FILL_COLUMNS
        ),
        (prev_index + 1).alias("first"),
        coalesce(lead(prev_index).over(fund_history_window()), as_of_index).alias(
            "last"
        ),
    )
    fund_days = spans.filter("first <= last").withColumn(
        "number", explode(sequence("first", "last"))
    )
    return fund_days.join(broadcast(calendar), "number").select(
        "cnpj_fundo", "date", "report_date", *FORWARD_FILL_COLUMNS
    )


def assets_bridge(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Reconcile opening to closing net assets per fund class and month.

    A fund's close is its last non-null net assets in a month. Funds with a close in only the
    current month count as `entered`, and in only the previous month as `exited`. `net_flow` covers
    funds with both closes, up to the closing date. `valuation` is the residual.
    """
    report_date = col("dt_comptc")
    month = col("ano_mes")
    close = col("close")
    valuation_date = when(col("vl_patrim_liq").isNotNull(), report_date)
    fund_window = fund_history_window("ano_mes")
    monthly_closes = (
        reports.repartition("cnpj_fundo")
        .withColumn("ano_mes", month_start(report_date))
        .withColumn(
            "closed_on", F.max(valuation_date).over(Window.partitionBy(*FUND_MONTH_KEY))
        )
        .filter(report_date <= col("closed_on"))
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            max_by("vl_patrim_liq", report_date).alias("close"),
            F.sum("captacao_liquida").alias("flow"),
        )
        .withColumn(
            "is_first", ~lag(month).over(fund_window).eqNullSafe(add_months(month, -1))
        )
        .withColumn(
            "is_last", ~lead(month).over(fund_window).eqNullSafe(add_months(month, 1))
        )
        .join(registry.select("cnpj_fundo", "classe"), "cnpj_fundo", "left")
    )

    def sum_if(value: Column, condition: str) -> Column:
        return coalesce(F.sum(when(F.expr(condition), value)), lit(0))

    # Emit each close twice: as this month's closing balance and next month's opening balance.
    balances = monthly_closes.withColumn("opens", explode(lit([False, True])))
    components = {
        "opening_assets": sum_if(close, "opens"),
        "entered": sum_if(close, "NOT opens AND is_first"),
        "exited": sum_if(close, "opens AND is_last"),
        "net_flow": sum_if(col("flow"), "NOT opens AND NOT is_first"),
    }
    closing_assets = sum_if(close, "NOT opens")
    explained = (
        components["opening_assets"]
        + components["entered"]
        - components["exited"]
        + components["net_flow"]
    )
    components |= {
        "valuation": closing_assets - explained,
        "closing_assets": closing_assets,
    }
    bridge_month = add_months(month, col("opens").cast("int")).alias("ano_mes")
    agg_exprs = (
        expr.cast(_TOTAL_TYPE).alias(name) for name, expr in components.items()
    )
    bridge = materialize(
        balances.groupBy("classe", bridge_month).agg(*agg_exprs), "bridge"
    )
    return bridge.filter(month < bridge.agg(F.max(month)).scalar())
