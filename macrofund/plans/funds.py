"""The fund tables: the fund list, daily reports and fund-months.

Raw reports can be heavily skewed, because a fund may resubmit the same day many times. They are
first reduced to one row per fund and day, or per fund and month. After that a fund has at most 366
rows a year, which makes it safe to partition windows by fund.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    lag,
    last_day,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from macrofund.functions import exact
from macrofund.functions.dates import day_bit, month_start
from macrofund.functions.finance import excess_return, safe_return, net_flow
from macrofund.operators.dedupe import keep_first, keep_first_range_partitioned
from macrofund.operators.sizing import task_count
from macrofund.schemas import FUND_MONTH_KEY, INT, MEAN_HOLDERS, MONEY, REPORT_KEY

# Registry statuses of funds that are operating or in liquidation.
ACTIVE_STATUSES = ("EM FUNCIONAMENTO NORMAL", "LIQUIDAÇÃO")


def fund_history_window(order_by: Column | str = "dt_comptc") -> WindowSpec:
    """Return a window over each fund's rows in chronological order."""
    return Window.partitionBy("cnpj_fundo").orderBy(order_by)


def previous_month_value(col_name: str) -> Column:
    """Return a column's value for the fund's previous calendar month, or null if it is missing."""
    window = fund_history_window("ano_mes")
    is_consecutive = lag("ano_mes").over(window) == add_months("ano_mes", -1)
    return when(is_consecutive, lag(col_name).over(window))


def is_active() -> Column:
    """Check whether a registry row's status exactly matches an active status."""
    return col("sit").isin(*ACTIVE_STATUSES)


def active_funds(registry: DataFrame) -> DataFrame:
    """Select the main attributes of funds that are operating or in liquidation."""
    return registry.filter(is_active()).select(
        "cnpj_fundo",
        "tp_fundo",
        "denom_social",
        "sit",
        "classe",
        "classe_anbima",
        "publico_alvo",
        "fundo_exclusivo",
        "taxa_adm",
        "taxa_perfm",
        "dt_ini_ativ",
        "dt_fim_ativ",
        "admin",
        "gestor",
    )


def first_loaded(offered: DataFrame) -> DataFrame:
    """Deduplicate to the first report received per fund and day. Later ones never overwrite it."""
    return keep_first(offered, REPORT_KEY, "report_id")


def deduplicate_reports_by_month(offered: DataFrame) -> DataFrame:
    """Deduplicate like `first_loaded`, partitioned so writing by month needs no further shuffle."""
    key_cols = ("ano_mes", *REPORT_KEY)
    with_month_df = offered.withColumn("ano_mes", month_start("dt_comptc"))
    return keep_first_range_partitioned(
        with_month_df, key_cols, "report_id", ranged_by=key_cols
    ).drop("ano_mes")


def first_loaded_by_fund(offered: DataFrame) -> DataFrame:
    """Deduplicate like `first_loaded`, partitioned so per-fund steps need no further shuffle."""
    return keep_first_range_partitioned(
        offered, REPORT_KEY, "report_id", ranged_by=["cnpj_fundo"]
    )


def fund_reports(reports: DataFrame) -> DataFrame:
    """Add net flow to the bronze reports. Unregistered funds are included."""
    return reports.select(
        *REPORT_KEY,
        "tp_fundo",
        "vl_total",
        "vl_quota",
        "vl_patrim_liq",
        "captc_dia",
        "resg_dia",
        net_flow().alias("captacao_liquida"),
        "nr_cotst",
    )


def with_previous_price(reports: DataFrame) -> DataFrame:
    """Add the price from the fund's previous report, across date gaps and even if it is null."""
    return reports.withColumn(
        "vl_quota_anterior", lag("vl_quota").over(fund_history_window())
    )


def daily_return() -> Column:
    """Compute the return from the previous report's price to the current price."""
    return safe_return(col("vl_quota_anterior"), col("vl_quota"))


def fund_daily(reports: DataFrame) -> DataFrame:
    """Add the previous price and daily return to each silver report."""
    return with_previous_price(reports).select(
        *REPORT_KEY,
        "tp_fundo",
        "vl_quota",
        "vl_quota_anterior",
        "vl_patrim_liq",
        col("captacao_liquida").cast(MONEY),
        daily_return().alias("rentabilidade_diaria_pct"),
    )


def fund_daily_from_stored(reports: DataFrame) -> DataFrame:
    """Run `fund_daily` with bounded partition sizes on stored reports, which are cheap to count."""
    return fund_daily(reports.repartition(task_count(reports.count()), "cnpj_fundo"))


def build_reported_day_bitmaps(reports: DataFrame) -> DataFrame:
    """Build a `days` bitmap per fund and month, with a bit set for each reported day.

    This encodes the distinct fund-days with a twentieth of the rows to shuffle.
    """
    with_month_df = reports.withColumn("ano_mes", month_start("dt_comptc"))
    return with_month_df.groupBy(*FUND_MONTH_KEY).agg(
        bit_or(day_bit("dt_comptc", "ano_mes")).alias("days"),
        F.min("dt_comptc").alias("first_date"),
        F.max("dt_comptc").alias("last_date"),
    )


def months_with_data(reports: DataFrame) -> DataFrame:
    """Count the calendar months in which each fund reported. The input may contain duplicates."""
    months_by_fund = build_reported_day_bitmaps(reports).groupBy("cnpj_fundo")
    return months_by_fund.agg(count("*").cast(INT).alias("meses_com_dados"))


def period_open_close(offered: DataFrame) -> DataFrame:
    """Return each fund-month's first and last report dates and their prices, even if null.

    The same aggregation resolves duplicate days by keeping the lowest `report_id`, so only
    fund-months are shuffled and never the daily rows.
    """
    open_order = struct("dt_comptc", "report_id")
    close_order = struct("dt_comptc", bitwise_not("report_id"))
    return offered.groupBy("cnpj_fundo", month_start("dt_comptc").alias("ano_mes")).agg(
        F.min("dt_comptc").alias("first_date"),
        F.max("dt_comptc").alias("last_date"),
        min_by("vl_quota", open_order).alias("vl_quota_inicial"),
        max_by("vl_quota", close_order).alias("vl_quota_final"),
    )


def rollup_fund_monthly(reports: DataFrame, *, is_split: bool = False) -> DataFrame:
    """Aggregate silver reports by fund and month.

    A single shuffle by fund serves this aggregation and all downstream windows and joins by fund.
    Rows are pre-aggregated by fund type: with no string aggregates, that step needs no sort.

    Set `is_split` when each fund-month's rows are already co-located, as in a stored table. They
    are then pre-aggregated within their partitions, and only the partial aggregates are shuffled.
    """
    mean_cols = ("vl_patrim_liq", "nr_cotst")
    daily_df = reports if is_split else reports.repartition("cnpj_fundo")
    partial_agg_df = daily_df.groupBy(
        "cnpj_fundo", month_start("dt_comptc").alias("ano_mes"), "tp_fundo"
    ).agg(
        F.min("dt_comptc").alias("first_date"),
        F.max("dt_comptc").alias("last_date"),
        min_by("vl_quota", "dt_comptc").alias("opening"),
        max_by("vl_quota", "dt_comptc").alias("closing"),
        *(F.sum(name).alias(name) for name in ("captacao_liquida", *mean_cols)),
        *(count(name).alias(f"{name}_days") for name in mean_cols),
    )
    partitioned_df = (
        partial_agg_df.repartition("cnpj_fundo") if is_split else partial_agg_df
    )

    def compute_mean(
        name: str, sum_type: DecimalType, result_type: DecimalType
    ) -> Column:
        return exact.mean_from_total(
            F.sum(name).cast(sum_type), F.sum(f"{name}_days"), result_type
        )

    return partitioned_df.groupBy(*FUND_MONTH_KEY).agg(
        F.max("tp_fundo").alias("tp_fundo"),
        min_by("opening", "first_date").alias("vl_quota_inicial"),
        max_by("closing", "last_date").alias("vl_quota_final"),
        F.sum("captacao_liquida").cast(MONEY).alias("captacao_liquida_acumulada"),
        compute_mean("vl_patrim_liq", DecimalType(32, 6), MONEY).alias(
            "vl_patrim_liq_medio"
        ),
        compute_mean("nr_cotst", DecimalType(20, 0), MEAN_HOLDERS).alias(
            "nr_cotst_medio"
        ),
    )


def monthly_return() -> Column:
    """Compute a month's open-to-close return, which excludes the price change between months."""
    return safe_return(col("vl_quota_inicial"), col("vl_quota_final"))


def with_coverage(monthly_df: DataFrame) -> DataFrame:
    """Add the number of months in the fund's full history to each fund-month."""
    coverage = count("*").over(Window.partitionBy("cnpj_fundo"))
    return monthly_df.withColumn("meses_com_dados", coverage.cast(INT))


def monthly_returns(offered: DataFrame) -> DataFrame:
    """Compute only prices, return and coverage per fund-month; far cheaper than `fund_months`."""
    monthly_df = with_coverage(period_open_close(offered))
    return monthly_df.withColumn("rentabilidade_mes_pct", monthly_return())


def fund_months(reports: DataFrame, *, is_split: bool = False) -> DataFrame:
    """Compute all fund-month metrics that depend only on the silver reports."""
    monthly_df = with_coverage(rollup_fund_monthly(reports, is_split=is_split))
    return monthly_df.withColumn("rentabilidade_mes_pct", monthly_return())


def fund_months_between(
    offered: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Compute `fund_months` for the full months from `start` to `end`, inclusive.

    Only those months' reports are deduplicated and aggregated. Coverage still counts each fund's
    full history, which needs only the id and date columns.
    """
    report_date = col("dt_comptc")
    filtered_df = (
        offered.filter(report_date >= start.replace(day=1)) if start else offered
    )
    filtered_df = (
        filtered_df.filter(report_date <= last_day(lit(end))) if end else filtered_df
    )
    monthly_df = rollup_fund_monthly(fund_reports(first_loaded(filtered_df)))
    with_coverage_df = monthly_df.join(months_with_data(offered), "cnpj_fundo")
    return with_coverage_df.withColumn("rentabilidade_mes_pct", monthly_return())


def enrich_with_registry(monthly_df: DataFrame, funds: DataFrame) -> DataFrame:
    """Add the manager from the fund list, or null for unmatched funds.

    The list grows with the market, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    return monthly_df.join(funds.select("cnpj_fundo", "gestor"), "cnpj_fundo", "left")


def enrich_with_benchmarks(monthly_df: DataFrame, macro: DataFrame) -> DataFrame:
    """Broadcast-join the policy rate and inflation (twelve rows a year) and add excess returns."""
    benchmarks_df = macro.select(
        col("date").alias("ano_mes"),
        col("taxa_anual").alias("taxa_anual_bcb"),
        col("acumulado_12m").alias("acumulado_12m_ipca"),
    )
    fund_return = col("rentabilidade_mes_pct")
    return monthly_df.join(broadcast(benchmarks_df), "ano_mes", "left").withColumns(
        {
            "alpha_selic": excess_return(fund_return, col("taxa_anual_bcb")),
            "alpha_ipca": excess_return(fund_return, col("acumulado_12m_ipca")),
        }
    )


def fund_monthly(
    reports: DataFrame, funds: DataFrame, macro: DataFrame, *, is_split: bool = False
) -> DataFrame:
    """Build the fund-month table with return, flows, net assets, manager and excess returns."""
    monthly_df = fund_months(reports, is_split=is_split)
    return enrich_with_benchmarks(
        enrich_with_registry(monthly_df, funds), macro
    ).select(
        *FUND_MONTH_KEY,
        "tp_fundo",
        "gestor",
        "vl_quota_inicial",
        "vl_quota_final",
        "rentabilidade_mes_pct",
        "captacao_liquida_acumulada",
        "vl_patrim_liq_medio",
        "nr_cotst_medio",
        "meses_com_dados",
        "taxa_anual_bcb",
        "acumulado_12m_ipca",
        "alpha_selic",
        "alpha_ipca",
    )
