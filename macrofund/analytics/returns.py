"""Alternative fund return metrics."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    expm1,
    lit,
    log1p,
    max_by,
    min_by,
    product,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from macrofund.dashboards.filters import filter_plausible, filter_with_alpha
from macrofund.dashboards.funds import beats_rate, percent_beating_rate
from macrofund.functions import exact
from macrofund.functions.dates import month_index
from macrofund.functions.finance import (
    MONTHS_PER_YEAR,
    growth_factor,
    net_flow,
    percent_change,
)
from macrofund.operators.timeseries import date_ordered_window, join_as_of
from macrofund.plans.funds import fund_history_window, previous_month_value
from macrofund.schemas import FUND_MONTH_KEY, INT, REPORT_KEY, RETURN_PCT

# Search interval for the annual growth factor of a money-weighted return.
GROWTH_BRACKET = (0.01, 10.0)
_BISECTION_ITERATIONS = 50


def trailing_year_returns(fund_months: DataFrame) -> DataFrame:
    """Compute nominal and real growth over twelve consecutive months of plausible returns."""
    trailing_window = fund_history_window(month_index("ano_mes")).rangeBetween(
        1 - MONTHS_PER_YEAR, 0
    )
    trailing = filter_plausible(fund_months).withColumns(
        {
            "months": count("*").over(trailing_window),
            "growth": product(growth_factor(col("rentabilidade_mes_pct"))).over(
                trailing_window
            ),
        }
    )
    real_growth = try_divide("growth", growth_factor(col("acumulado_12m_ipca")))
    full_windows = trailing.filter(col("months") == MONTHS_PER_YEAR)
    return full_windows.select(
        *FUND_MONTH_KEY, "growth", real_growth.alias("real_growth")
    )


def close_to_close_returns(fund_months: DataFrame) -> DataFrame:
    """Compute close-to-close monthly returns and their difference from intra-month returns."""
    closes = col("previous_close"), col("vl_quota_final")
    close_return = percent_change(*closes, RETURN_PCT, strict=False)
    return (
        fund_months.withColumn("previous_close", previous_month_value("vl_quota_final"))
        .withColumn("close_return_pct", close_return)
        .withColumn(
            "missed_pct", col("close_return_pct") - col("rentabilidade_mes_pct")
        )
        .select(*FUND_MONTH_KEY, "previous_close", "close_return_pct", "missed_pct")
    )


def beating_streaks(fund_months: DataFrame) -> DataFrame:
    """Find each fund's streaks of consecutive calendar months beating the policy rate."""
    # Gaps and islands: month index minus row number is constant within a streak.
    streak_id = month_index("ano_mes") - row_number().over(
        fund_history_window("ano_mes")
    )
    return (
        filter_with_alpha(fund_months)
        .filter(beats_rate())
        .withColumn("streak", streak_id)
        .groupBy("cnpj_fundo", "streak")
        .agg(
            F.min("ano_mes").alias("first_month"),
            F.max("ano_mes").alias("last_month"),
            count("*").cast(INT).alias("months"),
            F.sum("alpha_selic").alias("total_alpha"),
        )
        .drop("streak")
    )


def share_beating_accrued_rate(fund_months: DataFrame, selic: DataFrame) -> DataFrame:
    """Compare the shares of funds beating the monthly policy rate and the accrued policy rate.

    A monthly return spans only the first to the last report, but the headline metric compares it
    with a full twelfth of the annual rate. Accruing the rate over the same days quantifies that
    bias. Fund-months with a single report span no days and are excluded from both metrics.
    """
    log_growth = F.sum(log1p(col("valor").cast("double") / 100)).over(
        date_ordered_window()
    )
    # Interest accrues overnight, so shift each date forward by one day.
    accruals = selic.select("date", log_growth.alias("accrued"))
    accruals = accruals.withColumn("date", date_add("date", 1))

    def with_accrued(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        joined = join_as_of(df, date_col, accruals)
        return joined.withColumn(output_col, coalesce("accrued", lit(0.0))).drop(
            "date", "accrued"
        )

    periods = filter_with_alpha(fund_months).filter("first_date < last_date")
    periods = with_accrued(
        with_accrued(periods, "first_date", "opening"), "last_date", "closing"
    )
    accrued_pct = (expm1(col("closing") - col("opening")) * 100).cast(RETURN_PCT)
    outperformer_count = count_if(col("rentabilidade_mes_pct") > accrued_pct)
    return (
        periods.groupBy("ano_mes")
        .agg(
            count("*").alias("funds"),
            percent_beating_rate(),
            exact.percentage(outperformer_count, count("*")).alias(
                "pct_beating_accrued"
            ),
        )
        .orderBy("ano_mes")
    )


def convert_to_usd(reports: DataFrame, ptax: DataFrame) -> DataFrame:
    """Convert net assets and net flow to USD at the latest positive rate as of the report date."""
    fx_rates = ptax.filter(col("valor") > 0).select(
        "date", col("valor").alias("taxa_cambio")
    )
    fx_rate = col("taxa_cambio").cast("double")
    return join_as_of(reports, "dt_comptc", fx_rates).select(
        *REPORT_KEY,
        col("date").alias("fx_date"),
        "taxa_cambio",
        (col("vl_patrim_liq").cast("double") / fx_rate).alias("assets_usd"),
        (net_flow().cast("double") / fx_rate).alias("net_flow_usd"),
    )


def money_weighted_returns(reports: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute the money-weighted return per fund and year as an annual growth factor (1 + IRR).

    Each period runs from the year's first to its last report with positive net assets. The result
    is null if no root is bracketed. A fund-year has at most 366 cash flows, so they can safely be
    collected into one row.
    """
    positive_assets_date = when(col("vl_patrim_liq") > 0, col("dt_comptc"))

    def make_cash_flow(day: Column, amount: Column) -> Column:
        return struct(day.alias("day"), amount.cast("double").alias("amount"))

    cash_flow = when(net_flow() != 0, make_cash_flow(col("dt_comptc"), net_flow()))
    fund_years = (
        reports.repartition("cnpj_fundo")
        .groupBy("cnpj_fundo", year("dt_comptc").alias("ano"))
        .agg(
            F.min(positive_assets_date).alias("first_date"),
            F.max(positive_assets_date).alias("last_date"),
            min_by("vl_patrim_liq", positive_assets_date).alias("opening"),
            max_by("vl_patrim_liq", positive_assets_date).alias("closing"),
            sort_array(collect_list(cash_flow)).alias("flows"),
        )
        .filter(datediff("last_date", "first_date") >= min_days)
    )
    start = col("first_date")
    end = col("last_date")
    boundary_flows = array(
        make_cash_flow(start, col("opening")), make_cash_flow(end, -col("closing"))
    )
    interim_flows = F.filter(
        "flows", lambda flow: (flow["day"] > start) & (flow["day"] <= end)
    )
    years_invested = transform("ledger.day", lambda day: datediff(end, day) / 365)
    growth = arrow_udf(_solve_growth_factors, "double")("ledger.amount", years_invested)
    return fund_years.withColumn(
        "ledger", concat(boundary_flows, interim_flows)
    ).select(
        "cnpj_fundo", "ano", "first_date", "last_date", growth.alias("annual_growth")
    )


def _solve_growth_factors(amounts: pa.Array, years: pa.Array) -> pa.Array:
    """Solve sum(amount * g ** years) = 0 for g in each row, using vectorised bisection."""
    row_index = np.repeat(np.arange(len(amounts)), amounts.value_lengths())
    flat_amounts = amounts.flatten().to_numpy()
    flat_years = years.flatten().to_numpy()

    def net_future_value(log_growth: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_index,
            flat_amounts * np.exp(log_growth[row_index] * flat_years),
            len(amounts),
        )

    low, high = (np.full(len(amounts), math.log(bound)) for bound in GROWTH_BRACKET)
    is_bracketed = (net_future_value(low) < 0) & (net_future_value(high) > 0)
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        is_below_root = net_future_value(mid) < 0
        low = np.where(is_below_root, mid, low)
        high = np.where(is_below_root, high, mid)
    return pa.array(np.exp((low + high) / 2), mask=~is_bracketed)
