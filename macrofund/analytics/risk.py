"""Fund risk metrics: volatility, Sharpe ratio and maximum drawdown."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev,
    struct,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from macrofund.functions.finance import (
    BUSINESS_DAYS_PER_YEAR,
    is_plausible,
    percent_change,
)
from macrofund.operators.timeseries import align_daily_series
from macrofund.plans.funds import fund_history_window

_DRAWDOWN_PCT_TYPE = DecimalType(9, 6)


def fund_risk(fund_daily: DataFrame, selic: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute annualised volatility and Sharpe ratio per fund and year.

    The daily policy rate is the risk-free rate. Only plausible returns on days with a rate are
    included. A return that spans a reporting gap is treated as a single day.
    """
    return_pct = col("rentabilidade_diaria_pct")
    daily_returns = align_daily_series(
        fund_daily.withColumnRenamed("dt_comptc", "date"), selic.select("date", "valor")
    )
    # Null out implausible returns instead of filtering, so Spark evaluates each return only once.
    daily_returns = daily_returns.withColumn(
        "earned", when(is_plausible(return_pct), return_pct)
    ).select(
        "cnpj_fundo",
        year("date").alias("ano"),
        col("earned").cast("double"),
        (col("earned") - col("valor")).cast("double").alias("excess"),
    )
    annualization_factor = math.sqrt(BUSINESS_DAYS_PER_YEAR)
    sharpe = when(
        F.min("excess") < F.max("excess"),
        avg("excess") / stddev("excess") * annualization_factor,
    )
    return (
        daily_returns.groupBy("cnpj_fundo", "ano")
        .agg(
            count("excess").alias("days"),
            count_if(col("excess") > 0).alias("days_beating"),
            (stddev("earned") * annualization_factor).alias("volatility_pct"),
            sharpe.alias("sharpe"),
        )
        .filter(col("days") >= min_days)
    )


def max_drawdown(reports: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown with its peak, trough and recovery dates.

    Only positive prices are included. Ties go to the earliest drawdown, and the dates are null for
    funds with no drawdown. All steps share one shuffle by fund.
    """
    report_date = col("dt_comptc")
    price = col("vl_quota")
    peak = col("peak")
    running_window = fund_history_window().rowsBetween(Window.unboundedPreceding, 0)
    drawdown = when(price < peak, -percent_change(peak, price, _DRAWDOWN_PCT_TYPE))
    worst_drawdown = F.max(
        struct("fall", (-unix_date(report_date)).alias("earliness"), report_date, peak)
    )
    daily_drawdowns = (
        reports.filter(price > 0)
        .select(
            "cnpj_fundo",
            report_date,
            price,
            F.max(price).over(running_window).alias("peak"),
        )
        .withColumn("fall", coalesce(drawdown, lit(0).cast(_DRAWDOWN_PCT_TYPE)))
        .withColumn("worst", worst_drawdown.over(Window.partitionBy("cnpj_fundo")))
    )
    has_drawdown = col("worst.fall") > 0
    trough_date = col("worst.dt_comptc")
    at_or_above_peak = has_drawdown & (price >= col("worst.peak"))
    return daily_drawdowns.groupBy("cnpj_fundo").agg(
        F.max("fall").alias("drawdown_pct"),
        F.min(when(at_or_above_peak, report_date)).alias("peak_date"),
        F.min(when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(when(at_or_above_peak & (report_date > trough_date), report_date)).alias(
            "recovery_date"
        ),
    )
