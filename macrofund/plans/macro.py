"""The macro tables: policy rate, inflation and exchange rate.

Each has one row per day or month, so its size depends on the date range, not the number of funds.
Every step rounds to its column's type, and the next step uses the rounded value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macrofund.functions import exact
from macrofund.functions.finance import MONTHS_PER_YEAR, annualize_rate, real_rate
from macrofund.operators.timeseries import (
    align_daily_series,
    align_daily_to_monthly,
    pct_change,
    rolling_compound,
)
from macrofund.schemas import MACRO_FIGURE


def policy_rate_daily(selic: DataFrame) -> DataFrame:
    """Return the daily policy rate and its annualised equivalent."""
    return selic.select(
        "date",
        col("valor").alias("taxa_diaria"),
        annualize_rate(col("valor")).alias("taxa_anual"),
        "source_api",
    )


def inflation_monthly(ipca: DataFrame) -> DataFrame:
    """Return monthly inflation and inflation compounded over the last twelve observations."""
    return ipca.select(
        "date",
        col("valor").alias("variacao_mensal"),
        rolling_compound(col("valor"), MONTHS_PER_YEAR).alias("acumulado_12m"),
        "source_api",
    )


def fx_daily(ptax: DataFrame) -> DataFrame:
    """Return the daily exchange rate and its percent change from the previous observation."""
    return ptax.select(
        "date",
        col("valor").alias("taxa_cambio"),
        pct_change(col("valor")).alias("variacao_diaria_pct"),
        "source_api",
    )


def macro_monthly(
    policy_rate: DataFrame, inflation: DataFrame, fx: DataFrame
) -> DataFrame:
    """Compute monthly means over days that have all three series. Missing months are not filled."""
    monthly_df = (
        _join_daily_indicators(policy_rate, inflation, fx)
        .groupBy(col("month").alias("date"), "acumulado_12m")
        .agg(
            exact.mean("taxa_anual", MACRO_FIGURE).alias("taxa_anual"),
            exact.mean("taxa_cambio", MACRO_FIGURE).alias("ptax_media"),
        )
    )
    return monthly_df.select(
        "date",
        "taxa_anual",
        "acumulado_12m",
        real_rate(col("taxa_anual"), col("acumulado_12m")).alias("selic_real"),
        "ptax_media",
        pct_change(col("ptax_media")).alias("ptax_variacao_mensal_pct"),
    )


def macro_daily(policy_rate: DataFrame, monthly: DataFrame, fx: DataFrame) -> DataFrame:
    """Return the daily policy rate, exchange rate and real rate, with that month's inflation."""
    return _join_daily_indicators(policy_rate, monthly, fx).select(
        "date",
        "taxa_anual",
        "taxa_cambio",
        "variacao_diaria_pct",
        "acumulado_12m",
        real_rate(col("taxa_anual"), col("acumulado_12m")).alias("selic_real"),
    )


def _join_daily_indicators(
    policy_rate: DataFrame, inflation: DataFrame, fx: DataFrame
) -> DataFrame:
    daily_df = align_daily_series(
        policy_rate.select("date", "taxa_anual"),
        fx.select("date", "taxa_cambio", "variacao_diaria_pct"),
    )
    return align_daily_to_monthly(
        daily_df, inflation.select("date", "acumulado_12m").dropna()
    )
