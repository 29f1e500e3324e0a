"""Macro dashboard cards. Each reads the gold table `macro_monthly`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def real_rate_history(macro: DataFrame) -> DataFrame:
    """Return the nominal and real policy rates by month."""
    return macro.select("date", "taxa_anual", "selic_real").orderBy("date")


def rate_vs_inflation(macro: DataFrame) -> DataFrame:
    """Compare the annual policy rate with twelve-month inflation, by month."""
    return macro.select(
        "date",
        col("taxa_anual").alias("selic_anual"),
        col("acumulado_12m").alias("ipca_12m"),
    ).orderBy("date")


def fx_monthly_history(macro: DataFrame) -> DataFrame:
    """Return the monthly mean exchange rate and its percentage change."""
    return macro.select("date", "ptax_media", "ptax_variacao_mensal_pct").orderBy(
        "date"
    )


CARDS = (real_rate_history, rate_vs_inflation, fx_monthly_history)
