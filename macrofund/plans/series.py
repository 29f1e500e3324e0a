"""Derived metrics computed across any number of series.

The input is cleaned observations with their series' `kind`. Values that cannot be computed become
null, so bad data in one series does not fail the whole job.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lag, max_by, min_by, when

from macrofund.functions import exact
from macrofund.functions.dates import month_start
from macrofund.functions.finance import MONTHS_PER_YEAR, annualize_rate
from macrofund.operators.timeseries import (
    pct_change,
    date_ordered_window,
    rolling_compound,
)
from macrofund.schemas import MACRO_FIGURE, OBSERVATION, OBSERVATION_KEY

_SERIES_KEY = ("series_code",)


def twelve_month_inflation(observations: DataFrame) -> DataFrame:
    """Compound each series over a rolling window of 12 observations."""
    compounded = rolling_compound(
        col("valor"), MONTHS_PER_YEAR, _SERIES_KEY, strict=False
    )
    return observations.select(
        *OBSERVATION_KEY, "valor", compounded.alias("acumulado_12m")
    )


def percent_changes(observations: DataFrame) -> DataFrame:
    """Return each observation with the previous observation's date and the percent change."""
    return observations.select(
        *OBSERVATION_KEY,
        "valor",
        lag("date").over(date_ordered_window(_SERIES_KEY)).alias("previous_date"),
        pct_change(col("valor"), _SERIES_KEY, strict=False).alias("variacao_pct"),
    )


def resample_monthly(observations: DataFrame) -> DataFrame:
    """Return each series' monthly first, last and mean value, plus the annualized mean for rates."""
    annual_rate = when(
        col("kind") == "rate", annualize_rate(col("valor"), strict=False)
    )
    return (
        observations.withColumn("annual", annual_rate)
        .groupBy("series_code", month_start("date").alias("ano_mes"))
        .agg(
            count("*").alias("observations"),
            min_by("valor", "date").alias("first_valor"),
            max_by("valor", "date").alias("last_valor"),
            exact.mean("valor", OBSERVATION).alias("mean_valor"),
            exact.mean("annual", MACRO_FIGURE).alias("taxa_anual"),
        )
    )
