"""Monthly inflation forecasts from a simple seasonal model per series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from macrofund.functions.dates import month_index
from macrofund.functions.finance import MONTHS_PER_YEAR
from macrofund.schemas import OBSERVATION_KEY

_MAX_PERSISTENCE = 0.98


def fit_seasonal_models(history: DataFrame) -> DataFrame:
    """Fit value = level + seasonal effect + AR(1) residual; return one parameter row per series.

    A month's seasonal effect is its mean deviation from the level, shrunk toward zero by one
    pseudo-observation. The AR(1) coefficient, `persistence`, is fitted on consecutive months.
    """
    monthly = (
        history.repartition("series_code")
        .groupBy("series_code", month_index("date").alias("month"))
        .agg(
            avg(col("valor").cast("double")).alias("value"),
            count("*").alias("observations"),
        )
        .withColumn("season", col("month") % MONTHS_PER_YEAR)
    )
    series_window = Window.partitionBy("series_code")
    season_window = Window.partitionBy("series_code", "season")
    ordered_window = series_window.orderBy("month")
    deviation = col("value") - col("level")
    residual = col("surprise")
    prev_residual = col("before")
    is_consecutive = lag("month").over(ordered_window) == col("month") - 1
    decomposed = (
        monthly.withColumn("level", avg("value").over(series_window))
        .withColumn(
            "effect",
            F.sum(deviation).over(season_window) / (count("*").over(season_window) + 1),
        )
        .withColumn("surprise", deviation - col("effect"))
        .withColumn("before", when(is_consecutive, lag(residual).over(ordered_window)))
    )
    persistence = try_divide(
        F.sum(residual * prev_residual), F.sum(prev_residual * prev_residual)
    )
    effects = [
        F.max(when(col("season") == n, col("effect"))) for n in range(MONTHS_PER_YEAR)
    ]
    return decomposed.groupBy("series_code").agg(
        F.sum("observations").alias("observations"),
        F.max("level").alias("level"),
        array(*effects).alias("effects"),
        least(greatest(persistence, lit(0.0)), lit(_MAX_PERSISTENCE)).alias(
            "persistence"
        ),
        F.max("month").alias("last_month"),
        max_by(residual, "month").alias("last_surprise"),
    )


def forecast_year(
    observations: DataFrame, year: int, min_history: int = 60
) -> DataFrame:
    """Forecast each month of `year` from earlier observations and join the `actual` values."""
    start = date(year, 1, 1)
    models = fit_seasonal_models(observations.filter(col("date") < start))
    month = month_index("date")
    effect = coalesce(get("effects", month % MONTHS_PER_YEAR), lit(0.0))
    decayed_residual = col("last_surprise") * F.pow(
        "persistence", month - col("last_month")
    )
    forecasts = (
        models.filter(col("observations") >= min_history)
        .withColumn(
            "date",
            explode(lit([start.replace(month=n + 1) for n in range(MONTHS_PER_YEAR)])),
        )
        .select(
            *OBSERVATION_KEY,
            (col("level") + effect + decayed_residual).alias("forecast")
        )
    )
    actuals = observations.filter(col("date") >= start).select(
        *OBSERVATION_KEY, col("valor").alias("actual")
    )
    return forecasts.join(actuals, list(OBSERVATION_KEY), "left")
