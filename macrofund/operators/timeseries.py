"""Operators on time series with at most one row per series and `date`.

That grain bounds every window and broadcast here: a series gains at most 366 rows a year,
regardless of overall data volume. With empty `partition_cols`, the input is a single series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expm1,
    lag,
    lead,
    least,
    lit,
    log1p,
    raise_error,
    sequence,
    unix_date,
    when,
)

from macrofund.functions.dates import month_start
from macrofund.functions.exact import fit
from macrofund.functions.finance import percent_change
from macrofund.schemas import MACRO_FIGURE

# Compounding in doubles is accurate to about this many decimal places. Rounding to this scale
# first stops floating-point error from pushing an exact tie just below the rounding boundary.
_TRUSTED_DECIMALS = 12


def date_ordered_window(partition_cols: Sequence[str] = ()) -> WindowSpec:
    """Return a window over each series in ascending date order."""
    return Window.partitionBy(*partition_cols).orderBy("date")


def rolling_compound(
    pct: Column,
    window_size: int,
    partition_cols: Sequence[str] = (),
    *,
    strict: bool = True
) -> Column:
    """Compound percent changes over a series' last `window_size` rows, ignoring date gaps.

    The result is null until the window is full. A change of -100 or less, or an overflow, fails
    the job if `strict` and returns null otherwise.
    """
    window = date_ordered_window(partition_cols).rowsBetween(1 - window_size, 0)
    compounded = expm1(F.sum(log1p(pct.cast("double") / 100)).over(window)) * 100
    total_loss_error = raise_error(
        lit("Cannot compound a change of -100 percent or less.")
    )
    return (
        when(count(pct).over(window) < window_size, None)
        .when(F.min(pct).over(window) <= -100, total_loss_error if strict else None)
        .otherwise(
            fit(F.round(compounded, _TRUSTED_DECIMALS), MACRO_FIGURE, strict=strict)
        )
    )


def pct_change(
    value: Column, partition_cols: Sequence[str] = (), *, strict: bool = True
) -> Column:
    """Return the percent change from the series' previous row, across gaps; null on its first."""
    return percent_change(
        lag(value).over(date_ordered_window(partition_cols)),
        value,
        MACRO_FIGURE,
        strict=strict,
    )


def align_daily_series(df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Join a single daily series on `date`, dropping unmatched rows."""
    return df.join(broadcast(series_df), "date")


def align_daily_to_monthly(df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Join daily rows to a single monthly series by month, dropping unmatched days."""
    monthly_df = broadcast(series_df.withColumnRenamed("date", "month"))
    return df.withColumn("month", month_start("date")).join(monthly_df, "month")


def join_as_of(df: DataFrame, date_col: str, series_df: DataFrame) -> DataFrame:
    """Join a single series' latest row on or before `date_col`, or nulls if there is none.

    The series is forward-filled to every calendar day up to its last date, which turns the lookup
    into a broadcast equi-join: `df` is neither shuffled nor sorted.
    """
    valid_until = coalesce(
        date_sub(lead("date").over(date_ordered_window()), 1), "date"
    )
    calendar_df = (
        series_df.withColumn("_until", valid_until)
        .withColumn("_day", explode(sequence(unix_date("date"), unix_date("_until"))))
        .drop("_until")
    )
    join_key = unix_date(least(col(date_col), series_df.agg(F.max("date")).scalar()))
    keyed_df = df.withColumn("_day", when(col(date_col).isNotNull(), join_key))
    return keyed_df.join(broadcast(calendar_df), "_day", "left").drop("_day")
