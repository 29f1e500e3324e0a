"""Financial metrics. All rates and returns are in percent."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import DecimalType

from macrofund.functions.exact import fit, quotient
from macrofund.schemas import MACRO_FIGURE, RETURN_PCT

BUSINESS_DAYS_PER_YEAR = 252
MONTHS_PER_YEAR = 12

# Returns outside this inclusive range are treated as price errors.
PLAUSIBLE_RETURN_PCT = (-100, 500)


def annualize_rate(daily_pct: Column, *, strict: bool = True) -> Column:
    """Annualize a daily rate by compounding it over the business days in a year."""
    growth = F.pow(1 + daily_pct.cast("double") / 100, BUSINESS_DAYS_PER_YEAR)
    # Spark silently casts infinity to null, so use a large finite value to trigger an overflow.
    finite_growth = when(growth == math.inf, 1e30).otherwise(growth)
    return fit((finite_growth - 1) * 100, MACRO_FIGURE, strict=strict)


def real_rate(annual_pct: Column, inflation_pct: Column) -> Column:
    """Return the annual rate minus twelve-month inflation (a simple difference, not a ratio)."""
    return (annual_pct - inflation_pct).cast(MACRO_FIGURE)


def net_flow() -> Column:
    """Return a report's subscriptions minus its redemptions, or null if either is null."""
    return col("captc_dia") - col("resg_dia")


def percent_change(
    start: Column, end: Column, dtype: DecimalType, *, strict: bool = True
) -> Column:
    """Return the percentage change from `start` to `end`.

    If `strict` is false, a zero start or an overflow returns null.
    """
    denominator = start if strict else when(start != 0, start)
    return fit(
        quotient((end - start) * 100, denominator, dtype.scale), dtype, strict=strict
    )


def safe_return(start_price: Column, end_price: Column) -> Column:
    """Compute the return between two prices, or null if either is null or `start_price` is zero."""
    return percent_change(when(start_price != 0, start_price), end_price, RETURN_PCT)


def excess_return(monthly_pct: Column, annual_benchmark_pct: Column) -> Column:
    """Subtract one twelfth of an annual benchmark from a monthly return, ignoring compounding."""
    return (monthly_pct - annual_benchmark_pct / MONTHS_PER_YEAR).cast(RETURN_PCT)


def is_plausible(return_pct: Column) -> Column:
    """Check whether a return is within the `PLAUSIBLE_RETURN_PCT` range."""
    return return_pct.between(*PLAUSIBLE_RETURN_PCT)


def growth_factor(return_pct: Column) -> Column:
    """Convert a return to a growth factor, as a double. A 100 percent loss gives exactly zero."""
    return (return_pct + 100).cast("double") / 100
