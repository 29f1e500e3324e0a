"""Decimal arithmetic whose results equal the exact value rounded half away from zero.

Spark rounds a decimal quotient to an inferred scale. Rounding it again causes a double-rounding
error when the true value is just short of a tie, which is inevitable across billions of rows.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import DecimalType

PERCENTAGE_TYPE = DecimalType(4, 1)


def quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return `numerator / denominator` to `scale` decimals. A zero denominator fails the job.

    Subtracting the remainder first truncates the quotient to `scale + 1` decimals, so the division
    itself is exact.
    """
    truncation_unit = lit(Decimal(1).scaleb(-scale - 1))
    return F.round(
        (numerator - numerator % (denominator * truncation_unit)) / denominator, scale
    )


def fit(value: Column, dtype: DecimalType, *, strict: bool = True) -> Column:
    """Cast `value` to `dtype`. Overflow fails the job if `strict` and returns null otherwise."""
    return value.cast(dtype) if strict else value.try_cast(dtype)


def mean_from_total(total: Column, count: Column, dtype: DecimalType) -> Column:
    """Return the mean from a decimal `total` and a `count`, or null if the count is zero."""
    return quotient(total, when(count > 0, count), dtype.scale).cast(dtype)


def mean(value: Column | str, dtype: DecimalType) -> Column:
    """Return an aggregate for the mean of the non-null values in a decimal column."""
    return mean_from_total(F.sum(value), F.count(value), dtype)


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded to one decimal."""
    return mean_from_total(count.cast(DecimalType(20, 0)) * 100, total, PERCENTAGE_TYPE)
