"""Fund-month filters for the dashboards."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macrofund.functions.finance import is_plausible

MIN_MONTHS_WITH_DATA = 6


def filter_eligible(
    months: DataFrame, min_months: int = MIN_MONTHS_WITH_DATA
) -> DataFrame:
    """Keep funds with at least `min_months` months of data, regardless of registry status."""
    return months.filter(col("meses_com_dados") >= min_months)


def filter_plausible(months: DataFrame) -> DataFrame:
    """Drop fund-months whose return is null or extreme enough to indicate a price error."""
    return months.filter(is_plausible(col("rentabilidade_mes_pct")))


def filter_with_alpha(months: DataFrame, alpha_col: str = "alpha_selic") -> DataFrame:
    """Keep eligible fund-months with a non-null excess return, including outliers."""
    return filter_eligible(months).filter(col(alpha_col).isNotNull())


def filter_by_type_and_period(
    months: DataFrame,
    types: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter by fund type and inclusive date range. Filters set to `None` are skipped."""
    if types is not None:
        months = months.filter(col("tp_fundo").isin(list(types)))
    if start:
        months = months.filter(col("ano_mes") >= start)
    if end:
        months = months.filter(col("ano_mes") <= end)
    return months
