"""Approximate aggregations. Tasks shuffle fixed-size sketches regardless of the number of funds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    ceil,
    col,
    count,
    exists,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from macrofund.functions.dates import month_start
from macrofund.functions.finance import MONTHS_PER_YEAR
from macrofund.operators.order_statistics import order_statistics
from macrofund.storage.scratch import materialize

# With 2 ** 14 entries, counts are exact up to 16,384 funds; above that the standard error is 0.8%.
_LG_NOMINAL_ENTRIES = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Keeps the error in a fund's row count below 0.04% of the year's total rows.
_MAX_ITEMS_TRACKED = 10_000
_EXACT_AS_DOUBLE_BELOW = 10**9
_RETURN_COLUMN = "rentabilidade_diaria_pct"

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_fund_counts(raw_reports: DataFrame) -> DataFrame:
    """Estimate distinct funds per type, by month and over the trailing twelve months.

    Reports are scanned once, and trailing counts are unions of the monthly sketches. A theta sketch
    depends only on the set of funds, so row order and duplicates do not affect the result.
    """
    monthly_sketches = raw_reports.groupBy(
        "tp_fundo", month_start("dt_comptc").alias("month")
    ).agg(theta_sketch_agg(xxhash64("cnpj_fundo"), _LG_NOMINAL_ENTRIES).alias("sketch"))
    monthly_count = when(col("age") == 0, theta_sketch_estimate("sketch"))
    trailing_count = theta_sketch_estimate(
        theta_union_agg("sketch", _LG_NOMINAL_ENTRIES)
    )
    return (
        monthly_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(MONTHS_PER_YEAR - 1)))
        )
        .groupBy("tp_fundo", add_months("month", "age").alias("ano_mes"))
        .agg(
            F.max(monthly_count).alias("month_funds"),
            trailing_count.alias("trailing_funds"),
        )
        .dropna(subset="month_funds")
    )


def estimate_return_quantiles(fund_daily: DataFrame) -> DataFrame:
    """Count daily returns per month and estimate percentiles, each of them an observed value."""
    returns = fund_daily.select(
        month_start("dt_comptc").alias("ano_mes"), _RETURN_COLUMN
    )
    estimates = returns.groupBy("ano_mes").agg(
        count(_RETURN_COLUMN).alias("return_count"),
        percentile_approx(
            _RETURN_COLUMN, list(QUANTILES.values()), _RANK_ACCURACY
        ).alias("found"),
    )
    estimates = materialize(estimates.filter("return_count > 0"), "quantiles")
    approx_quantiles = estimates.withColumns(
        {name: col("found")[i] for i, name in enumerate(QUANTILES)}
    )

    # The sketch stores doubles. Fall back to exact quantiles for the rare months whose results are
    # large enough to lose precision.
    is_imprecise = exists("found", lambda value: F.abs(value) >= _EXACT_AS_DOUBLE_BELOW)
    imprecise_months = approx_quantiles.filter(is_imprecise).select(
        "ano_mes", "return_count"
    )
    if imprecise_months.isEmpty():
        return approx_quantiles.drop("found")
    rank_fns = {name: lambda n, q=q: ceil(n * q) for name, q in QUANTILES.items()}
    exact_quantiles = order_statistics(
        returns.join(imprecise_months, "ano_mes"),
        imprecise_months.columns,
        _RETURN_COLUMN,
        rank_fns,
    )
    return (
        approx_quantiles.filter(~is_imprecise)
        .drop("found")
        .unionByName(exact_quantiles)
    )


def frequent_reporters(raw_reports: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find heavy hitters: funds whose estimated share of a year's rows is at least `min_share`."""
    # At most 1 / min_share funds can meet the threshold, so k = 2 / min_share misses none.
    top_funds = call_function(
        "approx_top_k", "cnpj_fundo", lit(int(2 / min_share)), lit(_MAX_ITEMS_TRACKED)
    )
    return (
        raw_reports.groupBy(year("dt_comptc").alias("ano"))
        .agg(top_funds.alias("leaders"), count("*").alias("year_rows"))
        .select(
            "ano", inline("leaders").alias("cnpj_fundo", "estimated_rows"), "year_rows"
        )
        .filter(col("estimated_rows") >= min_share * col("year_rows"))
    )
