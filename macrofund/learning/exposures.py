"""Per-fund OLS regression of daily returns on market and US dollar returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop, when

from macrofund.functions.finance import is_plausible
from macrofund.operators.order_statistics import exact_median
from macrofund.operators.timeseries import align_daily_series
from macrofund.storage.scratch import materialize

# Factors whose squared correlation exceeds this are treated as collinear.
MAX_SQUARED_CORRELATION = 0.999999


def factor_betas(daily: DataFrame, fx: DataFrame, min_days: int = 60) -> DataFrame:
    """Estimate each fund's intercept and betas; null if a factor is constant or both are collinear.

    The market return is the exact daily median across all funds. Two-factor OLS has a closed form
    in means and covariances, so it takes one aggregation and never collects a fund's rows.
    """
    returns = daily.select("cnpj_fundo", "dt_comptc", "rentabilidade_diaria_pct")
    returns = returns.toDF("cnpj_fundo", "date", "earned")
    returns = materialize(returns, "returns").filter(is_plausible(col("earned")))
    fx_returns = fx.select(
        "date", col("variacao_diaria_pct").cast("double").alias("dollar")
    ).dropna()
    factors = align_daily_series(exact_median(returns, ["date"], "earned"), fx_returns)

    y = col("earned").cast("double")
    m = col("median")
    d = col("dollar")
    var_m = var_pop(m)
    var_d = var_pop(d)
    cov_md = covar_pop(m, d)
    cov_my = covar_pop(m, y)
    cov_dy = covar_pop(d, y)
    has_variance = (F.min(m) < F.max(m)) & (F.min(d) < F.max(d))
    det = when(
        has_variance & (cov_md * cov_md <= MAX_SQUARED_CORRELATION * var_m * var_d),
        var_m * var_d - cov_md * cov_md,
    )
    beta_market = (cov_my * var_d - cov_dy * cov_md) / det
    beta_fx = (cov_dy * var_m - cov_my * cov_md) / det
    return (
        align_daily_series(returns, factors)
        .groupBy("cnpj_fundo")
        .agg(
            count("*").alias("days"),
            (avg(y) - beta_market * avg(m) - beta_fx * avg(d)).alias("intercept"),
            beta_market.alias("beta_market"),
            beta_fx.alias("beta_fx"),
        )
        .filter(col("days") >= min_days)
    )
