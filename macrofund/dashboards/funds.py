"""Fund dashboard cards. Each reads the gold table `fund_monthly` and shows eligible funds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
)
from pyspark.sql.types import DecimalType

from macrofund.dashboards.filters import (
    filter_eligible,
    filter_plausible,
    filter_with_alpha,
)
from macrofund.functions import exact
from macrofund.functions.finance import MONTHS_PER_YEAR
from macrofund.schemas import FUND_MONTH_KEY, MACRO_FIGURE

# Display label for funds without a known manager.
UNKNOWN_MANAGER = "Não informado"

_DISPLAY_PCT_TYPE = DecimalType(20, 4)


def manager_label() -> Column:
    """Return the manager's name, falling back to `UNKNOWN_MANAGER`."""
    return coalesce("gestor", lit(UNKNOWN_MANAGER)).alias("gestor")


def beats_rate() -> Column:
    """Return whether a fund-month earned strictly more than the policy rate."""
    return col("alpha_selic") > 0


def percent_beating_rate() -> Column:
    """Return an aggregate for the percentage of fund-months that beat the policy rate.

    Expects rows with a non-null excess return.
    """
    return exact.percentage(count_if(beats_rate()), F.count("*")).alias(
        "pct_bateu_selic"
    )


def share_beating_rate(months: DataFrame) -> DataFrame:
    """Return the headline metric: the monthly share of funds that beat the policy rate."""
    return (
        filter_with_alpha(months)
        .groupBy("ano_mes")
        .agg(percent_beating_rate())
        .orderBy("ano_mes")
    )


def assets_by_type(months: DataFrame) -> DataFrame:
    """Return total net assets by month and fund type."""
    grouped = filter_eligible(months).groupBy("ano_mes", "tp_fundo")
    return grouped.agg(F.sum("vl_patrim_liq_medio").alias("pl_total")).orderBy(
        "ano_mes"
    )


def net_flow_by_month(months: DataFrame) -> DataFrame:
    """Return the market-wide net flow (subscriptions minus redemptions) by month."""
    total_net_flow = F.sum("captacao_liquida_acumulada").alias("captacao_total")
    return (
        filter_eligible(months)
        .groupBy("ano_mes")
        .agg(total_net_flow)
        .orderBy("ano_mes")
    )


def holders_by_type(months: DataFrame) -> DataFrame:
    """Return the mean number of holders per fund by month and fund type."""
    mean_holders = exact.mean("nr_cotst_medio", DecimalType(10, 0)).alias(
        "cotistas_medio"
    )
    return (
        filter_eligible(months)
        .groupBy("ano_mes", "tp_fundo")
        .agg(mean_holders)
        .orderBy("ano_mes")
    )


def eligible_fund_count(months: DataFrame) -> DataFrame:
    """Count the funds with enough months of data to be shown."""
    return filter_eligible(months).agg(
        count_distinct("cnpj_fundo").alias("fundos_com_dados")
    )


def fund_month_details(months: DataFrame) -> DataFrame:
    """Return the eligible fund-months with their key metrics."""
    return filter_eligible(months).select(
        *FUND_MONTH_KEY,
        "tp_fundo",
        "rentabilidade_mes_pct",
        "captacao_liquida_acumulada",
        "vl_patrim_liq_medio",
        "meses_com_dados",
        "alpha_selic",
    )


def top_fund_months(months: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest plausible monthly returns, ranked after rounding for display.

    A fund can appear more than once.
    """
    rounded_return = col("rentabilidade_mes_pct").cast(_DISPLAY_PCT_TYPE)
    return (
        filter_plausible(filter_eligible(months))
        .select("cnpj_fundo", manager_label(), "ano_mes", rounded_return)
        .orderBy(desc("rentabilidade_mes_pct"), *FUND_MONTH_KEY)
        .limit(count)
    )


def return_distribution(months: DataFrame) -> DataFrame:
    """Return all plausible monthly returns for client-side binning."""
    return filter_plausible(filter_eligible(months)).select("rentabilidade_mes_pct")


def return_histogram(months: DataFrame, bins_per_point: int = 2) -> DataFrame:
    """Count plausible monthly returns per bin, so charts avoid fetching every fund-month."""
    bin_index = floor(col("rentabilidade_mes_pct") * bins_per_point).cast("int")
    bins = return_distribution(months).groupBy(
        (bin_index / bins_per_point).alias("from_pct")
    )
    return bins.agg(F.count("*").alias("fund_months")).orderBy("from_pct")


def top_managers(months: DataFrame, count: int = 10, min_funds: int = 2) -> DataFrame:
    """Return the managers with the highest mean excess return over the policy rate.

    Managers with fewer than `min_funds` funds are excluded.
    """
    return (
        filter_with_alpha(months)
        .dropna(subset="gestor")
        .groupBy("gestor")
        .agg(
            count_distinct("cnpj_fundo").alias("qtd_fundos"),
            exact.mean("alpha_selic", _DISPLAY_PCT_TYPE).alias("alpha_selic_medio"),
            exact.mean("vl_patrim_liq_medio", DecimalType(22, 0)).alias("pl_medio"),
        )
        .filter(col("qtd_fundos") >= min_funds)
        .orderBy(desc("alpha_selic_medio"), "gestor")
        .limit(count)
    )


def rate_alpha_by_type(months: DataFrame) -> DataFrame:
    """Return the mean excess return over the policy rate by fund type, highest first."""
    return _alpha_by_type(months, "alpha_selic")


def inflation_alpha_by_type(months: DataFrame) -> DataFrame:
    """Return the mean excess return over inflation by fund type, highest first."""
    return _alpha_by_type(months, "alpha_ipca")


def market_vs_rate(months: DataFrame) -> DataFrame:
    """Compare the mean plausible return with one twelfth of the annual policy rate, by month."""
    return _market_vs_benchmark(months, "taxa_anual_bcb", "selic_mensal")


def market_vs_inflation(months: DataFrame) -> DataFrame:
    """Compare the mean plausible return with one twelfth of twelve-month inflation, by month."""
    return _market_vs_benchmark(months, "acumulado_12m_ipca", "ipca_mensal")


def _alpha_by_type(months: DataFrame, alpha_col: str) -> DataFrame:
    output_col = f"{alpha_col}_medio"
    mean_alpha_df = (
        filter_with_alpha(months, alpha_col)
        .groupBy("tp_fundo")
        .agg(exact.mean(alpha_col, _DISPLAY_PCT_TYPE).alias(output_col))
    )
    return mean_alpha_df.orderBy(desc(output_col))


def _market_vs_benchmark(
    months: DataFrame, annual_benchmark_col: str, output_col: str
) -> DataFrame:
    return (
        filter_plausible(filter_eligible(months))
        .dropna(subset=annual_benchmark_col)
        .groupBy("ano_mes")
        .agg(
            exact.mean("rentabilidade_mes_pct", _DISPLAY_PCT_TYPE).alias(
                "rent_media_mercado"
            ),
            (F.max(annual_benchmark_col) / MONTHS_PER_YEAR)
            .cast(MACRO_FIGURE)
            .alias(output_col),
        )
        .orderBy("ano_mes")
    )


CARDS = (
    share_beating_rate,
    assets_by_type,
    net_flow_by_month,
    holders_by_type,
    eligible_fund_count,
    fund_month_details,
    top_fund_months,
    return_distribution,
    return_histogram,
    top_managers,
    rate_alpha_by_type,
    inflation_alpha_by_type,
    market_vs_rate,
    market_vs_inflation,
)
