"""Market-wide fund analytics.

Fund-months can be heavily skewed by month, class or manager, so those keys are only used for
aggregation. Window functions run on the aggregated results or are partitioned by fund.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    min_by,
    product,
    row_number,
    struct,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from macrofund.dashboards.filters import (
    filter_eligible,
    filter_plausible,
    filter_with_alpha,
)
from macrofund.dashboards.funds import beats_rate, percent_beating_rate
from macrofund.functions import exact
from macrofund.operators.clipping import sigma_clipped_means
from macrofund.operators.order_statistics import exact_median, order_statistics
from macrofund.plans.funds import previous_month_value
from macrofund.schemas import INT
from macrofund.storage.scratch import materialize

# Wide enough for any plausible return, narrow enough to multiply by an amount without rounding.
_PLAUSIBLE_PCT_TYPE = DecimalType(9, 6)


def asset_weighted_returns(fund_months: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the asset-weighted return and a base-100 index per fund class and month."""
    weight = col("vl_patrim_liq_medio")
    return_pct = col("rentabilidade_mes_pct").cast(_PLAUSIBLE_PCT_TYPE)

    def weighted_avg(value: Column) -> Column:
        return F.sum(value * weight).cast("double") / F.sum(weight).cast("double")

    class_returns = (
        filter_plausible(filter_eligible(fund_months))
        .filter(weight > 0)
        .join(registry.select("cnpj_fundo", "classe"), "cnpj_fundo", "left")
        .groupBy("classe", "ano_mes")
        .agg(
            count("*").alias("funds"),
            weighted_avg(return_pct).alias("weighted_return_pct"),
            (weighted_avg(return_pct + 100) / 100).alias("growth"),
        )
    )
    index_level = 100 * product("growth").over(
        Window.partitionBy("classe").orderBy("ano_mes")
    )
    return class_returns.withColumn("index_level", index_level).drop("growth")


def quartile_persistence(fund_months: DataFrame) -> DataFrame:
    """Compute the month-to-month transition matrix of return quartiles; quartile 1 is the best.

    Funds are bucketed by three exact cut-offs per month instead of being ranked. Ties go to the
    better quartile.
    """
    returns = filter_plausible(filter_eligible(fund_months)).select(
        "ano_mes",
        col("rentabilidade_mes_pct").alias("earned"),
        previous_month_value("rentabilidade_mes_pct").alias("earned_before"),
    )
    returns = materialize(returns, "returns")

    def make_cutoff_rank_fn(quartile: int) -> Callable[[Column], Column]:
        return lambda fund_count: fund_count + 1 - ceil(fund_count * quartile / 4)

    rank_fns = {
        f"cutoff_{quartile}": make_cutoff_rank_fn(quartile) for quartile in (1, 2, 3)
    }
    cutoffs = order_statistics(returns, ["ano_mes"], "earned", rank_fns)
    monthly_cutoffs = broadcast(
        cutoffs.select("ano_mes", array(*rank_fns).alias("cutoffs"))
    )

    def with_quartile(df: DataFrame, return_col: str, output_col: str) -> DataFrame:
        quartile = 1 + sum(
            (col(return_col) < col("cutoffs")[i]).cast(INT) for i in range(3)
        )
        return (
            df.join(monthly_cutoffs, "ano_mes")
            .withColumn(output_col, quartile)
            .drop("cutoffs")
        )

    current_month = with_quartile(
        returns.dropna(subset="earned_before"), "earned", "to_quartile"
    )
    previous_month = current_month.withColumn("ano_mes", add_months("ano_mes", -1))
    from_quartile_total = F.sum("moves").over(Window.partitionBy("from_quartile"))
    return (
        with_quartile(previous_month, "earned_before", "from_quartile")
        .groupBy("from_quartile", "to_quartile")
        .agg(count("*").alias("moves"))
        .withColumn("share", col("moves") / from_quartile_total)
    )


def manager_concentration(fund_months: DataFrame) -> DataFrame:
    """Return the largest manager, top-five market share and Herfindahl index per month."""
    manager_assets = (
        filter_eligible(fund_months)
        .filter(col("gestor").isNotNull() & (col("vl_patrim_liq_medio") > 0))
        .groupBy("ano_mes", "gestor")
        .agg(F.sum("vl_patrim_liq_medio").alias("assets"))
    )
    manager_assets = materialize(manager_assets, "managers")
    market_totals = manager_assets.groupBy("ano_mes").agg(
        count("*").alias("managers"),
        F.sum("assets").cast("double").alias("total"),
        F.sum(col("assets").cast("double") ** 2).alias("squares"),
    )
    # Spark pushes the rank limit down, so each task shuffles only its top five rows per month.
    rank = row_number().over(
        Window.partitionBy("ano_mes").orderBy(desc("assets"), "gestor")
    )
    top_managers = (
        manager_assets.withColumn("place", rank)
        .filter(col("place") <= 5)
        .groupBy("ano_mes")
        .agg(
            min_by("gestor", "place").alias("largest_manager"),
            F.sum("assets").alias("top5"),
        )
    )
    return market_totals.join(top_managers, "ano_mes").select(
        "ano_mes",
        "managers",
        "largest_manager",
        (col("top5").cast("double") / col("total")).alias("top5_share"),
        (col("squares") / col("total") ** 2).alias("hhi"),
    )


def fee_vs_alpha(fund_months: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the median excess return of `funds` by class and management fee band."""
    fee = col("taxa_adm")
    fee_band = when(fee < 1, "low").when(fee < 2, "middle").when(fee >= 2, "high")
    segment = struct("classe", fee_band.otherwise("unknown").alias("fee_band")).alias(
        "segment"
    )
    segmented = filter_with_alpha(fund_months).join(
        funds.select("cnpj_fundo", segment), "cnpj_fundo"
    )
    alphas = materialize(
        segmented.select("segment", "cnpj_fundo", "alpha_selic"), "alphas"
    )
    counts = alphas.groupBy("segment").agg(
        count_distinct("cnpj_fundo").alias("funds"),
        count("*").alias("fund_months"),
        percent_beating_rate(),
    )
    medians = exact_median(alphas, ["segment"], "alpha_selic").toDF(
        "segment", "median_alpha"
    )
    return counts.join(medians, "segment").select(
        "segment.*", "funds", "fund_months", "median_alpha", "pct_bateu_selic"
    )


def survivorship_cube(fund_months: DataFrame, active_funds: DataFrame) -> DataFrame:
    """Cube the share of fund-months beating the policy rate by year, type and active status.

    `rolled_up` is the grouping id bitmask: 4 for year, 2 for type and 1 for active status.
    """
    fund_years = (
        filter_with_alpha(fund_months)
        .groupBy("cnpj_fundo", year("ano_mes").alias("ano"), "tp_fundo")
        .agg(count("*").alias("months"), count_if(beats_rate()).alias("wins"))
        .join(
            active_funds.select("cnpj_fundo", lit(True).alias("active")),
            "cnpj_fundo",
            "left",
        )
        .fillna({"active": False})
    )
    cube = fund_years.cube("ano", "tp_fundo", "active").agg(
        grouping_id().cast(INT).alias("rolled_up"),
        count_distinct("cnpj_fundo").alias("funds"),
        F.sum("months").alias("fund_months"),
        exact.percentage(F.sum("wins"), F.sum("months")).alias("pct_bateu_selic"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def clipped_alpha_by_type(fund_months: DataFrame, num_stddevs: float = 5) -> DataFrame:
    """Compute the mean excess return by fund type after iterative sigma clipping."""
    means = sigma_clipped_means(
        filter_with_alpha(fund_months), ["tp_fundo"], "alpha_selic", num_stddevs
    )
    return means.withColumnsRenamed({"passes": "rounds", "mean": "mean_alpha"})
