"""Analytics queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from macrofund.analytics import assets, managers, market, returns, risk, sketches
from macrofund.dashboards.funds import top_managers
from macrofund.plans.dataset import Dataset
from macrofund.plans.funds import enrich_with_registry


def trailing_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's nominal and real growth over the trailing twelve months."""
    dataset = Dataset(spark, folder)
    return returns.trailing_year_returns(
        dataset.with_benchmarks(dataset.monthly_returns())
    )


def close_to_close_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute close-to-close monthly returns and their difference from intra-month returns."""
    return returns.close_to_close_returns(Dataset(spark, folder).monthly_returns())


def beating_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each fund's streaks of consecutive months beating the policy rate."""
    dataset = Dataset(spark, folder)
    return returns.beating_streaks(dataset.with_benchmarks(dataset.monthly_returns()))


def share_beating_accrued_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the shares of funds beating the monthly rate and the rate accrued while reporting."""
    dataset = Dataset(spark, folder)
    fund_months = dataset.with_benchmarks(dataset.monthly_returns())
    return returns.share_beating_accrued_rate(fund_months, dataset.input("selic_daily"))


def fund_values_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each report's net assets and net flow to US dollars."""
    dataset = Dataset(spark, folder)
    return returns.convert_to_usd(dataset.reports(), dataset.input("ptax_daily"))


def money_weighted_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the money-weighted return per fund and year, accounting for cash flow timing."""
    return returns.money_weighted_returns(Dataset(spark, folder).reports())


def fund_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's yearly volatility and Sharpe ratio."""
    dataset = Dataset(spark, folder)
    return risk.fund_risk(dataset.model("fund_daily"), dataset.input("selic_daily"))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's maximum drawdown and recovery date."""
    return risk.max_drawdown(Dataset(spark, folder).reports())


def asset_weighted_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly return index per fund class, weighted by net assets."""
    dataset = Dataset(spark, folder)
    return market.asset_weighted_returns(
        dataset.fund_months(), dataset.input("fund_registry")
    )


def quartile_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-to-month transition matrix of return quartiles."""
    return market.quartile_persistence(Dataset(spark, folder).monthly_returns())


def manager_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the monthly concentration of net assets among managers."""
    dataset = Dataset(spark, folder)
    return market.manager_concentration(dataset.with_managers(dataset.fund_months()))


def fee_vs_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median excess return of active funds by class and fee band."""
    dataset = Dataset(spark, folder)
    fund_months = dataset.with_benchmarks(dataset.monthly_returns())
    return market.fee_vs_alpha(fund_months, dataset.model("active_funds"))


def survivorship_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Cube the share of fund-months beating the policy rate by year, type and active status."""
    dataset = Dataset(spark, folder)
    fund_months = dataset.with_benchmarks(dataset.fund_months())
    return market.survivorship_cube(fund_months, dataset.model("active_funds"))


def clipped_alpha_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean excess return by fund type, excluding outliers."""
    dataset = Dataset(spark, folder)
    return market.clipped_alpha_by_type(dataset.with_benchmarks(dataset.fund_months()))


def fund_calendar_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each fund's values over all business days from its first to its last report."""
    dataset = Dataset(spark, folder)
    return assets.build_calendar_panel(dataset.reports(), dataset.input("selic_daily"))


def assets_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Split each class's monthly net asset change into entries, exits, net flows and valuation."""
    dataset = Dataset(spark, folder)
    return assets.assets_bridge(
        dataset.model("fund_reports"), dataset.input("fund_registry")
    )


def approx_fund_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct funds per type, by month and over the trailing twelve months."""
    return sketches.estimate_fund_counts(Dataset(spark, folder).input("daily_reports"))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each month's daily returns."""
    return sketches.estimate_return_quantiles(
        Dataset(spark, folder).model("fund_daily")
    )


def frequent_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Find funds with a disproportionate share of each year's raw report rows."""
    return sketches.frequent_reporters(Dataset(spark, folder).input("daily_reports"))


def manager_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group funds into families linked transitively by shared manager ids and directors."""
    return managers.find_management_families(
        Dataset(spark, folder).input("fund_registry")
    )


def manager_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Map each spelling of a manager's name to its firm's canonical name."""
    return managers.match_manager_names(Dataset(spark, folder).input("fund_registry"))


def top_manager_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten managers, grouped by canonical firm name."""
    dataset = Dataset(spark, folder)
    matches = managers.match_manager_names(dataset.input("fund_registry"))
    funds = managers.with_canonical_managers(dataset.model("active_funds"), matches)
    return top_managers(
        enrich_with_registry(dataset.with_benchmarks(dataset.fund_months()), funds)
    )
