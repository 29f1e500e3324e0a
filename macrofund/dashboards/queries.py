"""Dashboard queries that run on a folder of input tables.

Each derives only the part of the fund-month table that its card reads.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macrofund.dashboards import funds, macro
from macrofund.dashboards.filters import filter_by_type_and_period
from macrofund.plans.dataset import Dataset
from macrofund.plans.funds import fund_months_between, months_with_data


def real_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nominal and real policy rates by month."""
    return macro.real_rate_history(Dataset(spark, folder).model("macro_monthly"))


def rate_vs_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the annual policy rate with twelve-month inflation."""
    return macro.rate_vs_inflation(Dataset(spark, folder).model("macro_monthly"))


def fx_monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly mean exchange rate and its percentage change."""
    return macro.fx_monthly_history(Dataset(spark, folder).model("macro_monthly"))


def share_beating_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly share of funds that beat the policy rate."""
    dataset = Dataset(spark, folder)
    return funds.share_beating_rate(dataset.with_benchmarks(dataset.monthly_returns()))


def assets_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return total net assets by month and fund type."""
    return funds.assets_by_type(Dataset(spark, folder).fund_months())


def net_flow_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market-wide net flow by month."""
    return funds.net_flow_by_month(Dataset(spark, folder).fund_months())


def holders_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of holders per fund by month and fund type."""
    return funds.holders_by_type(Dataset(spark, folder).fund_months())


def eligible_fund_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the funds with at least six months of data."""
    return funds.eligible_fund_count(
        months_with_data(Dataset(spark, folder).input("daily_reports"))
    )


def filter_type_and_period(
    spark: SparkSession,
    folder: str,
    types: Collection[str] | None = ("FI", "FIF"),
    start: date | None = date(2024, 1, 1),
    end: date | None = date(2024, 12, 31),
) -> DataFrame:
    """Return the eligible fund-months for the given fund types and date range."""
    dataset = Dataset(spark, folder)
    months = dataset.with_benchmarks(
        fund_months_between(dataset.input("daily_reports"), start, end)
    )
    return funds.fund_month_details(
        filter_by_type_and_period(months, types, start, end)
    )


def top_fund_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest plausible monthly returns."""
    dataset = Dataset(spark, folder)
    return funds.top_fund_months(dataset.with_managers(dataset.monthly_returns()))


def return_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return all plausible monthly returns."""
    return funds.return_distribution(Dataset(spark, folder).monthly_returns())


def return_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count plausible monthly returns in bins of half a percentage point."""
    return funds.return_histogram(Dataset(spark, folder).monthly_returns())


def top_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten managers by mean excess return, among those with at least two funds."""
    return funds.top_managers(Dataset(spark, folder).model("fund_monthly"))


def rate_alpha_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean excess return over the policy rate by fund type."""
    dataset = Dataset(spark, folder)
    return funds.rate_alpha_by_type(dataset.with_benchmarks(dataset.fund_months()))


def inflation_alpha_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean excess return over inflation by fund type."""
    dataset = Dataset(spark, folder)
    return funds.inflation_alpha_by_type(dataset.with_benchmarks(dataset.fund_months()))


def market_vs_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean fund return with the monthly policy rate."""
    dataset = Dataset(spark, folder)
    return funds.market_vs_rate(dataset.with_benchmarks(dataset.monthly_returns()))


def market_vs_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean fund return with monthly inflation."""
    dataset = Dataset(spark, folder)
    return funds.market_vs_inflation(dataset.with_benchmarks(dataset.monthly_returns()))
