"""Entry points that run table builds and their intermediate steps on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macrofund.plans import funds, registry, series
from macrofund.plans.dataset import Dataset
from macrofund.plans.models import MODELS
from macrofund.schemas import REPORT_KEY
from macrofund.storage.warehouse import Warehouse


def _build_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _stored(name, Dataset(spark, folder).model(name))


def _stored(name: str, df: DataFrame, *, is_split: bool = False) -> DataFrame:
    """Write a model to a temporary warehouse and read it back without its audit column."""
    model = MODELS[name]
    warehouse = Warehouse.temporary(df.sparkSession)
    model.store(warehouse, df, is_split=is_split)
    return model.read(warehouse).drop("transformed_at")


def policy_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver policy rate table with daily and annualised rates."""
    return _build_table(spark, folder, "policy_rate_daily")


def inflation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver inflation table with monthly and compounded twelve-month changes."""
    return _build_table(spark, folder, "inflation_monthly")


def fx_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver exchange rate table with daily rates and percent changes."""
    return _build_table(spark, folder, "fx_daily")


def macro_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of policy rate, inflation, real rate and exchange rate by month."""
    return _build_table(spark, folder, "macro_monthly")


def macro_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of policy rate, exchange rate and real rate by day."""
    return _build_table(spark, folder, "macro_daily")


def active_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver table of funds that are operating or in liquidation."""
    return _build_table(spark, folder, "active_funds")


def fund_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver reports: one per fund and day, with its net flow."""
    reports = Dataset(spark, folder).reports_by_month()
    return _stored("fund_reports", funds.fund_reports(reports), is_split=True)


def fund_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of daily fund returns."""
    reports = funds.first_loaded_by_fund(Dataset(spark, folder).input("daily_reports"))
    return _stored("fund_daily", funds.fund_daily(funds.fund_reports(reports)))


def fund_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold fund-month table that the fund dashboards read."""
    return _build_table(spark, folder, "fund_monthly")


def months_with_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count the calendar months in which each fund reported."""
    return funds.months_with_data(Dataset(spark, folder).input("daily_reports"))


def period_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening and closing price of each fund-month."""
    return funds.period_open_close(Dataset(spark, folder).input("daily_reports"))


def previous_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's price and the price from the fund's previous report."""
    return funds.with_previous_price(
        Dataset(spark, folder).reports().select(*REPORT_KEY, "vl_quota")
    )


def rollup_fund_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate type, prices, net flow, mean net assets and mean holder count per fund-month."""
    return funds.rollup_fund_monthly(Dataset(spark, folder).model("fund_reports"))


def excess_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund-month's return and excess returns over the policy rate and inflation."""
    dataset = Dataset(spark, folder)
    return dataset.with_benchmarks(dataset.monthly_returns()).select(
        "cnpj_fundo", "ano_mes", "rentabilidade_mes_pct", "alpha_selic", "alpha_ipca"
    )


def rolling_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling twelve-month inflation for every inflation series."""
    observations = Dataset(spark, folder).observations()
    return series.twelve_month_inflation(
        observations.filter(col("kind") == "inflation")
    )


def series_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percent change from the previous observation for every exchange-rate series."""
    return series.percent_changes(
        Dataset(spark, folder).observations().filter(col("kind") == "fx")
    )


def resample_series_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every series to monthly opening, closing and mean values, and annualised rates."""
    return series.resample_monthly(Dataset(spark, folder).observations())


def registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the latest registry snapshot against the stored registry."""
    dataset = Dataset(spark, folder)
    return registry.diff_latest_snapshot(
        dataset.registry_lines(), dataset.input("fund_registry")
    )


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each fund's status, manager and class from the snapshots."""
    return registry.build_scd2_history(Dataset(spark, folder).registry_lines())
