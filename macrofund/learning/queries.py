"""Entry points that run the ML models on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macrofund.learning import anomalies, exposures, forecasts, outperformance, profiles
from macrofund.plans.dataset import Dataset


def similar_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find each fund's five nearest peers by monthly returns in each year."""
    return profiles.similar_funds(Dataset(spark, folder).monthly_returns())


def fund_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster funds into six investment styles per year by their normalized returns."""
    return profiles.cluster_by_style(Dataset(spark, folder).monthly_returns())


def fund_factor_betas(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each fund's exposure to the fund market and the US dollar."""
    dataset = Dataset(spark, folder)
    return exposures.factor_betas(
        dataset.model("fund_daily"), dataset.model("fx_daily")
    )


def predict_beating_rate(
    spark: SparkSession, folder: str, split_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each fund's monthly probability of beating the policy rate from `split_date` on."""
    dataset = Dataset(spark, folder)
    return outperformance.predict_beating_rate(
        dataset.with_benchmarks(dataset.monthly_returns()), split_date
    )


def forecast_inflation(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Forecast the twelve months of `year` for each inflation series from its prior history."""
    observations = Dataset(spark, folder).observations()
    return forecasts.forecast_year(
        observations.filter(col("kind") == "inflation"), year
    )


def report_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every report for price anomalies, stale prices, net asset jumps and outlier flows."""
    return anomalies.score_reports(Dataset(spark, folder).reports())
