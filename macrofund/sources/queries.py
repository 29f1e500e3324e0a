"""Entry points that run the source scans on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macrofund.cleaning.observations import clean_observations
from macrofund.schemas import REGISTRY_FIELDS, REPORT_FIELDS
from macrofund.sources import series
from macrofund.sources.inputs import read_input
from macrofund.sources.landing import (
    stage_deliveries,
    staged_file_position,
    read_landing_folder,
)
from macrofund.storage.scratch import materialize
from macrofund.storage.warehouse import Warehouse


def _read_via_landing_folder(deliveries: DataFrame, position: str) -> DataFrame:
    """Stage packed deliveries as files in a landing folder and read them back."""
    files = read_landing_folder(
        deliveries.sparkSession.read, stage_deliveries(deliveries, position), position
    )
    return files.select(staged_file_position().alias(position), "content")


def series_load_ranges(
    spark: SparkSession, folder: str, today: date = date(2025, 2, 7)
) -> DataFrame:
    """Plan the next load's date range for each series, assuming the whole feed is already stored."""
    catalog = read_input(spark, folder, "series_catalog")
    observations = clean_observations(read_input(spark, folder, "series_feed"), catalog)
    return series.plan_load_ranges(catalog, observations, today)


def series_chunked_scan(
    spark: SparkSession, folder: str, today: date = date(2025, 2, 7)
) -> DataFrame:
    """Fetch the full history of every catalog series, in chunks within the source's range limit."""
    ranges = read_input(spark, folder, "series_catalog").select(
        "series_code",
        col("start_date").alias("range_start"),
        lit(today).alias("range_end"),
    )
    return series.scan_series(
        ranges, series.feed_source(read_input(spark, folder, "series_feed"))
    )
