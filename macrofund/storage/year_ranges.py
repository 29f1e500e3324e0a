"""Range partitioning of reports for cold storage: one historical partition, then one per year."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, year
from pyspark.sql.types import DecimalType

from macrofund.schemas import TEXT
from macrofund.storage.table import Partitioning
from macrofund.storage.warehouse import REPORTS, Warehouse

# Inclusive bounds of the partitioned range, and the end date and name of the historical partition.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2026, 12, 31)
LAST_HISTORICAL_DAY = date(2020, 12, 31)
HISTORICAL = "hist"
OUT_OF_RANGE = "none"

log = logging.getLogger(__name__)


def range_name(day: Column) -> Column:
    """Return the name of the range partition for a date."""
    return (
        when(~day.between(FIRST_DAY, LAST_DAY), OUT_OF_RANGE)
        .when(day <= LAST_HISTORICAL_DAY, HISTORICAL)
        .otherwise(year(day).cast(TEXT))
    )


def _covers_on_or_after(name: str, day: date) -> bool:
    return day <= LAST_HISTORICAL_DAY if name == HISTORICAL else day.year <= int(name)


REPORTS_BY_RANGE = replace(
    REPORTS,
    name="reports_by_range",
    partitioning=Partitioning("dt_comptc", range_name, _covers_on_or_after),
)
OUT_OF_RANGE_REPORTS = replace(REPORTS, layer="quarantine", name="unplaced_reports")


def write_by_range(
    warehouse: Warehouse, reports_df: DataFrame, *, is_split: bool = False
) -> None:
    """Write `reports_df` partitioned by date range. Quarantine and log out-of-range reports.

    Set `is_split` to skip a shuffle when the input is already partitioned by month.
    """
    is_in_range = col("dt_comptc").between(FIRST_DAY, LAST_DAY)
    warehouse.table(REPORTS_BY_RANGE).replace(
        reports_df.filter(is_in_range), is_split=is_split
    )
    quarantine = warehouse.table(OUT_OF_RANGE_REPORTS)
    quarantine.replace(reports_df.filter(~is_in_range))
    if quarantine.periods():
        log.warning(
            "%d reports have no partition; see %s",
            quarantine.read().count(),
            quarantine.path,
        )


def summarize_ranges(warehouse: Warehouse) -> DataFrame:
    """Return summary statistics for each partition and for the quarantined reports."""
    reports_df = warehouse.table(REPORTS_BY_RANGE).read()
    reports_df = reports_df.unionByName(warehouse.table(OUT_OF_RANGE_REPORTS).read())
    return reports_df.groupBy(range_name(col("dt_comptc")).alias("partition_name")).agg(
        count("*").alias("row_count"),
        count_distinct("cnpj_fundo").alias("funds"),
        F.min("dt_comptc").alias("first_date"),
        F.max("dt_comptc").alias("last_date"),
        F.sum("vl_patrim_liq").cast(DecimalType(38, 6)).alias("total_assets"),
    )
