"""Cleaning queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from macrofund.cleaning import observations, registry
from macrofund.operators.dedupe import keep_first
from macrofund.schemas import REGISTRY_FIELDS, REPORT_KEY, REPORT_VALUES
from macrofund.sources.inputs import read_input


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one valid value per catalogued series and day."""
    feed = read_input(spark, folder, "series_feed")
    catalog = read_input(spark, folder, "series_catalog")
    return observations.clean_observations(feed, catalog).drop("kind")


def normalize_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize null tokens, trim fund ids and drop registry lines without an id."""
    lines = registry.clean_registry_lines(read_input(spark, folder, "registry_lines"))
    return lines.dropna(subset="cnpj_fundo").select("line_id", *REGISTRY_FIELDS)
