"""SparkSession builder with the configuration that the library expects."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Overflow and division by zero must fail the job rather than produce nulls.
    "spark.sql.ansi.enabled": "true",
    # AQE picks broadcast joins from runtime sizes and splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows down planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("macrofund").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
