"""Warehouse directory layout and bronze table definitions."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macrofund.schemas import (
    BENCHMARK_SERIES,
    BENCHMARK_VALUES,
    DATE,
    INPUT_SCHEMAS,
    LONG,
    OBSERVATION,
    OBSERVATION_KEY,
    REPORT_FIELDS,
    REPORT_KEY,
    REPORT_VALUES,
    TEXT,
    TIME,
    columns,
)
from macrofund.storage.scratch import scratch_folder
from macrofund.storage.table import Table, TableSpec, by_month, by_year

BENCHMARK_CODES = {table: code for code, *_, table in BENCHMARK_SERIES}

REPORTS = TableSpec(
    "bronze",
    "reports",
    columns(
        **{name: REPORT_FIELDS[name] for name in REPORT_KEY + REPORT_VALUES},
        ingested_at=TIME,
        source_url=TEXT,
    ),
    REPORT_KEY,
    by_month("dt_comptc"),
)
REGISTRY = TableSpec(
    "bronze", "fund_registry", INPUT_SCHEMAS["fund_registry"], ("cnpj_fundo",)
)
OBSERVATIONS = TableSpec(
    "bronze",
    "observations",
    columns(
        series_code=LONG,
        date=DATE,
        valor=OBSERVATION,
        loaded_on=DATE,
        ingested_at=TIME,
        source_api=TEXT,
    ),
    OBSERVATION_KEY,
    by_year("date"),
)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored under one root, as `<root>/<layer>/<table>`."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`."""
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def bronze(self, name: str) -> DataFrame:
        """Read a source for the silver layer: `reports`, `fund_registry` or a benchmark series."""
        if name not in BENCHMARK_CODES:
            return self.table(
                {REPORTS.name: REPORTS, REGISTRY.name: REGISTRY}[name]
            ).read()
        df = (
            self.table(OBSERVATIONS)
            .read()
            .filter(col("series_code") == BENCHMARK_CODES[name])
        )
        value = col("valor").cast(BENCHMARK_VALUES[name])
        return df.select("date", value, "ingested_at", "source_api")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream called `name`."""
        return f"{self.root}/checkpoints/{name}"
