"""Plans that run directly on a folder of input tables, without persisting intermediate tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from macrofund.cleaning.observations import clean_observations
from macrofund.cleaning.registry import clean_registry_lines
from macrofund.plans import funds
from macrofund.plans.models import MODELS
from macrofund.sources.inputs import read_input
from macrofund.storage.warehouse import REPORTS


@dataclass(frozen=True)
class Dataset:
    """The input tables in `folder` and the DataFrames derived from them."""

    spark: SparkSession
    folder: str

    def input(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.folder, name)

    def observations(self) -> DataFrame:
        """Return one cleaned value per catalogued series and day, with the series' kind."""
        return clean_observations(
            self.input("series_feed"), self.input("series_catalog")
        )

    def registry_lines(self) -> DataFrame:
        """Return the cleaned registry snapshot lines, with values still as strings."""
        return clean_registry_lines(self.input("registry_lines"))

    def reports(self) -> DataFrame:
        """Return the bronze reports, deduplicated to the first received per fund and day."""
        return funds.first_loaded(self.input("daily_reports"))

    def reports_by_month(self) -> DataFrame:
        """Return the bronze reports, partitioned to be written by month without another shuffle."""
        return funds.deduplicate_reports_by_month(self.input("daily_reports"))

    def bronze(self, name: str) -> DataFrame:
        """Return a silver-layer source: `reports`, `fund_registry` or a benchmark series."""
        return self.reports() if name == REPORTS.name else self.input(name)

    def bronze_by_month(self, name: str) -> DataFrame:
        """Return the same source as `bronze`, with reports partitioned to be written by month."""
        return self.reports_by_month() if name == REPORTS.name else self.input(name)

    def model(self, name: str) -> DataFrame:
        """Build a silver or gold table as a single plan over the input tables."""
        model = MODELS[name]
        return model.build(
            *(
                self.model(dep) if dep in MODELS else self.bronze(dep)
                for dep in model.inputs
            )
        )

    def monthly_returns(self) -> DataFrame:
        """Compute prices, return and coverage per fund-month."""
        return funds.monthly_returns(self.input("daily_reports"))

    def fund_months(self) -> DataFrame:
        """Compute prices, return, coverage, type, flows, net assets and holders per fund-month."""
        return funds.fund_months(self.model("fund_reports"))

    def with_managers(self, monthly_df: DataFrame) -> DataFrame:
        """Enrich fund-months with the managers of active funds."""
        return funds.enrich_with_registry(monthly_df, self.model("active_funds"))

    def with_benchmarks(self, monthly_df: DataFrame) -> DataFrame:
        """Enrich fund-months with both benchmarks and the excess return over each."""
        return funds.enrich_with_benchmarks(monthly_df, self.model("macro_monthly"))
