"""Bootstrap a warehouse from externally loaded bronze tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from macrofund.jobs.parallel import side_by_side
from macrofund.plans.dataset import Dataset
from macrofund.schemas import BENCHMARK_VALUES
from macrofund.sources.series import benchmark_catalog
from macrofund.storage.warehouse import OBSERVATIONS, REGISTRY, REPORTS, Warehouse


def adopt_reports(warehouse: Warehouse, data: Dataset) -> None:
    """Overwrite the reports table, keeping the first report for each fund and day."""
    warehouse.table(REPORTS).replace(data.reports_by_month(), is_split=True)


def adopt_registry(warehouse: Warehouse, data: Dataset) -> None:
    """Overwrite the registry table with the input fund registry."""
    warehouse.table(REGISTRY).replace(data.input("fund_registry"))


def adopt_benchmarks(warehouse: Warehouse, data: Dataset, catalog: DataFrame) -> None:
    """Overwrite the observations with the benchmark tables, mapped to series by `target_table`."""
    benchmark_dfs = [
        data.input(name).withColumn("target_table", lit(name))
        for name in BENCHMARK_VALUES
    ]
    observations_df = reduce(DataFrame.unionByName, benchmark_dfs).join(
        catalog, "target_table"
    )
    warehouse.table(OBSERVATIONS).replace(
        observations_df.withColumn("loaded_on", lit(None))
    )


def bootstrap_bronze(warehouse: Warehouse, data: Dataset) -> None:
    """Load the reports, the registry and the three benchmarks concurrently."""
    with side_by_side(warehouse.spark) as submit:
        submit(adopt_reports, warehouse, data)
        submit(adopt_registry, warehouse, data)
        submit(adopt_benchmarks, warehouse, data, benchmark_catalog(warehouse.spark))
