"""Ingest macro series into the bronze layer."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from macrofund.cleaning.observations import clean_observations
from macrofund.functions.dates import audit_timestamp
from macrofund.operators.dedupe import keep_first
from macrofund.schemas import BENCHMARK_VALUES, LONG
from macrofund.sources.series import SeriesSource, plan_load_ranges, scan_series
from macrofund.storage.scratch import scratch_block
from macrofund.storage.warehouse import BENCHMARK_CODES, OBSERVATIONS, Warehouse

# Identifier of the central bank's time series API, stored on every observation.
SOURCE_API = "BCB_SGS"


@scratch_block()
def ingest_series(
    warehouse: Warehouse,
    catalog: DataFrame,
    source: SeriesSource,
    today: date,
    run_at: datetime | None = None,
) -> DataFrame:
    """Ingest every series in the catalog up to `today` and return the appended rows.

    New series are backfilled, up-to-date series are skipped, and the rest resume after their last
    stored date. Stored dates are never requested again, so a plain append is safe.
    """
    table = warehouse.table(OBSERVATIONS)
    return table.append(
        _fetch_new_observations(table.read(), catalog, source, today, run_at)
    )


@scratch_block()
def ingest_benchmarks(
    warehouse: Warehouse,
    catalog: DataFrame,
    source: SeriesSource,
    today: date,
    run_at: datetime | None = None,
) -> DataFrame:
    """Ingest only the three series that the gold tables need and return the appended rows.

    Each benchmark is sourced from the lowest `series_code` with a matching `target_table`, even if
    that differs from the code it is stored under. A value that overflows its benchmark's data type
    fails the load, and nothing is written.
    """
    candidates = catalog.filter(col("target_table").isin(*BENCHMARK_CODES))
    benchmarks = keep_first(candidates, ["target_table"], "series_code")
    source_to_stored = {
        row.series_code: BENCHMARK_CODES[row.target_table]
        for row in benchmarks.collect()
    }
    stored_to_source = {
        stored_code: source_code
        for source_code, stored_code in source_to_stored.items()
    }

    def fetch_remapped(requests: DataFrame) -> DataFrame:
        return _remap_series_codes(
            source(_remap_series_codes(requests, stored_to_source)), source_to_stored
        )

    table, benchmarks = warehouse.table(OBSERVATIONS), _remap_series_codes(
        benchmarks, source_to_stored
    )
    observations = _fetch_new_observations(
        table.read(), benchmarks, fetch_remapped, today, run_at
    )
    typed_values = (
        when(col("series_code") == code, col("valor").cast(BENCHMARK_VALUES[name]))
        for name, code in BENCHMARK_CODES.items()
    )
    return table.append(observations.withColumn("valor", coalesce(*typed_values)))


def _remap_series_codes(df: DataFrame, code_map: dict[int, int]) -> DataFrame:
    cases = (when(col("series_code") == old, new) for old, new in code_map.items())
    return df.withColumn("series_code", coalesce(*cases, "series_code").cast(LONG))


def _fetch_new_observations(
    existing: DataFrame,
    catalog: DataFrame,
    source: SeriesSource,
    today: date,
    run_at: datetime | None,
) -> DataFrame:
    responses = scan_series(plan_load_ranges(catalog, existing, today), source)
    audit_columns = {
        "loaded_on": lit(today),
        "ingested_at": audit_timestamp(run_at),
        "source_api": lit(SOURCE_API),
    }
    return clean_observations(responses, catalog).withColumns(audit_columns)
