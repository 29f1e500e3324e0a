"""Macro series ingestion: load planning, request chunking and source adapters."""

from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    date_add,
    element_at,
    explode,
    inline,
    isnan,
    least,
    lit,
    struct,
    when,
    year,
)
from pyspark.sql.types import DoubleType

from macrofund.schemas import BENCHMARK_SERIES, DATE, INPUT_SCHEMAS, LONG, TIME, columns
from macrofund.storage.scratch import materialize

# The source rejects date ranges of ten years or more.
CHUNK_YEARS = 9

RESPONSE_SCHEMA = columns(
    series_code=LONG,
    chunk_start=DATE,
    chunk_end=DATE,
    obs_id=LONG,
    observed_at=TIME,
    valor=DoubleType(),
)

# A source serves each (`series_code`, `chunk_start`, `chunk_end`) request independently.
SeriesSource = Callable[[DataFrame], DataFrame]


def benchmark_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of only the three benchmark series required by the gold tables."""
    schema = INPUT_SCHEMAS["series_catalog"]
    entries = [struct(*map(lit, series)).cast(schema) for series in BENCHMARK_SERIES]
    return spark.range(1).select(inline(array(*entries)))


def plan_load_ranges(
    catalog: DataFrame, observations: DataFrame, today: date
) -> DataFrame:
    """Return each series' last stored date, action ('backfill', 'delta' or 'skip') and load range.

    A series is up to date once its last date reaches `today`, or this month for a monthly series.
    """
    high_watermarks = observations.groupBy("series_code").agg(
        F.max("date").alias("last_date")
    )
    period_start = when(col("frequency") == "monthly", today.replace(day=1)).otherwise(
        today
    )
    action = (
        when(col("last_date").isNull(), "backfill")
        .when(col("last_date") >= period_start, "skip")
        .otherwise("delta")
    )
    needs_load = action != "skip"
    return catalog.join(high_watermarks, "series_code", "left").select(
        "series_code",
        "last_date",
        action.alias("action"),
        when(needs_load, coalesce(date_add("last_date", 1), "start_date")).alias(
            "range_start"
        ),
        when(needs_load, today).alias("range_end"),
    )


def chunk_requests(ranges: DataFrame, years: int = CHUNK_YEARS) -> DataFrame:
    """Split each series' range into inclusive chunks that end at most `years` after they start."""

    def get_max_chunk_end(start: Column) -> Column:
        return add_months(start, 12 * years)

    def append_next_start(acc: Column, _: Column) -> Column:
        return array_append(acc, date_add(get_max_chunk_end(element_at(acc, -1)), 1))

    # Leap days make each start date depend on the previous one, so compute them iteratively.
    num_extra_chunks = ((year("range_end") - year("range_start")) / years).cast("int")
    starts = aggregate(
        array_repeat(lit(0), num_extra_chunks), array("range_start"), append_next_start
    )
    return (
        ranges.withColumn("chunk_start", explode(starts))
        .where(col("chunk_start") <= col("range_end"))
        .withColumn(
            "chunk_end", least(get_max_chunk_end(col("chunk_start")), "range_end")
        )
        .select("series_code", "chunk_start", "chunk_end")
    )


def feed_source(feed: DataFrame, published_by: date | None = None) -> SeriesSource:
    """Create a source backed by an observations table, optionally as of the `published_by` date."""
    if published_by:
        feed = feed.where(col("published_at").cast(DATE) <= published_by)

    def serve_requests(requests: DataFrame) -> DataFrame:
        observed_date = col("observed_at").cast(DATE)
        in_range = observed_date.between(col("chunk_start"), col("chunk_end"))
        return (
            feed.join(requests, "series_code")
            .where(in_range)
            .select(*RESPONSE_SCHEMA.names)
        )

    return serve_requests


def remote_source(
    fetch: Callable[[int, date, date], pd.Series], connections: int
) -> SeriesSource:
    """Create a source that calls `fetch(series_code, start, end)` on executors for each request.

    `fetch` returns values indexed by observation time and may be retried after a failure.
    At most `connections` tasks call it.
    """

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for code, start, end in batch.itertuples(index=False):
                series = fetch(code, start, end)
                if len(series):
                    observed_at = pd.to_datetime(series.index)
                    values = series.to_numpy(float)
                    response = (
                        code,
                        start,
                        end,
                        range(len(series)),
                        observed_at,
                        values,
                    )
                    yield pd.DataFrame(dict(zip(RESPONSE_SCHEMA.names, response)))

    return lambda requests: requests.repartition(connections).mapInPandas(
        fetch_batches, RESPONSE_SCHEMA
    )


def scan_series(ranges: DataFrame, source: SeriesSource) -> DataFrame:
    """Fetch all observations in each series' range from `source`, converting NaN to null."""
    # Materialized requests have a known size, so Spark can broadcast them or split a skewed series.
    responses = source(materialize(chunk_requests(ranges), "requests"))
    return responses.withColumn("valor", when(~isnan("valor"), col("valor")))
