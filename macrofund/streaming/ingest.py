"""Streaming ingestion into the bronze layer and monitoring of rejected records."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from macrofund.cleaning.registry import (
    clean_registry_lines,
    describe_problems,
    type_registry_lines,
)
from macrofund.cleaning.reports import count_rejects
from macrofund.functions.dates import hour_start
from macrofund.jobs.reports import load_archives
from macrofund.quality.deliveries import LINE_KEY
from macrofund.schemas import FLAG, INPUT_SCHEMAS, LONG, TEXT, TIME, columns
from macrofund.storage.merges import insert_if_absent, upsert
from macrofund.storage.scratch import materialize
from macrofund.storage.table import TableSpec, by_month
from macrofund.storage.warehouse import REGISTRY, Warehouse
from macrofund.streaming.runner import start_stream

ALERT_ABOVE_PCT = 2

# The registry table with two extra columns that make the result independent of batch order: the ID
# of the line that last updated each fund, and whether this stream inserted the fund.
STREAMED_REGISTRY = replace(
    REGISTRY,
    schema=StructType([*REGISTRY.schema, *columns(line_id=LONG, added_by_stream=FLAG)]),
)
REJECTED_REGISTRY_LINES = TableSpec(
    "quarantine",
    "registry_lines",
    StructType([*INPUT_SCHEMAS["registry_lines"], *columns(reason=TEXT)]),
    LINE_KEY,
    by_month("received_at"),
)
HOURLY_REJECTS = TableSpec(
    "live",
    "hourly_rejects",
    columns(hour_start=TIME, total_lines=LONG, bad_id=LONG, bad_date=LONG, alert=FLAG),
    ("hour_start",),
    by_month("hour_start"),
)


def stream_report_archives(
    warehouse: Warehouse, archives: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load ZIP archives into bronze as they arrive. Record and skip those that fail to load."""
    zip_df = archives.filter(col("source_url").endswith(".zip"))
    process_batch = partial(load_archives, warehouse, note_repeats=False)
    return start_stream(warehouse, "report_archives", zip_df, process_batch, every)


def stream_registry_lines(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts snapshot lines into the registry and quarantines invalid ones."""
    process_batch = partial(apply_registry_lines, warehouse)
    return start_stream(warehouse, "registry_lines", lines, process_batch, every)


def apply_registry_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert each fund from its valid line with the highest `line_id` seen so far.

    Only funds present in the batch are compared, and only changed rows are written.
    """
    cleaned_df = clean_registry_lines(lines.withColumn("as_delivered", struct("*")))
    has_id = col("cnpj_fundo").isNotNull()
    reason = when(has_id, describe_problems()).otherwise("cnpj_fundo: missing")
    is_invalid = col("reason") != ""
    typed_df = type_registry_lines(cleaned_df.withColumn("reason", reason))
    typed_df = typed_df.withColumn(
        "as_delivered", when(is_invalid, col("as_delivered"))
    )
    typed_df = materialize(typed_df, "registry")

    rejected_df = typed_df.filter(is_invalid).select("as_delivered.*", "reason")
    insert_if_absent(warehouse.table(REJECTED_REGISTRY_LINES), rejected_df)

    registry = warehouse.table(STREAMED_REGISTRY)
    received_at = col("received_at")
    valid_df = typed_df.filter(~is_invalid).withColumns(
        {
            "ingested_at": received_at,
            "updated_at": received_at,
            "added_by_stream": lit(True),
        }
    )
    fund_keys_df = valid_df.select("cnpj_fundo").distinct()
    existing_df = registry.read().join(fund_keys_df, "cnpj_fundo", "left_semi")
    latest_df = _get_latest_versions(
        existing_df.unionByName(valid_df.select(*existing_df.columns))
    )
    changed_df = materialize(
        latest_df.select(*existing_df.columns).subtract(existing_df), "changed"
    )
    if not changed_df.isEmpty():
        registry.amend(changed_df)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest row per fund. Rows not from the stream have no `line_id` and rank last."""
    value_cols = versions_df.drop(
        "cnpj_fundo", "ingested_at", "added_by_stream"
    ).columns
    is_preexisting = ~col("added_by_stream").eqNullSafe(True)
    funds_df = versions_df.groupBy("cnpj_fundo").agg(
        max_by(struct(*value_cols), struct("line_id")).alias("latest"),
        F.min(when(is_preexisting, col("ingested_at"))).alias("stored_since"),
        F.min("ingested_at").alias("first_seen"),
    )
    return funds_df.select(
        "cnpj_fundo",
        "latest.*",
        coalesce("stored_since", "first_seen").alias("ingested_at"),
        col("stored_since").isNull().alias("added_by_stream"),
    )


def stream_reject_counts(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count report lines and rejects per arrival hour, and flag reject rates above the threshold.

    This aggregation does use Spark's state store, since its state grows by only 24 rows a day.
    """
    counts_df = count_rejects(lines, hour_start(col("received_at")).alias("hour_start"))
    rejected = col("bad_id") + col("bad_date")
    hourly_df = counts_df.withColumn(
        "alert", rejected * 100 > col("total_lines") * ALERT_ABOVE_PCT
    )
    process_batch = partial(upsert, warehouse.table(HOURLY_REJECTS))
    return start_stream(warehouse, "hourly_rejects", hourly_df, process_batch, every)
