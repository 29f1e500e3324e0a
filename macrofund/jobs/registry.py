"""Upsert registry files into the registry table, keeping only each fund's current state (SCD1)."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, when

from macrofund.cleaning.registry import clean_registry_lines
from macrofund.functions.dates import audit_timestamp
from macrofund.operators.merge import scd1_upsert
from macrofund.schemas import LONG, REGISTRY_FIELDS, TEXT, TIME, columns
from macrofund.storage.scratch import materialize, scratch_block
from macrofund.storage.table import TableSpec
from macrofund.storage.warehouse import REGISTRY, Warehouse

FILE_KEY = ("file_id", "source_url")

REGISTRY_LOADS = TableSpec(
    "audit",
    "registry_loads",
    columns(
        checked_at=TIME,
        file_id=LONG,
        source_url=TEXT,
        status=TEXT,
        records=LONG,
        without_id=LONG,
        bad_records=LONG,
        first_problem=TEXT,
    ),
    ("checked_at", *FILE_KEY),
)

log = logging.getLogger(__name__)


def _get_file_status(records: DataFrame) -> DataFrame:
    bad_line = when(
        col("cnpj_fundo").isNotNull() & (col("problems") != ""), col("line_no")
    )
    file_stats = records.groupBy(*FILE_KEY).agg(
        count("line_no").alias("records"),
        (count("line_no") - count("cnpj_fundo")).alias("without_id"),
        count(bad_line).alias("bad_records"),
        coalesce(F.min("fault"), min_by("problems", bad_line)).alias("first_problem"),
    )
    status = (
        when(col("first_problem").isNotNull(), "rejected")
        .when(col("records") == col("without_id"), "empty")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)
