"""Key-based inserts and upserts for partitioned tables.

Each operation reads only the partitions affected by its batch and commits once, at the end, so it
is atomic and safe to retry.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from macrofund.functions.dates import date_literal
from macrofund.operators.dedupe import keep_first, deduplicate_skewed_groups
from macrofund.operators.merge import upsert_by_key
from macrofund.operators.sizing import task_count
from macrofund.schemas import TEXT
from macrofund.storage.scratch import materialize, scratch_block
from macrofund.storage.table import Table

LOOKBACK_DAYS = 30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsertResult:
    """The input row count and the inserted rows, read back from storage."""

    offered: int
    added: DataFrame


def insert_if_absent(table: Table, batch_df: DataFrame, *order_by: str) -> InsertResult:
    """Append rows whose key is not already in the table. Existing rows are never updated.

    If the batch can contain duplicate keys, pass `order_by` to keep the first row for each key.
    """
    spec = table.spec
    counts_df = batch_df.groupBy(spec.partitioning.period().alias("period")).count()
    period_counts = dict(counts_df.select(col("period").cast(TEXT), "count").collect())
    total = sum(period_counts.values())
    log.info("%s: %d rows offered", spec.name, total)
    if not period_counts:
        return InsertResult(0, table.read(periods=()))
    keys_df = table.read(period_counts.keys()).select(*spec.key)
    # Sorted keys compress so well that Spark underestimates table and task sizes, even for millions
    # of keys. Repartition both sides based on row count first, and only then sort them.
    num_tasks = task_count(total + keys_df.count())
    keys_df = (
        keys_df.repartition(num_tasks, *spec.key)
        .withColumn("_stored", lit(True))
        .hint("merge")
    )
    if order_by:
        batch_df = deduplicate_skewed_groups(
            batch_df, spec.key, *order_by, grouped_by=spec.key, total=total
        )
    shuffled_df = batch_df.repartition(num_tasks, *spec.key)
    deduped_df = (
        keep_first(shuffled_df, spec.key, *order_by) if order_by else shuffled_df
    )
    # Avoid an anti join: Spark would push it below the repartition and pick its own task count.
    new_df = deduped_df.join(keys_df, list(spec.key), "left").filter(isnull("_stored"))
    return InsertResult(total, table.append(new_df))


@scratch_block()
def upsert(table: Table, rows: DataFrame) -> None:
    """Insert `rows`, replacing existing rows with the same key. `rows` must be unique by key."""
    rows = materialize(rows, "upsert")
    periods = table.periods_of(rows)
    if periods:
        table.replace_periods(upsert_by_key(table.read(periods), rows, table.spec.key))


def lookback_cutoff(table: Table, days: int = LOOKBACK_DAYS) -> date | None:
    """Return the latest date in a month-partitioned table minus `days`, or None if it is empty."""
    date_col = table.spec.partitioning.column
    (max_date,) = table.read(table.periods()[-1:]).agg(F.max(date_col)).first()
    return max_date and max_date - min(timedelta(days), max_date - date.min)


def merge_lookback(
    table: Table,
    source_df: DataFrame,
    days: int = LOOKBACK_DAYS,
    today: date | None = None,
) -> None:
    """Incrementally merge recent rows from `source_df` into a month-partitioned table.

    Source rows dated at most `days` before the table's latest date are upserted. Older rows are
    skipped regardless of arrival time, so a backfill needs a full refresh. A missing or empty table
    gets a full load. A cutoff after `today` is still applied, but logs a warning.
    """
    if not table.periods():
        table.replace(source_df)
        return
    cutoff = lookback_cutoff(table, days)
    if cutoff > (today or date.today()):
        message = "%s is frozen: a row dated in the future shuts out all rows before %s"
        log.warning(message, table.spec.name, cutoff)
    upsert(
        table,
        source_df.filter(col(table.spec.partitioning.column) >= date_literal(cutoff)),
    )
