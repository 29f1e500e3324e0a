"""Deduplication that keeps the first or last row per key in a given sort order.

Spark plans a `row_number() = 1` filter as a window group limit on both sides of the shuffle. Each
task first reduces its own rows to one per key, so a hot key costs no more than any other. Column
pruning still applies to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from macrofund.operators.sizing import task_count

_SAMPLED_ROWS_PER_TASK = 100


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. Tied rows must be identical."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def keep_last(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. Tied rows must be identical."""
    return keep_first(df, keys, *map(desc, order_by))


def keep_first_range_partitioned(
    df: DataFrame, keys: Sequence[str], *order_by: str, ranged_by: Sequence[str]
) -> DataFrame:
    """Apply `keep_first`, range-partitioning on `ranged_by` into partitions of bounded size.

    `ranged_by` must be a subset of `keys`. Rows are sorted only after the shuffle, which a later
    window or write can reuse. `df` is scanned several times, so it should be materialized.
    """
    total = df.count()
    df = deduplicate_skewed_groups(
        df, keys, *order_by, grouped_by=ranged_by, total=total
    )
    return keep_first(
        df.repartitionByRange(task_count(total), *ranged_by), keys, *order_by
    )


def deduplicate_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: str,
    grouped_by: Sequence[str],
    total: int
) -> DataFrame:
    """Apply `keep_first` only to groups too large for one task. Other rows pass through unsorted.

    `grouped_by` must be a subset of `keys`, and `total` is the row count of `df`.
    """
    n_tasks = task_count(total)
    if n_tasks == 1:
        return df
    # Sampling only decides which branch a row takes, and finds at most about one group per task.
    group_hash = xxhash64(*grouped_by)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK * n_tasks / total)
    sampled = df.select(*grouped_by).sample(fraction=fraction, seed=0)
    skewed = (
        sampled.groupBy(group_hash)
        .count()
        .filter(col("count") > _SAMPLED_ROWS_PER_TASK)
    )
    skewed_hashes = [value for value, _ in skewed.collect()]
    if not skewed_hashes:
        return df
    deduplicated = keep_first(
        df.filter(group_hash.isin(skewed_hashes)), keys, *order_by
    )
    return df.filter(~group_hash.isin(skewed_hashes)).unionByName(deduplicated)
