"""Key-based upserts of new rows into existing data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, min_by, when


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing target rows that have a matching key."""
    return target_df.join(updates_df, list(key_cols), "left_anti").unionByName(
        updates_df
    )


def scd1_upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Column,
    update_conditions: Mapping[str, Column] | None = None,
    write_once_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `updates_df` in `order_by` order as an SCD Type 1 upsert. Keys are never deleted.

    An update overwrites a column even with a null, unless the column's entry in `update_conditions`
    is false for that update. Columns in `write_once_cols` keep their existing value, and take the
    first update's value for a new key. Updates are aggregated to one row per key before the join.
    """
    update_conditions = update_conditions or {}
    update_cols = [
        name for name in target_df.columns if name not in (*key_cols, *write_once_cols)
    ]
    latest_df = updates_df.groupBy(*key_cols).agg(
        *(
            max_by(
                name,
                (
                    when(update_conditions[name], order_by)
                    if name in update_conditions
                    else order_by
                ),
            ).alias(name)
            for name in update_cols
        ),
        *(min_by(name, order_by).alias(name) for name in write_once_cols),
        *(
            bool_or(condition).alias(f"has_{name}")
            for name, condition in update_conditions.items()
        ),
        lit(True).alias("is_updated"),
    )

    def merge_column(name: str) -> Column:
        if name in key_cols:
            return col(name)
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        if name in write_once_cols:
            return coalesce(old, new)
        should_update = col(
            f"has_{name}" if name in update_conditions else "is_updated"
        )
        return when(should_update, new).otherwise(old)

    joined_df = target_df.alias("old").join(
        latest_df.alias("new"), list(key_cols), "full"
    )
    return joined_df.select(
        *(merge_column(name).alias(name) for name in target_df.columns)
    )
