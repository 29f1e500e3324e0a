"""Generic column-level data-quality checks."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null `count` for each `column_name`, computed in a single pass."""
    counts = df.agg(
        *(count_if(col(column).isNull()).alias(column) for column in columns)
    )
    return counts.unpivot([], list(columns), "column_name", "count")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null `value` that occurs more than once, with its `count`."""
    return _value_counts(df, column).filter(col("count") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Collection[str]
) -> DataFrame:
    """Return each non-null `value` that has no exact match in `accepted`, with its `count`."""
    return _value_counts(df, column).filter(~col("value").isin(list(accepted)))


def find_orphaned_values(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return each non-null `value` missing from the same column of `parent`, with its `count`.

    Rows are aggregated before the join, so each distinct value is joined only once.
    """
    parent_keys = parent.select(col(column).alias("value"))
    return _value_counts(df, column).join(parent_keys, "value", "left_anti")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull()).groupBy(col(column).alias("value")).count()
    )
