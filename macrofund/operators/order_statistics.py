"""Exact medians and order statistics for groups of any size.

Spark's exact `percentile` holds a whole group in one task's memory, and a ranking window sorts it
in one task. Here a first pass builds a histogram of each group using order-preserving buckets.
That locates the target rank, and a second pass ranks only the distinct values in its bucket.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, struct, when

from macrofund.storage.scratch import materialize

# The bucket around v is about (1 + |v|) / 256 wide, so a group has a few thousand buckets. A
# bucket near 1 can hold 8,000 distinct values at six decimal places, regardless of row count.
_RESOLUTION = 256


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's values of a decimal column at the named ranks (1-based, ascending).

    Each rank is a function of the group's non-null count. Null keys are grouped like any other
    key. `df` is scanned twice.
    """
    double_value = col(value_col).cast("double")
    bucketed_df = df.filter(col(value_col).isNotNull()).select(
        struct(*group_cols).alias("group"),
        floor(signum(double_value) * log1p(F.abs(double_value)) * _RESOLUTION).alias(
            "bucket"
        ),
        col(value_col).alias("value"),
    )
    count = col("count")
    count_below = col("below")
    contains_rank = {
        name: rank_fn(col("total")).between(count_below + 1, count_below + count)
        for name, rank_fn in ranks.items()
    }

    group_window = Window.partitionBy("group")
    histogram_df = (
        bucketed_df.groupBy("group", "bucket")
        .count()
        .withColumns(
            {
                "below": F.sum(count).over(group_window.orderBy("bucket")) - count,
                "total": F.sum(count).over(group_window),
            }
        )
    )
    target_buckets_df = materialize(
        histogram_df.filter(reduce(operator.or_, contains_rank.values())).drop("count"),
        "buckets",
    )

    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    return (
        bucketed_df.join(target_buckets_df, ["group", "bucket"])
        .groupBy("group", "bucket", "below", "total", "value")
        .count()
        .withColumn("below", count_below + F.sum(count).over(bucket_window) - count)
        .groupBy("group")
        .agg(
            *(
                F.max(when(condition, col("value"))).alias(name)
                for name, condition in contains_rank.items()
            )
        )
        .select("group.*", *ranks)
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `median` as a double: the middle value, or the mean of the middle two."""
    middle_ranks = {
        "lower": lambda n: floor((n + 1) / 2),
        "upper": lambda n: floor(n / 2) + 1,
    }
    median = (col("lower") + col("upper")).cast("double") / 2
    return order_statistics(df, group_cols, value_col, middle_ranks).select(
        *group_cols, median.alias("median")
    )
