"""Outlier-robust means using iterative sigma clipping."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
)

from macrofund.storage.scratch import materialize

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-10


def sigma_clipped_means(
    df: DataFrame, group_cols: Sequence[str], value_col: str, deviations: float
) -> DataFrame:
    """Compute group means, repeatedly removing values over `deviations` sigmas from the mean.

    Returns the `kept` and `removed` counts, the number of `passes` that removed values, and the
    `mean` of the retained values. Retained values always form an interval, so each pass is one
    aggregation over the original values for all groups. Converged groups skip later passes.
    """
    numeric_df = df.select(
        struct(*group_cols).alias("group"), col(value_col).cast("double").alias("value")
    )
    values = materialize(numeric_df.dropna(subset="value"), "values")
    summaries = [_summarize(values, deviations)]
    while not (unconverged := summaries[-1].filter("NOT is_settled")).isEmpty():
        inliers = values.join(unconverged, "group").filter("value BETWEEN low AND high")
        summaries.append(_summarize(inliers, deviations))

    converged = [
        stats.filter("is_settled").withColumn("passes", lit(n))
        for n, stats in enumerate(summaries)
    ]
    totals = summaries[0].select("group", col("kept").alias("total"))
    return (
        reduce(DataFrame.unionByName, converged)
        .join(totals, "group")
        .select(
            "group.*",
            "kept",
            (col("total") - col("kept")).alias("removed"),
            "passes",
            "mean",
        )
    )


def _summarize(values: DataFrame, deviations: float) -> DataFrame:
    minimum = F.min("value")
    maximum = F.max("value")
    mean = avg("value")
    margin = stddev_pop("value") * deviations * _TOLERANCE_FACTOR
    low = greatest(minimum, mean - margin)
    high = least(maximum, mean + margin)
    summary = values.groupBy("group").agg(
        count("*").alias("kept"),
        mean.alias("mean"),
        low.alias("low"),
        high.alias("high"),
        ((minimum == maximum) | ((low == minimum) & (high == maximum))).alias(
            "is_settled"
        ),
    )
    return materialize(summary, "clipping")
