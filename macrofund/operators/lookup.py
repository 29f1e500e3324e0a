"""Skew-tolerant join of a DataFrame to its own per-key aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per join key, allowing Spark to split hot keys.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle, but an
    aggregate reuses its existing partitioning. Wrapping its keys in a no-op expression forces a
    new shuffle.
    """
    rekeyed_df = lookup_df.withColumns({name: greatest(name, name) for name in keys})
    return df.join(rekeyed_df, list(keys), how)
