"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n nodes takes about log n iterations, the number of edges never grows, and no node's adjacency
list is ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from macrofund.operators.lookup import join_lookup
from macrofund.storage.scratch import materialize


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row."""
    edges = pairs.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, "low", how="left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    new_edges = join_lookup(edges, _min_neighbours(edges), "high").select(
        new_high, "lowest"
    )
    return materialize(new_edges.toDF("high", "low").distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
