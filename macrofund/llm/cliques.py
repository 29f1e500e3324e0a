"""Find cliques of similar vectors without pairwise comparisons.

Two vectors within half the threshold angle of a centroid are within the full angle of each other.
Finding such a clique takes one comparison per vector rather than one per pair.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from macrofund.llm.columns import let
from macrofund.storage.scratch import materialize

# Safety margin so that rounding error cannot admit a borderline vector to a clique.
_EPSILON = 1e-9


def find_clique_members(
    vectors: DataFrame, group_cols: list[str], threshold: float
) -> DataFrame:
    """Return rows close enough to their group's centroid that every pair meets `threshold`.

    `threshold` is a cosine similarity. The `vector` column must be finite, non-zero, and of the
    same dimension within each group.
    """
    components = vectors.select(
        *group_cols, posexplode(_l2_normalize("vector")).alias("axis", "term")
    )
    axis_sums = components.groupBy(*group_cols, "axis").agg(
        F.sum("term").alias("total")
    )
    centroid = sort_array(collect_list(struct("axis", "total")))["total"]
    # Floating-point sums depend on order. Materialize them so task retries see the same centroid.
    centroids = materialize(
        axis_sums.groupBy(*group_cols).agg(centroid.alias("centre")), "centres"
    )
    half_angle_cosine = math.sqrt(max(1 + threshold, 0) / 2) + _EPSILON
    min_dot_product = half_angle_cosine * sqrt(_dot("centre", "centre"))
    is_near_centroid = _dot(_l2_normalize("vector"), "centre") > min_dot_product
    return vectors.join(centroids, group_cols).filter(is_near_centroid).drop("centre")


def _l2_normalize(vector: str) -> Column:
    """Scale to unit length, dividing by the largest absolute value first to avoid overflow."""
    max_abs = array_max(transform(vector, lambda value: F.abs(value)))
    return let(
        _divide(vector, max_abs),
        lambda scaled: _divide(scaled, sqrt(_dot(scaled, scaled))),
    )


def _divide(vector: Column | str, divisor: Column) -> Column:
    return let(
        divisor,
        lambda denom: transform(vector, lambda value: value.cast("double") / denom),
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
