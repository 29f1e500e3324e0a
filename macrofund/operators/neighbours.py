"""Approximate nearest neighbours at a nearly constant cost per point.

The search compares all pairs of points within cells of bounded size.

1. Points are sorted along several randomly rotated and shifted space-filling curves. Consecutive
   points form a cell, so cell sizes stay balanced regardless of point density.
2. Each point then defines a cell of its neighbours and reverse neighbours (NN-Descent), as in
   Dong et al., "Efficient K-Nearest Neighbor Graph Construction" (2011). This repeats until the
   neighbour lists converge.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_prepend,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from macrofund.storage.scratch import materialize_with_cleanup, materialize

CELL_SIZE = 128
NUM_CURVES = 8
# Candidates kept per point during the search, as a multiple of the requested neighbour count.
_CANDIDATE_FACTOR = 3
_BITS_PER_AXIS = 24

_POINT_KEY = ["group", "id"]


def nearest_neighbours(
    points_df: DataFrame,
    dimensions: int,
    k: int,
    cell_size: int = CELL_SIZE,
    tolerance: float = 0.05,
) -> DataFrame:
    """Find each point's approximate `k` nearest neighbours in its group, or all if there are fewer.

    `points_df` has a non-null `group`, an `id` that is unique within it, and a `vector` of doubles.
    The result has `group`, `id`, `neighbour`, its `rank` by distance and then id, and the exact
    Euclidean `distance`. The search converges when the fraction of neighbours replaced in an
    iteration is at most `tolerance` in every group.
    """
    if cell_size < 2 * (k + 1):
        raise ValueError("Half a cell must have room for a point and its neighbours.")

    def search() -> DataFrame:
        materialized_df = materialize(points_df, "points")
        # Only the first k + 1 duplicates of a vector can be needed as neighbours.
        duplicate_rank = row_number().over(
            Window.partitionBy("group", "vector").orderBy("id")
        )
        nodes_df = materialize(
            materialized_df.withColumn("copy", duplicate_rank).filter(
                f"copy <= {k + 1}"
            ),
            "nodes",
        )
        candidates_df = _build_neighbour_lists(
            nodes_df, dimensions, k, cell_size, tolerance
        )

        self_match = struct(lit(0.0).alias("distance"), col("id").alias("neighbour"))
        nearest = array_prepend("nearest", self_match).alias("nearest")
        nearest_df = (
            nodes_df.filter("copy = 1")
            .join(candidates_df, _POINT_KEY)
            .select("group", "vector", nearest)
        )
        neighbours = F.filter(
            "nearest", lambda candidate: candidate["neighbour"] != col("id")
        )
        return (
            materialized_df.join(
                materialize(nearest_df, "nearest"), ["group", "vector"]
            )
            .select(
                *_POINT_KEY,
                posexplode(F.slice(neighbours, 1, k)).alias("place", "near"),
            )
            .select(
                *_POINT_KEY,
                "near.neighbour",
                (col("place") + 1).alias("rank"),
                "near.distance",
            )
        )

    return materialize_with_cleanup(points_df.sparkSession, "neighbours", search)


def _build_neighbour_lists(
    nodes_df: DataFrame, dimensions: int, k: int, cell_size: int, tolerance: float
) -> DataFrame:
    """Build each node's `nearest` list, a sorted array of (`distance`, `neighbour`) structs."""
    max_candidates = _CANDIDATE_FACTOR * k
    merged = array_distinct(sort_array(flatten(collect_list("nearest"))))
    merged = F.slice(merged, 1, max_candidates).alias("nearest")
    matches_df = _search_cells(
        _build_z_order_cells(nodes_df, dimensions, cell_size), max_candidates
    )
    candidates_df = materialize(matches_df.groupBy(*_POINT_KEY).agg(merged), "best")

    num_replaced = size(
        array_except(*(F.slice(name, 1, k) for name in ("nearest", "before")))
    )
    while True:
        matches_df = _search_cells(
            _build_neighbour_cells(nodes_df, candidates_df, max_candidates, cell_size),
            max_candidates,
        )
        combined_df = candidates_df.selectExpr(
            *_POINT_KEY, "nearest", "nearest AS before"
        ).unionByName(matches_df.filter(size("nearest") > 0), allowMissingColumns=True)
        previous_nearest = first("before", ignorenulls=True).alias("before")
        merged_df = combined_df.groupBy(*_POINT_KEY).agg(merged, previous_nearest)
        candidates_df = materialize(
            merged_df.select(*_POINT_KEY, "nearest", num_replaced.alias("replaced")),
            "best",
        )
        update_rates_df = candidates_df.groupBy("group").agg(
            (avg("replaced") / k).alias("share")
        )
        if update_rates_df.filter(col("share") > tolerance).isEmpty():
            return candidates_df


def _build_z_order_cells(
    nodes_df: DataFrame, dimensions: int, cell_size: int
) -> DataFrame:
    """Split each group along each Z-order curve into equal cells of at most `cell_size` points."""
    (extent,) = nodes_df.agg(
        F.max(array_max(transform("vector", lambda x: F.abs(x))))
    ).first()
    z_keys = posexplode(_z_order_keys(dimensions, extent or 1.0)).alias(
        "curve", "place"
    )
    sort_cols = ["group", "curve", "place", "id"]
    curve_cols = ["group", "curve"]
    partitioned_df = nodes_df.select(*_POINT_KEY, "vector", z_keys).repartitionByRange(
        *sort_cols
    )
    # Number rows within each range partition, so the window only processes partition counts.
    index_cols = {"part": spark_partition_id(), "number": monotonically_increasing_id()}
    indexed_df = (
        partitioned_df.sortWithinPartitions(*sort_cols)
        .withColumns(index_cols)
        .drop("place")
    )
    indexed_df = materialize(indexed_df, "ordered")
    ranges_df = indexed_df.groupBy(*curve_cols, "part").agg(
        count("*").alias("size"), F.max("number").alias("last")
    )
    running_total = F.sum("size").over(Window.partitionBy(*curve_cols).orderBy("part"))
    total = F.sum("size").over(Window.partitionBy(*curve_cols))
    ranges_df = ranges_df.withColumns(
        {"shift": running_total - 1 - col("last"), "total": total}
    )
    cell_id = expr(f"(number + shift) * ceil(total / {cell_size}) DIV total")
    return indexed_df.join(
        materialize(ranges_df, "ranges"), [*curve_cols, "part"]
    ).select(
        *_POINT_KEY,
        "vector",
        lit(np.inf).alias("radius"),
        struct("curve", cell_id).alias("cell"),
    )


def _z_order_keys(dimensions: int, extent: float) -> Column:
    """Compute a vector's key on each Z-order curve by interleaving bits, most significant first."""
    rng = np.random.default_rng(0)
    rotations = np.linalg.qr(rng.normal(size=(NUM_CURVES, dimensions, dimensions))).Q
    rotations /= 4.1 * extent * np.sqrt(dimensions)
    shifts = rng.uniform(0.25, 0.75, (NUM_CURVES, dimensions))
    bit_positions = np.arange(_BITS_PER_AXIS, dtype=np.uint32)[::-1, None]

    def encode_vectors(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(-1, dimensions)
        codes = []
        for rotation, shift in zip(rotations, shifts):
            quantized = ((matrix @ rotation + shift) * 2**_BITS_PER_AXIS).astype(
                np.uint32
            )
            bits = (quantized[:, None] >> bit_positions & 1).reshape(len(quantized), -1)
            codes.append(np.packbits(bits, axis=1))
        width = codes[0].shape[1]
        data = pa.py_buffer(np.hstack(codes))
        keys = pa.Array.from_buffers(
            pa.binary(width), NUM_CURVES * len(matrix), [None, data]
        )
        return pa.ListArray.from_arrays(
            range(0, len(keys) + 1, NUM_CURVES), keys.cast(pa.binary())
        )

    return arrow_udf(encode_vectors, "array<binary>")("vector")


def _build_neighbour_cells(
    nodes_df: DataFrame, candidates_df: DataFrame, max_candidates: int, cell_size: int
) -> DataFrame:
    """Group each point's forward and reverse neighbours into cells of at most `cell_size`."""
    edges_df = candidates_df.select(*_POINT_KEY, inline("nearest"))
    endpoints = inline(
        expr("array((id AS hub, neighbour AS id), (neighbour AS hub, id AS id))")
    )
    adjacency_df = (
        edges_df.select("group", "distance", endpoints)
        .repartition("group", "hub")
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("group", "hub").orderBy("distance", "id")
    )
    cells_df = adjacency_df.select(
        *_POINT_KEY, struct("hub", ceil(rank / cell_size)).alias("cell")
    )
    radius = coalesce(
        get("nearest", max_candidates - 1)["distance"], lit(np.inf)
    ).alias("radius")
    return cells_df.join(
        nodes_df.join(candidates_df, _POINT_KEY).select(*_POINT_KEY, "vector", radius),
        _POINT_KEY,
    )


def _search_cells(members_df: DataFrame, max_candidates: int) -> DataFrame:
    """Find each member's `nearest` neighbours in its `cell` that lie within its `radius`."""
    member = struct("id", "group", "vector", "radius")
    cells_df = members_df.groupBy("group", "cell").agg(
        sort_array(collect_list(member)).alias("all")
    )
    candidate = struct(col("radius").alias("distance"), col("id").alias("neighbour"))
    schema = members_df.select(
        *_POINT_KEY, array(candidate).alias("nearest")
    ).schema.toNullable()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CELL_SIZE):
                yield _nearest_in_cells(
                    batch["all"][start : start + CELL_SIZE], max_candidates
                )

    return cells_df.select("all").mapInArrow(search_batches, schema)


def _nearest_in_cells(cells: pa.Array, max_candidates: int) -> pa.RecordBatch:
    ids, groups, vectors, radii = cells.flatten().flatten()
    vectors = vectors.flatten().to_numpy().reshape(len(ids), -1)
    radii = radii.to_numpy()
    counts = [[0]]
    distances = []
    neighbour_indices = []
    for start, stop in pairwise([0, *cells.value_lengths().to_numpy().cumsum()]):
        # Use differences rather than a matrix product so a pair's distance is equal in every cell.
        cell_distances = np.sqrt(
            np.square(vectors[start:stop, None] - vectors[start:stop]).sum(axis=2)
        )
        np.fill_diagonal(cell_distances, np.inf)
        nearest_indices = np.argsort(cell_distances, axis=1, kind="stable")[
            :, :max_candidates
        ]
        cell_distances = np.take_along_axis(cell_distances, nearest_indices, axis=1)
        within_radius = cell_distances < radii[start:stop, None]
        counts.append(within_radius.sum(axis=1))
        distances.append(cell_distances[within_radius])
        neighbour_indices.append(nearest_indices[within_radius] + start)
    fields = [np.concatenate(distances), ids.take(np.concatenate(neighbour_indices))]
    nearest = pa.ListArray.from_arrays(
        np.concatenate(counts).cumsum(),
        pa.StructArray.from_arrays(fields, ["distance", "neighbour"]),
    )
    return pa.record_batch({"group": groups, "id": ids, "nearest": nearest})
