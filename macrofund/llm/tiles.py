"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each member must be compared with every marked member of its group. Members are hash-partitioned
into row blocks, and marked members into column blocks. Each pair of blocks forms a tile that one
task compares as a matrix. This distributes large groups across the cluster without materializing
their pairs as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from macrofund.operators.lookup import join_lookup

# Small tiles are batched into one comparison matrix of about this many members.
TILE_BATCH_ROWS = 128


def deal_tiles(
    members: DataFrame, group: list[str], weight: Column, is_probe: Column | bool = True
) -> DataFrame:
    """Replicate each member to every `tile` it belongs to, adding `is_row` and `is_column`.

    `members` must have `node`, `marked` and the `group` columns. `weight` is the fraction of a
    block that a member occupies. Members with `is_probe` false are excluded from row blocks, but
    still appear in column blocks if marked. Groups with nothing to compare are dropped.
    """
    weight = least(weight, lit(1.0))
    is_probe = lit(is_probe)
    marked = col("marked")
    members = members.filter(is_probe | marked)
    blocks = members.groupBy(*group).agg(
        count("*").alias("members"),
        ceil(F.sum(when(is_probe, weight))).alias("rows"),
        ceil(F.sum(when(marked, weight))).alias("columns"),
    )
    n_rows = col("rows")
    n_cols = col("columns")
    tile = col("tile")
    row_block = pmod(xxhash64("node"), n_rows)
    col_block = pmod(xxhash64("node"), n_cols)
    row_tiles = sequence(row_block * n_cols, (row_block + 1) * n_cols - 1)
    col_tiles = sequence(col_block, n_rows * n_cols - 1, n_cols)
    tiles = (
        when(~marked, row_tiles)
        .when(~is_probe, col_tiles)
        .otherwise(array_union(row_tiles, col_tiles))
    )
    return (
        join_lookup(
            members, blocks.filter("members > 1 AND rows > 0 AND columns > 0"), *group
        )
        .withColumn("tile", explode(tiles))
        .select(
            *members.columns,
            "tile",
            (is_probe & (tile - tile % n_cols == row_block * n_cols)).alias("is_row"),
            (marked & (tile % n_cols == col_block)).alias("is_column"),
        )
    )


def compare_tiles(
    tiles: DataFrame,
    group: list[str],
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles, each identified by the `tile` column alone.

    Batching amortizes the per-call overhead when most tiles have few members.
    """
    key_cols = [*group, "tile"]
    sorted_df = tiles.repartition(*key_cols).sortWithinPartitions(*key_cols)
    return sorted_df.withColumn("tile", xxhash64(*key_cols)).mapInArrow(
        lambda batches: map(compare, batch_tiles(batches)), schema
    )


def batch_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on tile boundaries. Each tile's rows must be contiguous in the input.

    Each output batch has fewer than `TILE_BATCH_ROWS` rows, not counting its last tile.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        members = pa.concat_batches([*pending, batch])
        tiles = members["tile"].to_numpy()
        starts = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))
        boundaries = starts[np.diff(starts // TILE_BATCH_ROWS, prepend=-1) > 0].tolist()
        yield from (members[start:stop] for start, stop in pairwise(boundaries))
        pending = [members[boundaries[-1] :]]
    yield from pending


def find_component_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component within a tile.

    `left` and `right` hold the edge endpoints as indices into `nodes`.
    """
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    parents = np.arange(len(nodes))
    left, right = ranks[left], ranks[right]
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return nodes[order[parents[ranks]]]
