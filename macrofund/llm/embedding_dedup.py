"""Near-duplicate detection for embeddings, using cross-polytope LSH with candidate verification.

Identical vectors are deduplicated first. Each vector then probes a few buckets per hash table and
is compared, in double precision, with the vectors indexed there. A pair is counted only at its
first collision, so tiles can emit counts and spanning links instead of every pair.

Vectors near the centroid of an oversized bucket form a clique, whose links are counted without
pairwise comparisons. The cost of a tight cluster of near duplicates is therefore linear in its
size. Only the outlying vectors of a looser cluster still need a dot product with every other member.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    forall,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from macrofund.llm.batches import list_array
from macrofund.llm.cliques import find_clique_members
from macrofund.llm.columns import fingerprint
from macrofund.llm.cross_polytope import CrossPolytopeLSH
from macrofund.llm.tiles import compare_tiles, deal_tiles, find_component_roots
from macrofund.operators.components import connected_components
from macrofund.operators.lookup import join_lookup
from macrofund.storage.scratch import materialize_with_cleanup, materialize

BLOCK_VECTORS = 512

# Spark sorts fastest when the leading key column has high cardinality.
_BUCKET_KEY = ["bucket", "label", "width"]
# A clique is identified by the bucket whose centroid it surrounds.
_CLIQUE_KEY = ["width", "label", "clique"]
_NO_CLIQUE = -1


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    hashing: CrossPolytopeLSH = CrossPolytopeLSH(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Link LSH candidates with the same `label` and a cosine similarity of at least `threshold`.

    Returns one row per integer id with `n_links`, the number of other vectors linked directly;
    `component_id`, the minimum id in its connected component; and `kept`, whether the row has that
    id. Pass None as `label` to compare all vectors.

    A vector has no links if its id or label is null, or if it is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions never link. Rows that share an id are
    deduplicated to the valid vector with the lowest hash. Other columns are ignored.
    """
    vectors = df.select(
        col(vec_id).cast("long").alias("id"),
        (col(label) if label else lit(0)).alias("label"),
        col(embedding).alias("vector"),
    )
    result = materialize_with_cleanup(
        df.sparkSession,
        "duplicates",
        lambda: _find_duplicates(vectors, threshold, hashing),
    )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    return result.select(
        col("id").alias(vec_id), "n_links", "component_id", is_canonical.alias("kept")
    )


def _find_duplicates(
    df: DataFrame, threshold: float, hashing: CrossPolytopeLSH
) -> DataFrame:
    is_valid = (
        expr("id IS NOT NULL AND label IS NOT NULL")
        & forall("vector", lambda value: F.abs(value) < float("inf"))
        & exists("vector", lambda value: value != 0)
    )
    key = fingerprint("label", "vector").alias("key")
    point = when(is_valid, struct(key, "label", "vector"))
    vectors = df.groupBy("id").agg(F.min(point).alias("point")).select("id", "point.*")
    vectors = materialize(vectors, "vectors")
    points = (
        vectors.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            first("label").alias("label"),
            first("vector").alias("vector"),
        )
    )
    points = points.withColumns(
        {"width": size("vector"), "buckets": _hash_to_buckets(hashing)}
    )
    points = materialize(points, "points")

    probes = materialize(_probe_buckets(points, hashing.tables), "visits")
    cliques = materialize(_find_cliques(points, probes, threshold), "cliques")
    tiles = _build_comparison_tiles(probes, cliques).join(
        points.drop("key", "width", "label"), "node"
    )
    link_fn = partial(_link_tiles, threshold=threshold, tables=hashing.tables)
    links = compare_tiles(
        tiles, [*_BUCKET_KEY, "hosts"], link_fn, "node long, low long, links long"
    )
    links = links.unionByName(_intra_clique_links(cliques))
    links = materialize(
        links.groupBy("node", "low").agg(F.sum("links").alias("links")), "links"
    )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = points.select("key", "node", "copies").join(
        link_counts, "node", "left"
    )
    node_results = node_results.join(
        connected_components(links, "node", "low"), "node", "left"
    )
    return join_lookup(vectors, node_results, "key", how="left").select(
        "id",
        expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        coalesce("root", "node", "id").alias("component_id"),
    )


def _probe_buckets(points: DataFrame, tables: int) -> DataFrame:
    """Return the bucket probes that collide with another node, with the bucket size as `residents`.

    `is_home` flags a node's primary bucket, the first it probes in each table. Most probes have no
    collision.
    """
    probes = points.select("*", posexplode("buckets").alias("place", "bucket"))
    is_primary = col("place") % (size("buckets") / tables) == 0
    probes = probes.select("node", *_BUCKET_KEY, is_primary.alias("is_home"))
    bucket_stats = (
        probes.filter("is_home")
        .groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("residents"), F.min("node").alias("lowest"))
    )
    # Drop each bucket's minimum node and re-add it per collision, so it is excluded if it has none.
    collisions = join_lookup(probes, bucket_stats, *_BUCKET_KEY).filter(
        "node != lowest"
    )
    node_pair = expr(
        "array(struct(node, is_home), struct(lowest AS node, true AS is_home))"
    )
    return collisions.select(*_BUCKET_KEY, "residents", inline(node_pair)).distinct()


def _find_cliques(points: DataFrame, probes: DataFrame, threshold: float) -> DataFrame:
    """Return points in the `clique` of their largest primary bucket, if it exceeds one block."""
    oversized = probes.filter(col("is_home") & (col("residents") > BLOCK_VECTORS))
    largest_bucket = F.max(struct("residents", "bucket"))["bucket"]
    assignments = materialize(
        oversized.groupBy("node").agg(largest_bucket.alias("clique")), "choices"
    )
    members = find_clique_members(
        points.join(assignments, "node"), _CLIQUE_KEY, threshold
    )
    return members.select("node", "copies", *_CLIQUE_KEY)


def _intra_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's link count within its clique, and the clique's minimum node id."""
    totals = cliques.groupBy(*_CLIQUE_KEY).agg(
        F.min("node").alias("low"), F.sum("copies").alias("all")
    )
    link_count = col("all") - col("copies")
    return join_lookup(cliques, totals, *_CLIQUE_KEY).select(
        "node", "low", link_count.alias("links")
    )


def _build_comparison_tiles(probes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Build tiles that pair a bucket's probes with its indexed vectors, skipping same-clique pairs.

    The indexed vectors are grouped by clique, which the `hosts` column identifies.
    """
    membership = cliques.select("node", "clique")
    bucket_cliques = probes.filter("is_home").join(
        membership.toDF("node", "hosts"), "node"
    )
    bucket_cliques = materialize(
        bucket_cliques.select(*_BUCKET_KEY, "hosts").distinct(), "hosts"
    )
    probes = probes.join(membership, "node", "left").fillna(_NO_CLIQUE, "clique")
    probes = probes.withColumn("hosts", lit(_NO_CLIQUE)).unionByName(
        probes.join(bucket_cliques, _BUCKET_KEY)
    )

    is_same_clique = col("clique") == col("hosts")
    is_indexed = (is_same_clique & col("is_home")).alias("marked")
    members = probes.select("node", *_BUCKET_KEY, "hosts", "clique", is_indexed)
    is_query = ~is_same_clique | (col("clique") == _NO_CLIQUE)
    return deal_tiles(
        members, [*_BUCKET_KEY, "hosts"], lit(1 / BLOCK_VECTORS), is_query
    )


def _hash_to_buckets(hashing: CrossPolytopeLSH) -> Column:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        buckets_per_vector = hashing.buckets(np.ones((1, 1))).size
        bucket_ids = np.zeros((len(vectors), buckets_per_vector), np.int64)
        for dim in np.unique(dims):
            row_idx = np.flatnonzero(dims == dim)
            for block in np.array_split(row_idx, -(-len(row_idx) // BLOCK_VECTORS)):
                bucket_ids[block] = hashing.buckets(
                    _rescale_vectors(vectors.take(block))
                ).reshape(-1, buckets_per_vector)
        return list_array(
            bucket_ids.ravel(), np.arange(len(vectors) + 1) * buckets_per_vector
        )

    return arrow_udf(compute_buckets, "array<long>")("vector")


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a list array to a matrix, right-padding shorter rows with zeros."""
    values = np.asarray(pc.list_flatten(lists))
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Cast vectors to float64 and scale each to roughly unit length by an exact power of two."""
    matrix = _to_padded_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _link_tiles(run: pa.RecordBatch, threshold: float, tables: int) -> pa.RecordBatch:
    """Return each linked node's link count and minimum reachable node id.

    Only pairs whose first collision is in these tiles are considered.
    """
    nodes = run["node"].to_numpy()
    copies = run["copies"].to_numpy()
    rows, columns = (np.flatnonzero(run[side]) for side in ("is_row", "is_column"))
    vectors = _rescale_vectors(run["vector"])
    squared_norms = np.square(vectors).sum(axis=1)
    cosines = (
        vectors[rows]
        @ vectors[columns].T
        / np.sqrt(squared_norms[rows, None] * squared_norms[columns])
    )
    left, right = np.nonzero(
        (cosines >= threshold) & _is_first_collision(run, rows, columns, tables)
    )
    query_idx, match_idx = rows[left], columns[right]

    src = np.append(query_idx, match_idx)
    dst = np.append(match_idx, query_idx)
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = find_component_roots(nodes, query_idx, match_idx)
    return pa.record_batch({"node": nodes, "low": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _is_first_collision(
    run: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray, tables: int
) -> np.ndarray:
    """Flag the pairs of query (`rows`) and indexed (`columns`) vectors that first collide here.

    Collisions are ordered by table. If two vectors probe each other's primary bucket in the same
    table, the probe from the lower node id takes precedence.
    """
    nodes, tiles, bucket = (run[name].to_numpy() for name in ("node", "tile", "bucket"))
    buckets = _to_padded_matrix(run["buckets"]).T.reshape(tables, -1, len(nodes))
    current_table = (buckets == bucket).any(axis=1).argmax(axis=0)[rows, None]
    is_first = (tiles[rows, None] == tiles[columns]) & (rows[:, None] != columns)
    has_higher_id = nodes[rows, None] > nodes[columns]
    for table, probes in enumerate(buckets[: current_table.max(initial=0) + 1]):
        primary = probes[0]
        forward_hit = np.any(
            [probe[rows, None] == primary[columns] for probe in probes], axis=0
        )
        reverse_hit = np.any(
            [probe[columns] == primary[rows, None] for probe in probes], axis=0
        )
        is_first &= ~((table < current_table) & (forward_hit | reverse_hit))
        is_first &= ~((table == current_table) & reverse_hit & has_higher_id)
    return is_first
