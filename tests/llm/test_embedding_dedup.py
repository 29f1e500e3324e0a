import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from macrofund.llm import embedding_dedup, queries
from macrofund.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from macrofund.llm.embedding_dedup import find_embedding_duplicates
from macrofund.llm.tiles import TILE_BATCH_ROWS, deal_tiles, batch_tiles
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    reference_component_roots,
    read_sample_rows,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Return unit vectors with exactly the given cosine similarity to `vectors`."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).normal(size=normalized.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(ids, vectors, labels) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array(labels)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_component_roots(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (i, int(count), roots[i], roots[i] == i)
        for i, count in zip(ids, adjacency.sum(axis=1))
    ]


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(
        hadamard_transform(np.eye(16, dtype=np.float32)), np.array(signs) / 4
    )


@pytest.mark.parametrize("width", [10, 64, 300])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(width):
    vectors = np.random.default_rng(width).normal(size=(2000, width))
    base, near, orthogonal = (
        CrossPolytopeLSH().buckets(rotate_to_cosine(vectors, c, 1))
        for c in (1, 0.98, 0)
    )

    def collision_rate(a: np.ndarray, b: np.ndarray) -> float:
        return ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).mean()

    assert collision_rate(base, near) >= 0.999
    assert collision_rate(base, orthogonal) <= 0.001


def test_each_member_pairs_with_each_marked_member_in_exactly_one_bounded_tile(spark):
    members = spark.range(300).selectExpr(
        "id AS node", "id < 299 AS big", "id % 3 = 0 AS marked"
    )
    tiles = deal_tiles(members, ["big"], lit(1 / 20))
    column_members = tiles.filter("is_column").selectExpr("tile", "node AS b")
    pairs = tiles.filter("is_row").join(column_members, "tile")
    expected = [(a, b) for a in range(299) for b in range(0, 299, 3)]
    assert_same_rows(pairs.select("node", "b"), expected)
    assert tiles.groupBy("tile").count().agg(F.max("count")).first()[0] < 4 * 20


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 127, 128, 700]), max_size=30),
    st.integers(1, 2000),
)
def test_rebatching_bounds_batch_size_without_splitting_tiles(sizes, batch_size):
    members = pa.record_batch({"tile": np.repeat(np.arange(len(sizes)), sizes)})
    batches = [
        members[i : i + batch_size] for i in range(0, len(members) + 1, batch_size)
    ]
    output_batches = [batch["tile"].to_pylist() for batch in batch_tiles(batches)]
    assert [tile for batch in output_batches for tile in batch] == members[
        "tile"
    ].to_pylist()
    assert sum(len(set(batch)) for batch in output_batches) == len(sizes)
    assert all(batch.index(batch[-1]) < TILE_BATCH_ROWS for batch in output_batches)


def test_chains_duplicates_and_multi_tile_cluster_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 64)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 48))
    chain = [rng.normal(size=(1, 48))]
    for step in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.985, step))
    cluster = rotate_to_cosine(np.repeat(base[:1], 300, axis=0), 0.99, 1)
    near_threshold = [
        rotate_to_cosine(base[:50], 0.981, 2) * 7,
        rotate_to_cosine(base[50:100], 0.979, 3),
    ]
    vectors = np.vstack(
        [base, *chain, cluster, cluster[:20], cluster[:5], *near_threshold, base[:30]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = [0] * (len(vectors) - 30) + [1] * 30
    df = spark.createDataFrame(
        list(zip(ids, vectors.tolist(), labels)), EMBEDDINGS_SCHEMA
    )
    assert_same_rows(find_embedding_duplicates(df), brute_force(ids, vectors, labels))


def test_adjacent_cliques_and_border_points_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(1)
    centres = rotate_to_cosine(np.repeat(rng.normal(size=(3, 24)), 3, axis=0), 0.985, 0)
    clusters = [
        rotate_to_cosine(np.repeat(centres, 30, axis=0), c, 1)
        for c in (0.9999, 0.996, 0.995, 0.993)
    ]
    vectors = np.vstack([*clusters, clusters[0][::7]])
    ids = rng.permutation(2 * len(vectors)).tolist()
    labels = [0] * len(vectors) + [1] * len(vectors)
    scaled = np.vstack([vectors, vectors * 1e200]).tolist()
    df = spark.createDataFrame(list(zip(ids, scaled, labels)), EMBEDDINGS_SCHEMA)
    actual = find_embedding_duplicates(df, hashing=CrossPolytopeLSH(tables=12))
    assert_same_rows(actual, brute_force(ids, np.vstack([vectors, vectors]), labels))


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    def fail_if_called(batch, **kwargs):
        raise AssertionError(f"{len(batch)} vectors were compared.")

    monkeypatch.setattr(embedding_dedup, "_link_tiles", fail_if_called)
    jittered = "transform(sequence(1, 16), axis -> sin(axis) + hash(id, axis) / 1e12) AS embedding"
    vectors = spark.range(20_000).selectExpr("id AS vec_id", jittered)
    counts = (
        find_embedding_duplicates(vectors, label=None)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_same_rows(counts, [(19_999, 0, 20_000)])


def test_handles_edge_case_vectors_ties_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [3.0, 4.0], None), (31, [3.0, 4.0], None), (32, [3.0, 4.0, 0.0], 0)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (None, [3.0, 4.0], 0),
        (1, [3.0, 4.0], 0),
        (1, [3.0, 4.0], 0),
        (1, None, 0),
    ]
    rows += [(2, [4.0, 3.0], 0), (3, [1e300, 0.0], 0), (4, [1e-300, 0.0], 0)]
    linked = [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "id key node vector n_links kept",
    )
    assert_same_rows(
        find_embedding_duplicates(vectors, threshold=24 / 25), singletons + linked
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA), label=None
        ).collect()
        == []
    )


def test_sample_matches_brute_force(spark, sample):
    ids, vectors, labels = zip(
        *(row.values() for row in read_sample_rows(sample, "embeddings"))
    )
    expected = brute_force(ids, np.array(vectors), labels)
    assert_same_rows(queries.near_duplicate_embeddings(spark, sample), expected)
