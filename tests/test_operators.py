"""Test generic operators against brute-force results on small and skewed inputs."""

import random
import statistics
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import ceil, col, lit

from macrofund.operators.clipping import sigma_clipped_means
from macrofund.operators.components import connected_components
from macrofund.operators.dedupe import keep_first, keep_last
from macrofund.operators.kmeans import kmeans
from macrofund.operators.lookup import join_lookup
from macrofund.operators.merge import scd1_upsert
from macrofund.operators.neighbours import nearest_neighbours
from macrofund.operators.order_statistics import exact_median, order_statistics
from macrofund.operators.timeseries import join_as_of
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_tuples

POINTS_SCHEMA = "group int, id string, vector array<double>"


def test_deduplication_keeps_entire_first_or_last_row_including_nulls(spark):
    rows = [
        ("k", 2, "b", None),
        ("k", 1, None, "a"),
        ("k", 1, None, "a"),
        ("l", 3, "c", "c"),
    ]
    df = make_df(spark, "key string, position int, x string, y string", rows)
    assert_same_rows(keep_first(df, ["key"], "position"), [rows[1], rows[3]])
    assert_same_rows(keep_last(df, ["key"], "position"), [rows[0], rows[3]])


def test_upsert_overwrites_only_supplied_columns(spark):
    target = make_df(
        spark, "k string, x int, y int, since int", [("a", 1, 1, 0), ("b", 1, 1, 0)]
    )
    updates = make_df(
        spark,
        "k string, x int, y int, since int, has_y boolean",
        [("a", None, 9, 1, False), ("c", 2, 2, 2, True), ("c", 3, None, 3, False)],
    )
    merged = scd1_upsert(
        target, updates, ["k"], col("since"), {"y": col("has_y")}, ["since"]
    )
    assert_same_rows(merged, [("a", None, 1, 0), ("b", 1, 1, 0), ("c", 3, 2, 2)])


def test_lookup_join_splits_skewed_partitions(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")
    skewed_df = session.range(0, 50_000, numPartitions=4).selectExpr(
        "id", "if(id % 50 = 0, id, 1) AS k"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("k").count(), "k")
    assert {row["count"] for row in joined_df.collect()} == {1, 49_000}
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_as_of_join_never_looks_ahead(spark):
    series = make_df(
        spark, "date date, rate int", [("2024-01-10", 1), ("2024-03-01", 2)]
    )
    rate_by_day = {
        "2024-01-09": None,
        "2024-01-10": 1,
        "2024-02-29": 1,
        "2024-03-01": 2,
        "2099-01-01": 2,
    }
    df = make_df(spark, "day date", [(day,) for day in [*rate_by_day, None]])
    expected = [(date.fromisoformat(day), rate) for day, rate in rate_by_day.items()]
    assert_same_rows(
        join_as_of(df, "day", series).drop("date"), [*expected, (None, None)]
    )


def test_order_statistics_and_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 13) for _ in range(2000)],
        "narrow": [1 + rng.randrange(999) / 1e6 for _ in range(1001)],
        "mostly equal": [0] * 900 + [rng.uniform(-1, 1) for _ in range(100)],
        "pair": [-5, 700],
        None: [3],
    }
    groups = {
        key: sorted(Decimal(f"{v:.6f}") for v in values)
        for key, values in groups.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key string, x decimal(20,6)", [*rows, ("only null", None)])

    medians = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(exact_median(df, ["key"], "x"), medians)
    ranks = {
        "least": lambda n: lit(1),
        "third": lambda n: ceil(n / 3),
        "greatest": lambda n: n,
    }
    expected = [(key, v[0], v[(len(v) - 1) // 3], v[-1]) for key, v in groups.items()]
    assert_same_rows(order_statistics(df, ["key"], "x", ranks), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900))]
    edges += [
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
        (1001, 1000),
        (2000, 2000),
        (3000, None),
    ]
    roots = {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(501, 900), 999], 500),
    }
    result = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    assert_same_rows(result, [*roots.items(), (1001, 1000), (1002, 1000)])


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    groups = {
        "layered": [-1, 1] * 100 + [30, 3000, 3000, 10**7],
        "on the limit": [0.1] * 25 + [7.3],
        None: [0.1] * 7,
    }
    df = make_df(
        spark,
        "key string, x decimal(20,6)",
        [(k, v) for k in groups for v in groups[k]],
    )
    assert_same_rows(
        sigma_clipped_means(df, ["key"], "x", deviations=5),
        [
            ("layered", 200, 4, 3, 0.0),
            ("on the limit", 26, 0, 0, 9.8 / 26),
            (None, 7, 0, 0, 0.1),
        ],
    )


@pytest.mark.parametrize("cell_size", [40, 2000])
def test_nearest_neighbours_are_exact_across_cell_sizes(spark, cell_size):
    rng = np.random.default_rng(4)
    blobs = [rng.normal(0, scale, (150, 4)) for scale in (0.001, 1, 30)]
    groups = {
        1: np.vstack([*blobs, np.zeros((200, 4)), [[500, 0, 0, 0]]]),
        2: rng.normal(size=(3, 4)),
        3: np.ones((1, 4)),
    }
    rows = [
        (g, f"{n:04d}", list(v))
        for g, vectors in groups.items()
        for n, v in enumerate(vectors)
    ]
    result = nearest_neighbours(make_df(spark, POINTS_SCHEMA, rows), 4, 5, cell_size)

    expected = []
    for group, vectors in groups.items():
        for n, vector in enumerate(vectors):
            neighbours = sorted(
                (d, m)
                for m, d in enumerate(np.linalg.norm(vectors - vector, axis=1))
                if m != n
            )
            expected += [
                (group, f"{n:04d}", f"{m:04d}", rank, d)
                for rank, (d, m) in enumerate(neighbours[:5], 1)
            ]
    assert_same_rows(result, expected)


def make_return_vectors(count: int) -> np.ndarray:
    """Generate 12-month return vectors with a dense core around one rate and heavy tails."""
    rng = np.random.default_rng(7)
    scales = rng.choice([0.01, 0.01, 0.5, 5], size=(count, 1))
    return 1 + scales * rng.standard_t(4, size=(count, 12))


def test_nearest_neighbours_have_high_recall_across_many_cells(spark):
    vectors = make_return_vectors(3000)
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [(1, str(n), list(vector)) for n, vector in enumerate(vectors)],
    )
    result = nearest_neighbours(points, 12, 5, cell_size=24).toPandas()
    query_ids = result["id"].astype(int)
    neighbour_ids = result["neighbour"].astype(int)
    assert (
        len(set(zip(query_ids, neighbour_ids))) == len(result) == 5 * 3000
        and (query_ids != neighbour_ids).all()
    )
    assert np.allclose(
        result["distance"],
        np.linalg.norm(vectors[query_ids] - vectors[neighbour_ids], axis=1),
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert np.mean(result["distance"] <= kth_distances[query_ids] + 1e-12) >= 0.97


def test_kmeans_recovers_true_clusters_and_handles_few_distinct_vectors(spark):
    rng = np.random.default_rng(5)
    true_labels = rng.integers(6, size=3000)
    vectors = np.eye(6)[true_labels] + rng.normal(0, 0.05, (3000, 6))
    rows = [
        (1, str(label), list(vector)) for label, vector in zip(true_labels, vectors)
    ]
    rows += [(2, str(n % 2), [float(n % 2)] * 6) for n in range(50)]
    result = kmeans(make_df(spark, POINTS_SCHEMA, rows), dimensions=6, clusters=6)
    labels = to_tuples(result.select("group", "cluster", "id").distinct())
    assert sorted(label[:2] for label in labels) == [
        *((1, n) for n in range(6)),
        (2, 0),
        (2, 1),
    ]


def best_kmeans_cost(vectors: np.ndarray, num_clusters: int, restarts: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(vectors, num_clusters, replace=False)
        for _ in range(20):
            squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.stack(
                [
                    vectors[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_kmeans_converges_to_near_optimal_cost_on_the_full_dataset(spark):
    rng = np.random.default_rng(6)
    # Three of the six synthetic clusters are so small that sampling would miss them.
    true_centroids = np.diag([1, 1, 1, 9, 9, 9]) @ np.eye(6, 12)
    clustered = np.repeat(true_centroids, [2000] * 3 + [2] * 3, axis=0)
    noise = rng.normal(0, 0.05, clustered.shape)
    unclustered = rng.normal(size=(1500, 12)) * ([1] * 3 + [0.1] * 9)
    groups = {
        1: (clustered + noise, np.square(noise).sum()),
        2: (unclustered, best_kmeans_cost(unclustered, 6, restarts=20)),
    }
    rows = [
        (g, "", list(vector))
        for g, (vectors, _) in groups.items()
        for vector in vectors
    ]
    for group, result in (
        kmeans(make_df(spark, POINTS_SCHEMA, rows), 12, 6).toPandas().groupby("group")
    ):
        vectors, labels = np.stack(result["vector"]), result["cluster"].to_numpy()
        centroids = np.stack(
            [vectors[labels == cluster].mean(axis=0) for cluster in range(6)]
        )
        distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
        assert np.allclose(
            result["distance"], distances[np.arange(len(result)), labels]
        )
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
        assert np.square(result["distance"]).sum() <= 1.05 * groups[group][1]
