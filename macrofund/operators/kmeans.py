"""Grouped k-means that fits all groups in shared passes over the data.

MLlib fits one model per call, from one initialization. Here each pass scans every point and serves
all runs of all groups, first for k-means++ initialization and then for Lloyd iterations. Only the
centroids are collected to the driver, so groups must have low cardinality, such as calendar years.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from macrofund.storage.scratch import materialize

_CENTROIDS_TYPE = pa.list_(pa.list_(pa.float64()))


@dataclass
class _KMeansRun:
    """One k-means run for a group. `current` holds the means of points assigned to `previous`."""

    group: Any
    current: list[list[float]] = field(default_factory=list)
    previous: list[list[float]] | None = None
    cost: float = 0.0
    is_settled: bool = False

    def advance(self, clusters: list[Row], tolerance: float) -> None:
        """Update the run from one iteration's summaries of the non-empty `current` clusters."""
        self.cost = sum(row.cost for row in clusters)
        moved_fraction = sum(row.moved for row in clusters) / sum(
            row.size for row in clusters
        )
        self.is_settled = self.previous is not None and moved_fraction <= tolerance
        if self.is_settled:
            return
        # Reseed empty clusters with the points farthest from their centroids.
        outliers = sorted((row.farthest for row in clusters), reverse=True)
        n_empty = len(self.current) - len(clusters)
        reseeded = [outliers[n % len(outliers)].vector for n in range(n_empty)]
        self.previous = None if n_empty else self.current
        self.current = [row.mean for row in clusters] + reseeded


def kmeans(
    points: DataFrame,
    dimensions: int,
    clusters: int,
    tolerance: float = 0.01,
    n_init: int = 12,
) -> DataFrame:
    """Add each point's zero-based `cluster` and its `distance` to that cluster's centroid.

    `points` must have a non-null `group` and a `vector` of doubles. Each group gets `clusters`
    non-empty clusters, or one per distinct vector if there are fewer. It starts with `n_init`
    runs, and the highest-cost run is dropped after each iteration until one remains. A run
    converges when the fraction of points that would change cluster is at most `tolerance`.
    """
    points = materialize(points, "points")
    groups = sorted(group for (group,) in points.select("group").distinct().collect())
    if not groups:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    runs_by_group = [[_KMeansRun(group) for _ in range(n_init)] for group in groups]
    for step in range(clusters):
        _sample_next_centroid(
            points, [run for runs in runs_by_group for run in runs], step
        )

    while active_runs := [
        run for runs in runs_by_group for run in runs if not run.is_settled
    ]:
        for run_id, summaries in _run_lloyd_iteration(
            points, dimensions, active_runs
        ).items():
            active_runs[run_id].advance(summaries, tolerance)
        runs_by_group = [
            sorted(runs, key=lambda run: run.cost)[:-1] or runs
            for runs in runs_by_group
        ]

    labelled = _with_centroids(points, [runs[0] for runs in runs_by_group])
    labelled = labelled.withColumn("cluster", _nearest_centroid("previous")["cluster"])
    distance = sqrt(_squared_distance(get("current", "cluster")))
    return labelled.select(*points.columns, "cluster", distance.alias("distance"))


def _squared_distance(centroid: Column) -> Column:
    squares = zip_with("vector", centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squares, lit(0.0), lambda acc, square: acc + square)


def _nearest_centroid(centroids_col: str) -> Column:
    def with_distance(centroid: Column, cluster: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("gap"), cluster.alias("cluster")
        )

    return array_min(transform(centroids_col, with_distance))


def _with_centroids(points: DataFrame, runs: list[_KMeansRun]) -> DataFrame:
    """Join each point to every run of its group, adding the run's index and centroids."""
    table = {
        "group": [run.group for run in runs],
        "start": range(len(runs)),
        "previous": pa.array([run.previous for run in runs], _CENTROIDS_TYPE),
        "current": pa.array([run.current for run in runs], _CENTROIDS_TYPE),
    }
    return points.join(
        broadcast(points.sparkSession.createDataFrame(pa.table(table))), "group"
    )


def _sample_next_centroid(points: DataFrame, runs: list[_KMeansRun], step: int) -> None:
    """Sample one more centroid per run, weighted by squared distance to the nearest centroid.

    Each point draws an exponential variate with its weight as the rate, and the smallest is
    selected. Odd-numbered runs square the rate, which helps them find small, distant clusters.
    """
    uniform = xxhash64(lit(step), "start", *points.columns) / 2.0**64 + 0.5
    rate = coalesce(_nearest_centroid("current")["gap"], lit(1.0)) ** (
        1 + col("start") % 2
    )
    selected = min_by("vector", try_divide(-log(uniform), rate)).alias("centre")
    sampled = _with_centroids(points, runs).groupBy("start").agg(selected)
    for run_id, centroid in sampled.dropna().collect():
        runs[run_id].current.append(centroid)


def _run_lloyd_iteration(
    points: DataFrame, dimensions: int, runs: list[_KMeansRun]
) -> dict[int, list[Row]]:
    """Assign points to the `current` centroids and summarize each run's non-empty clusters."""
    means = ", ".join(f"avg(vector[{axis}])" for axis in range(dimensions))
    summaries = (
        _with_centroids(points, runs)
        .withColumns(
            {
                "was": _nearest_centroid("previous")["cluster"],
                "near": _nearest_centroid("current"),
            }
        )
        .groupBy("start", col("near.cluster").alias("cluster"))
        .agg(
            count("*").alias("size"),
            F.sum("near.gap").alias("cost"),
            count_if(col("was") != col("near.cluster")).alias("moved"),
            expr(f"array({means})").alias("mean"),
            F.max(struct("near.gap", "vector")).alias("farthest"),
        )
    )
    summaries_by_run = defaultdict(list)
    for row in sorted(summaries.collect(), key=lambda row: row.cluster):
        summaries_by_run[row.start].append(row)
    return summaries_by_run
