"""K-means clustering that needs only a few passes over the data.

Each iteration of Lloyd's algorithm is a single aggregation. Initial centroids are fitted to a
fixed-size histogram, which avoids the dozens of iterations that random initialization needs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = list[float]

# Number of histogram bins per axis, and the range covered on either side of 0. Out-of-range points
# fall into the outermost bins, so four axes give at most 65,536 cells.
HISTOGRAM_BINS = 16
HISTOGRAM_RANGE = 3.0

# Stop once another iteration would reassign at most this fraction of the points.
CONVERGENCE_THRESHOLD = 0.008

_NUM_RESTARTS = 8
_ITERATIONS_PER_RESTART = 100


def _rounded_mean(axis: str) -> Column:
    """Return a mean aggregate, rounded to remove floating-point noise that depends on row order."""
    return F.round(F.avg(axis), 10)


def _squared_distances(axes: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        return sum((F.col(axis) - coord) ** 2 for axis, coord in zip(axes, centroid))

    return F.array(*map(squared_distance, centroids))


def _nearest_cluster(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list[Centroid]]:
    """Run weighted k-means from one random initialization and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.choice(
        points, min(k, len(points)), replace=False, p=weights / weights.sum()
    )
    for _ in range(_ITERATIONS_PER_RESTART):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        nearest = distances.argmin(axis=1)
        member_weights = (np.unique(nearest)[:, None] == nearest) * weights
        previous = centroids
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if np.array_equal(previous, centroids):
            break
    return weights @ distances.min(axis=1), centroids.tolist()


def _init_centroids(points: DataFrame, axes: Sequence[str], k: int) -> list[Centroid]:
    bounds = F.lit(-HISTOGRAM_RANGE), F.lit(HISTOGRAM_RANGE)
    bins = [F.width_bucket(axis, *bounds, HISTOGRAM_BINS - 2) for axis in axes]
    histogram = points.groupBy(*bins).agg(
        F.array(*map(_rounded_mean, axes), F.count("*")).alias("cell")
    )
    cells = np.array(sorted(row.cell for row in histogram.select("cell").collect()))
    means, counts = cells[:, :-1], cells[:, -1]
    _, centroids = min(
        _fit_weighted_kmeans(means, counts, k, seed) for seed in range(_NUM_RESTARTS)
    )
    return centroids


def _find_furthest_point(
    points: DataFrame, axes: Sequence[str], centroids: list[Centroid]
) -> Centroid | None:
    """Return the point furthest from its nearest centroid, or None if every point is on a centroid."""
    min_distance = F.array_min(_squared_distances(axes, centroids))
    distance, point = points.agg(F.max(F.struct(min_distance, F.array(*axes)))).first()[
        0
    ]
    return point if distance > 1e-19 else None


def with_clusters(points: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """Add each point's ``cluster`` and its ``distance`` to that cluster's centroid.

    ``points`` must be non-empty, and the axes should be standardized. Clusters are numbered from 0
    along the first axis. All ``k`` clusters are non-empty given at least ``k`` distinct points.
    """
    centroids = _init_centroids(points, axes, k)
    # ``cluster`` is the assignment that ``centroids`` were computed from, initially unassigned.
    unassigned = cluster = F.lit(-1)
    while True:
        distances = _squared_distances(axes, centroids)
        nearest = _nearest_cluster(distances)
        stats_df = points.groupBy(nearest.alias("cluster")).agg(
            F.array(*map(_rounded_mean, axes)).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(nearest != cluster).alias("moved"),
        )
        stats = sorted(stats_df.collect())
        all_non_empty = len(stats) == len(centroids)
        if sum(row.moved for row in stats) <= CONVERGENCE_THRESHOLD * sum(
            row.size for row in stats
        ):
            break
        centroids, cluster = [row.mean for row in stats], (
            nearest if all_non_empty else unassigned
        )
        if len(centroids) < k and (
            outlier := _find_furthest_point(points, axes, centroids)
        ):
            centroids, cluster = [*centroids, outlier], unassigned

    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return points.withColumns(
        {"cluster": cluster_ids[cluster], "distance": F.sqrt(distances[cluster])}
    )
