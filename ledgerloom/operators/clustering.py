"""K-means on sparse points, achieving the quality of many restarts in a few passes over the data.

As in k-means|| (Bahmani et al., 2012), a few sampling rounds pick candidate centroids, favouring
points far from the existing candidates. All points are then aggregated by nearest candidate into a
weighted coreset. Restarts are cheap on the coreset, and the best one provides the initial centroids
for Lloyd's algorithm on the full dataset.
"""

import json
import logging
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SAMPLING_ROUNDS = 3
CANDIDATES_PER_DRAW = 32
RESTARTS = 40
MAX_PASSES = 50

# Lloyd's algorithm has converged when at most this fraction of the points changes cluster.
_CONVERGENCE_TOLERANCE = 0.01
# A squared distance below this is floating-point error between equal points.
_SQUARED_DISTANCE_EPSILON = 1e-24

Point = dict[str, float]


class _ClusterStats(NamedTuple):
    means: dict[int, Point]
    members: Counter
    newcomers: int


def k_means(
    points: DataFrame, features: str, num_clusters: int
) -> tuple[Column, Column]:
    """Return expressions for each point's zero-based cluster id and distance from its centroid.

    ``features`` names a non-empty map column from feature name to double; missing features are 0.
    All clusters are used if there are enough distinct points. ``points`` is scanned several times.
    A warning is logged if the algorithm has not converged after `MAX_PASSES`.
    """
    point = F.col(features)
    candidates = []
    for round_index in range(SAMPLING_ROUNDS):
        candidates += _sample_distant_points(
            points, point, candidates, CANDIDATES_PER_DRAW, round_index
        )
    if not candidates:
        return F.lit(0), F.lit(0.0)
    coreset = _compute_cluster_stats(
        points, point, _nearest_centroid(point, candidates)["cluster"], F.lit(-1)
    )
    centroids = _best_of_restarts(coreset, num_clusters)

    cluster = F.lit(-1)
    for _ in range(MAX_PASSES):
        previous_cluster = cluster
        cluster = _nearest_centroid(point, centroids)["cluster"]
        stats = _compute_cluster_stats(points, point, cluster, previous_cluster)
        means = [
            stats.means.get(cluster_id, {}) for cluster_id in range(len(centroids))
        ]
        centroids = list(stats.means.values())
        if len(centroids) < num_clusters:
            centroids += _sample_distant_points(
                points, point, centroids, 1, SAMPLING_ROUNDS
            )
        if stats.newcomers <= _CONVERGENCE_TOLERANCE * stats.members.total() and len(
            centroids
        ) == len(stats.means):
            break
    else:
        log.warning(
            "k-means has not settled: %d points moved in the last pass", stats.newcomers
        )
    return cluster, F.sqrt(
        _squared_distance(point, F.get(_centroids_literal(means), cluster))
    )


def _sample_distant_points(
    points: DataFrame,
    point: Column,
    centroids: list[Point],
    sample_size: int,
    seed: int,
) -> list[Point]:
    """Sample distinct points, weighted by squared distance to the nearest existing centroid."""
    weight = (
        _nearest_centroid(point, centroids)["distance"] if centroids else F.lit(1.0)
    )
    weighted = points.select(
        F.sort_array(F.map_entries(point)).alias("entries"), weight.alias("odds")
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "entries"), 11) + 1) / 2**53
    ranked = (
        weighted.groupBy("entries")
        .agg(F.sum("odds").alias("odds"), F.max("odds").alias("distance"))
        .filter(F.col("distance") > _SQUARED_DISTANCE_EPSILON)
        .sort(-F.log(uniform) / F.col("odds"))
    )
    return [dict(row.entries) for row in ranked.take(sample_size)]


def _compute_cluster_stats(
    points: DataFrame, point: Column, cluster: Column, previous_cluster: Column
) -> _ClusterStats:
    """Compute each cluster's mean and size, and the total number of reassigned points."""
    assigned = points.select(
        point.alias("point"), cluster.alias("group"), previous_cluster.alias("previous")
    )
    is_first_entry = F.col("pos") == 0
    sums = (
        assigned.select("group", "previous", F.posexplode_outer("point"))
        .groupBy("group", "key")
        .agg(
            F.sum("value").alias("sum"),
            F.count_if(is_first_entry).alias("members"),
            F.count_if(is_first_entry & (F.col("group") != F.col("previous"))).alias(
                "newcomers"
            ),
        )
    )
    rows = sorted(sums.collect())
    cluster_sizes = Counter()
    means = defaultdict(dict)
    for row in rows:
        cluster_sizes[row.group] += row.members
    for row in rows:
        means[row.group][row.key] = row.sum / cluster_sizes[row.group]
    return _ClusterStats(dict(means), cluster_sizes, sum(row.newcomers for row in rows))


def _nearest_centroid(point: Column, centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` id."""

    def distance_with_id(centroid: Column, cluster_id: Column) -> Column:
        return F.struct(
            _squared_distance(point, centroid).alias("distance"),
            cluster_id.alias("cluster"),
        )

    return F.array_min(F.transform(_centroids_literal(centroids), distance_with_id))


def _squared_distance(point: Column, centroid: Column) -> Column:
    def subtract(_: Column, point_value: Column, centroid_value: Column) -> Column:
        return F.coalesce(point_value, F.lit(0.0)) - F.coalesce(
            centroid_value, F.lit(0.0)
        )

    differences = F.map_values(F.map_zip_with(point, centroid, subtract))
    return F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x * x)


def _centroids_literal(centroids: list[Point]) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<map<string, double>>")


def _best_of_restarts(groups: _ClusterStats, num_clusters: int) -> list[Point]:
    feature_names = sorted(set().union(*groups.means.values()))
    points = np.array(
        [
            [mean.get(name, 0.0) for name in feature_names]
            for mean in groups.means.values()
        ]
    )
    weights = np.array(
        [groups.members[cluster_id] for cluster_id in groups.means], float
    )
    rng = np.random.default_rng(0)
    results = [
        _run_lloyd_iterations(
            points, weights, _init_kmeans_plus_plus(points, weights, num_clusters, rng)
        )
        for _ in range(RESTARTS)
    ]
    return [
        {name: value for name, value in zip(feature_names, centroid) if value}
        for centroid in min(results)[1]
    ]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed centroids with k-means++ (Arthur and Vassilvitskii, 2007), favouring distant points."""
    indices, sampling_weights = [], weights
    while len(indices) < num_clusters and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm on weighted points and return the cost and the centroids."""
    cost = np.inf
    for _ in range(MAX_PASSES):
        distances = _squared_distances(points, centroids)
        previous_cost = cost
        cost = float(weights @ distances.min(axis=1))
        if cost >= previous_cost:
            break
        labels = distances.argmin(axis=1)
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return cost, centroids.tolist()


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    differences = points[:, None, :] - centroids
    return np.einsum("ijk,ijk->ij", differences, differences)
