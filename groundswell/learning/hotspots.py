"""Weighted k-means on the sphere.

Lloyd's iterations run over all points in Spark. The result is sensitive to initialisation, so this
uses k-means|| (Bahmani et al., "Scalable K-Means++", 2012): a few passes over all points sample
candidates in proportion to their cost, and the initial centroids are chosen from those. MLlib's
k-means is unsuitable because it ignores weights when sampling, does not constrain centroids to the
sphere, and allows empty clusters.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundswell.functions.geo import EARTH_RADIUS_KM, to_cartesian
from groundswell.storage import materialize

SAMPLING_PASSES = 5
SAMPLES_PER_CLUSTER = 3
SEEDING_RUNS = 4
SEEDING_CANDIDATES = 8
SEEDING_ITERATIONS = 50
CONVERGENCE_TOLERANCE_KM = 5.0

_AXES = ("x", "y", "z")


def cluster_positions(
    df: DataFrame, weight_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Cluster rows by `lat` and `lon`, adding `hotspot_no`, `centre_lat` and `centre_lon`.

    Clusters are never empty, so there are fewer than `k` if there are fewer distinct positions.
    """
    coords = (F.round(axis, 6) for axis in to_cartesian(F.struct("lat", "lon")))
    points = materialize(
        df.withColumns({**dict(zip(_AXES, coords)), "weight": F.col(weight_col)})
    )
    candidates, weights = _candidates(points, k, seed)
    centroids = np.zeros((1, 3))
    if len(candidates):
        centroids = _run_kmeans(
            points,
            _select_initial_centroids(
                candidates, weights, min(k, len(candidates)), seed
            ),
        )
    x, y, z = centroids.T
    lat = np.degrees(np.arctan2(z, np.hypot(x, y)))
    lon = np.degrees(np.arctan2(y, x))
    return points.withColumn(
        "hotspot_no", _nearest_centroid(centroids)["index"] + 1
    ).select(
        *df.columns,
        "hotspot_no",
        F.element_at(F.lit(lat.tolist()), F.col("hotspot_no")).alias("centre_lat"),
        F.element_at(F.lit(lon.tolist()), F.col("hotspot_no")).alias("centre_lon"),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the `squared` distance to the nearest centroid and its `index`."""
    centroid_array = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )

    def to_distance_struct(centroid: Column, index: Column) -> Column:
        sq_distance = sum(
            (F.col(axis) - centroid[i]) ** 2 for i, axis in enumerate(_AXES)
        )
        return F.struct(sq_distance.alias("squared"), index.alias("index"))

    return F.array_min(F.transform(centroid_array, to_distance_struct))


def _weighted_mean() -> Column:
    return F.array(
        *(F.expr(f"sum({axis} * weight) / sum(weight)") for axis in _AXES)
    ).alias("mean")


def _candidates(points: DataFrame, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct candidate centroids, each with the total weight of its assigned points."""
    positions = materialize(points.groupBy(*_AXES).agg(F.sum("weight").alias("weight")))
    candidates = np.empty((0, len(_AXES)))
    for pass_index in range(SAMPLING_PASSES):
        cost = F.col("weight") * (
            _nearest_centroid(candidates)["squared"] if len(candidates) else 1
        )
        position_hash = F.xxhash64(*_AXES, F.lit([seed, pass_index]))
        uniform = (F.shiftrightunsigned(position_hash, 12) + 0.5) / 2**52
        eligible = positions.withColumn("cost", cost).filter("cost > 0")
        sampled = eligible.orderBy(-F.log(uniform) / F.col("cost")).limit(
            SAMPLES_PER_CLUSTER * k
        )
        candidates = np.vstack([candidates, *sampled.select(*_AXES).collect()])
    weights = sorted(
        positions.groupBy(_nearest_centroid(candidates)["index"])
        .sum("weight")
        .collect()
    )
    return candidates, np.array([weight for _, weight in weights], float)


def _run_kmeans(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Iterate until no cluster is empty and centroids move at most `CONVERGENCE_TOLERANCE_KM`."""
    while True:
        clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.index")
            .agg(
                _weighted_mean(),
                F.max(F.struct("nearest.squared", *_AXES)).alias("farthest"),
            )
            .collect()
        )
        new_centroids = centroids.copy()
        for index, mean, _ in clusters:
            new_centroids[index] = _project_to_surface(np.array(mean), centroids[index])
        if empty_clusters := set(range(len(centroids))) - {
            index for index, _, _ in clusters
        }:
            new_centroids[min(empty_clusters)] = max(
                cluster.farthest for cluster in clusters
            )[1:]
        elif (
            np.linalg.norm(new_centroids - centroids, axis=1).max()
            <= CONVERGENCE_TOLERANCE_KM
        ):
            return centroids
        centroids = new_centroids


def _project_to_surface(means: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(means, axis=-1, keepdims=True)
    return np.divide(
        means * EARTH_RADIUS_KM, norms, out=fallback.copy(), where=norms > 0
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, None, axis] - centroids[None, :, axis]) ** 2 for axis in range(3)
    )


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    seedings = (
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(SEEDING_RUNS)
    )
    refined = [_refine_centroids(points, weights, centroids) for centroids in seedings]
    return min(
        refined,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample points by cost and keep the one minimising it."""
    selected = []
    min_sq_distances = np.full(len(points), (2 * EARTH_RADIUS_KM) ** 2)
    for _ in range(k):
        cost = weights * min_sq_distances
        sampled = rng.choice(len(points), SEEDING_CANDIDATES, p=cost / cost.sum())
        new_sq_distances = np.minimum(
            min_sq_distances[:, None], _squared_distances(points, points[sampled])
        )
        best = (weights @ new_sq_distances).argmin()
        selected.append(sampled[best])
        min_sq_distances = new_sq_distances[:, best]
    return points[selected]


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(SEEDING_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = [
            np.bincount(assignments, axis * weights, len(centroids))
            for axis in points.T
        ]
        previous, centroids = centroids, _project_to_surface(
            np.column_stack(sums), centroids
        )
        if np.array_equal(previous, centroids):
            break
    return centroids
