"""K-means with deterministic initialisation, so the same input always gives the same clusters."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, lit, struct

from emberline.errors import ConvergenceError
from emberline.operators.totals import running_totals

_Centroids = list[tuple[float, ...]]


def cluster_points(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    max_passes: int = 10_000,
) -> DataFrame:
    """Add a `cluster` column, numbered 1 to `k` by ascending mean of the first feature.

    The initial clusters are `k` equal-sized groups along that feature. No pass can increase the
    sum of squared distances, so the result is never worse than the initial split; MLlib's random
    initialisation has no such guarantee. Each pass collects only the `k` centroids to the driver.
    Raises `ConvergenceError` if they have not converged after `max_passes`.
    """
    weighted = points.withColumn("_one", lit(1))
    ranked, totals = running_totals(weighted, [features[0], key], ["_one"])
    if not totals["_one"]:
        return points.withColumn("cluster", lit(1))
    centroids = _compute_centroids(
        ranked, features, _initial_cluster(col("_one_before"), totals["_one"], k)
    )
    for _ in range(max_passes):
        new_centroids = _reseed_empty_clusters(
            points,
            features,
            _compute_centroids(
                points, features, _nearest_centroid(features, centroids)
            ),
            k,
        )
        converged = len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=1e-12
        )
        centroids = new_centroids
        if converged:
            return points.withColumn("cluster", _nearest_centroid(features, centroids))
    raise ConvergenceError(f"the clusters still move after {max_passes} passes")


def _initial_cluster(rank: Column, n_points: int, k: int) -> Column:
    """Return the initial cluster for a zero-based rank. Earlier clusters get any extra points."""
    size, remainder = divmod(n_points, k)
    starts = (cluster * size + min(cluster, remainder) for cluster in range(k))
    return sum((rank >= start).cast("int") for start in starts)


def _squared_distances(features: Sequence[str], centroids: _Centroids) -> Column:
    """Return an array of squared distances from a point to each centroid."""
    return array(
        *(
            sum(
                (col(feature) - coord) ** 2
                for feature, coord in zip(features, centroid)
            )
            for centroid in centroids
        )
    )


def _nearest_centroid(features: Sequence[str], centroids: _Centroids) -> Column:
    distances = _squared_distances(features, centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _compute_centroids(
    points: DataFrame, features: Sequence[str], cluster: Column
) -> _Centroids:
    averages = points.groupBy(cluster.alias("_group")).avg(*features).drop("_group")
    return sorted(map(tuple, averages.collect()))


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: _Centroids, k: int
) -> _Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < k:
        min_distance = array_min(_squared_distances(features, centroids))
        distance, *farthest = points.agg(
            F.max(struct(min_distance, *features))
        ).first()[0]
        if distance < 1e-18:
            break
        centroids = sorted([*centroids, tuple(farthest)])
    return centroids
