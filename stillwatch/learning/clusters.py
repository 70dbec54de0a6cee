"""Unsupervised clustering of detected regions by size and aspect ratio.

Runs k-means over the distinct box sizes, weighted by frequency, which is equivalent to clustering
all boxes. Several initializations are seeded and updated together, with one aggregation over all
sizes per step, so only centroids are collected to the driver. MLlib's k-means is unsuitable here:
it ignores weights during initialization, and so wastes clusters on rare outliers.
"""

import json
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.runtime import materialize, materialize_with_metrics

Centroids = list[list[float]]

_NUM_INITS = 16
_TRIAL_STEPS = 4
_MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 0.005


def cluster_box_sizes(boxes: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Group boxes into ``num_clusters`` clusters by the logarithms of their ``w`` and ``h``.

    Adds ``cluster``, numbered by ascending centroid width, ``centre_ln_w`` and ``centre_ln_h``.
    Returns fewer clusters only if there are fewer distinct sizes.

    Raises:
        RuntimeError: If the centroids do not converge.
    """
    boxes = materialize(boxes)
    sizes, metrics = materialize_with_metrics(
        boxes.groupBy("w", "h").agg(F.count("*").alias("weight")), sizes=F.count("*")
    )
    centroids = (
        _fit_centroids(sizes, min(num_clusters, metrics["sizes"]))
        if metrics["sizes"]
        else []
    )
    assigned = boxes.withColumn(
        "_nearest", _nearest(_centroids_literal([centroids])[0])
    )
    return assigned.select(*boxes.columns, "_nearest.*").drop("distance")


def _fit_centroids(sizes: DataFrame, num_clusters: int) -> Centroids:
    centroid_sets = _seed(sizes, num_clusters)
    for _ in range(_TRIAL_STEPS):
        costs, centroid_sets = zip(*_update_centroids(sizes, centroid_sets))
    _, centroids = min(zip(costs, centroid_sets))
    for _ in range(_MAX_STEPS):
        centroids = sorted(centroids)
        ((_, updated),) = _update_centroids(sizes, [centroids])
        if np.abs(np.subtract(updated, centroids)).max() <= _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = updated
    raise RuntimeError(f"the centres have not settled after {_MAX_STEPS} steps")


def _seed(sizes: DataFrame, num_clusters: int) -> list[Centroids]:
    """Initialize each centroid set with k-means++, sampling by weight times squared distance.

    Each size gets a deterministic exponential variate with that rate, and the smallest is chosen.
    """
    centroid_sets = [[] for _ in range(_NUM_INITS)]
    rate = F.col("weight") * F.coalesce(F.col("nearest.distance") ** 2, F.lit(1))
    for draw in range(num_clusters):
        uniform = (
            F.pmod(F.xxhash64("w", "h", "start", F.lit(draw)), F.lit(2**52)) + 1
        ) / 2**52
        sampled_point = F.min_by(
            F.array(*_log_dimensions()), F.try_divide(-F.ln(uniform), rate)
        )
        for init_id, point in (
            _assign_clusters(sizes, centroid_sets)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        ):
            centroid_sets[init_id].append(point)
    return centroid_sets


def _update_centroids(
    sizes: DataFrame, centroid_sets: list[Centroids]
) -> list[tuple[float, Centroids]]:
    """Run one k-means step, returning each set's sum of squared distances and updated centroids.

    The centroid of an empty cluster moves to the size farthest from its nearest centroid.
    """
    weight = F.col("weight")
    stats_by_init = defaultdict(dict)
    grouped = _assign_clusters(sizes, centroid_sets).groupBy("start", "nearest.cluster")
    for row in grouped.agg(
        F.array(
            *(F.sum(weight * axis) / F.sum(weight) for axis in _log_dimensions())
        ).alias("mean"),
        F.sum(weight * F.col("nearest.distance") ** 2).alias("cost"),
        F.max(F.array("nearest.distance", *_log_dimensions())).alias("worst"),
    ).collect():
        stats_by_init[row.start][row.cluster] = row

    results = []
    for init_id, stats in sorted(stats_by_init.items()):
        _, *farthest = max(row.worst for row in stats.values())
        centroids = [
            stats[i].mean if i in stats else farthest
            for i in range(len(centroid_sets[init_id]))
        ]
        results.append((sum(row.cost for row in stats.values()), centroids))
    return results


def _assign_clusters(sizes: DataFrame, centroid_sets: list[Centroids]) -> DataFrame:
    """Return one row per size and initialization (``start``), with its ``nearest`` centroid."""
    exploded = sizes.select(
        "*", F.posexplode(_centroids_literal(centroid_sets)).alias("start", "centres")
    )
    return exploded.withColumn("nearest", _nearest(F.col("centres")))


def _nearest(centroids: Column) -> Column:
    ln_w, ln_h = _log_dimensions()
    candidates = F.transform(
        centroids,
        lambda centroid, index: F.struct(
            F.hypot(ln_w - centroid[0], ln_h - centroid[1]).alias("distance"),
            index.alias("cluster"),
            centroid[0].alias("centre_ln_w"),
            centroid[1].alias("centre_ln_h"),
        ),
    )
    return F.array_min(candidates)


def _log_dimensions() -> tuple[Column, Column]:
    return F.ln("w"), F.ln("h")


def _centroids_literal(centroid_sets: list[Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(centroid_sets)), "array<array<array<double>>>")
