"""Classify prescription episodes as acute or chronic use with k-means clustering (k=2)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from kinrisk.models.sums import select_numeric_columns, total
from kinrisk.sources.scratch import materialize


def cluster_usage_patterns(episodes: DataFrame) -> DataFrame:
    """Add ``learned_class`` by clustering episodes on log ``n_days`` and log ``n_fills``.

    Identical episodes are aggregated into one weighted point. Lloyd's algorithm starts from the best
    split by length alone, so it is deterministic and at least as good as any fixed cutoff. The
    cluster with more days and fills is labeled 'chronic'. ``episodes`` is read twice.
    """
    log_days = log("n_days")
    log_fills = log("n_fills")
    episode_counts = materialize(episodes.groupBy("n_days", "n_fills").count())
    points = select_numeric_columns(episode_counts, [col("count"), log_days, log_fills])
    means = _find_best_split(points, axis=0)
    if means is None:
        means = _find_best_split(points, axis=1)
    if means is None:
        return episodes.withColumn("learned_class", lit("acute"))
    # Every reassignment lowers the within-cluster sum of squares, so the loop terminates.
    while True:
        previous_means = means
        means = _compute_centroids(total(points, partial(_compute_cluster_sums, means)))
        if np.allclose(means, previous_means, rtol=0, atol=1e-12):
            break

    normal, threshold = _compute_decision_boundary(means[np.argsort(means.sum(axis=1))])
    is_chronic = log_days * float(normal[0]) + log_fills * float(normal[1]) > float(
        threshold
    )
    return episodes.withColumn(
        "learned_class", when(is_chronic, "chronic").otherwise("acute")
    )


def _find_best_split(points: DataFrame, axis: int) -> np.ndarray | None:
    """Return the centroids of the best split along ``axis``, or ``None`` if it is constant.

    Collects one row per distinct value. Episode length is bounded by the days in the calendar.
    """
    weight, *coordinates = map(col, points.columns)
    sums = points.groupBy(coordinates[axis]).agg(
        F.sum(weight), *(F.sum(weight * coordinate) for coordinate in coordinates)
    )
    sorted_sums = np.array(sorted(sums.collect()))
    if len(sorted_sums) < 2:
        return None
    cumulative_sums = sorted_sums[:, 1:].cumsum(axis=0)
    splits = np.stack(
        [cumulative_sums[:-1], cumulative_sums[-1] - cumulative_sums[:-1]], axis=1
    )
    split_scores = ((splits[:, :, 1:] ** 2).sum(axis=2) / splits[:, :, 0]).sum(axis=1)
    return _compute_centroids(splits[split_scores.argmax()])


def _compute_centroids(sums: np.ndarray) -> np.ndarray:
    cluster_sums = sums.reshape(2, 3)
    return cluster_sums[:, 1:] / cluster_sums[:, :1]


def _compute_decision_boundary(means: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the normal vector and threshold of the boundary between two centroids.

    A point is closer to the second centroid if ``point @ normal > threshold``.
    """
    normal = means[1] - means[0]
    return normal, normal @ means.mean(axis=0)


def _compute_cluster_sums(means: np.ndarray, points: np.ndarray) -> np.ndarray:
    weight, coordinates = points[:, :1], points[:, 1:]
    normal, threshold = _compute_decision_boundary(means)
    in_second_cluster = coordinates @ normal > threshold
    weighted = np.hstack([weight, weight * coordinates])
    return np.concatenate(
        [
            weighted[~in_second_cluster].sum(axis=0),
            weighted[in_second_cluster].sum(axis=0),
        ]
    )
