"""Naive NumPy reference implementations used to verify the library's clustering algorithms."""

from collections import Counter
from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np
import pandas as pd

from tests.support import run_reference_query
from tillwise.clustering.scaling import CLUSTERING_FEATURES, SKEWED_FEATURES


def yeo_johnson(values: np.ndarray, exponent: float) -> np.ndarray:
    powers = np.where(values >= 0, exponent, 2 - exponent)
    return np.sign(values) * np.expm1(powers * np.log1p(np.abs(values))) / powers


def log_likelihood(values: np.ndarray, exponent: float) -> float:
    jacobian = (np.sign(values) * np.log1p(np.abs(values))).sum()
    return (exponent - 1) * jacobian - len(values) / 2 * np.log(
        yeo_johnson(values, exponent).var()
    )


def find_best_exponent(
    values: np.ndarray, low: float = -5.0, high: float = 5.0
) -> float:
    while high - low > 1e-7:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        if log_likelihood(values, left) < log_likelihood(values, right):
            low = left
        else:
            high = right
    return low


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points - other, axis=1) for other in others]).T


def nearest_centre_indices(points: np.ndarray, centres) -> np.ndarray:
    return pairwise_distances(points, np.array(centres)).argmin(axis=1)


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centres and the iteration count."""
    for iteration in range(1, 301):
        labels = nearest_centre_indices(points, centres)
        new_centres = centres.copy()
        new_centres[np.unique(labels)] = means(points, labels)
        shift = np.square(new_centres - centres).sum()
        centres = new_centres
        if shift <= 1e-4:
            return centres, iteration
    return centres, 300


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for index, (point, cluster_id) in enumerate(zip(points, cluster_ids, strict=True)):
        sums = np.bincount(cluster_ids, np.linalg.norm(points - point, axis=1))
        if sizes[cluster_id] > 1:
            a = sums[cluster_id] / (sizes[cluster_id] - 1)
            b = np.delete(sums / sizes, cluster_id).min()
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centres = means(points, labels)
    dispersions = [
        np.linalg.norm(points[labels == label] - centre, axis=1).mean()
        for label, centre in zip(np.unique(labels), centres, strict=True)
    ]
    centre_distances = pairwise_distances(centres, centres) + np.diag(
        [np.inf] * len(centres)
    )
    return (
        (np.add.outer(dispersions, dispersions) / centre_distances).max(axis=1).mean()
    )


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    n = len(points)
    k = len(set(labels))
    within_ss = inertia(points, labels)
    return ((n * points.var(axis=0).sum() - within_ss) / (k - 1)) / (
        within_ss / (n - k)
    )


def adjusted_rand(labels_a, labels_b) -> float:
    def count_pairs(labels) -> int:
        return sum(comb(size, 2) for size in Counter(labels).values())

    expected = count_pairs(labels_a) * count_pairs(labels_b) / comb(len(labels_a), 2)
    observed = count_pairs(zip(labels_a, labels_b, strict=True))
    return (observed - expected) / (
        (count_pairs(labels_a) + count_pairs(labels_b)) / 2 - expected
    )


def merge_history(
    points: np.ndarray, linkage: str = "ward"
) -> list[tuple[int, int, float, int]]:
    """Return the agglomerative merges, computing linkage distances directly from cluster members.

    Each cluster is identified by the index of its first point.
    """

    def linkage_distance(a: np.ndarray, b: np.ndarray) -> float:
        if linkage == "ward":
            weight = np.sqrt(2 * len(a) * len(b) / (len(a) + len(b)))
            return weight * np.linalg.norm(a.mean(axis=0) - b.mean(axis=0))
        return {"single": np.min, "complete": np.max, "average": np.mean}[linkage](
            pairwise_distances(a, b)
        )

    clusters = {index: point[None] for index, point in enumerate(points)}
    distances = {
        (a, b): linkage_distance(clusters[a], clusters[b])
        for a in clusters
        for b in clusters
        if a < b
    }
    history = []
    while distances:
        a, b = min(distances, key=lambda pair: (distances[pair], pair))
        clusters[a] = np.vstack([clusters[a], clusters.pop(b)])
        history.append((a, b, distances[a, b], len(clusters[a])))
        distances = {
            (c, d): (
                linkage_distance(clusters[c], clusters[d]) if a in (c, d) else distance
            )
            for (c, d), distance in distances.items()
            if b not in (c, d)
        }
    return history


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """Raw customer features and their scaled feature vectors, ordered by customer id."""

    features: pd.DataFrame
    exponents: dict[str, float]
    points: np.ndarray


@cache
def fitted_space(data_dir: str) -> FeatureSpace:
    features = (
        run_reference_query("customer_features", data_dir)
        .sort_by("customer_id")
        .to_pandas()
    )
    columns = features[list(CLUSTERING_FEATURES)].astype(float)
    exponents = {
        name: find_best_exponent(columns[name].to_numpy()) for name in SKEWED_FEATURES
    }
    for name, exponent in exponents.items():
        columns[name] = yeo_johnson(columns[name].to_numpy(), exponent)
    return FeatureSpace(
        features,
        exponents,
        ((columns - columns.mean()) / columns.std(ddof=0)).to_numpy(),
    )


@cache
def lowest_inertia(space: FeatureSpace, k: int) -> float:
    """Return the lowest inertia across 30 randomly initialised k-means runs."""
    rng = np.random.default_rng(k)
    points = space.points
    fits = (
        run_lloyd(points, rng.choice(points, k, replace=False))[0] for _ in range(30)
    )
    return min(
        inertia(points, nearest_centre_indices(points, centres)) for centres in fits
    )


def stability(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean adjusted Rand index against best-of-ten refits on ten 80% subsamples."""
    rng = np.random.default_rng(0)
    k = len(set(labels))
    scores = []
    for _ in range(10):
        sample_indices = rng.permutation(len(points))[: len(points) * 4 // 5]
        sample = points[sample_indices]
        refits = (
            nearest_centre_indices(
                sample, run_lloyd(sample, rng.choice(sample, k, replace=False))[0]
            )
            for _ in range(10)
        )
        best_labels = min(refits, key=lambda refit: inertia(sample, refit))
        scores.append(adjusted_rand(labels[sample_indices], best_labels))
    return np.mean(scores)


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two principal axes and their explained variance ratios.

    Each axis is oriented so that its largest-magnitude loading is positive.
    """
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    return (
        axes[:2] * np.array(signs)[:, None],
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )
