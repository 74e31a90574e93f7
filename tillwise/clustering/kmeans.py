"""Batched k-means, where multiple runs share each pass over the data.

Choosing k takes ten initialisations per candidate k, on the full dataset and on ten subsamples:
hundreds of runs. Fitted separately, each would need its own series of Spark jobs. Here one job
per Lloyd iteration updates all runs, and each run is removed from the batch once it converges.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count, groupby
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, lit

from tillwise.clustering.partitions import Clustering
from tillwise.clustering.points import PackedPoints
from tillwise.clustering.scaling import Matrix
from tillwise.clustering.seeding import init_centres
from tillwise.defaults import KMEANS_STARTS, SEED
from tillwise.functions.geometry import (
    cluster_sums,
    cluster_means,
    sufficient_statistics,
)
from tillwise.functions.numeric import distance_to

_log = logging.getLogger(__name__)

# A run has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4
MAX_STEPS = 300

# With hundreds of micro-clusters, assignments keep changing long after inertia has plateaued, so
# treat them as converged when an iteration would reduce inertia by less than this fraction.
MICRO_CLUSTER_TOLERANCE = 1e-3

# Inertia below this fraction of the points' squared norms is rounding error: they are identical.
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres, with each cluster's size, mean and inertia (sum of squared distances)."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray
    steps: int = 0

    @property
    def customer_count(self) -> int:
        return int(self.sizes.sum())

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    @property
    def squared_moves(self) -> np.ndarray:
        return np.square(self.means - self.centres).sum(axis=1)

    @property
    def has_converged(self) -> bool:
        return self.squared_moves.sum() <= TOLERANCE

    @property
    def partition(self) -> Clustering:
        return Clustering(self.centres, np.arange(len(self.centres)))

    def could_fill(self, min_non_empty: int) -> bool:
        """Return whether too few clusters are non-empty while some could still be split."""
        return (
            np.count_nonzero(self.sizes) < min(min_non_empty, len(self.sizes))
            and self.inertia > 0
        )


def fit_kmeans(
    matrix: Matrix,
    k_values: Sequence[int],
    n_starts: int = KMEANS_STARTS,
    seed: int = SEED,
) -> dict[int, KMeansFit]:
    """Fit k-means on all customers and return the best of ``n_starts`` runs for each k."""
    fits = fit_kmeans_on_subsets(matrix, k_values, [lit(True)], n_starts, seed)
    return {k: fits[k][0] for k in k_values}


def fit_kmeans_on_subsets(
    matrix: Matrix,
    k_values: Sequence[int],
    subset_filters: Sequence[Column],
    n_starts: int = KMEANS_STARTS,
    seed: int = SEED,
) -> dict[int, list[KMeansFit]]:
    """Fit each filtered subset independently and return the best fit per k and subset."""
    if n_starts < 1 or min(k_values) < 1:
        raise ValueError("k and the number of starts must be at least 1")
    with _KMeansPasses(matrix, subset_filters) as passes:
        best_fits = _fit_best_runs(passes, passes.starts(k_values, n_starts, seed))
    return {
        k: [best_fits[k, subset] for subset in range(len(subset_filters))]
        for k in k_values
    }


def refine_centres(matrix: Matrix, centres: np.ndarray) -> KMeansFit:
    """Run Lloyd's algorithm from ``centres``, keeping their order; empty clusters don't move."""
    with _KMeansPasses(matrix, [lit(True)]) as passes:
        for step in count(1):
            fit = passes.assign_one(centres)
            centres = fit.means
            if fit.has_converged or step == MAX_STEPS:
                return _validate_fit(replace(passes.assign_one(centres), steps=step))


def fit_micro_clusters(
    matrix: Matrix, n_clusters: int, min_non_empty: int, seed: int = SEED
) -> KMeansFit:
    """Summarise the customers as micro-clusters using a single k-means run."""
    with _KMeansPasses(matrix, [lit(True)]) as passes:
        centres = passes.starts([n_clusters], 1, seed)[0].centres
        for step in count(1):
            fit = passes.assign_one(centres)
            has_plateaued = (
                fit.sizes @ fit.squared_moves <= MICRO_CLUSTER_TOLERANCE * fit.inertia
            )
            if step < MAX_STEPS and fit.could_fill(min_non_empty):
                centres = passes.reseeded(fit)
            elif step < MAX_STEPS and not (has_plateaued or fit.has_converged):
                centres = fit.means
            else:
                return _validate_fit(replace(fit, steps=step))


@dataclass(frozen=True)
class _Run:
    """State of one run: next centres, previous fit and number of consecutive improvements."""

    centres: np.ndarray
    subset: int = 0
    previous: KMeansFit | None = None
    streak: int = 0

    @property
    def problem(self) -> tuple[int, int]:
        return len(self.centres), self.subset

    def after(self, fit: KMeansFit) -> "_Run":
        """Take a Lloyd step with Nesterov momentum, halving the passes when convergence is slow."""
        velocity = fit.means - (self.previous or fit).means
        centres = fit.means + velocity * self.streak / (self.streak + 2)
        return _Run(centres, self.subset, fit, self.streak + 1)


class _KMeansPasses:
    """Runs the distributed k-means passes over a matrix or subsets of its rows.

    Rows are cached inside a ``with`` block; partitions on a lost executor are recomputed.
    """

    def __init__(self, matrix: Matrix, subset_filters: Sequence[Column]):
        self.matrix = matrix
        self.subsets = subset_filters
        flags = (
            condition.alias(f"in_subset_{i}")
            for i, condition in enumerate(subset_filters)
        )
        flagged_df = matrix.rows.select(*matrix.features, *flags, "customer_id")
        self.points = PackedPoints.of(flagged_df, len(matrix.features))

    def __enter__(self) -> Self:
        self.points.persist()
        return self

    def __exit__(self, *_) -> None:
        self.points.unpersist()

    def starts(self, k_values: Sequence[int], n_starts: int, seed: int) -> list[_Run]:
        seeds = init_centres(self.points, self.points.width, k_values, n_starts, seed)
        return [
            _Run(centres, subset)
            for k, subset in sorted(seeds)
            for centres in seeds[k, subset]
        ]

    def assign(self, runs: Sequence[_Run]) -> list[KMeansFit]:
        """Assign the customers in every run's subset to their nearest centres in a single pass."""
        end_offsets = np.cumsum([len(run.centres) for run in runs]).tolist()
        shape = end_offsets[-1], self.points.width + 2
        groups_by_subset, offset = defaultdict(list), 0
        for (k, subset), run_group in groupby(runs, key=lambda run: run.problem):
            centres = np.array([run.centres for run in run_group])
            groups_by_subset[subset].append(
                (slice(offset, offset := offset + k * len(centres)), centres)
            )

        def compute_partial_sums(
            points: np.ndarray, in_subset: np.ndarray
        ) -> np.ndarray:
            sums = np.empty(shape)
            stats = sufficient_statistics(points)
            for subset, groups in groups_by_subset.items():
                subset_stats = stats.compress(in_subset[subset], axis=1)
                for row_slice, centres in groups:
                    sums[row_slice] = cluster_sums(subset_stats, centres).reshape(
                        -1, shape[1]
                    )
            return sums

        run_sums = np.split(
            self.points.sum(compute_partial_sums, shape), end_offsets[:-1]
        )
        return [
            _build_fit_from_sums(run.centres, sums)
            for run, sums in zip(runs, run_sums, strict=True)
        ]

    def assign_one(self, centres: np.ndarray) -> KMeansFit:
        return self.assign([_Run(centres)])[0]

    def reseeded(self, fit: KMeansFit, subset: int = 0) -> np.ndarray:
        """Return the next centres, reseeding the first empty cluster at the farthest point."""
        features = self.matrix.features
        distances = array(
            *(distance_to(features, mean) for mean in fit.means[fit.sizes > 0])
        )
        subset_df = self.matrix.rows.where(self.subsets[subset])
        sorted_df = subset_df.orderBy(
            array_min(distances).desc(), "customer_id"
        ).select(*features)
        centres = fit.means.copy()
        centres[fit.sizes.argmin()] = sorted_df.first()
        return centres


def _fit_best_runs(
    passes: _KMeansPasses, runs: Sequence[_Run]
) -> dict[tuple[int, int], KMeansFit]:
    """Iterate all runs together and return the lowest-inertia final fit for each k and subset."""
    best_fits: dict[tuple[int, int], KMeansFit] = {}
    step = 0
    while runs:
        step += 1
        results = list(zip(runs, passes.assign(runs), strict=True))
        runs = []
        can_continue = step < MAX_STEPS
        for run, fit in results:
            if can_continue and run.previous and fit.inertia > run.previous.inertia:
                # Momentum overshot, so fall back to a standard Lloyd step.
                runs.append(_Run(run.previous.means, run.subset))
            elif can_continue and fit.could_fill(len(fit.centres)):
                runs.append(_Run(passes.reseeded(fit, run.subset), run.subset))
            elif can_continue and not fit.has_converged:
                runs.append(run.after(fit))
            elif run.problem not in best_fits or fit.inertia < best_fits[
                run.problem
            ].inertia * (1 - _FLOAT_TOLERANCE):
                best_fits[run.problem] = replace(fit, steps=step)
    return {key: _validate_fit(fit) for key, fit in best_fits.items()}


def _validate_fit(fit: KMeansFit) -> KMeansFit:
    if fit.steps == MAX_STEPS and not fit.has_converged:
        _log.warning(
            "k-means with k = %d has not converged in %d steps",
            len(fit.sizes),
            fit.steps,
        )
    return fit


def _build_fit_from_sums(centres: np.ndarray, sums: np.ndarray) -> KMeansFit:
    feature_sums = sums[:, :-2]
    sizes = sums[:, -2]
    squared_norms = sums[:, -1]
    inertias = squared_norms + (
        centres * (sizes[:, None] * centres - 2 * feature_sums)
    ).sum(axis=1)
    inertias[inertias <= _FLOAT_TOLERANCE * (sizes + squared_norms)] = 0.0
    return KMeansFit(
        centres, sizes.astype(np.int64), cluster_means(sums, centres), inertias
    )
