"""K-means centre initialisation over the full dataset using k-means|| (Bahmani et al., 2012).

In each pass, every start (an independent k-means run) samples k more candidates from its subset,
with probability proportional to the squared distance to its nearest existing candidate. This finds
distant clusters however small they are. The candidates are then weighted by the number of rows
nearest to them and reduced to k centres. All starts share each pass, and the random draws depend
only on the seed and the customer id.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tillwise.clustering.points import PackedPoints, unpack_batch, unpack_hashes
from tillwise.functions.geometry import (
    nearest_centres,
    min_squared_distances,
    squared_distances,
)

_SAMPLING_PASSES = 3

# Number of sampling keys a task generates at once, sized to fit in the CPU cache.
_SAMPLING_KEY_BATCH_SIZE = 1 << 15
_SCREENING_BATCH_SIZE = 1 << 13

# Safety margin for rounding error in the upper bound on a sampling rate.
_RATE_MARGIN = 1.001

# Exact ties occur during seeding. Rounding stops Spark's float summation order from breaking them.
_DECIMALS = 5
_SAME_POINT_TOLERANCE = 1e-8

# Larger than any sampling key, but finite so that it can be multiplied by a rate of 0.
_MAX_SAMPLING_KEY = 100 / _SAME_POINT_TOLERANCE


@dataclass(frozen=True)
class _SeedingState:
    """The subset index and current candidate centres of every start for one value of k."""

    k: int
    subsets: np.ndarray
    candidates: np.ndarray

    def contenders(
        self,
        reservoirs: np.ndarray,
        max_norm: float,
        hashes: np.ndarray,
        salts: np.ndarray,
    ) -> np.ndarray:
        """Return indices of all points :meth:`admit` could accept, plus a few false positives.

        ``max_norm`` bounds every point's norm and therefore its sampling rate, so most points are
        pruned by their salted hashes alone, before any distance is computed.
        """
        max_probs = _RATE_MARGIN * np.minimum(reservoirs[:, -1, 0], _MAX_SAMPLING_KEY)
        if self.candidates.size:
            max_probs *= np.square(
                max_norm + np.linalg.norm(self.candidates, axis=2).min(axis=1)
            )
        if not max_probs.max() < 1:
            return np.arange(len(hashes))
        is_eligible = np.zeros(len(hashes), bool)
        for salt, threshold in zip(
            salts, (max_probs * 2.0**53).astype(np.int64), strict=True
        ):
            is_eligible |= _salt_hashes(hashes, salt) <= threshold
        return np.flatnonzero(is_eligible)

    def admit(
        self,
        reservoirs: np.ndarray,
        points: np.ndarray,
        in_subset: np.ndarray,
        hashes: np.ndarray,
        salts: np.ndarray,
    ) -> None:
        """Update each start's reservoir of (sampling key, point) rows in place with a block.

        Weighted reservoir sampling keeps the points with the smallest exponential keys. A key is
        at least ``uniform / rate``, so it is computed only for points that could enter a reservoir.
        """
        uniform = _salt_hashes(hashes, salts[:, None]) * 2.0**-53
        if self.candidates.size:
            rates = min_squared_distances(points, self.candidates)
        else:
            rates = np.ones_like(uniform)
        max_keys = np.minimum(reservoirs[:, -1, :1], _MAX_SAMPLING_KEY)
        is_eligible = (
            in_subset[self.subsets]
            & (rates > _SAME_POINT_TOLERANCE)
            & (uniform <= rates * max_keys)
        )
        for start in np.flatnonzero(is_eligible.any(axis=1)):
            mask = is_eligible[start]
            keys = -np.log1p(-uniform[start, mask]) / rates[start, mask]
            merged = np.vstack(
                [reservoirs[start], np.column_stack([keys, points[mask]])]
            )
            reservoirs[start] = merged[
                merged[:, 0].argsort(kind="stable")[: reservoirs.shape[1]]
            ]


def init_centres(
    points: DataFrame | PackedPoints,
    num_features: int,
    ks: Sequence[int],
    starts: int,
    seed: int,
) -> dict[tuple[int, int], np.ndarray]:
    """Return ``starts`` sets of k initial centres for each (k, subset index) pair.

    If ``points`` is a DataFrame, its columns must be ``num_features`` features, one membership
    flag per subset and ``customer_id``, in that order.
    """
    packed = (
        PackedPoints.of(points, num_features)
        if isinstance(points, DataFrame)
        else points
    )
    subsets = np.repeat(np.arange(packed.subset_count), starts)
    rngs = {k: np.random.default_rng([seed % 2**64, k]) for k in ks}
    states = [
        _SeedingState(k, subsets, np.zeros((len(subsets), 0, num_features)))
        for k in rngs
    ]
    for _ in range(1 + _SAMPLING_PASSES):
        salts = [
            rng.integers(0, 2**64, len(subsets), np.uint64) | 1 for rng in rngs.values()
        ]
        states = _sample_candidates(packed.rows, num_features, states, salts)

    centres = {}
    for state, weights in zip(
        states, _compute_candidate_weights(packed, states), strict=True
    ):
        by_start = [
            _greedy_kmeans_plus_plus(*weighted_candidates, state.k, rngs[state.k])
            for weighted_candidates in zip(state.candidates, weights)
        ]
        by_subset = np.reshape(by_start, (-1, starts, state.k, num_features))
        centres |= {
            (state.k, subset): centre_sets
            for subset, centre_sets in enumerate(by_subset)
        }
    return centres


def _sample_candidates(
    packed_df: DataFrame,
    num_features: int,
    states: list[_SeedingState],
    salts: list[np.ndarray],
) -> list[_SeedingState]:
    """Run one sampling pass, adding one candidate per start on the first pass and k afterwards.

    Each start salts the customer hashes with its own odd number from ``salts``.
    """
    sample_sizes = [state.k if state.candidates.size else 1 for state in states]
    block_size = math.ceil(_SAMPLING_KEY_BATCH_SIZE / len(states[0].subsets))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_reservoirs = [
            np.full((len(state.subsets), size, 1 + num_features), np.inf)
            for state, size in zip(states, sample_sizes)
        ]
        for batch in filter(len, batches):
            (points, in_subset), hashes = unpack_batch(
                batch, num_features
            ), unpack_hashes(batch)
            norms = np.sqrt(np.einsum("ij,ij->i", points, points))
            for offset in range(0, len(points), _SCREENING_BATCH_SIZE):
                span = slice(offset, offset + _SCREENING_BATCH_SIZE)
                for state, reservoirs, state_salts in zip(
                    states, all_reservoirs, salts, strict=True
                ):
                    indices = offset + state.contenders(
                        reservoirs, norms[span].max(), hashes[span], state_salts
                    )
                    for block_offset in range(0, len(indices), block_size):
                        block = indices[block_offset : block_offset + block_size]
                        state.admit(
                            reservoirs,
                            points[block],
                            in_subset[:, block],
                            hashes[block],
                            state_salts,
                        )
        for state_index, reservoirs in enumerate(all_reservoirs):
            start, slot = np.nonzero(reservoirs[..., 0] < np.inf)
            entries = pa.array(list(reservoirs[start, slot]), pa.list_(pa.float64()))
            yield pa.record_batch(
                [np.full(len(start), state_index), start, entries],
                ["stack", "start", "entry"],
            )

    entries_df = packed_df.mapInArrow(
        sample_partition, "stack long, start long, entry array<double>"
    )
    rank = row_number().over(Window.partitionBy("stack", "start").orderBy("entry"))
    sampled = entries_df.withColumn("place", rank).where(
        col("place") <= lit(sample_sizes)[col("stack")]
    )
    sampled = sorted(sampled.collect())
    if not sampled and not states[0].candidates.size:
        raise ValueError("there are no customers to cluster")

    # Pad short samples with the start's first candidate; empty subsets use another start's point.
    samples = [
        np.zeros((len(state.subsets), size, num_features))
        for state, size in zip(states, sample_sizes)
    ]
    for state, sample in zip(states, samples, strict=True):
        sample[:] = (
            state.candidates[:, :1] if state.candidates.size else sampled[0].entry[1:]
        )
    for state_index, start, entry, rank in sampled:
        samples[state_index][start, rank - 1] = entry[1:]
    return [
        replace(
            state, candidates=np.hstack([state.candidates, sample.round(_DECIMALS)])
        )
        for state, sample in zip(states, samples, strict=True)
    ]


def _salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a pseudorandom integer below 2 ** 53 for each hash and salt."""
    mixed = hashes * salts
    mixed ^= mixed >> np.uint64(32)
    mixed *= salts
    mixed >>= np.uint64(11)
    return mixed.view(np.int64)


def _compute_candidate_weights(
    packed: PackedPoints, states: list[_SeedingState]
) -> list[np.ndarray]:
    """Count the rows nearest to each candidate within its start's subset."""
    shapes = [state.candidates.shape[:2] for state in states]

    def count_assignments(points: np.ndarray, in_subset: np.ndarray) -> np.ndarray:
        counts = []
        for state, (_, num_candidates) in zip(states, shapes, strict=True):
            for subset, is_member in enumerate(in_subset):
                subset_candidates = state.candidates[state.subsets == subset]
                assignments = nearest_centres(points[is_member], subset_candidates)
                counts += [
                    np.bincount(labels, minlength=num_candidates)
                    for labels in assignments
                ]
        return np.concatenate(counts)

    ends = np.cumsum([math.prod(shape) for shape in shapes]).tolist()
    totals = packed.sum(count_assignments, (ends[-1], 1))
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(totals, ends[:-1]), shapes, strict=True)
    ]


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted greedy k-means++, repeating the first centre if fewer than k points differ."""
    first_centre = (
        rng.choice(points, p=weights / weights.sum()) if weights.any() else points[0]
    )
    centres = np.tile(first_centre, (k, 1))
    min_sq_dists = np.square(points - first_centre).sum(axis=1)
    for index in range(1, k):
        if not weights @ min_sq_dists:
            break
        trials = rng.choice(
            points,
            size=2 + int(math.log(k)),
            p=weights * min_sq_dists / (weights @ min_sq_dists),
        )
        costs = np.minimum(squared_distances(trials, points), min_sq_dists) @ weights
        centres[index] = trials[costs.argmin()]
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - centres[index]).sum(axis=1)
        )
    return centres
