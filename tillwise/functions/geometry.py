"""NumPy distance and k-means kernels that tasks apply to blocks of shape (points, features)."""

from collections.abc import Iterator

import numpy as np

# Matrix products are computed in tiles of this many doubles so that they fit in the CPU cache.
_TILE_CELLS = 1 << 16
_TILE_POINTS = 512

# With at least this many centres, scores are contiguous per point; with fewer, per centre.
_MANY_CENTRES = 64

_EXCLUDED_CENTRE_SCORE = -1e300


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the (points, others) matrix of squared Euclidean distances in one matrix product."""
    left, right = _distance_factors(points, others)
    sq_dists = left @ right.T
    return np.abs(sq_dists, out=sq_dists)


def distance_sums(
    points: np.ndarray, others: np.ndarray, is_member: np.ndarray
) -> np.ndarray:
    """Sum each point's distances to ``others`` by group, one group per column of ``is_member``.

    Rows of ``others`` with identical memberships are pre-aggregated, so extra groups are cheap.
    """
    order = np.lexsort(np.packbits(is_member, axis=1).T)
    left, right = _distance_factors(points, others[order])
    sums = np.zeros((len(points), is_member.shape[1]))
    for tile in _chunk_slices(len(others), _TILE_POINTS):
        memberships = is_member[order[tile]]
        offsets = np.flatnonzero(
            np.append(True, (memberships[1:] != memberships[:-1]).any(axis=1))
        )
        weights = memberships[offsets].astype(float)
        for point_slice, sq_dists in _tiled_matmul(left, right[tile]):
            distances = np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists)
            sums[point_slice] += np.add.reduceat(distances, offsets, axis=1) @ weights
    return sums


def two_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's two nearest centres.

    Both arrays have two rows. Ties go to the lowest index; a missing centre has infinite distance.
    """
    indices = np.zeros((2, len(points)), dtype=int)
    best_sq_dists = np.full((2, len(points)), np.inf)
    for index, centre in enumerate(centres):
        sq_dists = _squared_norms(points - centre)
        is_first, is_second = sq_dists < best_sq_dists
        for top_two, candidate in ((indices, index), (best_sq_dists, sq_dists)):
            top_two[1] = np.where(
                is_first, top_two[0], np.where(is_second, candidate, top_two[1])
            )
            top_two[0] = np.where(is_first, candidate, top_two[0])
    return indices, np.sqrt(best_sq_dists)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre index for one or more runs; the lowest index wins ties."""
    run_centres = centres.reshape(-1, *centres.shape[-2:])
    k = run_centres.shape[1]
    augmented = _with_ones(points)
    indices = np.empty((len(run_centres), len(points)), dtype=int)
    if k < _MANY_CENTRES:
        for run_slice, point_slice, scores in _closeness_tiles(augmented, run_centres):
            indices[run_slice, point_slice] = k - _reverse_argmax(scores)
    else:
        for labels, weights in zip(
            indices, _closeness_weights(run_centres), strict=True
        ):
            for point_slice, scores in _tiled_matmul(augmented.T, weights):
                scores.argmax(axis=1, out=labels[point_slice])
    return indices.reshape(*centres.shape[:-2], len(points))


def min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to the centre chosen by :func:`nearest_centres`."""
    run_centres = centres.reshape(-1, *centres.shape[-2:])
    sq_dists = np.empty((len(run_centres), len(points)))
    for run_slice, point_slice, scores in _closeness_tiles(
        _with_ones(points), run_centres
    ):
        sq_dists[run_slice, point_slice] = scores.max(axis=0)
    sq_dists *= -2
    sq_dists += _squared_norms(points)
    return sq_dists.reshape(*centres.shape[:-2], len(points))


def sufficient_statistics(points: np.ndarray) -> np.ndarray:
    """Return one column of k-means statistics per point: its features, 1 and its squared norm."""
    return np.vstack([_with_ones(points), _squared_norms(points)])


def cluster_sums(stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Assign points to clusters for multiple k-means runs and sum the statistics per cluster.

    ``stats`` holds the points' :func:`sufficient_statistics`, and ``centres`` has shape
    (runs, k, features). The result has shape (runs, k, statistics).
    """
    num_runs, k, _ = centres.shape
    sums = np.zeros((num_runs, k, len(stats)))
    if k < _MANY_CENTRES:
        for run_slice, point_slice, scores in _closeness_tiles(stats[:-1], centres):
            scores[:] = _reverse_argmax(scores) == _descending_indices(k)
            totals = scores.reshape(-1, scores.shape[-1]) @ stats[:, point_slice].T
            sums[run_slice] += totals.reshape(k, -1, len(stats)).swapaxes(0, 1)
    else:
        for totals, labels in zip(
            sums, nearest_centres(stats[:-2].T, centres), strict=True
        ):
            totals.T[:] = [np.bincount(labels, stat, k) for stat in stats]
    return sums


def cluster_means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute updated centres from :func:`cluster_sums`. Empty clusters keep their centre."""
    sizes = sums[..., -2:-1]
    return np.where(sizes > 0, sums[..., :-2] / np.maximum(sizes, 1), centres)


def _closeness_tiles(
    augmented: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield (run slice, point slice, scores) tiles, where nearer centres score higher.

    Scores have shape (k, runs, points) and share a buffer, so each tile overwrites the last.
    """
    num_runs, k, _ = centres.shape
    tile_runs = min(max(_TILE_CELLS // (k * _TILE_POINTS), 1), num_runs)
    tile_points = max(_TILE_CELLS // (k * tile_runs), _TILE_POINTS // 4)
    buffer = np.empty(k * tile_runs * tile_points)
    all_weights = _closeness_weights(centres)
    for run_slice in _chunk_slices(num_runs, tile_runs):
        weights = all_weights[run_slice].swapaxes(0, 1).reshape(-1, len(augmented))
        for point_slice in _chunk_slices(augmented.shape[1], tile_points):
            scores = _matmul_into(weights, augmented[:, point_slice], buffer)
            yield run_slice, point_slice, scores.reshape(k, -1, scores.shape[1])


def _closeness_weights(centres: np.ndarray) -> np.ndarray:
    """Return each centre's linear weights and bias for scoring a point.

    A matrix product can round identical rows differently, so duplicates of an earlier centre in
    the same run are excluded here rather than left to tie-breaking.
    """
    biases = np.square(centres).sum(axis=-1) / -2
    fingerprints = (centres * np.sin(np.arange(1, centres.shape[-1] + 1))).sum(axis=-1)
    run_indices = np.arange(len(centres))[:, None]
    order = fingerprints.argsort(kind="stable")
    sorted_centres = centres[run_indices, order]
    dup_runs, dup_positions = np.nonzero(
        (sorted_centres[:, 1:] == sorted_centres[:, :-1]).all(axis=-1)
    )
    biases[dup_runs, order[dup_runs, dup_positions + 1]] = _EXCLUDED_CENTRE_SCORE
    return np.dstack([centres, biases])


def _reverse_argmax(scores: np.ndarray) -> np.ndarray:
    """Return k minus the index of the highest score. ``argmax`` is much slower along axis 0."""
    is_best = scores == scores.max(axis=0)
    return (is_best.view(np.uint8) * _descending_indices(len(scores))).max(axis=0)


def _descending_indices(k: int) -> np.ndarray:
    return np.arange(k, 0, -1, dtype=np.uint8)[:, None, None]


def _tiled_matmul(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``left @ right.T`` in row tiles. Tiles share a buffer, so each overwrites the last."""
    tile_rows = max(_TILE_CELLS // len(right), 1)
    buffer = np.empty(tile_rows * len(right))
    right_t = right.T.copy()
    return (
        (row_slice, _matmul_into(left[row_slice], right_t, buffer))
        for row_slice in _chunk_slices(len(left), tile_rows)
    )


def _matmul_into(left: np.ndarray, right: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    return np.matmul(
        left, right, out=buffer[: len(left) * right.shape[1]].reshape(len(left), -1)
    )


def _chunk_slices(count: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def _distance_factors(
    points: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left = np.column_stack([points, _squared_norms(points), np.ones(len(points))])
    return left, np.column_stack(
        [-2 * others, np.ones(len(others)), _squared_norms(others)]
    )


def _with_ones(points: np.ndarray) -> np.ndarray:
    """Transpose the points and append a row of ones, the fastest layout for matrix products."""
    augmented = np.ones((points.shape[1] + 1, len(points)))
    augmented[:-1] = points.T
    return augmented


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points).sum(axis=1)
