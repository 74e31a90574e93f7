"""A k-means pass must not reconvert the points, and its working set must fit in the CPU cache."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit

from tests import brute_force as brute
from tests.test_clustering import make_blobs, make_matrix, make_seeding_df
from tillwise.clustering.kmeans import _KMeansPasses
from tillwise.clustering.points import PackedPoints
from tillwise.functions import geometry


def test_packing_preserves_points_and_flags_in_fewer_rows(spark):
    points, _ = make_blobs(5003)
    packed = PackedPoints.of(make_seeding_df(spark, points, "customer_id % 3 = 0"), 2)
    totals = packed.sum(
        lambda block, flags: np.vstack([block.sum(axis=0), flags @ block]), (2, 2)
    )
    assert_allclose(totals, [points.sum(axis=0), points[::3].sum(axis=0)])
    assert packed.rows.count() < len(points) / 10


@pytest.mark.parametrize("k", [1, 4, 62, 63, 300])
def test_ties_are_assigned_to_first_centre(k):
    rng = np.random.default_rng(k)
    points = rng.normal(size=(2501, 10))
    centres = rng.normal(size=(3, k, 10))
    tied_centres = np.hstack([centres, centres[:, :1]])
    expected = np.array([brute.nearest_centre_indices(points, run) for run in centres])
    stats = geometry.sufficient_statistics(points)
    assert (geometry.nearest_centres(points, tied_centres) == expected).all()
    is_member = expected[:, None] == np.arange(k + 1)[:, None]
    assert_allclose(
        geometry.cluster_sums(stats, tied_centres), is_member @ stats.T, atol=1e-9
    )
    assert not geometry.cluster_sums(stats[:, :0], tied_centres).any()


def test_cluster_assignment_does_not_allocate_full_distance_matrix():
    points = np.random.default_rng(0).normal(size=(10_000, 10))
    tracemalloc.start()
    geometry.nearest_centres(points, points[:300])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * points.nbytes


def test_shared_points_stay_cached_until_last_fit_finishes(spark):
    matrix = make_matrix(spark, make_blobs(100)[0])
    with _KMeansPasses(matrix, [lit(True)]) as outer_fit:
        with _KMeansPasses(matrix, [lit(True)]):
            pass
        assert outer_fit.points.rows.storageLevel.useMemory
    assert not outer_fit.points.rows.storageLevel.useMemory
