"""Tests for the clustering operators on synthetic points, including degenerate cases."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pytest import approx

from tests import brute_force as brute
from tillwise.clustering.kmeans import fit_kmeans, refine_centres
from tillwise.clustering.matching import solve_max_assignment
from tillwise.clustering.model import Centroid, Model
from tillwise.clustering.power_transform import PowerFit, fit_exponents
from tillwise.clustering.quality import adjusted_rand, calinski_harabasz, davies_bouldin
from tillwise.clustering.scaling import Matrix, Scaler, fit_scaler
from tillwise.clustering.seeding import init_centres
from tillwise.runtime.staging import stage

XY_FEATURES = ("x", "y")


def make_feature_df(spark, **columns):
    num_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"customer_id": np.arange(num_rows), **columns})
    )


def make_matrix(spark, points, num_partitions=3) -> Matrix:
    df = make_feature_df(spark, x=points[:, 0], y=points[:, 1])
    return Matrix(stage(df.repartition(num_partitions), "points"), XY_FEATURES)


def make_seeding_df(spark, points, subset_expr="true"):
    return make_matrix(spark, points).rows.selectExpr(
        *XY_FEATURES, f"{subset_expr} AS in_subset", "customer_id"
    )


def make_blobs(num_points: int, spread: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(num_points)
    labels = rng.choice(4, num_points, p=[0.55, 0.3, 0.1, 0.05])
    centres = np.array([[0, 0], [0, 8], [8, 0], [8, 8]])
    return centres[labels] + rng.normal(0, spread, (num_points, 2)), labels


def test_fit_exponents_matches_brute_force_across_distributions(spark):
    rng = np.random.default_rng(0)
    columns = {
        "right_skewed": rng.lognormal(4, 1.5, 500),
        "negative": -rng.lognormal(2, 1, 500),
        "both_signs": rng.lognormal(1, 1, 500) - 4,
        "one_giant": np.append(rng.poisson(3, 499), 1e9),
        "beyond_the_range": np.append(np.zeros(495), np.ones(5)),
    }
    fits = fit_exponents(
        make_feature_df(spark, **columns, flat=np.full(500, 0.1)), [*columns, "flat"]
    )
    assert fits["flat"] == PowerFit(500, 1.0, None)
    for name, values in columns.items():
        assert fits[name].exponent == approx(
            brute.find_best_exponent(values), abs=3e-5
        ), name


def test_fit_exponents_handles_large_values(spark):
    # The values are symmetric in log space, so the log transform (exponent 0) is optimal.
    values = np.expm1(np.linspace(15, 20, 301))
    assert fit_exponents(make_feature_df(spark, x=values), ["x"])[
        "x"
    ].exponent == approx(0, abs=1e-5)


def test_scaler_zeroes_constant_features_and_rejects_nulls(spark):
    df = make_feature_df(spark, x=[1.0, 3.0], y=[0.1, 0.1], gappy=[1.0, None])
    scaled_df = fit_scaler(df, XY_FEATURES, exponents={"y": -1}).transform(df)
    assert sorted(scaled_df.collect()) == [(0, -1.0, 0.0), (1, 1.0, 0.0)]
    with pytest.raises(ValueError, match="gappy"):
        fit_scaler(df, ["x", "gappy"])


def test_kmeans_recovers_true_clusters_regardless_of_partitioning(spark):
    points, true_labels = make_blobs(20_000)
    baseline_fits, partitioned_fits = (
        fit_kmeans(make_matrix(spark, points, num_partitions), [4, 7])
        for num_partitions in (1, 13)
    )
    assert (
        brute.adjusted_rand(
            brute.nearest_centre_indices(points, baseline_fits[4].centres), true_labels
        )
        == 1
    )
    for k in (4, 7):
        assert_allclose(
            baseline_fits[k].centres, partitioned_fits[k].centres, atol=1e-9
        )
        assert baseline_fits[k].customer_count == len(points)


def test_kmeans_assigns_rare_outliers_to_separate_cluster(spark):
    points = np.random.default_rng(1).normal(size=(100_000, 2))
    points[2::7919, 1] += 95
    is_outlier = points[:, 1] > 50
    inlier_centres, _ = brute.run_lloyd(
        points[~is_outlier], np.array([[1.0, 0], [-1, 1], [-1, -1]])
    )
    reference_inertia = brute.inertia(
        points,
        np.where(is_outlier, 3, brute.nearest_centre_indices(points, inlier_centres)),
    )
    fit = fit_kmeans(make_matrix(spark, points), [4])[4]
    assert fit.sizes.min() == is_outlier.sum()
    assert fit.inertia <= 1.01 * reference_inertia


def test_initial_centres_differ_per_start_and_are_sampled_from_subset(spark):
    points, _ = make_blobs(5000)
    df = make_seeding_df(spark, points, "customer_id % 2 = 0")
    initial_centres = init_centres(df, 2, [3], starts=10, seed=1)[3, 0]
    assert len(np.unique(initial_centres, axis=0)) == 10
    assert (
        brute.pairwise_distances(points[::2], initial_centres.reshape(-1, 2))
        .min(axis=0)
        .max()
        < 1e-4
    )


def test_kmeans_logs_non_convergence_at_max_steps(spark, monkeypatch, caplog):
    monkeypatch.setattr("tillwise.clustering.kmeans.MAX_STEPS", 1)
    fit_kmeans(make_matrix(spark, make_blobs(500, spread=3)[0]), [3])
    assert "has not converged" in caplog.text


def test_assignment_maximises_customer_overlap():
    for overlap in np.random.default_rng(1).integers(0, 6, (200, 5, 5)):
        assignment = solve_max_assignment(overlap)
        max_overlap = max(
            overlap[range(5), perm].sum() for perm in permutations(range(5))
        )
        assert (
            sorted(assignment) == list(range(5))
            and overlap[range(5), assignment].sum() == max_overlap
        )


def test_refine_centres_leaves_empty_cluster_centres_unchanged(spark):
    matrix = make_matrix(spark, np.array([[0.0, 0.0], [2.0, 0.0]]))
    fit = refine_centres(matrix, np.array([[1.0, 1.0], [1.0, 1.0], [50.0, 50.0]]))
    assert fit.centres.tolist() == [[1, 0], [1, 1], [50, 50]]
    assert (fit.sizes.tolist(), fit.inertia, fit.steps) == ([2, 0, 0], 2, 2)


def test_initial_centres_are_stable_under_floating_point_noise(spark):
    points, _ = make_blobs(120, spread=3)
    exact_centres, noisy_centres = (
        init_centres(
            make_seeding_df(spark, points * factor), 2, [90], starts=40, seed=1
        )
        for factor in (1, 1 + 2e-15)
    )
    assert_allclose(exact_centres[90, 0], noisy_centres[90, 0], atol=1e-9)


def test_adjusted_rand_is_accurate_for_100_billion_customers(spark):
    large_count = 25 * 10**9
    contingency_tables = {
        "same": [(0, 1, large_count), (1, 0, 3 * large_count)],
        "independent": [(a, b, large_count) for a in (0, 1) for b in (0, 1)],
        "nearly_one_group": [(0, 0, 4 * large_count), (1, 1, 1), (0, 1, 1), (1, 0, 1)],
        "one_group": [(0, 0, large_count)],
        "one_customer": [(0, 0, 1)],
    }
    contingency_df = spark.createDataFrame(
        [(name, *cell) for name, table in contingency_tables.items() for cell in table],
        "pair string, first int, second int, customer_count long",
    )
    expected = dict.fromkeys(contingency_tables, 1) | {
        "independent": 0,
        "nearly_one_group": 0.5,
    }
    assert dict(adjusted_rand(contingency_df).collect()) == approx(expected, abs=1e-9)


def test_model_round_trips_and_breaks_ties_by_lowest_segment_id(spark, output):
    scaler = Scaler({}, {"x": 0.0, "y": 5.0}, {"x": 2.0, "y": 0.0})
    model = Model(scaler, [Centroid(3, 1, [1.0, 0.0]), Centroid(8, 1, [-1.0, 0.0])])
    model.save(output, "scoring")
    assert Model.load(output, "scoring") == model
    df = make_feature_df(spark, x=[0.0, -2.0], y=[9.0, 9.0])
    assert sorted(model.score(df).collect()) == [
        (0, 3, 1.0, 8, 1.0),
        (1, 8, 0.0, 3, 2.0),
    ]
    with pytest.raises(ValueError, match="lacks the columns y"):
        model.score(df.drop("y"))
