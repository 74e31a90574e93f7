"""Fitting must avoid redundant per-customer work when a few points or exponents are enough."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tillwise.clustering import power_transform, seeding


def yeo_johnson(values: np.ndarray, exponent: float) -> np.ndarray:
    powers = np.where(values < 0, 2 - exponent, exponent)
    logarithms = np.log1p(np.abs(values))
    magnitudes = np.divide(
        np.expm1(powers * logarithms), powers, logarithms, where=powers != 0
    )
    return np.sign(values) * magnitudes


@pytest.mark.parametrize("centre", [-4.0, 0.0, 9.0])
@pytest.mark.parametrize(
    "bracket", [(-5, 5), (-0.125, 0.125), (1.875, 2.125), (-1.25, -1)]
)
def test_exponent_grid_evaluates_few_exponentials_per_value(
    monkeypatch, centre, bracket
):
    values = np.random.default_rng(0).normal(centre, 5, 2000)
    grid = np.linspace(*bracket, 81)
    offsets = np.array(
        [yeo_johnson(values, e) - yeo_johnson(np.array([centre]), e) for e in grid]
    )
    input_sizes, original_expm1 = [], np.expm1
    monkeypatch.setattr(
        np, "expm1", lambda x: input_sizes.append(x.size) or original_expm1(x)
    )
    pivot = np.sign(centre) * np.log1p(abs(centre))
    sums, sums_of_squares = power_transform._offset_moments(values, pivot, grid).T
    assert_allclose(np.abs(sums), np.abs(offsets.sum(axis=1)), rtol=1e-10)
    assert_allclose(sums_of_squares, np.square(offsets).sum(axis=1), rtol=1e-11)
    assert sum(input_sizes) < 5 * len(values)


@pytest.mark.parametrize("candidates", [0, 1, 9])
def test_pruning_skips_most_points_without_changing_samples(candidates):
    rng = np.random.default_rng(candidates)
    size = 60_000
    points = rng.normal(size=(size, 4))
    in_subset = rng.random((2, size)) < 0.8
    points[-1], in_subset[:, -1] = 1000, True
    hashes, salts = (
        rng.integers(0, 2**64, count, np.uint64) | 1 for count in (size, 10)
    )
    state = seeding._SeedingState(
        4, np.arange(10) % 2, rng.normal(size=(10, candidates, 4))
    )
    unpruned, pruned = np.full((2, 10, 4, 5), np.inf)
    evaluated_count = 0
    for block in np.split(np.arange(size), 60):
        state.admit(unpruned, points[block], in_subset[:, block], hashes[block], salts)
        max_norm = np.linalg.norm(points[block], axis=1).max()
        selected = block[state.contenders(pruned, max_norm, hashes[block], salts)]
        state.admit(
            pruned, points[selected], in_subset[:, selected], hashes[selected], salts
        )
        evaluated_count += len(selected)
    assert (pruned[..., 1:] == unpruned[..., 1:]).all()
    assert evaluated_count < size / 10
