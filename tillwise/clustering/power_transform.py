"""Maximum-likelihood exponents for the Yeo-Johnson transform."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tillwise.operators.exploration import aggregate_per_feature
from tillwise.runtime.blocks import as_array, sum_batches

EXPONENT_RANGE = (-5.0, 5.0)

# Two grid searches give a step size of 0.003; parabolic interpolation is then accurate to 1e-5.
_GRID_POINTS = 81
_GRID_REFINEMENTS = 2

# Replaces an exponent of 0 to avoid division by zero.
_EPSILON = 1e-100


@dataclass(frozen=True)
class PowerFit:
    """A feature's fitted exponent. A constant feature has exponent 1 and no log-likelihood."""

    value_count: int
    exponent: float = 1.0
    log_likelihood: float | None = None


def fit_exponents(df: DataFrame, features: Sequence[str]) -> dict[str, PowerFit]:
    """Find the exponent that brings each feature closest to a normal distribution.

    The log-likelihood is concave, so its maximum lies next to the best point of any grid. One
    pass evaluates a whole grid for every feature, and the next refines it around that point.
    """
    if not features:
        return {}
    summaries = aggregate_per_feature(
        df,
        features,
        n="count({x})",
        varies="min({x}) < max({x})",
        log_jacobian="sum(signum({x}) * log1p(abs({x})))",
    ).collect()
    fits = {summary.feature: PowerFit(summary.n) for summary in summaries}
    non_constant = {summary.feature: summary for summary in summaries if summary.varies}

    brackets = dict.fromkeys(non_constant, EXPONENT_RANGE)
    for _ in range(_GRID_REFINEMENTS if non_constant else 0):
        grids = {
            name: np.linspace(*bracket, _GRID_POINTS)
            for name, bracket in brackets.items()
        }
        for name, log_likelihoods in _log_likelihoods(df, non_constant, grids).items():
            middle = int(np.clip(log_likelihoods.argmax(), 1, _GRID_POINTS - 2))
            window = slice(middle - 1, middle + 2)
            brackets[name] = (grids[name][middle - 1], grids[name][middle + 1])
            fits[name] = PowerFit(
                non_constant[name].n,
                *_parabolic_peak(grids[name][window], log_likelihoods[window]),
            )
    return fits


def _log_likelihoods(
    df: DataFrame, summaries: Mapping[str, Row], grids: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute each feature's log-likelihood at every exponent in its grid."""
    pivots = {name: summaries[name].log_jacobian / summaries[name].n for name in grids}

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        sums = []
        for values, (name, grid) in zip(
            as_array(batch.columns).T, grids.items(), strict=True
        ):
            sums.append(_offset_moments(values[~np.isnan(values)], pivots[name], grid))
        return np.concatenate(sums)

    moments = sum_batches(
        df.select(*grids), compute_moments, (len(grids) * _GRID_POINTS, 2)
    )
    results = {}
    for (name, grid), sums in zip(
        grids.items(), np.split(moments, len(grids)), strict=True
    ):
        n = summaries[name].n
        log_jacobian = summaries[name].log_jacobian
        with np.errstate(all="ignore"):
            variances = sums[:, 1] / n - (sums[:, 0] / n) ** 2
            log_likelihoods = (grid - 1) * log_jacobian - n / 2 * np.log(variances)
        results[name] = np.where(np.isfinite(log_likelihoods), log_likelihoods, -np.inf)
    return results


def _offset_moments(
    values: np.ndarray, pivot: float, exponents: np.ndarray
) -> np.ndarray:
    """Return the sum (up to sign) and sum of squares of the values' offsets for each exponent.

    An offset is a transformed value minus the transform of a central reference value.
    ``pivot`` is the reference's sign(x) ln(1 + |x|). Far from zero, an extreme exponent rounds all
    transformed values to a few doubles, so offsets are computed directly to preserve precision.
    """
    if pivot < 0:
        values = -values
        pivot = -pivot
        exponents = 2 - exponents
    log_values = np.log1p(np.abs(values))
    is_negative = values < 0
    scales = np.exp(exponents * pivot)
    sums, squares = _box_cox_moments(log_values[~is_negative] - pivot, exponents)
    sums = sums * scales
    squares = squares * scales * scales
    if n_negative := np.count_nonzero(is_negative):
        negative_sums, negative_squares = _box_cox_moments(
            log_values[is_negative], 2 - exponents
        )
        pivot_offset = _box_cox(pivot, exponents)
        sums -= negative_sums + n_negative * pivot_offset
        squares += negative_squares + pivot_offset * (
            2 * negative_sums + n_negative * pivot_offset
        )
    return np.column_stack([sums, squares])


def _box_cox_moments(log_values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the sums and sums of squares of :func:`_box_cox` for evenly spaced powers.

    The recurrence expm1(a + b) = expm1(a) e^b + expm1(b) avoids computing an exponential for
    each power. Iterating outwards from zero prevents catastrophic cancellation.
    """
    moments = np.empty((2, len(powers)))
    origin = int(np.abs(powers).argmin())
    start_power = powers[origin] or _EPSILON
    spacing = (powers[-1] - powers[0]) / (len(powers) - 1)
    for step, indexes in (
        (spacing, range(origin, len(powers))),
        (-spacing, range(origin, -1, -1)),
    ):
        terms = np.expm1(start_power * log_values)
        increment = np.expm1(step * log_values)
        multiplier = np.exp(step * log_values)
        for n_steps, index in enumerate(indexes):
            power = start_power + n_steps * step
            moments[:, index] = terms.sum() / power, terms @ terms / power**2
            terms *= multiplier
            terms += increment
    return moments


def _box_cox(log_values: np.ndarray | float, powers: np.ndarray) -> np.ndarray:
    """Return (e^(power * log_value) - 1) / power, which tends to log_value as power nears 0."""
    powers = np.where(powers == 0, _EPSILON, powers)
    return np.expm1(powers * log_values) * (1 / powers)


def _parabolic_peak(
    exponents: np.ndarray, log_likelihoods: np.ndarray
) -> tuple[float, float]:
    """Return the peak of the parabola through three evenly spaced points, within their range."""
    left, middle, right = log_likelihoods.tolist()
    slope = (right - left) / 2
    curvature = right - 2 * middle + left
    if not (math.isfinite(curvature) and abs(slope) < -curvature):
        return float(exponents[log_likelihoods.argmax()]), float(log_likelihoods.max())
    vertex_offset = -slope / curvature
    exponent = float(exponents[1] + vertex_offset * (exponents[2] - exponents[1]))
    return round(exponent, 6), middle + slope * vertex_offset / 2
