"""Check that approximate and sampled results match exact results within their error bounds."""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.support import run_reference_query, sample_data_dir
from tillwise.operators.exploration import density_curves
from tillwise.plans import estimates, exploration


@pytest.fixture(params=["sample", "awkward"])
def shop(request, awkward_shop) -> str:
    """Return a dataset path. The sample dataset is large enough to force sketch compression."""
    return sample_data_dir("sf0.01") if request.param == "sample" else awkward_shop


def test_outlier_fences_use_quartiles_within_error_bound(spark, shop):
    values = np.abs(
        run_reference_query("distinct_orders", shop)["order_value"]
        .drop_null()
        .to_numpy()
    )
    [row] = estimates.approx_order_value_fences(spark, shop).collect()
    for quartile, probability in ((row.q1, 0.25), (row.q3, 0.75)):
        assert (values < quartile).sum() <= (probability + 0.0002) * len(values) + 1
        assert (values > quartile).sum() <= (1 - probability + 0.0002) * len(values) + 1
    assert row.upper_fence == approx(row.q3 + 3 * (row.q3 - row.q1))
    assert (row.value_count, row.outlier_count) == (
        len(values),
        (values > row.upper_fence).sum(),
    )


def test_density_curves_integrate_to_one(spark, shop):
    curves = exploration.rfm_density_curves(spark, shop).toArrow().to_pandas()
    assert len(curves) == 3 * 200
    for _, curve in curves.sort_values("point_no").groupby("feature"):
        assert 0.998 < curve.density @ curve.cell_width <= 1
        assert np.trapezoid(curve.density, curve.value) == approx(1, abs=0.005)
        assert (curve.density > curve.density.max() / 100).sum() > 30


def test_density_curve_is_robust_to_extreme_outlier(spark):
    values = np.append(np.random.default_rng(1).normal(50, 10, 20_000), 1e7)
    curve = density_curves(
        spark.createDataFrame(pa.table({"x": values})), ["x"]
    ).toPandas()
    np.testing.assert_allclose(
        curve.density, curve.value.map(NormalDist(50, 10).pdf), atol=1.5e-3
    )
