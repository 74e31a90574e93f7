"""The correlations and rank tests used in reports must not explode the input row count."""

from itertools import combinations

import numpy as np
import pytest
from pytest import approx
from tillwise.operators import exploration


def make_customers_df(spark):
    return spark.range(0, 500, numPartitions=3).selectExpr(
        "if(id = 0, 9, id % 3) AS segment",
        "1e9D + id AS far",
        "sin(id) AS wave",
        "0.1D AS fixed",
    )


@pytest.mark.parametrize("has_gaps", [False, True])
def test_column_pairs_are_exploded_only_when_input_has_nulls(
    spark, monkeypatch, has_gaps
):
    wave_expr = "if(segment = 1, NULL, wave) AS wave" if has_gaps else "wave"
    df = make_customers_df(spark).selectExpr("segment", "far", wave_expr, "fixed")
    if not has_gaps:
        monkeypatch.setattr(exploration, "_pairwise_moments", None)
    pandas_df = df.toPandas()
    pairs = list(combinations(df.columns, 2))
    actual = exploration.pairwise_moments(df, pairs).collect()
    assert len(actual) == len(pairs)
    for a, b, count, covariance, correlation in actual:
        pair_values = pandas_df[[a, b]].dropna().to_numpy().T
        assert count == pair_values.shape[1]
        assert covariance == approx(np.cov(pair_values, bias=True)[0, 1])
        assert correlation == (
            None if b == "fixed" else approx(np.corrcoef(pair_values)[0, 1])
        )
