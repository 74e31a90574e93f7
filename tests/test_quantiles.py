import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tillwise.operators.quantiles import exact_quantiles, order_statistics
from tillwise.operators.running_totals import running_totals
from tillwise.runtime import small_tables

RANDOM = np.random.default_rng(1)
PROBABILITIES = {"min": 0.0, "tenth": 0.1, "median": 0.5, "odd": 0.777, "max": 1.0}

DISTRIBUTIONS = {
    "prices": RANDOM.lognormal(3, 1, 2000).round(2),
    "both_signs": RANDOM.normal(0, 1e6, 2000),
    "nearly_equal": 1e9 + RANDOM.random(2000) * 1e-3,
    "tiny": RANDOM.random(2000) ** 40,
    "mostly_tied": np.where(RANDOM.random(2000) < 0.6, 0.0, RANDOM.random(2000)),
    "two_values": np.repeat([1.0, 1e300], 1000),
    "constant": np.full(2000, 2.5),
}


def test_quantiles_match_numpy_across_distributions(spark):
    df = spark.createDataFrame(pa.table(DISTRIBUTIONS)).repartition(5)
    actual = exact_quantiles(df, list(DISTRIBUTIONS), PROBABILITIES).collect()
    assert len(actual) == len(DISTRIBUTIONS) * len(PROBABILITIES)
    for row in actual:
        expected = np.quantile(DISTRIBUTIONS[row.measure], PROBABILITIES[row.statistic])
        assert row.value == approx(expected, rel=1e-15, abs=0), row


@pytest.mark.parametrize("small_table_rows", [50_000, 3])
def test_grouped_medians_ignore_nulls_for_any_group_count(
    spark, monkeypatch, small_table_rows
):
    monkeypatch.setattr(small_tables, "SMALL_TABLE_ROWS", small_table_rows)
    groups = {size: 5 + RANDOM.random(size) * 1e-7 for size in (1, 2, 3, 4, 5, 50)}
    values = [(key, float(value)) for key, group in groups.items() for value in group]
    df = spark.createDataFrame([*values, (2, None), (99, None)], "key int, x double")
    medians = exact_quantiles(df, ["x"], {"median": 0.5}, by=["key"]).collect()
    assert {row.key: row.value_count for row in medians} == {key: key for key in groups}
    for row in medians:
        assert row.value == approx(np.median(groups[row.key]), rel=1e-15, abs=0)


def test_order_statistics_preserve_long_precision(spark):
    df = spark.range(2**62, 2**62 + 100)
    assert order_statistics(df, ["id"], {"third": "2"}).first().value == 2**62 + 2


def test_all_null_input_returns_no_quantiles(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, ["x"], PROBABILITIES).isEmpty()


def test_running_totals_accumulate_across_range_partitions(spark, uncoalesced):
    table = pa.table(
        {
            "key": RANDOM.choice(["a", "a", "a", "b"], 500),
            "value": RANDOM.integers(0, 120, 500),
            "amount": RANDOM.integers(1, 9, 500),
        }
    )
    rows = running_totals(
        spark.createDataFrame(table), ["amount"], ["value"], ["key"]
    ).collect()
    assert len(rows) == 500
    for row in rows:
        group = [other for other in rows if other.key == row.key]
        assert row.amount_below == sum(o.amount for o in group if o.value < row.value)
        assert row.amount_through == sum(
            o.amount for o in group if o.value <= row.value
        )
        assert row.amount_total == sum(o.amount for o in group)
