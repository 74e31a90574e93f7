"""Test physical plan properties that results on small datasets would not reveal."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tillwise.defaults import SNAPSHOT_DATE
from tillwise.operators import cleaning, hot_keys
from tillwise.operators.features import RFM, build_features_from_inputs
from tillwise.plans import scoring, segments
from tillwise.plans.inputs import load_cleaned_inputs, read_raw


@pytest.fixture
def plan_of(capsys, uncoalesced) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_unrequested_features_are_pruned_from_plan(spark, awkward_shop, plan_of):
    plan = plan_of(
        build_features_from_inputs(
            load_cleaned_inputs(spark, awkward_shop), SNAPSHOT_DATE, RFM
        )
    )
    assert (
        "ReadSchema: struct<customer_id:bigint,order_date:date,order_value:double>"
        in plan
    )
    assert "partial_sum" in plan and "ObjectHashAggregate" not in plan


def test_hot_key_filters_are_pushed_down_to_scan(
    spark, awkward_shop, monkeypatch, plan_of
):
    monkeypatch.setattr(hot_keys, "_ALWAYS_HOT", 100)
    customers_df, orders_df = read_raw(spark, awkward_shop)
    plan = plan_of(
        hot_keys.HotKeys.find(orders_df, "customer_id").join(
            orders_df, customers_df, "left_semi"
        )
    )
    pushed_filters = [
        line for line in plan.splitlines() if "EqualNullSafe(customer_id,7)" in line
    ]
    assert {"Not(EqualNullSafe" in line for line in pushed_filters} == {True, False}
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_non_hot_key_orders_are_not_reshuffled_after_cleaning(
    spark, awkward_shop, monkeypatch, uncoalesced
):
    monkeypatch.setattr(hot_keys, "_ALWAYS_HOT", 100)
    monkeypatch.setattr(cleaning, "_SMALLEST_BUCKET_ROWS", 100)
    inputs = load_cleaned_inputs(spark, awkward_shop)

    def find_scan_paths(node) -> list[list[str]]:
        """Return the operators on each path from the root to a bucketed (non-hot-key) scan."""
        if "tillwise_" in node.nodeName():
            return [[]]
        children = map(node.children().apply, range(node.children().size()))
        return [
            [node.nodeName(), *path]
            for child in children
            for path in find_scan_paths(child)
        ]

    [cleaning_ops], [feature_ops] = (
        find_scan_paths(df._jdf.queryExecution().executedPlan().initialPlan())
        for df in (
            inputs.clean_orders(),
            build_features_from_inputs(inputs, SNAPSHOT_DATE),
        )
    )
    assert "SortMergeJoin" in cleaning_ops and "Exchange" not in cleaning_ops
    assert "Exchange" not in feature_ops[feature_ops.index("ObjectHashAggregate") :]


def test_scoring_needs_no_shuffle(spark, awkward_shop, plan_of):
    plan = plan_of(scoring.nearest_centroid(spark, awkward_shop))
    assert "Exchange" not in plan
    assert plan.count("nearest(") == 1


def test_win_back_list_applies_partial_limit_before_shuffle(
    spark, awkward_shop, plan_of
):
    assert "row_number(), 100, Partial" in plan_of(
        segments.win_back_list(spark, awkward_shop)
    )
