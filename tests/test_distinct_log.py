"""Tests that deduplication shuffles before aggregating.

Map-side aggregation barely reduces the number of order rows, so it would only cause spills.
"""

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows
from tillwise.operators import audit, cleaning, hot_keys
from tillwise.plans.catalogue import discover_jobs
from tillwise.sources.tables import read_table


def first_wide_operator(df: DataFrame) -> str:
    """Return the name of the exchange or aggregate nearest the physical plan's leftmost scan."""
    node = df._jdf.queryExecution().executedPlan().initialPlan()
    node_names = []
    while node.children().size():
        node_names.append(node.nodeName())
        node = node.children().apply(0)
    return [name for name in node_names if name.endswith(("Exchange", "Aggregate"))][-1]


@pytest.mark.parametrize("name", ["orphan_transactions", "duplicate_transactions"])
def test_order_audits_shuffle_before_aggregating(spark, awkward_shop, name):
    assert first_wide_operator(discover_jobs()[name](spark, awkward_shop)) == "Exchange"


def test_hot_key_deduplication_preserves_orders_and_duplicate_counts(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(hot_keys, "_ALWAYS_HOT", 4)
    orders_df = read_table(spark, awkward_shop, "transaction_log")
    assert_same_rows(
        cleaning.deduplicate_order_log(orders_df).toArrow(),
        cleaning.distinct_orders(orders_df).toArrow(),
    )


def test_customer_audit_shuffles_before_counting_duplicates(spark, awkward_shop):
    customers_df = read_table(spark, awkward_shop, "customer_master")
    audit_df = audit.customer_log(
        customers_df, cleaning.CustomerBook.from_export(customers_df)
    )
    assert first_wide_operator(audit_df) == "Exchange"


def test_customer_deduplication_shuffles_before_selecting_first_records(
    spark, awkward_shop
):
    customers_df = read_table(spark, awkward_shop, "customer_master")
    assert (
        first_wide_operator(cleaning.deduplicate_customers(customers_df)) == "Exchange"
    )
