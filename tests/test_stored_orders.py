"""Test features built from the stored order history, which is not partitioned by customer."""

from tests.support import assert_same_rows
from tests.test_buckets import make_order_log
from tests.test_distinct_log import first_wide_operator
from tillwise.defaults import SNAPSHOT_DATE
from tillwise.operators.cleaning import OrderBook
from tillwise.operators.purchases import summarise_purchases


def test_stored_orders_are_repartitioned_by_customer_before_aggregation(spark):
    stored_df, cleaned_df = (
        summarise_purchases(
            make_order_book(make_order_log(spark)).repaired_parts, SNAPSHOT_DATE
        )
        for make_order_book in (OrderBook.from_distinct, OrderBook.from_log)
    )
    assert first_wide_operator(stored_df) == "Exchange"
    assert_same_rows(stored_df.toArrow(), cleaned_df.toArrow())
