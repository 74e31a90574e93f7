"""Tests for data cleaning on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from tests import shops
from tests.shops import NAN, customer, make_order
from tillwise.operators.cleaning import clean
from tillwise.plans import cleaning, clustering


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    customers = [
        customer(1, age=20.0, region=" HILL END"),
        customer(1, age=20.0, region=" HILL END"),
        customer(2, age=NAN, avg_satisfaction_score=None, region=None),
        customer(3, age=-1.0),
        customer(3, age=50.0),
    ]
    orders = [
        make_order(1, 10.0),
        make_order(1, 10.0),
        make_order(1, 10.0, channel="WEB"),
        make_order(1, -10.0),
        make_order(2, 900.0),
        make_order(2, NAN),
        make_order(2, None),
        make_order(3, 20.0),
    ]
    data_dir = tmp_path_factory.mktemp("by-hand")
    return shops.write_shop_tables(
        data_dir, customer_master=shops.add_row_ids(customers), transaction_log=orders
    )


def test_invalid_first_record_counts_towards_median_and_is_not_replaced(
    spark, shop, output
):
    customers_df = cleaning.clean_customers(spark, shop, output.root)
    assert sorted(
        customers_df.select(
            "customer_id", "region", "age", "age_missing_flag"
        ).collect()
    ) == [
        (1, "Hill End", 20.0, 0),
        (2, "Unknown", 9.5, 1),
    ]
    assert dict(output.read_table("customer_log").collect()) == {
        "raw_customer_count": 5,
        "duplicate_customer_rows_removed": 1,
        "duplicate_customer_ids_collapsed": 1,
        "regions_normalised": 2,
        "ages_imputed": 1,
        "satisfaction_scores_imputed": 1,
        "invalid_age_rows_removed": 1,
        "final_customer_count": 2,
    }


def test_keeps_sign_and_case_variants_and_includes_orphans_in_iqr_bounds(
    spark, shop, output
):
    orders_df = cleaning.clean_transactions(spark, shop, output.root)
    order_date = date(2025, 1, 10)
    assert sorted(orders_df.collect()) == [
        *[(1, order_date, 10.0, "Tea", False, "Web", 10.0)] * 3,
        (2, order_date, 900.0, "Tea", False, "Web", 50.0),
    ]
    assert dict(output.read_table("order_log").collect()) == {
        "raw_transaction_count": 8,
        "duplicate_transaction_rows_removed": 2,
        "transaction_rows_dropped_missing_value": 1,
        "negative_order_values_corrected": 1,
        "channels_normalised": 1,
        "order_value_iqr_lower": 0,
        "order_value_iqr_upper": 50,
        "extreme_order_value_outliers_flagged": 1,
        "orphan_transactions_removed": 1,
        "final_transaction_count": 4,
    }


def test_clustering_rejects_empty_customer_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no customers to cluster"):
        clustering.kmeans_segments(spark, shops.write_shop_tables(tmp_path))
