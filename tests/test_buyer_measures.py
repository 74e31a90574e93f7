"""Tests for medians and modes computed from sorted arrays for customers that are not hot keys."""

from pyspark.sql.functions import count_distinct, median, mode

from tests.support import assert_same_rows
from tillwise.defaults import SNAPSHOT_DATE
from tillwise.operators.purchases import NO_CATEGORY, summarise_purchases


def test_array_based_metrics_match_builtins_without_using_percentile_or_mode(
    spark, capsys
):
    # Synthetic orders covering ties, single-order customers, and all-null values or categories.
    orders_df = spark.range(3000).selectExpr(
        "pmod(xxhash64(id), 800) AS customer_id",
        "DATE'2024-05-01' AS order_date",
        "nullif(pmod(hash(id, 1), 9), 0) * 1.1D AS order_value_capped",
        "get(array('Tea', 'tea', '', 'Éclairs'), pmod(hash(id, 2), 6)) AS product_category",
        "false AS is_return",
        "'Web' AS channel",
    )
    expected_df = orders_df.groupBy("customer_id").agg(
        median("order_value_capped").alias("median_order_value"),
        count_distinct("product_category").alias("distinct_categories_purchased"),
        mode("product_category", deterministic=True).alias("favourite_category"),
    )
    actual_df = summarise_purchases(orders_df, SNAPSHOT_DATE, expected_df.columns[1:])
    assert_same_rows(actual_df.toArrow(), expected_df.fillna(NO_CATEGORY).toArrow())
    actual_df.explain("formatted")
    plan = capsys.readouterr().out
    # These built-in aggregates would keep a hash table per customer.
    assert "percentile(" not in plan and "mode(" not in plan
