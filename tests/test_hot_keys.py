"""Hot keys too large for one task use a separate code path, which must give the same results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support import assert_same_rows, with_read_counter
from tillwise.operators.cleaning import OrderBook
from tillwise.operators.hot_keys import HotKeys


@pytest.mark.parametrize(
    ("hot_id", "hot_value"),
    [("7", "id"), ("NULL", "id"), ("7", "1")],
    ids=["one account", "no account", "one order repeated"],
)
def test_hot_key_does_not_cause_task_skew(spark, uncoalesced, hot_id, hot_value):
    orders_df = spark.range(0, 90_000, numPartitions=4).selectExpr(
        f"if(id < 30000, {hot_id}, id DIV 5) AS customer_id",
        "DATE'2024-05-01' AS order_date",
        f"double(if(id < 30000, {hot_value}, id)) AS order_value",
        "'Tea' AS product_category",
        "false AS is_return",
        "'Web' AS channel",
    )
    order_book = OrderBook.from_log(orders_df)
    rows_per_task = order_book.parts.map(
        lambda df: df.groupBy(input_file_name()).count()
    ).whole
    assert order_book.hot_accounts.values.count() == 1
    assert order_book.distinct.agg(F.sum("copies")).first()[0] == 90_000
    assert rows_per_task.agg(F.max("count")).first()[0] < 90_000 / 6


@pytest.mark.parametrize(
    ("size", "hot"), [(0, None), (9_000, None), (40_000, [(None,)])]
)
def test_finds_hot_keys_and_row_count_in_single_scan(spark, size, hot):
    df, rows_read = with_read_counter(
        spark.range(size).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    )
    result = HotKeys.find(df, "key")
    assert (result.values and result.values.collect()) == hot
    assert result.table_rows == rows_read.value == size


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    keys = [1] * 5 + [2] * 5 + [None] * 5 + [3, 4]
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "row int, key int")
    lookup_rows = [(1, "hot"), (3, "ordinary"), (9, "unused")]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, note string")
    joined_df = HotKeys.find(skewed_df, "key", threshold=2).join(
        skewed_df, lookup_df, how
    )
    assert_same_rows(
        joined_df.toArrow(), skewed_df.join(lookup_df, "key", how).toArrow()
    )
