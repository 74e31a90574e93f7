"""Per-task memory during deduplication must not grow with the size of the order log."""

from pyspark.sql import DataFrame

from tillwise.operators import cleaning
from tillwise.operators.cleaning import OrderBook


def make_order_log(spark, num_rows: int = 4000) -> DataFrame:
    return spark.range(0, num_rows, numPartitions=2).selectExpr(
        "id % 1000 AS customer_id",
        "DATE'2024-05-01' AS order_date",
        "double(id) AS order_value",
        "'Tea' AS product_category",
        "false AS is_return",
        "'Web' AS channel",
    )


def test_average_bucket_size_stays_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_BUCKET_ROWS", 1400)
    assert len(OrderBook.from_log(make_order_log(spark)).distinct.inputFiles()) == 3
