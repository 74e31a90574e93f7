"""Streaming order cleaning and weekly spend aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trunc, when, zeroifnull
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillwise.functions.numeric import percentage
from tillwise.operators.cleaning import repair_orders
from tillwise.operators.hot_keys import HotKeys
from tillwise.operators.merging import prefilter_by_keys, exclude_existing_orders
from tillwise.runtime.concurrency import run_concurrently
from tillwise.schemas import ORDER
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import BatchTable
from tillwise.streaming.baseline import Baseline
from tillwise.streaming.feeds import FeedJob
from tillwise.streaming.state import (
    KEYED_ORDER,
    StateTable,
    key_range_filter,
    with_order_key,
)

_VALIDATED_ORDER = StructType([*ORDER, StructField("reject_reason", StringType())])
_RECEIVED_ORDER = StructType([*_VALIDATED_ORDER, KEYED_ORDER["order_key"]])
_CLEAN_ORDER = StructType([*ORDER, StructField("order_value_capped", DoubleType())])

_WEEK_AND_SEGMENT = ("week_start", "segment")


class OrderCleaning(FeedJob):
    """Cleans the order feed using the customers and outlier fence from the last batch run.

    Orders are deduplicated against the order log and earlier batches. Each new order is written
    once to ``clean_orders``, or to ``quarantine`` if it has no value or no known customer.
    Subclasses override :meth:`take_in` to derive further tables from each batch's clean orders.
    """

    def __init__(self, folder: OutputFolder, baseline: Baseline):
        super().__init__(folder)
        self.baseline = baseline
        self.received = StateTable(
            folder, "received_orders", _RECEIVED_ORDER, "order_key"
        )
        self.quarantine = BatchTable(folder, "quarantine", _VALIDATED_ORDER)
        self.clean_orders = BatchTable(folder, "clean_orders", _CLEAN_ORDER)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        order_key_filter, customer_filter, hot_keys, previous_orders = run_concurrently(
            self.folder.spark,
            lambda: key_range_filter(with_order_key(batch), "order_key"),
            lambda: key_range_filter(batch, "customer_id"),
            lambda: HotKeys.find(batch, "customer_id"),
            lambda: self.received.before(batch_id).drop("reject_reason"),
        )
        new_orders = exclude_existing_orders(
            batch,
            self.baseline.logged_orders.unionByName(previous_orders).where(
                order_key_filter
            ),
        )
        customers = prefilter_by_keys(
            batch, self.baseline.customers.where(customer_filter), "customer_id"
        )
        validated = self.received.write(
            batch_id,
            _with_reject_reason(with_order_key(new_orders), customers, hot_keys),
        )

        repaired = repair_orders(
            validated.where("reject_reason IS NULL"), self.baseline.fences
        )
        orders, _ = run_concurrently(
            self.folder.spark,
            lambda: self.clean_orders.write(batch_id, repaired),
            lambda: self.quarantine.write(
                batch_id, validated.where("reject_reason IS NOT NULL")
            ),
        )
        self.take_in(orders, batch_id, customer_filter)

    def take_in(
        self, orders: DataFrame, batch_id: int, customer_filter: Column
    ) -> None:
        """Hook called with each batch's clean orders after they are written.

        ``customer_filter`` prunes a table sorted by customer to the Parquet pages the batch needs.
        """

    def result(self) -> DataFrame:
        return self.clean_orders.read()


class WeeklySegmentSpend(OrderCleaning):
    """Maintains each segment's order count, buyer count and spend share per ``order_date`` week.

    A batch updates exactly the weeks it contains orders for, however late those orders arrive.
    """

    def __init__(self, folder: OutputFolder, baseline: Baseline, labels: DataFrame):
        super().__init__(folder, baseline)
        self.labels = labels.select("customer_id", "segment")
        self.buyers = StateTable(
            folder, "weekly_buyers", "customer_id long, week_start date", "customer_id"
        )
        self.totals = StateTable(
            folder,
            "weekly_totals",
            "week_start date, segment int, order_count long, buyer_count long, spend double",
            "week_start",
            fold=_weekly_totals,
        )
        self.weeks = BatchTable(
            folder,
            "weekly_spend",
            "week_start date, segment int, order_count long, buyer_count long, spend double, "
            "pct_of_week_spend double",
        )

    def take_in(
        self, orders: DataFrame, batch_id: int, customer_filter: Column
    ) -> None:
        join_keys = ["week_start", "customer_id"]
        purchases = (
            _with_week(orders)
            .groupBy(*join_keys)
            .agg(count("*").alias("orders"), F.sum("order_value_capped").alias("spend"))
        )
        existing = self.buyers.before(batch_id).where(customer_filter)
        new_buyers = self.buyers.write(
            batch_id, purchases.join(existing, join_keys, "left_anti")
        )
        increments = (
            purchases.join(
                new_buyers.withColumn("is_new", lit(True)), join_keys, "left"
            )
            .join(self.labels.where(customer_filter), "customer_id", "left")
            .groupBy(*_WEEK_AND_SEGMENT)
            .agg(
                expr("sum(orders) AS order_count"),
                expr("count(is_new) AS buyer_count"),
                expr("sum(spend) AS spend"),
            )
        )
        batch_totals = self.totals.write(batch_id, increments)

        # Safe to collect: the size is bounded by the number of weeks, regardless of batch size.
        weeks = [
            row.week_start
            for row in batch_totals.select("week_start").distinct().collect()
        ]
        previous_totals = self.totals.before(batch_id).where(
            col("week_start").isin(weeks)
        )
        updated = _weekly_totals(previous_totals.unionByName(batch_totals))
        share = percentage(
            col("spend"), F.sum("spend").over(Window.partitionBy("week_start"))
        )
        self.weeks.write(
            batch_id, updated.withColumn("pct_of_week_spend", zeroifnull(share))
        )

    def result(self) -> DataFrame:
        return self.weeks.latest(_WEEK_AND_SEGMENT)


def _weekly_totals(additions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("order_count", "buyer_count", "spend"))
    return additions.groupBy(*_WEEK_AND_SEGMENT).agg(*sums)


def _with_reject_reason(
    orders: DataFrame, customers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    known_ids = customers.select("customer_id", lit(True).alias("is_known"))
    reason = (
        when(col("order_value").isNull(), "missing_value")
        .when(col("customer_id").isNull(), "no_id")
        .when(col("is_known").isNull(), "unknown_customer")
    )
    return hot_keys.join(orders, known_ids, "left").select(
        *orders.columns, reason.alias("reject_reason")
    )


def _with_week(orders: DataFrame) -> DataFrame:
    return orders.withColumn("week_start", trunc("order_date", "week"))
