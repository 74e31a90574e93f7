"""Per-customer metrics, initialized from the batch history and updated from the order feed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, datediff, expr, lit

from tillwise.clustering.model import Model
from tillwise.defaults import NEXT_SNAPSHOT_DATE
from tillwise.operators.cleaning import CleanedInputs, repair_orders
from tillwise.operators.features import attach_purchases
from tillwise.operators.merging import prefilter_by_keys
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import BatchTable
from tillwise.streaming.baseline import Baseline
from tillwise.streaming.orders import OrderCleaning
from tillwise.streaming.state import HISTORY_BATCH, StateTable


class PurchaseTotals:
    """Subtotals of cleaned orders per customer, category and batch.

    Subtotals are additive, so each batch appends its own without rewriting existing rows.
    """

    def __init__(self, folder: OutputFolder, baseline: Baseline):
        self.table = _totals_table(folder)
        if not self.table.has_batch(HISTORY_BATCH):
            orders = repair_orders(baseline.logged_orders, baseline.fences)
            subtotals = _compute_subtotals(orders, from_feed=False)
            history = subtotals.join(baseline.customers, "customer_id", "left_semi")
            self.table.write(HISTORY_BATCH, history)

    @staticmethod
    def save_history(folder: OutputFolder, inputs: CleanedInputs) -> None:
        """Initialize the subtotals from orders that are still bucketed, to avoid shuffles."""
        subtotals = inputs.orders.repaired_parts.map(
            lambda part: _compute_subtotals(part, from_feed=False)
        )
        history = subtotals.joined(
            inputs.customers.clean.select("customer_id"), "left_semi"
        )
        _totals_table(folder).write(HISTORY_BATCH, history)

    def add(
        self, orders: DataFrame, batch_id: int, customer_range_filter: Column
    ) -> DataFrame:
        """Write a batch's subtotals and return updated metrics for the customers in it."""
        new_subtotals = self.table.write(
            batch_id, _compute_subtotals(orders, from_feed=True)
        )
        existing_subtotals = prefilter_by_keys(
            orders,
            self.table.before(batch_id).where(customer_range_filter),
            "customer_id",
        )
        all_subtotals = existing_subtotals.withColumn(
            "in_batch", lit(False)
        ).unionByName(new_subtotals.withColumn("in_batch", lit(True)))
        # Repartition first: map-side aggregation barely reduces the subtotals, and the distinct
        # category count would otherwise add a second shuffle.
        metrics = _aggregate_per_customer(
            all_subtotals.repartition("customer_id"), expr("any(in_batch) AS ordered")
        )
        return metrics.where("ordered").drop("ordered")

    def of_history(self) -> DataFrame:
        """Return every buyer's metrics prior to the first micro-batch."""
        return _aggregate_per_customer(
            self.table.before(HISTORY_BATCH + 1), categories_repeat=False
        )


class RfmState(OrderCleaning):
    """Maintain recency, frequency and monetary (RFM) metrics, upserting buyers with new orders."""

    def __init__(
        self,
        folder: OutputFolder,
        baseline: Baseline,
        snapshot_date: date = NEXT_SNAPSHOT_DATE,
    ):
        super().__init__(folder, baseline)
        self.snapshot_date = snapshot_date
        self.totals = PurchaseTotals(folder, baseline)
        self.buyers = BatchTable(
            folder,
            "buyers",
            "customer_id long, frequency long, monetary_total double, first_order_date date, "
            "last_order_date date, distinct_categories_purchased long, return_rate double",
        )
        if not self.buyers.has_batch(HISTORY_BATCH):
            self.buyers.write(HISTORY_BATCH, self.totals.of_history())

    def take_in(
        self, orders: DataFrame, batch_id: int, customer_range_filter: Column
    ) -> None:
        self.buyers.write(
            batch_id, self.totals.add(orders, batch_id, customer_range_filter)
        )

    def result(self) -> DataFrame:
        buyers = self.buyers.latest(["customer_id"])
        return _with_recency(buyers, self.snapshot_date).select(
            "customer_id", "recency_days", *buyers.columns[1:]
        )


class SegmentScoring(OrderCleaning):
    """Score customers with a saved model whenever they place an order.

    ``previous_segments`` holds each customer's ``segment`` from the last batch run.
    """

    def __init__(
        self,
        folder: OutputFolder,
        baseline: Baseline,
        model: Model,
        previous_segments: DataFrame,
        snapshot_date: date = NEXT_SNAPSHOT_DATE,
    ):
        super().__init__(folder, baseline)
        self.model = model
        self.previous = previous_segments.selectExpr(
            "customer_id", "segment AS previous_segment"
        )
        self.snapshot_date = snapshot_date
        self.totals = PurchaseTotals(folder, baseline)
        self.scores = BatchTable(
            folder,
            "scores",
            "customer_id long, new_orders long, previous_segment int, segment int, distance double",
        )

    def take_in(
        self, orders: DataFrame, batch_id: int, customer_range_filter: Column
    ) -> None:
        metrics = _with_recency(
            self.totals.add(orders, batch_id, customer_range_filter), self.snapshot_date
        )
        purchases = metrics.drop("first_order_date", "last_order_date")
        buyers = prefilter_by_keys(
            orders, self.baseline.customers.where(customer_range_filter), "customer_id"
        )
        features = attach_purchases(buyers, purchases, self.snapshot_date).where(
            "new_orders > 0"
        )
        scores = self.model.score(features, keep=["customer_id", "new_orders"])
        previous_segments = prefilter_by_keys(
            orders, self.previous.where(customer_range_filter), "customer_id"
        )
        self.scores.write(
            batch_id, scores.join(previous_segments, "customer_id", "left")
        )

    def result(self) -> DataFrame:
        return self.scores.latest(["customer_id"])


def _totals_table(folder: OutputFolder) -> StateTable:
    return StateTable(
        folder,
        "purchase_totals",
        "customer_id long, product_category string, orders long, spend double, returns long, "
        "first_order_date date, last_order_date date, from_feed boolean",
        "customer_id",
        fold=_merge_subtotals,
    )


def _compute_subtotals(orders: DataFrame, from_feed: bool) -> DataFrame:
    return orders.groupBy("customer_id", "product_category").agg(
        count("*").alias("orders"),
        F.sum("order_value_capped").alias("spend"),
        count_if("is_return").alias("returns"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        lit(from_feed).alias("from_feed"),
    )


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("customer_id", "product_category", "from_feed").agg(
        *(F.sum(name).alias(name) for name in ("orders", "spend", "returns")),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def _aggregate_per_customer(
    subtotals: DataFrame, *extra_aggs: Column, categories_repeat: bool = True
) -> DataFrame:
    count_fn = count_distinct if categories_repeat else count
    return subtotals.groupBy("customer_id").agg(
        expr("sum(orders) AS frequency"),
        expr("sum(if(from_feed, orders, 0)) AS new_orders"),
        expr("sum(spend) AS monetary_total"),
        expr("sum(spend) / sum(orders) AS avg_order_value"),
        expr("min(first_order_date) AS first_order_date"),
        expr("max(last_order_date) AS last_order_date"),
        count_fn("product_category").alias("distinct_categories_purchased"),
        expr("sum(returns) / sum(orders) AS return_rate"),
        *extra_aggs,
    )


def _with_recency(buyers: DataFrame, snapshot_date: date) -> DataFrame:
    return buyers.withColumn(
        "recency_days", datediff(lit(snapshot_date), "last_order_date")
    )
