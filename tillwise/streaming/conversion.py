"""Track whether new customers place an order within the conversion window."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, expr, sequence

from tillwise.defaults import SNAPSHOT_DATE
from tillwise.operators.merging import exclude_existing_orders, semi_join_on_keys
from tillwise.runtime.concurrency import run_concurrently
from tillwise.schemas import ORDER_COLUMNS
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.stores import BatchTable
from tillwise.streaming.feeds import FeedJob
from tillwise.streaming.state import (
    KEYED_ORDER,
    StateTable,
    key_range_filter,
    with_order_key,
)

CONVERSION_DAYS = 14

_SIGNUP_COLUMNS = ["customer_id", "signup_date"]


def union_signups_and_orders(
    customer_feed: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Union both feeds so they share one checkpoint. ``signup_date`` is null for order rows."""
    return customer_feed.select(*_SIGNUP_COLUMNS).unionByName(
        order_feed.select(*ORDER_COLUMNS), allowMissingColumns=True
    )


class SignupConversion(FeedJob):
    """Maintain one row per signup after ``since``, counting orders in its first ``days`` days.

    Consumes the stream from :func:`union_signups_and_orders`. Both sides are kept in state, and a
    signup is recomputed whenever either has new rows for its customer, so events can arrive in
    any order.
    """

    def __init__(
        self,
        folder: OutputFolder,
        since: date = SNAPSHOT_DATE,
        days: int = CONVERSION_DAYS,
    ):
        super().__init__(folder)
        self.since = since
        self.days = days
        self.signups = StateTable(
            folder,
            "signups",
            "customer_id long, signup_date date",
            "customer_id",
            DataFrame.distinct,
        )
        self.received = StateTable(folder, "received_orders", KEYED_ORDER, "order_key")
        self.order_days = StateTable(
            folder,
            "order_days",
            "customer_id long, order_date date, count long",
            "customer_id",
        )
        self.conversions = BatchTable(
            folder,
            "conversions",
            "customer_id long, signup_date date, order_count long, first_order_date date, "
            "converted boolean",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_eligible_order = (col("order_date") > self.since) & col(
            "order_value"
        ).isNotNull()
        is_relevant = (col("signup_date") > self.since) | is_eligible_order
        return stream.where(col("customer_id").isNotNull() & is_relevant)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        signups, daily_counts = run_concurrently(
            self.folder.spark,
            lambda: self._store_signups(
                batch_df.where("signup_date IS NOT NULL"), batch_id
            ),
            lambda: self._store_orders(batch_df.where("signup_date IS NULL"), batch_id),
        )
        affected_customers = signups.select("customer_id").union(
            daily_counts.select("customer_id")
        )
        customer_range_filter = key_range_filter(affected_customers, "customer_id")
        existing_signups = semi_join_on_keys(
            affected_customers,
            self.signups.before(batch_id).where(customer_range_filter),
            "customer_id",
        )
        all_daily_counts = (
            self.order_days.before(batch_id)
            .where(customer_range_filter)
            .unionByName(daily_counts)
        )
        self.conversions.write(
            batch_id,
            self._conversions_of(
                existing_signups.union(signups).distinct(), all_daily_counts
            ),
        )

    def result(self) -> DataFrame:
        return self.conversions.latest(_SIGNUP_COLUMNS)

    def _store_signups(self, signups: DataFrame, batch_id: int) -> DataFrame:
        return self.signups.write(batch_id, signups.select(*_SIGNUP_COLUMNS).distinct())

    def _store_orders(self, orders: DataFrame, batch_id: int) -> DataFrame:
        existing_orders = self.received.before(batch_id).where(
            key_range_filter(with_order_key(orders), "order_key")
        )
        new_orders = self.received.write(
            batch_id, with_order_key(exclude_existing_orders(orders, existing_orders))
        )
        return self.order_days.write(
            batch_id, new_orders.groupBy("customer_id", "order_date").count()
        )

    def _conversions_of(self, signups: DataFrame, daily_counts: DataFrame) -> DataFrame:
        window_dates = sequence("signup_date", date_add("signup_date", self.days - 1))
        return (
            signups.withColumn("order_date", explode(window_dates))
            .join(daily_counts, ["customer_id", "order_date"], "left")
            .groupBy(*_SIGNUP_COLUMNS)
            .agg(
                expr("zeroifnull(sum(count)) AS order_count"),
                expr("min(order_date) FILTER (WHERE count > 0) AS first_order_date"),
            )
            .withColumn("converted", col("order_count") > 0)
        )
