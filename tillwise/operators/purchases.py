"""Aggregate cleaned orders into per-buyer purchase measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    sort_array,
    translate,
    zeroifnull,
)

from tillwise.functions.numeric import quoted
from tillwise.operators.cleaning import bucket_count, bucket_by_customer
from tillwise.operators.hot_keys import HotKeys, Split
from tillwise.operators.quantiles import exact_quantiles
from tillwise.runtime.small_tables import collect_at_most
from tillwise.runtime.staging import stage_bucketed
from tillwise.schemas import MAIN_CHANNELS

NO_CATEGORY = "None"

PURCHASE_MEASURES = (
    "recency_days",
    "frequency",
    "monetary_total",
    "avg_order_value",
    "median_order_value",
    "order_value_std",
    "active_span_days",
    "distinct_categories_purchased",
    "return_rate",
    "favourite_category",
)


def summarise_purchases(
    orders: DataFrame | Split,
    snapshot_date: date,
    measures: Sequence[str] = PURCHASE_MEASURES,
) -> DataFrame:
    """Return one row per buyer with the selected ``PURCHASE_MEASURES`` and ``MAIN_CHANNELS`` counts.

    The median and category measures collect each buyer's values in memory, which is safe for
    ordinary keys because their row count is bounded. Hot keys get the same exact results from
    distributed counts.
    """
    return summarise_purchases_split(orders, snapshot_date, measures).whole


def summarise_purchases_split(
    orders: DataFrame | Split, snapshot_date: date, measures: Sequence[str]
) -> Split:
    """Aggregate as in :func:`summarise_purchases`, keeping ordinary and hot keys separate."""
    mergeable_aggs = _mergeable_measures(snapshot_date)

    def aggregate_ordinary(df: DataFrame) -> DataFrame:
        buyers = df.groupBy("customer_id").agg(
            *mergeable_aggs,
            sort_array(collect_list("order_value_capped")).alias("order_values"),
            sort_array(collect_list("product_category")).alias("categories"),
        )
        return _with_array_measures(buyers).select("customer_id", *measures)

    def aggregate_hot(df: DataFrame) -> DataFrame:
        buyers = df.groupBy("customer_id").agg(*mergeable_aggs)
        buyers = buyers.join(_category_measures(df), "customer_id", "left")
        if "median_order_value" in measures:
            quantiles = exact_quantiles(
                df, ["order_value_capped"], {"median": 0.5}, ["customer_id"]
            )
            medians = quantiles.selectExpr("customer_id", "value AS median_order_value")
            buyers = buyers.join(medians, "customer_id")
        return buyers.select("customer_id", *measures)

    if isinstance(orders, DataFrame):
        orders = HotKeys.find(orders, "customer_id").split(orders)
    valid_orders = orders.map(lambda df: df.where("customer_id IS NOT NULL"))
    return valid_orders.map(aggregate_ordinary, aggregate_hot).map(
        lambda df: df.fillna(NO_CATEGORY)
    )


def channel_counts(customers: DataFrame, orders: DataFrame | Split) -> DataFrame:
    """Pivot order counts to one row per customer and one ``orders_via_*`` column per channel used.

    The counts keep the orders' bucketing, so each task holds at most one bucket of customers.
    """
    if isinstance(orders, DataFrame):
        orders = bucket_by_customer(orders)
    customer_ids = customers.select("customer_id")
    column_name = concat(lit("orders_via_"), translate(lower("channel"), " ", "_"))
    counts = stage_bucketed(
        orders.map(lambda df: df.groupBy("customer_id", "channel").count())
        .join(customer_ids, "left_semi", "merge")
        .select("customer_id", column_name.alias("column_name"), "count"),
        "channel-counts",
        "customer_id",
        bucket_count(orders),
    )
    pivot_limit = int(customers.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = collect_at_most(
        counts.select("column_name").distinct(), pivot_limit, "sales channels"
    )
    channel_cols = sorted(row.column_name for row in rows)
    pivoted_counts = (
        counts.groupBy("customer_id").pivot("column_name", channel_cols).sum("count")
    )
    return customer_ids.join(
        pivoted_counts.hint("merge"), "customer_id", "left"
    ).select(
        "customer_id", *(zeroifnull(quoted(name)).alias(name) for name in channel_cols)
    )


def _mergeable_measures(snapshot_date: date) -> list[Column]:
    """Return aggregates with fixed-size buffers, which are safe for any number of rows per key."""
    return [
        expr(
            f"datediff(DATE'{snapshot_date.isoformat()}', max(order_date)) AS recency_days"
        ),
        expr("count(*) AS frequency"),
        expr("sum(order_value_capped) AS monetary_total"),
        expr("avg(order_value_capped) AS avg_order_value"),
        expr("if(count(*) > 1, stddev_samp(order_value_capped), 0) AS order_value_std"),
        expr("datediff(max(order_date), min(order_date)) AS active_span_days"),
        expr("count_if(is_return) / count(*) AS return_rate"),
        *(
            count_if(col("channel") == channel).alias(name)
            for name, channel in MAIN_CHANNELS.items()
        ),
    ]


def _with_array_measures(buyers: DataFrame) -> DataFrame:
    """Add median and category measures from the sorted ``order_values`` and ``categories`` arrays.

    ``median`` and ``mode`` build and serialise a hash table per buyer, which costs far more than
    sorting a dozen orders. Ties for favourite category go to the first in sort order.
    """
    middle_indices = "(size(order_values) - 1) DIV 2", "size(order_values) DIV 2"
    median = " + ".join(
        f"double(get(order_values, int({index}))) / 2" for index in middle_indices
    )
    run_ends = "transform(categories, (name, i) -> if(name <=> get(categories, i + 1), NULL, i))"
    runs = "transform(run_ends, (last, i) -> struct(nvl(get(run_ends, i - 1), -1) - last, last))"
    return buyers.selectExpr("*", f"array_compact({run_ends}) AS run_ends").selectExpr(
        "*",
        f"{median} AS median_order_value",
        "bigint(size(run_ends)) AS distinct_categories_purchased",
        f"get(categories, array_min({runs}).last) AS favourite_category",
    )


def _category_measures(orders: DataFrame) -> DataFrame:
    """Compute each buyer's distinct category count and favourite category.

    Uses per-category counts to avoid collecting a set in memory.
    """
    sort_key = "struct(product_category IS NULL, -count, product_category)"
    favourite_expr = f"min_by(product_category, {sort_key})"
    return (
        orders.groupBy("customer_id", "product_category")
        .count()
        .groupBy("customer_id")
        .agg(
            count("product_category").alias("distinct_categories_purchased"),
            expr(favourite_expr).alias("favourite_category"),
        )
    )
