"""Idempotent merges for the customer, order and label tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillwise.functions.numeric import percentage
from tillwise.runtime.sieve import sift
from tillwise.runtime.small_tables import SMALL_TABLE_ROWS
from tillwise.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS


def semi_join_on_keys(batch: DataFrame, table: DataFrame, *key: str) -> DataFrame:
    """Return the rows of a large table whose join key appears in ``batch``.

    An outer or anti join from the batch would shuffle the whole table. Semi-joining first limits
    that join to the matching rows, and for a small batch the table is scanned without a shuffle.
    """
    return table.join(batch.select(*key).distinct(), list(key), "left_semi")


def prefilter_by_keys(batch: DataFrame, table: DataFrame, *key: str) -> DataFrame:
    """Filter like :func:`semi_join_on_keys`, but allow a few false positives.

    This avoids shuffling the table even when the batch is too large to broadcast. The downstream
    join or aggregation must tolerate the extra rows.
    """
    if (row_count := batch.count()) > SMALL_TABLE_ROWS:
        return sift(table, batch.select(*key), row_count)
    return semi_join_on_keys(batch, table, *key)


def with_order_month(orders: DataFrame) -> DataFrame:
    """Select the order columns and add ``order_month``, the order history's partition column."""
    return orders.select(
        *ORDER_COLUMNS, trunc("order_date", "month").alias("order_month")
    )


def to_initial_customer_table(records: DataFrame) -> DataFrame:
    """Convert exported records to the customer table schema, with no changes recorded yet."""
    return records.selectExpr(
        *CUSTOMER_COLUMNS,
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS feed_no",
        "false AS is_new",
    )


def get_latest_changes(target: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return each customer's latest full record from the feed, unless it is stale or a replay.

    Target rows store the ``(changed_at, feed_no)`` version of their last change and only a newer
    one replaces it, so batches can arrive out of order. Only customers in the feed are aggregated.
    """
    version = struct("changed_at", "feed_no")
    record = struct(*CUSTOMER_COLUMNS, "changed_at", "feed_no")
    deduplicated = change_feed.groupBy("customer_id").agg(
        max_by(record, version).alias("record")
    )
    latest_changes = deduplicated.select("record.*")
    target_versions = semi_join_on_keys(change_feed, target, "customer_id").select(
        "customer_id", version.alias("held"), "is_new"
    )
    upserts = latest_changes.join(target_versions, "customer_id", "left").where(
        col("held").isNull() | (version > col("held"))
    )
    return upserts.drop("held").fillna({"is_new": True})


def merge_customer_changes(target: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the customer table with the records from :func:`get_latest_changes` upserted."""
    upserts = get_latest_changes(target, change_feed)
    return target.join(upserts, "customer_id", "left_anti").unionByName(upserts)


def find_new_orders(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct orders in ``batch`` that are not in the deduplicated ``history``.

    Only the ``order_month`` partitions present in the batch are read. As in
    :func:`semi_join_on_keys`, they are prefiltered before the anti join.
    """
    # Safe to collect: there is one row per calendar month, regardless of batch size.
    months = with_order_month(batch).select("order_month").distinct().collect()
    return exclude_existing_orders(
        batch, history.where(col("order_month").isin([row[0] for row in months]))
    )


def exclude_existing_orders(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return new orders as in :func:`find_new_orders`, given an already pruned ``history``."""
    distinct_orders = batch.select(*ORDER_COLUMNS).distinct().alias("arrived")
    same_order = expr(
        " AND ".join(f"arrived.{name} <=> stored.{name}" for name in ORDER_COLUMNS)
    )
    if (row_count := batch.count()) > SMALL_TABLE_ROWS:
        existing_orders = sift(history, batch.select(*ORDER_COLUMNS), row_count).alias(
            "stored"
        )
    else:
        existing_orders = history.alias("stored").join(
            distinct_orders, same_order, "left_semi"
        )
    return distinct_orders.join(existing_orders, same_order, "left_anti")


def merge_labels(target: DataFrame, scores: DataFrame) -> DataFrame:
    """Return only the scored customers, with their new segment and any other existing labels."""
    other_labels = target.drop("segment")
    return scores.select("customer_id", "segment").join(
        other_labels, "customer_id", "left"
    )


def labels_unchanged(target: DataFrame, scores: DataFrame) -> bool:
    changes = label_changes(target, scores.select("customer_id", "segment"))
    return changes.where("change_kind <> 'unchanged'").isEmpty()


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two label table versions, marking each row inserted, deleted, updated or unchanged."""
    old_segment = col("old_segment")
    new_segment = col("segment")
    change_kind = (
        when(old_segment.isNull(), "inserted")
        .when(new_segment.isNull(), "deleted")
        .when(old_segment == new_segment, "unchanged")
        .otherwise("updated")
    )
    previous = before.select("customer_id", new_segment.alias("old_segment"))
    return previous.join(after, "customer_id", "full").withColumn(
        "change_kind", change_kind
    )


def summarise_migrations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aggregate customer count and spend for each segment transition.

    A null segment means the customer is absent from that snapshot.
    """
    previous = before.selectExpr(
        "customer_id", "segment AS from_segment", "monetary_total AS was"
    )
    current = after.selectExpr(
        "customer_id", "segment AS to_segment", "monetary_total AS now"
    )
    transitions = (
        previous.join(current, "customer_id", "full")
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customer_count"),
            zeroifnull(F.sum("was")).alias("spend_before"),
            zeroifnull(F.sum("now")).alias("spend_after"),
        )
    )
    from_segment_size = F.sum("customer_count").over(Window.partitionBy("from_segment"))
    return transitions.select(
        "from_segment",
        "to_segment",
        "customer_count",
        percentage(col("customer_count"), from_segment_size).alias("pct_of_from"),
        "spend_before",
        "spend_after",
    )
