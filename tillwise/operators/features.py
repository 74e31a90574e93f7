"""Build the feature table: one row per customer, including non-buyers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from tillwise.operators.cleaning import CleanedInputs
from tillwise.operators.dictionary import FEATURE_COLUMNS
from tillwise.operators.hot_keys import Split
from tillwise.operators.purchases import (
    NO_CATEGORY,
    PURCHASE_MEASURES,
    summarise_purchases_split,
)
from tillwise.schemas import MAIN_CHANNELS

DAYS_PER_MONTH = 30.44

RFM = ("recency_days", "frequency", "monetary_total")


def build_features(
    customers: DataFrame,
    orders: DataFrame | Split,
    snapshot_date: date,
    columns: Sequence[str] = FEATURE_COLUMNS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Build features for cleaned customers as of ``snapshot_date``, ignoring unmatched orders.

    Only ``customer_id`` and the requested ``columns`` are computed. Ordinary and hot keys are
    joined separately, so the join reuses the orders' bucketing and each task holds one bucket.
    ``labels`` is left-joined in the same buckets; its columns are null for unmatched customers.
    """
    measures = [
        name
        for name in (*PURCHASE_MEASURES, *MAIN_CHANNELS)
        if name in {*RFM, *columns}
    ]
    purchases = summarise_purchases_split(orders, snapshot_date, measures)
    features = purchases.keys.split(customers).map(
        lambda ordinary: attach_purchases(ordinary, purchases.ordinary, snapshot_date),
        lambda hot: attach_purchases(hot, purchases.hot, snapshot_date),
    )
    selected = features.map(
        lambda df: df.select(*dict.fromkeys(["customer_id", *columns]))
    )
    if labels is None:
        return selected.whole
    # Force a sort-merge join: labels compress so well that Spark would broadcast millions of rows.
    return selected.join(labels, "left", "merge")


def build_features_from_inputs(
    inputs: CleanedInputs,
    snapshot_date: date,
    columns: Sequence[str] = FEATURE_COLUMNS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`build_features` on cleaned inputs, reusing the hot keys found during cleaning."""
    return build_features(
        inputs.customers.clean,
        inputs.orders.repaired_parts,
        snapshot_date,
        columns,
        labels,
    )


def attach_purchases(
    customers: DataFrame, purchases: DataFrame, snapshot_date: date
) -> DataFrame:
    """Left-join purchase measures to customers, fill defaults for non-buyers and derive ratios."""
    tenure_days = f"datediff(DATE'{snapshot_date.isoformat()}', signup_date)"
    non_buyer_defaults = {
        "recency_days": tenure_days,
        "favourite_category": f"'{NO_CATEGORY}'",
    }
    measures = [name for name in purchases.columns if name != "customer_id"]
    enriched_customers = customers.join(purchases, "customer_id", "left").selectExpr(
        *customers.columns,
        *(
            f"coalesce({name}, {non_buyer_defaults.get(name, 0)}) AS {name}"
            for name in measures
        ),
        "int(frequency IS NULL) AS never_purchased_flag",
        f"{tenure_days} AS tenure_days",
        f"round({tenure_days} / {DAYS_PER_MONTH}D, 1) AS tenure_months",
    )
    return enriched_customers.selectExpr(
        "*",
        "frequency / greatest(tenure_months, 1) AS orders_per_tenure_month",
        "monetary_total / greatest(tenure_months, 1) AS spend_per_tenure_month",
        "int(newsletter_opt_in) + int(loyalty_member) AS engagement_score",
        "support_tickets_12m / greatest(frequency, 1) AS support_tickets_per_order",
    )


def rfm_history(
    customers: DataFrame, orders: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute RFM metrics as of each snapshot date for customers who had signed up by then.

    Orders are scanned once: each is assigned to the first snapshot on or after its order date,
    and the per-period totals are then accumulated across snapshots.
    """
    dates = sorted(set(snapshot_dates))
    period = coalesce(*(when(col("order_date") <= day, day) for day in dates))
    totals = struct(
        count("*").alias("orders"),
        F.sum("order_value_capped").alias("spend"),
        F.max("order_date").alias("latest"),
    )
    # Each customer's map has at most one entry per snapshot date.
    period_totals = (
        orders.where(col("order_date") <= dates[-1])
        .groupBy("customer_id", period.alias("period"))
        .agg(totals.alias("totals"))
        .groupBy("customer_id")
        .agg(
            map_from_entries(collect_list(struct("period", "totals"))).alias("periods")
        )
    )
    customer_snapshots = (
        customers.select("customer_id", "signup_date")
        .join(period_totals, "customer_id", "left")
        .withColumn("snapshot_date", explode(lit(dates)))
        .withColumn("added", expr("periods[snapshot_date]"))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    latest_date = F.max("added.latest").over(cumulative_window)
    history = customer_snapshots.select(
        "snapshot_date",
        "customer_id",
        datediff("snapshot_date", coalesce(latest_date, "signup_date")).alias(
            "recency_days"
        ),
        zeroifnull(F.sum("added.orders").over(cumulative_window)).alias("frequency"),
        zeroifnull(F.sum("added.spend").over(cumulative_window)).alias(
            "monetary_total"
        ),
        latest_date.isNull().cast("int").alias("never_purchased_flag"),
        "signup_date",
    )
    return history.where("signup_date <= snapshot_date").drop("signup_date")
