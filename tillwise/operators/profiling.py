"""Segment profile statistics. Window functions only run on rows already aggregated by segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, format_string, when, zeroifnull

from tillwise.functions.formatting import count_text
from tillwise.functions.numeric import (
    round_for_comparison,
    round_for_display,
    percentage,
)
from tillwise.functions.text import UNKNOWN
from tillwise.operators.features import RFM
from tillwise.operators.naming import PERCENT_RANK_COLUMNS, name_segments
from tillwise.operators.quantiles import QUARTILES, exact_quartiles
from tillwise.runtime.small_tables import lookup
from tillwise.runtime.staging import stage

# Metrics used for segment profiles and statistical tests.
PROFILE_METRICS = (
    "recency_days",
    "frequency",
    "monetary_total",
    "avg_order_value",
    "median_order_value",
    "tenure_months",
    "distinct_categories_purchased",
    "return_rate",
    "engagement_score",
    "support_tickets_12m",
    "avg_satisfaction_score",
    "orders_per_tenure_month",
    "spend_per_tenure_month",
)

# Metrics used for side-by-side segment comparisons.
BEHAVIOUR_METRICS = (
    *RFM,
    "tenure_months",
    "distinct_categories_purchased",
    "return_rate",
)

# Descriptive customer attributes; not used for clustering.
ATTRIBUTES = ("region", "acquisition_channel", "favourite_category")


def segment_means(
    customers: DataFrame,
    label_col: str = "segment",
    metrics: Sequence[str] = PROFILE_METRICS,
) -> DataFrame:
    """Compute each segment's size, percentage of customers and spend, and metric means.

    Results are rounded to two decimals. Rows with a null label are excluded.
    """

    def pct_of_total(name: str) -> Column:
        pct = percentage(col(name), F.sum(name).over(Window.partitionBy()))
        return round_for_display(zeroifnull(pct), 2)

    means = {f"avg_{metric}": round_for_display(avg(metric), 2) for metric in metrics}
    segment_stats = (
        customers.where(col(label_col).isNotNull())
        .groupBy(col(label_col).alias("segment"))
        .agg(
            count("*").alias("customer_count"),
            F.sum("monetary_total").alias("spend"),
            *(mean.alias(name) for name, mean in means.items()),
        )
    )
    return segment_stats.select(
        "segment",
        "customer_count",
        pct_of_total("customer_count").alias("pct_of_customers"),
        pct_of_total("spend").alias("pct_of_total_monetary"),
        *means,
    )


def profile_segments(
    customers: DataFrame,
    label_col: str = "segment",
    metrics: Sequence[str] = PROFILE_METRICS,
) -> DataFrame:
    """Compute :func:`segment_means` and add each segment's name and chart label."""
    formatted_count = count_text(col("customer_count"))
    display_label = format_string("%s (n=%s)", "segment_name", formatted_count)
    profile = name_segments(segment_means(customers, label_col, metrics))
    return (
        profile.drop(*PERCENT_RANK_COLUMNS)
        .withColumn("display_label", display_label)
        .orderBy("segment")
    )


def attach_names(customers: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``segment_name`` to every customer; it is null for customers without a segment."""
    names = lookup(profile.select("segment", "segment_name"))
    return customers.join(names, "segment", "left").select(
        *customers.columns, "segment_name"
    )


def scale_profile(
    profile: DataFrame, metrics: Sequence[str] = BEHAVIOUR_METRICS
) -> DataFrame:
    """Min-max scale each metric's segment means to the range [0, 1]."""
    window = Window.partitionBy("metric")
    low = F.min("metric_mean").over(window)
    high = F.max("metric_mean").over(window)
    scaled = when(high > low, (col("metric_mean") - low) / (high - low)).otherwise(0.0)
    means = profile.unpivot(
        "segment", [f"avg_{name}" for name in metrics], "metric", "metric_mean"
    )
    return means.withColumn("scaled", scaled)


def box_statistics(customers: DataFrame, metrics: Sequence[str] = RFM) -> DataFrame:
    """Compute exact quartiles, Tukey whiskers and outlier counts per segment and metric."""
    labelled_customers = customers.where("segment IS NOT NULL")
    box_stats = exact_quartiles(labelled_customers, metrics, by=["segment"]).select(
        "segment",
        col("measure").alias("metric"),
        col("value_count").alias("customer_count"),
        *QUARTILES,
        round_for_comparison(expr("q1 - 1.5 * (q3 - q1)")).alias("lower_limit"),
        round_for_comparison(expr("q3 + 1.5 * (q3 - q1)")).alias("upper_limit"),
    )
    return (
        labelled_customers.unpivot("segment", list(metrics), "metric", "value")
        .withColumn("level", round_for_comparison(col("value")))
        .join(lookup(box_stats), ["segment", "metric"])
        .groupBy("segment", "metric", "customer_count", *QUARTILES)
        .agg(
            expr(
                "least(min(value) FILTER (WHERE level >= lower_limit), q1) AS whisker_low"
            ),
            expr(
                "greatest(max(value) FILTER (WHERE level <= upper_limit), q3) AS whisker_high"
            ),
            expr(
                "count_if(level NOT BETWEEN lower_limit AND upper_limit) AS outlier_count"
            ),
        )
        .select(
            "segment",
            "metric",
            "customer_count",
            "whisker_low",
            *QUARTILES,
            "whisker_high",
            "outlier_count",
        )
    )


def composition(
    customers: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute each attribute value's share of a segment and its lift over the overall share."""
    attribute_cols = ("attribute_name", "attribute_value")
    attribute_stats = stage(
        customers.where("segment IS NOT NULL")
        .unpivot(["segment", "monetary_total"], list(attributes), *attribute_cols)
        .fillna({"attribute_value": UNKNOWN})
        .groupBy("segment", *attribute_cols)
        .agg(
            count("*").alias("customer_count"),
            F.sum("monetary_total").alias("monetary_total"),
        ),
        "composition",
    )
    segment_sizes = (
        attribute_stats.groupBy("segment", "attribute_name")
        .agg(F.sum("customer_count").alias("segment_size"))
        .withColumn(
            "everyone", F.sum("segment_size").over(Window.partitionBy("attribute_name"))
        )
    )
    overall_value_count = F.sum("customer_count").over(
        Window.partitionBy(*attribute_cols)
    )
    pct_of_segment = percentage(col("customer_count"), col("segment_size"))
    return attribute_stats.join(
        lookup(segment_sizes), ["segment", "attribute_name"]
    ).select(
        "segment",
        "attribute_name",
        "attribute_value",
        "customer_count",
        pct_of_segment.alias("pct_of_segment"),
        (pct_of_segment / percentage(overall_value_count, col("everyone"))).alias(
            "lift"
        ),
        "monetary_total",
    )
