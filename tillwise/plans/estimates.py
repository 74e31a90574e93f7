"""Approximate versions of the most expensive metrics, for very large datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import SNAPSHOT_DATE
from tillwise.operators import audit, estimates
from tillwise.operators.cleaning import deduplicate_order_log
from tillwise.operators.profiling import PROFILE_METRICS
from tillwise.plans.inputs import (
    load_cleaned_inputs,
    load_features,
    load_labelled_features,
)
from tillwise.runtime.small_tables import materialise
from tillwise.runtime.staging import release, stage, tidy
from tillwise.sources.tables import read_table


@tidy
def approx_order_value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences from approximate quartiles and an exact count of orders above them."""
    deduplicated = deduplicate_order_log(read_table(spark, data_dir, "transaction_log"))
    values = stage(deduplicated.select("order_value"), "values")
    report = materialise(
        audit.summarise_outliers(values, estimates.estimate_fences(values))
    )
    release(values)
    return report.drop("capped_amount")


@tidy
def approx_customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each buyer's median order value using a bounded-size quantile sketch."""
    inputs = load_cleaned_inputs(spark, data_dir)
    medians = estimates.estimate_medians(inputs.orders.repaired)
    return medians.join(inputs.customers.clean, "customer_id", "left_semi")


@tidy
def approx_spend_concentration(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate the full spend concentration curve without ranking individual customers."""
    return estimates.estimate_concentration(
        load_features(spark, data_dir, ["monetary_total"], snapshot_date)
    )


@tidy
def approx_effect_sizes(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate each metric's effect size across the existing segments using binned ranks."""
    return estimates.estimate_effect_sizes(
        load_labelled_features(spark, data_dir, PROFILE_METRICS, snapshot_date)
    )


@tidy
def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per segment and category to identify cross-sell opportunities."""
    inputs = load_cleaned_inputs(spark, data_dir)
    labels = read_table(spark, data_dir, "segment_labels").select(
        "customer_id", "segment"
    )
    valid_labels = labels.join(inputs.customers.clean, "customer_id", "left_semi")
    labelled_orders = inputs.orders.uncapped_parts.join(valid_labels)
    return estimates.estimate_category_reach(labelled_orders)
