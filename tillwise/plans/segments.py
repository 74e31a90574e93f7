"""Profiling, naming and significance tests for the segments stored in ``segment_labels``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import ALPHA, SNAPSHOT_DATE
from tillwise.operators import profiling, reporting, significance
from tillwise.operators.features import RFM
from tillwise.operators.naming import (
    NAMING_METRICS,
    PERCENT_RANK_COLUMNS,
    name_segments,
)
from tillwise.operators.profiling import ATTRIBUTES, BEHAVIOUR_METRICS, PROFILE_METRICS
from tillwise.plans.inputs import load_features, load_labelled_features
from tillwise.runtime.small_tables import materialise
from tillwise.runtime.staging import tidy
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_table


@tidy
def segment_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = "segment",
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Write each segment's size, share of spend, metric means and name as CSV."""
    customers = load_labelled_features(spark, data_dir, PROFILE_METRICS, snapshot_date)
    profile = profiling.profile_segments(customers, label)
    return OutputFolder.at(spark, output_dir).write_csv("segment_profile", profile)


@tidy
def segment_names(
    spark: SparkSession,
    data_dir: str,
    label: str = "segment",
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return each segment's business name and the percent ranks used to assign it."""
    customers = load_labelled_features(spark, data_dir, NAMING_METRICS, snapshot_date)
    named_segments = name_segments(
        profiling.segment_means(customers, label, NAMING_METRICS)
    )
    return named_segments.select("segment", *PERCENT_RANK_COLUMNS, "segment_name")


@tidy
def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Export each customer's features, labels and segment name as CSV for campaign tools."""
    customers = load_labelled_features(spark, data_dir, snapshot_date=snapshot_date)
    enriched = profiling.attach_names(customers, _brief_profile(customers))
    return OutputFolder.at(spark, output_dir).write_csv("customer_segments", enriched)


@tidy
def segment_minmax_profile(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return per-segment means of the six behaviour metrics, min-max scaled to [0, 1]."""
    customers = load_labelled_features(
        spark, data_dir, BEHAVIOUR_METRICS, snapshot_date
    )
    return profiling.scale_profile(
        profiling.segment_means(customers, metrics=BEHAVIOUR_METRICS)
    )


@tidy
def segment_box_stats(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute box plot statistics of recency, frequency and spend for each segment."""
    return profiling.box_statistics(
        load_labelled_features(spark, data_dir, RFM, snapshot_date)
    )


@tidy
def segment_composition(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Break down each segment by region, acquisition channel and favourite category."""
    customers = load_labelled_features(
        spark, data_dir, [*ATTRIBUTES, "monetary_total"], snapshot_date
    )
    return profiling.composition(customers)


@tidy
def statistical_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = "segment",
    metrics: Sequence[str] = PROFILE_METRICS,
    alpha: float = ALPHA,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Test whether each metric differs across segments; write a CSV, largest effect size first."""
    customers = load_labelled_features(spark, data_dir, metrics, snapshot_date)
    test_results = significance.validate_segments(customers, label, metrics, alpha)
    return OutputFolder.at(spark, output_dir).write_csv(
        "statistical_validation", test_results
    )


@tidy
def segment_rank_sums(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute rank sums per segment and metric to show the direction of the tested differences."""
    customers = load_labelled_features(spark, data_dir, PROFILE_METRICS, snapshot_date)
    rank_sums = significance.rank_sums(customers, ["segment"])
    return rank_sums.drop("group_column").withColumnRenamed("group_value", "segment")


@tidy
def effect_label_lists(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """List the metrics in each effect size class and count how many are significant."""
    customers = load_labelled_features(spark, data_dir, PROFILE_METRICS, snapshot_date)
    return reporting.metrics_by_effect(significance.validate_segments(customers))


@tidy
def attribute_group_tests(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run the significance tests grouped by customer attribute, as a baseline for the segments."""
    customers = load_features(
        spark, data_dir, [*ATTRIBUTES, *PROFILE_METRICS], snapshot_date
    )
    return significance.validate_groupings(customers, ATTRIBUTES)


@tidy
def dashboard_kpis(
    spark: SparkSession, data_dir: str, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report the largest, most valuable and at-risk segments, and the top-quintile spend share."""
    customers = load_labelled_features(spark, data_dir, NAMING_METRICS, snapshot_date)
    return reporting.dashboard(_brief_profile(customers), customers)


@tidy
def win_back_list(
    spark: SparkSession,
    data_dir: str,
    per_segment: int = 100,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return the highest-spending customers in each at-risk segment for personal outreach."""
    columns = [*NAMING_METRICS, "avg_order_value", "favourite_category"]
    customers = load_labelled_features(spark, data_dir, columns, snapshot_date)
    actions = read_table(spark, data_dir, "segment_actions")
    return reporting.win_back_candidates(
        customers, _brief_profile(customers), actions, per_segment
    )


def _brief_profile(customers: DataFrame) -> DataFrame:
    return materialise(profiling.profile_segments(customers, metrics=NAMING_METRICS))
